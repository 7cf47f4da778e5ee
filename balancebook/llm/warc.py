"""Web archives (WARC 1.1): writing pages, and reading archives back even where they are damaged.

Every record is a gzip member of its own. The reader checks each record's
compression, header, length and block digest. Where a check fails it does not
give up on the file: it searches for the next valid member or, in uncompressed
archives, the next version line, goes on from there and reports the bytes in
between as a gap. Files stream through the tasks, one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from balancebook.llm.storage import new_folder, saved

ARCHIVE_BYTES = 256 << 20
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STEP = 1 << 20
MOST_TASKS = 100_000

RECORDS = pa.schema({
    "path": pa.string(), "position": pa.int64(), "length": pa.int64(), "problem": pa.string(),
    "record_type": pa.string(), "record_id": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
    "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
})


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of any path that Spark names, and the path in it."""
    if re.match(r"file:|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit of ``refers_to`` without it."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": REVISIT if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives in the shared folder; returns their path and number of records.

    Of pages with equal html, the one with the largest page_id is a response and
    the others revisit it. Null html is an empty payload, a null page_id never
    has a revisit, and a row repeated with the same id is a response each time.
    Files of attempts that were lost are left out of the list that is returned.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload")).withColumn("sha", F.sha1("payload"))
    originals = rows.groupBy("sha").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, count, size = None, "", 0, 0
        for batch in batches:
            for page_id, url, payload, original in batch.itertuples(index=False):
                if out is None:
                    path, count, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    system, name = _open(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                key = "" if pd.isna(page_id) else int(page_id)
                other = None if pd.isna(original) or int(original) == key else f"urn:page:{int(original)}"
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record(f"urn:page:{key}", url, payload, other, date)) + packer.flush()
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    ready = rows.join(originals, "sha", "left").select(
        F.col("page_id").cast("string"), "url", "payload", F.col("original").cast("string")
    )
    return saved(ready.mapInPandas(write, "path string, records long"), "archive-list")


def _find(file, start: int, size: int, marks: tuple[bytes, ...]) -> int:
    """Position of the first of ``marks`` from ``start`` on, or the file's end."""
    while start < size:
        file.seek(start)
        data = file.read(STEP + 8)
        hits = [i for i in map(data.find, marks) if i >= 0]
        if hits:
            return start + min(hits)
        start += STEP
    return size


def _until_error(unpacker, data: bytes) -> Iterator[bytes]:
    """What ``data`` unpacks to before the byte at which it fails."""
    for i in range(len(data)):
        try:
            yield unpacker.decompress(data[i : i + 1])
        except zlib.error:
            return


def _member(file, start: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``start``, where it ends, and what is wrong if only a part could be unpacked."""
    file.seek(start)
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        data = file.read(STEP)
        if not data:
            return b"".join(parts), start + read, "member breaks off"
        read += len(data)
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error as e:
            return b"".join([*parts, *_until_error(before, data)]), start + read, str(e)
    return b"".join(parts), start + read - len(unpacker.unused_data), ""


def _header(data: bytes, at: int = 0) -> tuple[dict[str, str], int, int]:
    """Fields, start of the block and its length, of the record at ``at`` in ``data``."""
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or end < 0:
        raise ValueError("no record header")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no record length")
    return fields, end + 4, int(fields["content-length"])


def _content(fields: dict[str, str], block: bytes, closing: bytes) -> dict:
    """A record's values after its length and digests have been checked."""
    if closing != b"\r\n\r\n":
        raise ValueError("wrong record length")
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"][5:] != digest(block):
        raise ValueError("wrong block digest")
    head, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind, stated = fields.get("warc-type"), re.search(rb"(?im)^content-length:\s*(\d+)", head)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_type": kind, "record_id": bare("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
        "refers_to": bare("warc-refers-to"), "payload": payload,
        "payload_digest": fields.get("warc-payload-digest", "")[5:] if kind == "revisit" else digest(payload),
        "payload_bytes": int(stated[1]) if kind == "revisit" and stated else len(payload),
    }


def _records_in(data: bytes, broken: str) -> list[dict]:
    """The records of a member's content, and a row with ``problem`` for each damaged stretch between them.

    In a ``broken`` member only records with a digest of their own can be trusted.
    """
    found, at, gap, problem = [], 0, None, ""
    while at < len(data):
        try:
            fields, head, length = _header(data, at)
            end = head + length
            row = _content(fields, data[head:end], data[end : end + 4])
            if broken and not fields.get("warc-block-digest", "").startswith("sha1:"):
                raise ValueError(broken)
        except ValueError as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            at = data.find(VERSION, at + 1)
            at = len(data) if at < 0 else at
            continue
        if gap is not None:
            found.append({"problem": f"{problem} (unpacked bytes {gap} to {at})"})
            gap = None
        found.append(row)
        at = end + 4
    if not found and (broken or gap is not None):
        raise ValueError(broken or problem)
    if gap is not None and not broken:
        found.append({"problem": f"{problem} (unpacked bytes {gap} to {len(data)})"})
    return found


def _records_at(file, start: int) -> tuple[list[dict], int, str]:
    """The records of the member or the single plain record at ``start``, where they end, and what broke the member."""
    file.seek(start)
    data = file.read(1 << 16)
    if data.startswith(MEMBER):
        data, end, broken = _member(file, start)
        return _records_in(data, broken), end, broken
    fields, head, length = _header(data)
    file.seek(start + head)
    block = file.read(length)
    return [_content(fields, block, file.read(4))], start + head + length + 4, ""


def salvage(file, size: int) -> Iterator[dict]:
    """All readable records of an open archive in order, and a row with ``problem`` for each gap between them.

    Records and gaps inside a gzip member have the member's position and length.
    A member that breaks gives the records before the break and starts a gap.
    """
    at, gap, problem = 0, None, ""
    while at < size:
        try:
            found, end, broken = _records_at(file, at)
        except ValueError as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            at = _find(file, at + 1, size, (MEMBER, VERSION))
            continue
        if gap is not None:
            yield {"position": gap, "length": at - gap, "problem": problem}
            gap = None
        if broken:
            gap, problem, end = at, broken, _find(file, at + 1, size, (MEMBER, VERSION))
        for r in found:
            yield {"position": at, "length": end - at, **r}
        at = end
    if gap is not None:
        yield {"position": gap, "length": size - gap, "problem": problem}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all files in ``archives`` (path), and their damaged stretches, which have ``problem`` set.

    A stretch that no check can vouch for is reported, never guessed at. Empty
    files give no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = _open(path)
            held, size = [], 0
            with system.open_input_file(name) as file:
                for row in salvage(file, file.size()):
                    held.append({"path": path, **row})
                    size += len(row.get("payload", b""))
                    if size > 16 * STEP:
                        yield pa.RecordBatch.from_pylist(held, RECORDS)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, RECORDS)

    # A list of paths is tiny, so the number of tasks is given; otherwise it would be read in one.
    paths = archives.select("path").distinct()
    tasks = min(max(1, paths.count()), MOST_TASKS)
    return paths.repartition(tasks).mapInArrow(read, from_arrow_schema(RECORDS))
