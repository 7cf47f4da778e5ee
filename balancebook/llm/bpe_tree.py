"""Byte-pair encoding of whole texts, with long unsplit stretches encoded in parallel, and decoding.

A tokenizer first splits a text into pieces, mostly words, and merges characters
within each piece. A text with a very long stretch without white space may hold
one huge piece. Such texts are spread out: their long pieces are cut in halves,
again and again, and tasks encode the parts separately. Parts are then put
together as a tree. At each join the tokens around it are encoded again as one
window, which grows until its first token is the left part's own and its last
token the right part's own. Merges never reach across two neighbouring tokens
that stay apart on their own, so the ids are those of the whole piece.

Texts without such stretches are encoded where they are read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balancebook.llm.encoding import encoder
from balancebook.llm.worker import kept

# Longest stretch without white space that is encoded in one go, and longest part of a cut piece.
PART_CHARS = 4096
SLICE_ROWS = 500


@dataclass
class Part:
    """An encoded stretch of a piece: its text, its ids and where in the text each token starts."""

    text: str
    ids: np.ndarray
    starts: np.ndarray


class Pieces:
    """The steps of a tokenizer one by one: splitting a text, and merging within a piece or a part of one."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        layout = json.loads(tokenizer_json)
        model = layout["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("only byte-pair encodings without prefixes inside words and without dropout can be joined")
        added = self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or t.single_word or (t.normalized and layout["normalizer"]) for t in added.values()):
            raise ValueError("added tokens must match the text as it stands")
        self.added = {t.content: i for i, t in added.items()}
        contents = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(contents)})") if contents else None
        bare = dict.fromkeys(("truncation", "padding", "normalizer", "pre_tokenizer", "post_processor", "decoder"))
        bare |= {"version": layout["version"], "added_tokens": []}
        self.whole = Tokenizer.from_str(json.dumps(bare | {"model": model}))
        model = model | {"ignore_merges": False}
        self.closing = Tokenizer.from_str(json.dumps(bare | {"model": model}))
        self.open = Tokenizer.from_str(json.dumps(bare | {"model": model | {"end_of_word_suffix": None}}))

    def split(self, text: str) -> Iterator[int | list[str]]:
        """The text's pieces in order, in lists, with the ids of added tokens between them."""
        for section in self.added_pattern.split(text) if self.added_pattern else [text]:
            if section in self.added:
                yield self.added[section]
            elif section:
                if self.tokenizer.normalizer:
                    section = self.tokenizer.normalizer.normalize_str(section)
                if self.tokenizer.pre_tokenizer:
                    yield [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(section)]
                else:
                    yield [section]

    def encode_part(self, text: str, last: bool) -> Part:
        """A part of a piece on its own; ``last`` if the piece ends with it."""
        e = (self.closing if last else self.open).encode(text, add_special_tokens=False)
        return Part(text, np.array(e.ids, np.uint32), np.array([a for a, _ in e.offsets], np.int64))

    def join(self, left: Part, right: Part, last: bool) -> Part:
        """Two neighbouring parts as one."""
        n, m, reach = len(left.ids), len(right.ids), 4
        while True:
            a, b = max(n - reach, 0), min(reach, m)
            begin = int(left.starts[a]) if a else 0
            end = int(right.starts[b]) if b < m else len(right.text)
            window = self.encode_part(left.text[begin:] + right.text[:end], last and b == m)
            same_left = a == 0 or (len(window.ids) and window.ids[0] == left.ids[a])
            same_right = b == m or (len(window.ids) and window.ids[-1] == right.ids[b - 1])
            if same_left and same_right:
                return Part(
                    left.text + right.text,
                    np.concatenate([left.ids[:a], window.ids, right.ids[b:]]),
                    np.concatenate([left.starts[:a], window.starts + begin, right.starts[b:] + len(left.text)]),
                )
            reach *= 2

    def join_all(self, parts: list[Part]) -> Part:
        """All parts of a piece, joined two by two until one is left."""
        while len(parts) > 1:
            pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
            parts = [self.join(*p, last=p is pairs[-1]) if len(p) == 2 else p[0] for p in pairs]
        return parts[0]


def halves(text: str, longest: int) -> list[str]:
    """The text cut in halves until no part is longer than ``longest``."""
    if len(text) <= longest:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], longest) + halves(text[middle:], longest)


def _pieces(tokenizer_json: str) -> Pieces:
    return kept(("pieces", hash(tokenizer_json)), lambda: Pieces(tokenizer_json))


def _spread(shared, part_chars: int):
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(shared.value)
        document = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                rows: list[tuple] = []  # texts, added token, is a part of a longer piece, ends its piece
                words: list[str] = []
                size = 0
                for section in pieces.split(text):
                    if isinstance(section, int):
                        rows += [(words, None, False, True), ([], section, False, True)]
                        words, size = [], 0
                        continue
                    for piece in section:
                        if len(piece) > part_chars:
                            cut = halves(piece, part_chars)
                            rows.append((words, None, False, True))
                            rows += [([p], None, True, i == len(cut)) for i, p in enumerate(cut, 1)]
                            words, size = [], 0
                        else:
                            words.append(piece)
                            size += len(piece)
                            if size > part_chars:
                                rows.append((words, None, False, True))
                                words, size = [], 0
                rows.append((words, None, False, True))
                out = pd.DataFrame(rows, columns=["texts", "added", "cut", "last"]).astype({"added": "Int64"})
                yield out.assign(document=document, doc_id=doc_id, place=np.arange(len(out))).astype({"doc_id": "Int64"})
                document += 1

    return spread


def _encode_parts(shared):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(shared.value)
        for batch in batches:
            found = []
            for texts, added, cut, last in zip(batch["texts"], batch["added"], batch["cut"], batch["last"], strict=True):
                if cut:
                    part = pieces.encode_part(texts[0], last)
                    found.append((part.text, part.ids.tobytes(), part.starts.tobytes()))
                    continue
                if pd.notna(added):
                    ids = [int(added)]
                else:
                    ids = [i for e in pieces.whole.encode_batch_fast(list(texts), add_special_tokens=False) for i in e.ids]
                found.append((None, np.array(ids, np.uint32).tobytes(), None))
            yield batch[["document", "doc_id", "place", "last"]].astype({"doc_id": "Int64"}).assign(
                **dict(zip(("text", "ids", "starts"), map(list, zip(*found)), strict=True))
            )

    return encode


def _join_parts(shared):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        pieces, ids, parts = _pieces(shared.value), [], []
        for row in rows.sort_values("place").itertuples():
            if row.text is None:
                ids.append(row.ids)
                continue
            parts.append(Part(row.text, np.frombuffer(row.ids, np.uint32), np.frombuffer(row.starts, np.int64)))
            if row.last:
                ids.append(pieces.join_all(parts).ids.tobytes())
                parts = []
        return pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1].astype("Int64"), "ids": [b"".join(ids)]})

    return join


def encoded(docs: DataFrame, tokenizer_json: str, part_chars: int = PART_CHARS) -> DataFrame:
    """doc_id and ids of the whole text of each row of ``docs`` (doc_id, text; other columns are ignored).

    ids are little-endian unsigned 32-bit integers, the same that the tokenizer
    gives for the whole text without special tokens around it. A null or empty
    text has no ids; repeated rows are encoded each. Only texts with a stretch
    of more than ``part_chars`` characters without white space are spread over tasks.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # From the start of a stretch only, so that each character is looked at once.
    unsplit = F.col("text").rlike(rf"(?<![^ \t-\r])[^ \t-\r]{{{part_chars + 1}}}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                ids = pa.array(list(enc.encode(part["text"].to_pylist())), pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    short = texts.where(~unsplit).mapInArrow(encode, "doc_id long, ids binary")
    parts = texts.where(unsplit).mapInPandas(
        _spread(shared, part_chars),
        "texts array<string>, added long, cut boolean, last boolean, document long, doc_id long, place long",
    )
    joined = (
        parts.repartition("document", "place")
        .mapInPandas(_encode_parts(shared), "document long, doc_id long, place long, last boolean, text string, ids binary, starts binary")
        .groupBy("document").applyInPandas(_join_parts(shared), "doc_id long, ids binary")
    )
    return short.unionByName(joined)


def decoded(ids: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ids and text: what the tokenizer gives back for the ids, special tokens included. No ids give ''."""
    shared = ids.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(shared.value).tokenizer
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                lists = [np.frombuffer(x.as_buffer(), "<u4").tolist() for x in part["ids"]]
                texts = pa.array(tokenizer.decode_batch(lists, skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], names=["doc_id", "ids", "text"])

    return ids.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
