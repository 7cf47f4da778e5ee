"""Mixing, sharding, packing, archives and token files: exact round trips and stated bounds."""

from __future__ import annotations

import gzip
import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancebook.llm import encoding, mixing, packing, sharding, token_store, warc
from balancebook.llm.storage import new_folder

DOCS = "doc_id long, text string, lang string, source string"


def _docs(spark, n=400, seed=1):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(1, 300))), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(n)]
    rows += [(n, None, None, "a"), (n + 1, "", "en", "b"), (n + 2, "x y " * 9000, "en", "c"), (None, "no id", None, None)] + [(n + 3, "same row", "en", "a")] * 3
    return rows, spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("old")).repartition(4)


def _reshared(sizes, weights, total):
    """Targets by resharing the excess again and again."""
    targets, free = {}, dict(zip(sizes, weights, strict=True))
    while True:
        level = (total - sum(targets.values())) / sum(free.values()) if free else 0
        over = [s for s in free if level * free[s] > 2 * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in free.items()}
        for s in over:
            targets[s] = 2 * sizes[s]
            del free[s]


def test_source_targets_equal_repeated_resharing(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 30):
        sizes = {f"s{i:02}": rng.choice([0, 5, 100, 1000, 40_000]) + 1 for i in range(n)}
        want = _reshared(sizes, [(3, 1, 2)[i % 3] for i in range(n)], 1.5 * sum(sizes.values()))
        got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        assert {r.source: pytest.approx(want[r.source]) for r in got.collect()} == {r.source: r.target for r in got.collect()}


def test_permutation_reaches_every_index_once():
    for size in (1, 2, 3, 17, 64, 1000):
        i = np.arange(size)
        out = mixing.permuted(i, np.full(size, size), np.full(size, 99))
        assert sorted(out.tolist()) == i.tolist()
    assert out.tolist() != i.tolist()


def test_mixture_meets_targets_and_repeats_nothing_too_often(spark):
    rows, df = _docs(spark)
    got = mixing.mixed_words(df, block_words=16)
    found = got.collect()
    assert len(found) == len(rows)
    by_source = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"]
        by_source[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 32 for (_, target), taken in by_source.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_words(df.repartition(7), block_words=16).collect()))
    assert mixing.mixed_words(df.limit(0)).count() == 0


def test_mixed_documents_hold_the_words_taken(spark):
    _, df = _docs(spark, 60)
    taken, words = defaultdict(int), defaultdict(int)
    for r in mixing.mixed_words(df, block_words=16).collect():
        taken[r.doc_id] += r.taken
    texts = {r.doc_id: r.text for r in df.collect()}
    for r in mixing.mixed_documents(df, block_words=16).collect():
        words[r.doc_id] += len(r.text.split())
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
    assert {k: v for k, v in taken.items() if v} == dict(words)


def test_mixed_shards_hold_the_blocks_drawn_for_them(spark):
    _, df = _docs(spark, 150)
    options = {"block_words": 16, "shard_slots": 200}
    docs = mixing.mixed_words(df, **options).collect()
    rows = mixing.mixed_shards(df, **options).collect()
    words, shards, slots = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in rows:
        words[r.doc_id] += len(r.text.split())
        shards[r.doc_id].add(r.shard)
        slots[r.shard].add((r.source, r.slot))
    taken, listed = defaultdict(int), defaultdict(set)
    for r in docs:
        taken[r.doc_id] += r.taken
        listed[r.doc_id] |= set(r.shards)
    assert {k: v for k, v in taken.items() if v} == dict(words)
    assert {k: v for k, v in listed.items() if v} == dict(shards)
    # Every slot lies in one shard, and the shards' counts scatter around the mean as drawn ones do.
    counts = [len(v) for v in slots.values()]
    assert sum(counts) == len(set().union(*slots.values())) and len(counts) > 5
    assert len(set(counts)) > 1 and all(abs(n - sum(counts) / len(counts)) < 6 * 200**0.5 for n in counts)
    other = mixing.mixed_shards(df, seed=1, **options).groupBy("shard").agg(F.countDistinct("source", "slot").alias("n"))
    assert sorted(r.n for r in other.collect()) != sorted(counts)


def test_shards_are_even_and_match_the_mixture(spark):
    rows, df = _docs(spark)
    got = sharding.stratified_shards(df.withColumn("shard", F.lit("old")), "source", 7).collect()
    assert len(got) == len(rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [len(v) for v in shards.values()]
    assert set(shards) == set(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in shards.values())
    share = sum(r.source == "a" for r in got) / len(got)
    assert all(abs(sum(r.source == "a" for r in v) - share * len(v)) <= 2 for v in shards.values())
    few = sharding.stratified_shards(df.limit(3), "source", 24).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert sharding.stratified_shards(df.limit(0), "source", 7).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    rows, df = _docs(spark)
    name = "byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = packing.packed_documents(df, encoding.tokenizer_text(name), 256).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    sequences, covered = defaultdict(list), defaultdict(int)
    for r in got:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert zlib.crc32(part) == r.ids_crc32 and (r.length == 256 or r.piece == 0)
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {i: len(v) * sum(x[0] == i for x in rows) for i, v in ids.items()}
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(covered.values()) / 256 + 1
    assert packing.packed_documents(df.limit(0), encoding.tokenizer_text(name)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_words_equals_encoding_whole_texts(name):
    from tokenizers import Tokenizer

    rng = random.Random(9)
    signs = ["a", "B", "é", "é", "ß", "Σ", "'s", "'", "1", "²", ".", "#", " ", " ", "  ", "   ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", " ", " ", "　", "語", "😀", "<|endoftext|>", "the", " of"]
    spaces = [" \xa0 \xa0 x", "a \xa0 \xa0\u3000  's\n", "!! \xa0 \xa0\x85\r\n", "a\n \n  b", "   a"]
    texts = ["", " ", None, *spaces, *("".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(3000))]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = list(encoding.Encoder(encoding.tokenizer_text(name)).encode(texts))
    want = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, want, strict=True) if a != b] == []


def test_token_files_give_back_ids_in_order(spark):
    from tokenizers import Tokenizer

    rows, df = _docs(spark)
    name, path = "word_bpe_49k.json", new_folder(spark, "test-tokens")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    token_store.write_tokens(df, encoding.tokenizer_text(name), 1, path)
    stored = token_store.read_tokens(spark, path)
    start, want = 0, []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_digests(stored).collect()), key=lambda r: r[1]) == want
    plan = stored.where("doc_id = 7").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan.split("ReadSchema")[-1]


def test_archives_give_pages_back(spark):
    rows = [(1, "http://x/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://x/a b\r\nc", "WARC/1.1\r\n\r\n"), (4, "u", None), (9, "u", ""), (None, "u", "n"), (5, "u", "long " * 90_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(0))
    got = {r.record_id: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert len(got) == len(rows) and all(r.problem is None for r in got.values())
    for page_id, _, html in rows:
        r, data = got[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        other = {1: "urn:page:2", 4: "urn:page:9"}.get(page_id)
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), warc.digest(data), other)
        assert r.record_type == ("revisit" if other else "response") and bytes(r.payload) == (b"" if other else data)
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damage_in_a_member_of_several_records_costs_only_what_it_hits():
    plain = [warc.record(f"r{i}", "u", os.urandom(3000).hex().encode(), None, "2020-01-01T00:00:00Z") for i in range(6)]
    ends = np.cumsum([0, *map(len, plain)]).tolist()
    # Deliberate damage: changed content in record 2, then an archive that breaks off in its last record.
    changed = [p.replace(p[-100:-90], b"##########") if i == 2 else p for i, p in enumerate(plain)]
    whole = gzip.compress(b"".join(changed))
    for data, ids in ((whole, ["r0", "r1", "r3", "r4", "r5"]), (whole[:-200], ["r0", "r1", "r3", "r4"])):
        found = list(warc.salvage(io.BytesIO(data), len(data)))
        assert [r["record_id"] for r in found if "record_id" in r] == ids
        problems = [r["problem"] for r in found if "problem" in r]
        assert problems[0] == f"wrong block digest (unpacked bytes {ends[2]} to {ends[3]})"
        assert problems[1:] == ([] if data is whole else ["member breaks off"])


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_are_read_past_the_damage(packed):
    plain = [warc.record(f"r{i}", "u", bytes([65 + i]) * 3000 + os.urandom(50).hex().encode(), None, "2020-01-01T00:00:00Z") for i in range(6)]
    parts = [gzip.compress(p) if packed else p for p in plain]
    # Deliberate damage: flipped bytes in record 1, record 3 cut short, noise before record 5, a broken end.
    parts[1] = parts[1][: len(parts[1]) // 2] + b"\x00\xff\x00" + parts[1][len(parts[1]) // 2 + 3 :]
    parts[3] = parts[3][:-40]
    parts[5] = b"noise" * 20 + parts[5]
    data = b"".join(parts) + parts[0][:90]
    found = list(warc.salvage(io.BytesIO(data), len(data)))
    assert [r["record_id"] for r in found if "record_id" in r] == ["r0", "r2", "r4", "r5"]
    gaps = [(r["position"], r["position"] + r["length"]) for r in found if "problem" in r]
    edges = np.cumsum([0, *map(len, parts)]).tolist()
    assert gaps == [(edges[1], edges[2]), (edges[3], edges[4]), (edges[5], edges[5] + 100), (edges[6], len(data))]
    assert sum(r["length"] for r in found) == len(data)
