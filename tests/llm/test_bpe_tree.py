"""Ids and decoded texts equal those that the tokenizer gives for whole texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balancebook.llm import bpe_tree, encoding

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("letters", ["ab", "a", "theinganor", "éèaß中文字", "日本"])
def test_joined_parts_equal_the_whole_piece(name, letters):
    pieces = bpe_tree.Pieces(encoding.tokenizer_text(name))
    rng = random.Random(len(letters))
    for length in (2, 9, 70, 1500):
        [[piece]] = pieces.split("".join(rng.choices(letters, k=length)))
        for longest in (1, 7, 64):
            cut = bpe_tree.halves(piece, longest)
            assert "".join(cut) == piece and max(map(len, cut)) <= longest
            parts = [pieces.encode_part(p, i == len(cut)) for i, p in enumerate(cut, 1)]
            whole = pieces.whole.encode(piece, add_special_tokens=False)
            joined = pieces.join_all(parts)
            assert joined.ids.tolist() == whole.ids
            assert joined.starts.tolist() == [a for a, _ in whole.offsets]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_texts_equal_the_tokenizer(spark, name):
    rng = random.Random(4)
    # Made-up texts: long stretches without white space, markers of the tokenizer, odd spaces and marks.
    long = "".join(rng.choices("thaeinor", k=3000))
    texts = [
        None, "", " ", "One two  three\n\n four's", long, f"Start {long}<|endoftext|>{long[:500]}!!{long} end of it",
        "x" * 1000, "é" * 700, "a.b,c" * 200, "12345" * 100, "<|endoftext|>", "\U0001f600" * 300, f"\x1c{long} {long}",
        "</w>" * 200, "short words only " * 300,
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, long), (None, long), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("own")).repartition(3)
    source = encoding.tokenizer_text(name)
    tokenizer = Tokenizer.from_str(source)
    want = Counter()
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        want[i, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    got = bpe_tree.decoded(bpe_tree.encoded(docs, source, part_chars=100), source)
    assert Counter((r.doc_id, bytes(r.ids), r.text) for r in got.collect()) == want
    assert bpe_tree.decoded(bpe_tree.encoded(docs.limit(0), source), source).count() == 0
