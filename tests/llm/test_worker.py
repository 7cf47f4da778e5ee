"""Python workers keep one operator's words at a time, within a stated number of bytes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from balancebook.llm import encoding, language_id, mixing
from balancebook.llm.worker import _KEPT, kept


def test_another_operator_drops_what_the_last_one_kept():
    first = kept("scores", lambda: ["a"])
    assert kept("scores", lambda: ["b"]) is first
    encoder = encoding.encoder(encoding.tokenizer_text("word_bpe_49k.json"))
    assert list(_KEPT.values()) == [encoder]


def test_known_words_stay_within_their_bytes(monkeypatch):
    encoder = encoding.Encoder(encoding.tokenizer_text("word_bpe_49k.json"))
    texts = [f"{'long' * 500}{i} short{i} again" for i in range(60)]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(encoding, "KNOWN_BYTES", 50_000)
    monkeypatch.setattr(encoding, "BATCH_CHARS", 5_000)
    got = list(encoder.encode(texts))
    assert [len(x) // 4 for x in got] == [len(x) for x in want]
    assert encoder.known_bytes <= 50_000 and len(encoder.known) < 20


def test_operators_that_keep_nothing_drop_what_others_kept():
    kept("scores", lambda: ["a"])
    assert list(mixing._cut_texts(iter([]))) == []
    assert not _KEPT


def _common_and_rare(first: str) -> list[str]:
    """Texts of 20 words that all of them have and five of their own."""
    common = " ".join(f"{first}{chr(97 + i)}" for i in range(20))
    return [common + "".join(f" {first}{chr(97 + i // 26)}{chr(97 + i % 26)}{c}" for c in "vwxyz") for i in range(300)]


def test_common_token_words_stay_known_when_memory_is_full(monkeypatch):
    encoder = encoding.Encoder(encoding.tokenizer_text("word_bpe_49k.json"))
    monkeypatch.setattr(encoding, "KNOWN_BYTES", 20_000)
    monkeypatch.setattr(encoding, "BATCH_CHARS", 200)
    for first in "qk":  # the second texts share no word with the first
        texts = _common_and_rare(first)
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want
        assert {w.strip() for w in encoder.known} >= set(texts[0].split()[:20])
        assert encoder.known_bytes == encoder._bytes(list(encoder.known)) <= 20_000


def test_word_scores_do_not_depend_on_the_memory_for_them(monkeypatch):
    counts = pd.DataFrame({"lang": ["a", "a", "b"], "gram": ["   q", "  qa", "   k"], "n": [3, 2, 4]})
    models = language_id.learned_models(counts)
    texts = [f"{t} {i} -" for first in "qk" for i, t in enumerate(_common_and_rare(first) * 2)]
    want = language_id.WordScores(models).score(texts)
    monkeypatch.setattr(language_id, "KNOWN_BYTES", 250_000)
    scores = language_id.WordScores(models)
    np.testing.assert_array_equal(scores.score(texts), want)
    assert scores.known_bytes == scores._bytes(set(scores.known)) <= 250_000
    assert sorted(scores.known.values()) == list(range(len(scores.known)))
    assert not scores.scores[len(scores.known):].any()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_learned_once_whatever_punctuation_follows(name):
    encoder = encoding.Encoder(encoding.tokenizer_text(name))
    # Made-up texts; the last letters of the second line turn into a letter and an accent, which a sign may join.
    texts = ["a tree, a tree. a tree?! a tree", "\u0130. \u0958. \u0958", "x<|endoftext|>. X<|ENDOFTEXT|>."]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want
    assert sum("tree" in word for word in encoder.known) == 1
