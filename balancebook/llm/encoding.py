"""Token ids of whole texts, made by a public tokenizer file of the ``tokenizers`` library.

Words repeat, so each worker keeps the ids of words it has seen and asks the
tokenizer only for new ones. When its memory for them is full it keeps the words
it has, as common words come early, until most words of the texts are new. That gives the same ids as encoding the whole text
for the two kinds of tokenizer accepted here: byte-level ones, whose pieces
never reach past a blank into the next word, and ones that drop white space.
If the tokenizer splits letters from signs, a word is kept without the
punctuation after it, and words of letters alone go straight to its model.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from balancebook.llm.worker import kept

KNOWN_BYTES = 64 << 20  # memory for known words in each worker
BATCH_CHARS = 1_000_000
LEARNED_AT_ONCE = 4_096  # the tokenizer's answer for a word takes many times the memory of its ids
LETTERS_END = 0x530  # Latin, Greek and Cyrillic letters, none of which joins with its neighbours
# A blank belongs to the word after it, and so does all white space before that blank.
_SPACE_RUN = re.compile(r"\s ")
_WORD_END = re.compile(r"(?<=\S)(?= )")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The tokenizer file's JSON, read where the job starts so that it can be sent to the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, four bytes each."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.model = Tokenizer(self.tokenizer.model)
        self.pieces, signs = self._letters_and_signs()
        letters = "".join(map(chr, self.pieces)).replace(" ", "")
        self.plain = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        # The sign comes first in the pattern, as a search for it is faster than one for the letter before it.
        self.sign_after_letter = re.compile(f"[{re.escape(signs)}](?<=[{letters}].)" if signs else "(?!)")
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _letters_and_signs(self) -> tuple[dict[int, str], str]:
        """What the model gets for a blank and for each letter that stays one letter, and the signs split from letters.

        Both are empty unless the tokenizer keeps a run of letters, with a blank before it, in one piece.
        """
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if splitter is None or any(t.replace(" ", "").isalpha() for t in added):
            return {}, ""

        def split(text: str) -> list[str]:
            return [p for p, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        found = {c: split(c + ".") for c in map(chr, range(LETTERS_END)) if c.isalpha()}
        pieces = {" ": "".join(split(" "))} | {c: p[0] for c, p in found.items() if len(p) == 2 and p[1] == "."}
        if len(pieces) == 1 or split("".join(pieces)) != ["".join(pieces.values())]:
            return {}, ""
        signs = [s for s in string.punctuation if s not in "".join(added) and split("a" + s) == [pieces["a"], s]]
        return {ord(c): p for c, p in pieces.items()}, "".join(signs)

    def _words(self, texts: list[str]) -> pa.ListArray:
        """The words of each text; none reaches past a place where the tokenizer starts a new piece."""
        if any("\0" in t for t in texts):
            return pa.array(map(_WORD_END.split, texts), pa.list_(pa.large_string()))
        return pc.split_pattern(pa.array(map(self._marked, texts), pa.large_string()), "\0")

    def _marked(self, text: str) -> str:
        """The text with a null character between its words."""
        text = self.sign_after_letter.sub("\0\\g<0>", text)
        if self.drops_space:
            return text.replace(" ", "\0").replace("\n", "\0")
        return _WORD_END.sub("\0", text) if _SPACE_RUN.search(text) else text.replace(" ", "\0 ")

    @staticmethod
    def _bytes(words: list[str]) -> int:
        """Memory that the words take here: each character and up to an id for it, and their entries."""
        return 5 * sum(map(len, words)) + 150 * len(words)

    def _learn(self, words: list[str], tokenizer: Tokenizer, texts: list[str]) -> None:
        for i in range(0, len(words), LEARNED_AT_ONCE):
            found = tokenizer.encode_batch_fast(texts[i : i + LEARNED_AT_ONCE], add_special_tokens=False)
            for word, e in zip(words[i : i + LEARNED_AT_ONCE], found, strict=True):
                ids = e.ids
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        pa.default_memory_pool().release_unused()  # else Arrow holds several times what a batch of texts needs
        words = self._words(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist
        new = [w for w in distinct if w not in self.known]
        more = self._bytes(new)
        full = self.known_bytes + more > KNOWN_BYTES
        if full and 2 * len(new) > len(distinct):  # texts unlike those before, such as another language
            self.known.clear()
            self.known_bytes, full = 0, False
            new = distinct
            more = self._bytes(new)
        plain = list(filter(self.plain.fullmatch, new))
        self._learn(plain, self.model, [w.translate(self.pieces) for w in plain])
        other = [w for w in new if w not in self.known]
        self._learn(other, self.tokenizer, other)
        # Taken in the order of the words, their ids lie one after another in a single buffer.
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        if full:
            for word in new:
                del self.known[word]
        else:
            self.known_bytes += more
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        joined = data.to_pybytes() if data else b""
        for start, end in zip(ends, ends[1:]):
            yield joined[start:end]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text in turn; a null text counts as empty."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= BATCH_CHARS:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a tokenizer, kept between tasks with the words it knows."""
    return kept(("encoder", hash(tokenizer_json)), lambda: Encoder(tokenizer_json))
