"""Token ids of whole texts with the ``tokenizers`` library, reusing the ids of known words.

Byte-level BPE works on each pre-token alone, and a space that has no white
space on both sides always starts a new pre-token. So such a text is split at
its spaces, each distinct word is encoded once, and the ids are put together
in text order. A line break between two words is a pre-token of its own. The result equals encoding the whole text. Texts that hold a
special token's string, or white space on both sides of a space, are encoded
whole, as are all texts of tokenizers that are not plain byte-level BPE.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from setlens.llm.batches import gather

TOKENIZER_FILE = "byte_bpe_50k.json"
#: ASCII punctuation without the apostrophe, which can start a contraction.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Bytes that a known word takes besides its letters and ids.
_ENTRY = 200
_SPACE = r"[\s\p{Z}\x0B\x{85}\x1C-\x1F]"


def default_tokenizer() -> str:
    """The path of the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """How byte-level BPE writes bytes: printable Latin-1 letters as themselves, others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes columns of texts. ``known_bytes`` bounds the memory for ids of words already seen."""

    def __init__(self, path: str, known_bytes: int = 96 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self._tokenizer = t = Tokenizer.from_file(path)
        pre = t.pre_tokenizer
        self._by_word = (
            isinstance(t.model, models.BPE)
            and isinstance(pre, pre_tokenizers.ByteLevel)
            and t.normalizer is None
            and not pre.add_prefix_space
            and pre.use_regex
        )
        self.vocab_size = t.get_vocab_size(with_added_tokens=True)
        special = [re.escape(x.content) for x in t.get_added_tokens_decoder().values()]
        self._whole_only = "|".join([f"{_SPACE} (?:{_SPACE}|$)", *special])
        self._letters = _byte_letters()
        self._free_bytes = known_bytes
        self._inner: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}
        self._tails: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) one text after the other, and each text's number of ids."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        whole = pc.match_substring_regex(texts, self._whole_only)
        if not pc.any(whole).as_py():
            return self._encode_words(texts)
        ids, counts = self._encode_words(pc.if_else(whole, "", texts))
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        more, more_counts = self._encode_whole(texts.filter(whole).to_pylist())
        starts = np.cumsum(counts) - counts
        starts[at] = len(ids) + np.cumsum(more_counts) - more_counts
        counts[at] = more_counts
        return gather(np.concatenate((ids, more)), starts, counts), counts

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._tokenizer.encode(x, add_special_tokens=False).ids, np.uint32) for x in texts]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        first = lists.offsets.to_numpy()[:-1]
        words = lists.flatten()
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        distinct = _strings(coded.dictionary)
        packed = self._ids(distinct, " ", self._inner)
        packed += self._ids(_strings(words.take(pa.array(first))), "", self._first)
        codes[first] = len(distinct) + np.arange(len(first))
        table = np.frombuffer(b"".join(packed), np.uint32)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        lengths = sizes[codes]
        ids = gather(table, (np.cumsum(sizes) - sizes)[codes], lengths)
        return ids, np.add.reduceat(lengths, first)

    def _ids(self, words: list[str], before: str, known: dict[str, bytes]) -> list[bytes]:
        """Each word's ids as bytes, encoded with ``before`` in front of it."""
        out = list(map(known.get, words))
        for i, found in enumerate(out):
            if found is None:
                out[i] = self._new(words[i], before, known)
        return out

    def _new(self, word: str, before: str, known: dict[str, bytes]) -> bytes:
        found = self._plain(word, before, known)
        if found is None and "\n" in word:
            first, *others = word.split("\n")
            lines = [self._plain(first, before, known), *(self._plain(x, "", self._first) for x in others)]
            found = None if None in lines else self._marks("\n").join(lines)
        if found is None:
            found = array("I", self._tokenizer.encode(before + word, add_special_tokens=False).ids).tobytes()
            self._keep(word, found, known)
        return found

    def _plain(self, word: str, before: str, known: dict[str, bytes]) -> bytes | None:
        """The ids of letters, which are one pre-token, and of the marks behind them, another one; else None."""
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            return None
        found = known.get(letters)
        if found is None:
            found = self._one(before + letters)
            self._keep(letters, found, known)
        return found if letters == word else found + self._marks(word[len(letters) :])

    def _keep(self, word: str, found: bytes, known: dict[str, bytes]) -> None:
        if self._free_bytes > 0 and len(word) < 64:
            known[word] = found
            self._free_bytes -= len(word) + len(found) + _ENTRY

    def _one(self, token: str) -> bytes:
        """The ids of a single pre-token."""
        written = token.encode().decode("latin-1").translate(self._letters)
        return array("I", [x.id for x in self._tokenizer.model.tokenize(written)]).tobytes()

    def _marks(self, marks: str) -> bytes:
        if marks not in self._tails:
            if len(self._tails) > 10_000:
                return self._one(marks)
            self._tails[marks] = self._one(marks)
        return self._tails[marks]


def _strings(texts: pa.Array) -> list[str]:
    """The texts as a list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python process, so that tasks share what it knows."""
    return TextEncoder(path)
