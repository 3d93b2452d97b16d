"""Token ids of whole texts, with one tokenizer call for each word that a Python worker has not seen yet."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, islice, pairwise
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from statemint.llm.words import utf8

WORD_TOKENIZER = "word_bpe_49k.json"
# Words kept with their ids; about 50 MB, which a Python worker holds on to between tasks.
CACHED_WORDS = 250_000

# The tokenizer's special tokens hold this; words with it are never taken apart.
_SPECIAL = "<|"
# Stands between words that are encoded together.
_MARK = "~"
_PUNCTUATION = ".,!?;:*$%&#"


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file as text; by default the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


# Each byte as the tokenizer sees it: a line break separates like a space, and the case of A to Z does not count.
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[ord("\n")] = ord(" ")
_LOWER = _SPACED.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32


def _words(texts: pa.Array) -> pa.ListArray:
    """The texts cut at spaces and line breaks. Letters beyond ASCII keep their case, which may depend on others."""
    data, offsets = utf8(texts)
    lower = _LOWER[data]
    for i in np.flatnonzero(pc.match_substring(texts.fill_null(""), _SPECIAL).to_numpy(zero_copy_only=False)):
        lower[offsets[i] : offsets[i + 1]] = _SPACED[data[offsets[i] : offsets[i + 1]]]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(lower)]
    return pc.split_pattern(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), " ")


class _ByteAlphabet(dict):
    """Characters as the tokenizer's model sees them: letters beyond ASCII are several symbols."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self._split(chr(code)))
        return self[code]


class WordTokens:
    """Ids of texts under a tokenizer that drops white space and never joins what it separates."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model, self._alphabet = self._tokenizer.model, _ByteAlphabet(self._tokenizer)
        self._ids: dict[str, bytes] = {"": b""}
        (self._mark,) = self._tokenizer.encode(_MARK, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; NULL is an empty text."""
        split = _words(texts.cast(pa.string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = {w for w in words if w not in self._ids}
        self._learn(new)
        # Every word's ids, then those of all words in their order.
        found = [self._ids[w] for w in words]
        if len(self._ids) > CACHED_WORDS:
            # Frequent words are met first, so these are the ones worth keeping.
            self._ids = dict(islice(self._ids.items(), CACHED_WORDS // 2))
        own, length = np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)
        word = coded.indices.to_numpy()
        start, many = (np.cumsum(length) - length)[word], length[word]
        end = np.concatenate(([0], np.cumsum(many)))
        ids = own[np.arange(end[-1]) + np.repeat(start - end[:-1], many)]
        cut = end[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[a:b].tobytes() for a, b in pairwise(cut.tolist())]

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words; a letter and the punctuation after it never share a token."""
        parts = {}
        for word in words:
            core = word.rstrip(_PUNCTUATION)
            if core != word and core[-1:].isalpha() and _SPECIAL not in word:
                parts[word] = core, word[len(core) :]
        needed = {*chain.from_iterable(parts.values()), *(w for w in words if w not in parts)}
        self._encode([w for w in needed if w not in self._ids])
        for word, (core, marks) in parts.items():
            self._ids[word] = self._ids[core] + self._ids[marks]

    def _encode(self, words: list[str]) -> None:
        # Nothing but the byte alphabet and the model changes a word of small letters, so other steps can be left out.
        for word in words:
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                found = self._model.tokenize(word if word.isascii() else word.translate(self._alphabet))
                self._ids[word] = pack(f"<{len(found)}I", *[t.id for t in found])
        words = [w for w in words if w not in self._ids]
        apart = [w for w in words if _MARK in w or _SPECIAL in w]
        for word, found in zip(apart, self._tokenizer.encode_batch(apart, add_special_tokens=False), strict=True):
            self._ids[word] = np.array(found.ids, "<u4").tobytes()
        together = [w for w in words if _MARK not in w and _SPECIAL not in w]
        for first in range(0, len(together), 1024):
            some = together[first : first + 1024]
            ids = np.array(self._tokenizer.encode(f" {_MARK} ".join([*some, ""]), add_special_tokens=False).ids, "<u4")
            raw, ends = ids.tobytes(), np.flatnonzero(ids == self._mark)
            for word, start, end in zip(some, np.append(0, ends[:-1] + 1), ends, strict=True):
                self._ids[word] = raw[4 * start : 4 * end]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The ids of this tokenizer that the Python worker has found so far, also in earlier tasks."""
    return WordTokens(definition)
