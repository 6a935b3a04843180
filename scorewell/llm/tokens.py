"""Whole-text token ids from a ``tokenizers`` file, with a word cache.

Tokenizers that drop white space and never join two words give a text the
ids of its words, one after the other. For those, each different word is
encoded once per Python worker and looked up afterwards, which is several
times faster than encoding every text anew. Texts are lower-cased as a whole,
so that a word has one entry however it is written. All others encode whole texts.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array

import numpy as np
import regex

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
_CACHED_WORDS = 800_000
# Special-token text, and separators that str.split() drops but a tokenizer may keep.
_WHOLE_TEXT = "<|", "\x1c", "\x1d", "\x1e", "\x1f"
# Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; the default lies in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class TokenEncoder:
    """Turns a text into the bytes of its ids (unsigned 32-bit, little endian)."""

    def __init__(self, tokenizer_json: str, end_id: int | None = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenize = self._tokenizer.model.tokenize
        self._end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        self._words = _WordCache(self._word)
        self._lowered = _WordCache(self._lower_word)
        parts = [self._whole(x) for x in ("ab", "cd", ",")]
        self._by_word = self._whole("Ab cd,\n Cd") == parts[0] + parts[1] + parts[2] + parts[1]
        self._pieces = regex.compile(_split_pattern(json.loads(tokenizer_json))).findall

    def encode(self, text: str | None) -> bytes:
        """Ids of the text and the end id; a null text counts as empty."""
        if not text:
            return self._end
        if not self._by_word or any(map(text.__contains__, _WHOLE_TEXT)):
            return self._whole(text) + self._end
        if text.isascii() or _plain(text):
            return b"".join(map(self._lowered.__getitem__, text.lower().split())) + self._end
        return b"".join(map(self._words.__getitem__, text.split())) + self._end

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        return self._lowered[word.lower()] if word.isascii() or _plain(word) else self._whole(word)

    def _lower_word(self, word: str) -> bytes:
        if not word.isalpha() and len(pieces := self._pieces(word)) > 1:
            return b"".join(map(self._lowered.__getitem__, pieces))
        letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self._tokenize(letters)]).tobytes()


def _split_pattern(settings: dict) -> str:
    """The pattern by which a tokenizer cuts words; whole words if it has none."""
    steps = settings.get("pre_tokenizer") or {}
    for step in steps.get("pretokenizers", [steps]):
        if step.get("type") == "Split" and "Regex" in step["pattern"]:
            return step["pattern"]["Regex"]
    return r"\S+"


def _plain(text: str) -> bool:
    # A capital sigma is the one letter whose lower case depends on its place.
    return "Σ" not in text and unicodedata.is_normalized("NFC", text)


class _WordCache(dict):
    """Ids by word. When it holds ``_CACHED_WORDS`` words, those become the
    older half, from which words still in use come back one by one."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode(word)
        if len(self) >= _CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def token_encoder(tokenizer_json: str, end_id: int | None = END_ID) -> TokenEncoder:
    """The worker's encoder, shared by all its tasks."""
    return TokenEncoder(tokenizer_json, end_id)


@functools.lru_cache(maxsize=2)
def sentence_ends(tokenizer_json: str) -> np.ndarray:
    """For each id, whether it closes a sentence."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, i in vocabulary.items():
        stripped = token.removesuffix("</w>")
        ends[i] = bool(stripped) and stripped[-1] in ".!?" and not any(c.isalnum() for c in stripped)
    return ends
