"""Byte-level BPE tokenizers, read from files of the ``tokenizers`` library.

Such a tokenizer first splits a text into pre-tokens (a word with the space before it, a number, a run
of signs) and then encodes each of them alone. So everything about a pre-token is worked out once.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern of byte-level BPE.
_PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Letters are still added up there, so the two libraries may disagree on which characters are some.
_BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")
_REMEMBERED = 100_000


class BytePairs:
    """A byte-level BPE tokenizer, made from the content of its file."""

    def __init__(self, content: str):
        parts = json.loads(content)
        splitter = parts["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if not plain or parts["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = True  # special strings are found by `special` instead
        specials = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        self._ids: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text; special strings in it are plain text."""
        if _BEYOND_16_BITS.search(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return _PRE_TOKEN.findall(text)

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """The token ids of each pre-token."""
        return [found.ids for found in self.library.encode_batch_fast(pre_tokens, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; special strings in it are plain text."""
        split = [self.split(text) for text in texts]
        if len(self._ids) > _REMEMBERED:
            self._ids.clear()
        new = list(set().union(*split) - self._ids.keys())
        self._ids.update((word, array("i", ids).tobytes()) for word, ids in zip(new, self.encode(new), strict=True))
        return [np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.int32) for words in split]

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id."""
        # The files write every byte as a printable character: Latin-1 ones as themselves, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        found = [b""] * self.library.get_vocab_size()
        for token, i in self.library.get_vocab().items():
            found[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        return found


@lru_cache(2)
def byte_pairs(content: str) -> BytePairs:
    """The tokenizer of a file's content, kept for the next task of the same worker."""
    return BytePairs(content)


def lengths(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, tokens), np.int64, len(tokens))
