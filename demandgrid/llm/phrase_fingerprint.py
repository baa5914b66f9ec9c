"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the longest one seen before, plus one
character. Texts that compress well together share many phrases, so the overlap of their phrase sets
is a cheap stand-in for compression distance. The fingerprint is a MinHash signature of the set;
the share of equal slots estimates the overlap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from demandgrid.llm.hashing import code_points, minhash, span_hashes

SLOTS = 128


def phrase_ends(text: str) -> list[int]:
    """Where each new dictionary phrase of the text ends; each starts where the last one ended."""
    seen, ends, start = set(), [], 0
    for end in range(1, len(text) + 1):
        if (phrase := text[start:end]) not in seen:
            seen.add(phrase)
            ends.append(end)
            start = end
    return ends


def fingerprint_of(text: str | None) -> str:
    """Hexadecimal signature, four digits a slot; the empty string for a missing or empty text."""
    if not text:
        return ""
    ends = np.array(phrase_ends(text))
    phrases = span_hashes(code_points(text), np.append(0, ends[:-1]), ends)
    return minhash(phrases, SLOTS).astype("<u2").tobytes().hex()


def likeness_of(a: str, b: str) -> float:
    """Share of equal slots; two empty fingerprints are alike, an empty and another one are not."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    return float(np.mean(np.frombuffer(bytes.fromhex(a), "<u2") == np.frombuffer(bytes.fromhex(b), "<u2")))


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text; equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def parsed(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_of)

    return parsed(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated overlap (0 to 1) of the phrase sets behind two fingerprints."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(a, b) for a, b in zip(left, right, strict=True)], dtype=float)

    return compared(a, b)
