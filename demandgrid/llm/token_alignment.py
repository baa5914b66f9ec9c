"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Where both end a token at the same place the text falls into groups,
and the tokens of a group are linked. The common ends are found by galloping: every end of the shorter
list steps through the longer one in doubling strides and then halves the last stride. The place of a
common end in either list tells how many tokens each group has.

Over the whole corpus it is counted how many documents link a pair of ids, which shows the usual partner
of every token.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor

from demandgrid.llm.byte_pairs import byte_pairs, lengths
from demandgrid.llm.common import in_pieces, joined_by_frequency, stored, table

_SHIFT = 24  # ids are below 2^24; a pair of them, and the text's place in its batch, make one number
_CROWDED = 4096  # links of a group that are counted by distinct ids
_NONE = np.zeros(0, np.int32)
_FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For every value of ``short``, the place of the first value of ``long`` that is not below it.

    Both are sorted. Every eighth value is placed first; the search for another one starts between the places
    of its neighbours, where it would stand if both lists ran evenly there.
    """
    n = len(long)
    if not n:
        return np.zeros(len(short), np.int64)
    every = np.arange(len(short))
    if len(short) > 64:
        known = np.append(gallop(short[::8], long), n)
        low = known[every >> 3] + (np.diff(known)[every >> 3] * (every & 7) >> 3)
    else:
        low = every * n // max(len(short), 1)
    high = low.copy()
    on, step = every, 1
    while len(on := on[(low[on] > 0) & (long[low[on] - 1] >= short[on])]):
        high[on], low[on] = low[on], np.maximum(low[on] - step, 0)
        step *= 2
    on, step = every, 1
    while len(on := on[(high[on] < n) & (long[np.minimum(high[on], n - 1)] < short[on])]):
        low[on], high[on] = high[on] + 1, np.minimum(high[on] + 1 + step, n)
        step *= 2
    on = every
    while len(on := on[low[on] < high[on]]):
        middle = (low[on] + high[on]) // 2
        below = long[middle] < short[on]
        low[on[below]], high[on[~below]] = middle[below] + 1, middle[~below]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both sorted lists of the values that stand in both."""
    if len(a) > len(b):
        in_b, in_a = common_ends(b, a)
        return in_a, in_b
    at = gallop(a, b)
    same = at < len(b)
    same[same] = b[at[same]] == a[same]
    return np.flatnonzero(same), at[same]


def links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of ids, and how often each is linked; a group ends behind each of the places."""
    n_a, n_b = np.diff(ends_a, prepend=-1), np.diff(ends_b, prepend=-1)
    sizes = n_a * n_b
    pairs, times = [], []
    plain = sizes <= _CROWDED
    counts = sizes[plain]
    if counts.any():
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        width = np.repeat(n_b[plain], counts)
        first_a, first_b = np.repeat((ends_a - n_a + 1)[plain], counts), np.repeat((ends_b - n_b + 1)[plain], counts)
        pairs.append(a[first_a + within // width] << _SHIFT | b[first_b + within % width])
        times.append(np.ones(len(within), np.int64))
    for g in np.flatnonzero(~plain):
        ids_a, times_a = np.unique(a[ends_a[g] - n_a[g] + 1 : ends_a[g] + 1], return_counts=True)
        ids_b, times_b = np.unique(b[ends_b[g] - n_b[g] + 1 : ends_b[g] + 1], return_counts=True)
        pairs.append((ids_a[:, None] << _SHIFT | ids_b).ravel())
        times.append((times_a[:, None] * times_b).ravel())
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, places = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(places, np.concatenate(times)).astype(np.int64)


class Aligner:
    """A byte-level BPE tokenizer (a) and a sentencepiece model (b) side by side."""

    def __init__(self, a_content: str, b_content: bytes):
        self.a, self.b = byte_pairs(a_content), SentencePieceProcessor(model_proto=b_content)
        self.a_bytes = self.a.token_bytes()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        # With a token for every byte, byte pairs give back any text.
        self.a_is_whole = {bytes([i]) for i in range(256)} <= set(self.a_bytes)
        self.a_lengths, self.b_lengths = lengths(self.a_bytes), lengths(self.b_bytes)
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = np.array([[b"%d%c" % (i, mark) for i in range(most)] for mark in b",|;"], object)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers; none for texts that one of them doesn't give back."""
        texts = [text or "" for text in texts]
        of_a, of_b = self.a.ids([" " + text if text else "" for text in texts]), self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = (" " + text).encode() if text else b""
            same = b"".join(map(self.b_bytes.__getitem__, of_b[i])) == whole
            if same and not self.a_is_whole:
                same = b"".join(map(self.a_bytes.__getitem__, of_a[i].tolist())) == whole
            of_a[i], of_b[i] = (of_a[i], np.array(of_b[i], np.int32)) if same else (_NONE, _NONE)
        return of_a, of_b

    def align(self, texts: list[str | None]) -> list[list]:
        """Columns with one entry per text: numbers of tokens (a, b), groups and links, digest, linked pairs, times.

        All texts are aligned together, as one would be, since a text's end is a common end.
        """
        ids = self.encode(texts)
        n_a, n_b = (lengths(of_text) for of_text in ids)
        a, b = (np.concatenate([_NONE, *of_text]).astype(np.int64) for of_text in ids)
        ends_a, ends_b = common_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))

        text_a = np.repeat(np.arange(len(texts)), n_a)
        pairs, times = links(text_a << _SHIFT | a, b, ends_a, ends_b)
        bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << 2 * _SHIFT).tolist()
        pairs &= (1 << 2 * _SHIFT) - 1

        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[ends_a], marks_b[ends_b] = 1, 2
        # The tokens of both lists by group, those of a first.
        group = np.concatenate([np.searchsorted(ends_a, np.arange(len(a))) * 2, np.searchsorted(ends_b, np.arange(len(b))) * 2 + 1])
        order = np.argsort(group, kind="stable")
        written = self.written[np.concatenate([marks_a, marks_b])[order], np.concatenate([a, b])[order]].tolist()
        cuts = [0, *np.cumsum(n_a + n_b).tolist()]
        digests = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if i < j else "" for i, j in pairwise(cuts)]
        n_groups = np.bincount(text_a[ends_a], minlength=len(texts))
        per_text = [(pairs[i:j], times[i:j]) for i, j in pairwise(bounds)]
        return [n_a, n_b, n_groups, [int(t.sum()) for _, t in per_text], digests, [p for p, _ in per_text], [t for _, t in per_text]]


@lru_cache(1)
def _aligner(a_content: str, b_content: bytes) -> Aligner:
    return Aligner(a_content, b_content)


def _aligned(a_content, b_content, names):
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_content.value, b_content.value)
        for batch in in_pieces(batches, most_bytes=1 << 18):
            columns = aligner.align(batch.column(2).to_pylist())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names)

    return rows


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers over every text (``doc_id``, ``text``).

    Returns two tables. Documents: row, doc_id, n_a, n_b, n_groups, n_links (linked pairs of token
    occurrences), groups_sha256, and the distinct linked id pairs with their number of links (``pairs``,
    ``times``). Pairs: pair, a, b, holders (documents that link them) and best (no other partner of ``a``
    has more). Missing and empty texts, and texts that a tokenizer does not give back byte for byte, have
    no tokens. Every row counts as a document, also if its id is missing or repeated.
    """
    context = docs.sparkSession.sparkContext
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        contents = context.broadcast(a.read()), context.broadcast(b.read())  # vocabularies; executors need no files
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, {', '.join(f'{f} long' for f in _FIGURES)}, groups_sha256 string, pairs array<long>, times array<long>"
    names = ["row", "doc_id", *_FIGURES, "groups_sha256", "pairs", "times"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    texts = stored(rows.mapInArrow(_aligned(*contents, names), schema), "token-alignment")

    held = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("holders"))
    held = held.select("pair", F.shiftright("pair", _SHIFT).alias("a"), F.col("pair").bitwiseAND((1 << _SHIFT) - 1).alias("b"), "holders")
    best = F.col("holders") == F.max("holders").over(Window.partitionBy("a"))  # at most one row per token of b
    return texts, stored(held.withColumn("best", best), "token-pairs")


def alignment_report(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per row of a table, the figures of its alignment and how usual its links are in the whole corpus.

    ``n_best`` counts links whose pair is the most widely held of its token of a, ``count_sum`` adds up the
    documents that hold each link's pair.
    """
    texts, pairs = align_tokens(docs, a_file, b_file)
    held = texts.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times")
    linked = joined_by_frequency(held, pairs.select("pair", "holders", "best"), "pair", "holders").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("holders")).alias("count_sum")
    )
    whole = texts.select("row", "doc_id", *_FIGURES, "groups_sha256", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    own = [F.max(c).alias(c) for c in ("doc_id", *_FIGURES, "groups_sha256")]
    sums = whole.unionByName(linked, allowMissingColumns=True).groupBy("row").agg(*own, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return sums.select("doc_id", *_FIGURES, "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document, by the vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
