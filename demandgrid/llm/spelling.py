"""Spelling variants: words that are one letter away from a more frequent word.

Near words are found through their rare letter pairs. A word's pairs are ordered from rare to frequent
over all words; the first three (and any equal to the third) are its prefix. One edit spoils at most one
of two pairs that don't overlap, and the word whose prefix ends earlier in that order finds its intact
pairs in the other word's prefix. So each word picks two such pivots, the rarest by dynamic programming,
and looks them up in an index of all prefixes.

An edit lies on one side of an intact pair, and in one half of that side. The index therefore holds each
pair together with the rest of the word that stays untouched, for both sides and halves, which also
fixes the pair's position. Words that meet there are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from demandgrid.llm.common import UPPER, LOWER, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2
_PREFIX = 3
_PIVOTS = 2
_RANKED = 100_000  # letter pairs whose frequency every task gets


def letter_runs(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """(doc_id, word): every maximal run of letters, only A-Z lower-cased; a missing text has none."""
    runs = F.regexp_extract_all("text", F.lit(letters), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def pivots(pairs: list[tuple[int, int]], wanted: int = _PIVOTS) -> list[int]:
    """The cheapest choice of letter pairs that don't overlap, from (place, cost) in order of place."""
    # best[k][i]: cost and places of the best k of the first i pairs
    best: list[list[tuple[float, list[int]]]] = [[(0, [])] * (len(pairs) + 1)]
    for _ in range(wanted):
        row: list[tuple[float, list[int]]] = [(float("inf"), [])]
        for i, (place, cost) in enumerate(pairs):
            apart = i
            while apart and pairs[apart - 1][0] > place - 2:
                apart -= 1
            before, places = best[-1][apart]
            row.append(min(row[-1], (before + cost, [*places, place])))
        best.append(row)
    return best[-1][-1][1]


def _places(frequencies):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequencies.value
        for batch in batches:
            prefixes, chosen, ends = [], [], []
            for word in batch.column(0).to_pylist():
                order = sorted((known.get(word[i : i + 2], 0), word[i : i + 2], i) for i in range(len(word) - 1))
                last = order[_PREFIX - 1][:2]
                prefix = sorted((place, cost) for cost, pair, place in order if (cost, pair) <= last)
                prefixes.append([place for place, _ in prefix])
                chosen.append(pivots(prefix))
                ends.append(last[0])
            kind = pa.list_(pa.int32())
            arrays = [pa.array(prefixes, kind), pa.array(chosen, kind), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], ["word", "n", "prefix", "pivots", "last"])

    return rows


def _untouched(places: str) -> Column:
    """Hashes of what an edit leaves whole around each of a word's letter pairs."""

    def of_pair(place: Column) -> Column:
        after = F.char_length("word") - place - 2
        keys = []
        for short in (after - 1, after):  # length of the edited side in the shorter of both words
            half = F.floor(short / 2).cast("int")
            keys.append(F.when(short >= 0, F.xxhash64(F.lit(0), short, F.substr("word", F.lit(1), place + 2 + half))))
            ending = F.substr("word", F.char_length("word") - (short - half) + 1)
            keys.append(F.when(short >= 0, F.xxhash64(F.lit(1), short, F.substr("word", F.lit(1), place + 2), ending)))
        for short in (place - 1, place):
            half = F.floor(short / 2).cast("int")
            keys.append(F.when(short >= 0, F.xxhash64(F.lit(2), short, F.substr("word", F.lit(1), half), F.substr("word", place + 1))))
            keys.append(F.when(short >= 0, F.xxhash64(F.lit(3), short, F.substr("word", place + 1 - (short - half)))))
        return F.array(*keys)

    return F.array_distinct(F.array_compact(F.flatten(F.transform(places, of_pair))))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Each pair is listed from both sides. Words under four letters have no near words here.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    counts = stored(counts.select("word", "n").where(F.char_length("word") >= _PREFIX + 1), "words")
    ranked = counts.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("words"))
    # Any order of the pairs gives all near words. Pairs beyond the most frequent ones count as rarest.
    frequencies = dict(map(tuple, ranked.orderBy(F.desc("words"), "pair").limit(_RANKED).collect()))
    shared = counts.sparkSession.sparkContext.broadcast(frequencies)
    placed = stored(counts.mapInArrow(_places(shared), "word string, n long, prefix array<int>, pivots array<int>, last long"), "letter-pairs")

    index = placed.select(F.explode(_untouched("prefix")).alias("key"), "word", "n", "last")
    probes = placed.select(F.explode(_untouched("pivots")).alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    # Both sides have many rows for each word, which the planner does not foresee; it would send one of them whole to every task.
    met = index.join(probes.hint("merge"), "key").where("last >= near_last")  # the word whose prefix ends earlier asks
    one, other = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    found = met.where(F.levenshtein("word", "near", 1) == 1).select(F.least(one, other).alias("x"), F.greatest(one, other).alias("y")).distinct()
    sides = F.array(F.struct("x.*", F.col("y.word").alias("near"), F.col("y.n").alias("near_n")), F.struct("y.*", F.col("x.word").alias("near"), F.col("x.n").alias("near_n")))
    return found.select(F.inline(sides))


def spelling_forms(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word's usual form: word, form, root, n, n_near, form_n.

    ``counts`` has each word once (``word``, ``n``). The form is the most frequent near word (of equal ones
    the first in code-point order) if it is at least ``ratio`` times as frequent, else null. The root is
    reached by following forms to the last; a word without a form is its own root.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could run in circles")
    counts = stored(counts.where("word is not null").select("word", "n"), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best, F.first("n").alias("n"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "near-words")

    # Each round doubles the steps taken, and each step at least doubles n, so six rounds reach any root.
    roots = stored(near.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while roots.join(roots.select(F.col("word").alias("root")).hint("merge"), "root", "left_semi").limit(1).count():
        further = roots.toDF("root", "next").hint("merge")
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    formed = counts.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
    return formed.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
