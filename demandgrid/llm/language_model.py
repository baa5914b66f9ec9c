"""Scoring of texts with a log-bilinear neural language model.

The frequent tokens have vectors of their own, as contexts and as outputs; their number grows with the
corpus. The others share classes by their ending. The output is factored: first the class of a token is
predicted from the token before it, then the token within its class, again from the token before it.
Tokens without vectors are told apart within their class by frequency.

The factors are trained apart from each other, as Spark tasks in numpy, with noise-contrastive
estimation. As a factor has few outputs, the expectation over noise is computed whole instead of being
sampled, and one matrix product gives the normalisers of all contexts.

Every count covers the whole training corpus. Spark counts tokens and pairs of neighbours; only the most
frequent tokens and the fitted vectors reach the driver. Counts of all other tokens stay in a table that
the scored tokens are joined with.

Tokens are runs of characters other than ASCII white space, A-Z lower-cased, and one end per text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from demandgrid.llm.common import fold_remainder, stored, table

CLASSES = 96
OWN_CLASS = 48  # the end and the most frequent tokens
FREQUENT = 200_000
MOST_VECTORS = 20_000  # tokens with vectors of their own; below it twice the square root of the corpus's tokens
SIZE = 16
_CACHED = 1 << 17  # numbers that are worked on at once while training, so that they stay in the processor's cache
END = b""


def tokens(text: str | None) -> list[bytes]:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


@dataclass
class Vocabulary:
    """The most frequent tokens with their counts.

    The first ``own`` of them have vectors, and ``words[:OWN_CLASS]`` also classes of their own. A unit is
    such a token (by index) or all other tokens of a class (``own`` plus the class).
    """

    words: list[bytes]
    counts: np.ndarray
    own: int
    index: dict[bytes, int] = field(init=False, repr=False)
    classes: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.index = {word: i for i, word in enumerate(self.words)}
        self.classes = np.array([i if i < OWN_CLASS else ending_class(w) for i, w in enumerate(self.words)], np.int64)

    def __reduce__(self):
        return Vocabulary, (self.words, self.counts, self.own)

    @property
    def units(self) -> int:
        return self.own + CLASSES

    def unit_classes(self) -> np.ndarray:
        return np.concatenate([self.classes[: self.own], np.arange(CLASSES)])

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each token (-1 if it is not frequent) and its unit."""
        ids = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        units = np.where(ids < self.own, ids, self.own + self.classes[ids])
        for i in np.flatnonzero(ids < 0):
            units[i] = self.own + ending_class(words[i])
        return ids, units


def ending_class(word: bytes) -> int:
    return OWN_CLASS + zlib.crc32(word[-3:]) % (CLASSES - OWN_CLASS)


def contexts(units: np.ndarray) -> np.ndarray:
    """The unit before each token; a text starts after an end."""
    return np.concatenate([[0], units[:-1]])


def train_vectors(counts: np.ndarray, size: int = SIZE, noise: float = 5.0, steps: int = 60, rate: float = 0.15, decay: float = 4.0, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Fit one factor to its counts (contexts x outputs).

    Returns the vectors of contexts and outputs, whose products are natural log-probabilities: the last
    places hold the outputs' bias and the contexts' normaliser. Contexts with few counts stay near the
    outputs' plain shares.
    """
    rng = np.random.default_rng(seed)
    total = counts.sum(axis=1, keepdims=True, dtype=np.float32)
    share = ((counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])).astype(np.float32)
    expected = np.float32(noise) * share
    both = total * expected  # tokens and noise together
    both += counts
    weights = [rng.normal(0, 0.1, (n, size)).astype(np.float32) for n in counts.shape] + [np.log(share)]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows = max(1, _CACHED // counts.shape[1])
    for step in range(1, steps + 1):
        before, outputs, bias = weights
        gradients = [
            -total * (expected @ outputs) - decay * before,
            -np.outer(expected, total[:, 0] @ before) - decay * outputs,
            -total.sum() * expected,
        ]
        for part in (slice(start, start + rows) for start in range(0, len(before), rows)):
            fake = before[part] @ outputs.T  # becomes the odds that a token is real, then what the model takes for noise
            fake += bias - np.log(expected)
            np.exp(np.clip(fake, -30, 30, out=fake), out=fake)
            fake += 1
            np.divide(both[part], fake, out=fake)
            gradients[0][part] += fake @ outputs
            gradients[1] += fake.T @ before[part]
            gradients[2] += fake.sum(axis=0)
        for i, gradient in enumerate(gradients):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            spread[i] = 0.99 * spread[i] + 0.01 * gradient**2
            move = mean[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-6)
            weights[i] = weights[i] + np.float32(rate * (1 - step / (steps + 1))) * move
    before, outputs, bias = weights
    scores = before @ outputs.T + bias
    highest = scores.max(axis=1)
    normaliser = highest + np.log(np.exp(scores - highest[:, None]).sum(axis=1))
    ones = np.ones((len(before), 1), np.float32)
    return np.hstack([before, ones, -normaliser[:, None]]).astype(np.float32), np.hstack([outputs, bias[:, None], ones[:1].repeat(len(outputs), 0)]).astype(np.float32)


@dataclass(frozen=True)
class Factors:
    """Fitted vectors: of the class factor (contexts, classes), and within each shared class (contexts; all units)."""

    class_contexts: np.ndarray
    class_outputs: np.ndarray
    contexts: np.ndarray  # shared classes x units x size
    outputs: np.ndarray
    others: np.ndarray  # log10 of one count among the tokens of a class without vectors

    def scores(self, units: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 probability of the unit of each token, given the one before it."""
        before = contexts(units)
        found = np.einsum("ij,ij->i", self.class_contexts[before], self.class_outputs[classes])
        shared = np.flatnonzero(classes >= OWN_CLASS)
        found[shared] += np.einsum("ij,ij->i", self.contexts[classes[shared] - OWN_CLASS, before[shared]], self.outputs[units[shared]])
        return found / np.log(10)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    factors: Factors
    counts: DataFrame = field(repr=False)  # token, n: of all training tokens
    n_tokens: int
    n_distinct: int


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["token", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
    yield rows()


def _pair_counts(shared):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, found, waiting = shared.value, [], 0

        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            before, units = np.divmod(pairs, vocabulary.units)
            return pa.RecordBatch.from_arrays([pa.array(before), pa.array(units), pa.array(n)], ["before", "unit", "n"])

        for batch in batches:
            for text in batch.column(0):
                _, units = vocabulary.encode(tokens(text.as_py()))
                found.append(contexts(units) * vocabulary.units + units)
                waiting += len(units)
                if waiting > 5_000_000:
                    yield rows()
                    found, waiting = [], 0
        if found:
            yield rows()

    return counted


def _fitted(shared):
    """Fit the factor of one group of pair counts; the group -1 predicts classes."""

    def fitted(pairs: pd.DataFrame) -> pd.DataFrame:
        vocabulary, group = shared.value, int(pairs["factor"].iloc[0])
        classes = vocabulary.unit_classes()
        members = np.arange(CLASSES) if group < 0 else np.flatnonzero(classes == group)
        counts = np.zeros((vocabulary.units, len(members)), np.float32)
        counts[pairs["before"], np.searchsorted(members, pairs["output"])] = pairs["n"]
        before, outputs = train_vectors(counts)
        return pd.DataFrame({"factor": [group], "contexts": [before.tobytes()], "outputs": [outputs.tobytes()]})

    return fitted


def _other_members(shared):
    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES, np.int64)
        for batch in batches:
            _, units = shared.value.encode(batch.column(0).to_pylist())
            other = units >= shared.value.own
            np.add.at(totals, units[other] - shared.value.own, batch.column(1).to_numpy()[other] + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(totals)], ["class", "n"])

    return classed


def train(texts: DataFrame, frequent: int = FREQUENT, most_vectors: int = MOST_VECTORS) -> LanguageModel:
    """Train on the ``text`` column of a table; a missing text counts as an empty one."""
    spark = texts.sparkSession
    texts = texts.select("text")
    counts = stored(texts.mapInArrow(_token_counts, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("token") != END).orderBy(F.desc("n"), "token").limit(frequent).toArrow()
    ends = counts.where(F.col("token") == END).select("n").first()
    words = [END, *top.column("token").to_pylist()]
    own = min(len(words), most_vectors, max(OWN_CLASS, int(2 * n_tokens**0.5)))
    vocabulary = Vocabulary(words, np.append(ends.n if ends else 0, top.column("n").to_numpy()), own)
    shared = spark.sparkContext.broadcast(vocabulary)  # at most `frequent` tokens

    pairs = texts.mapInArrow(_pair_counts(shared), "before long, unit long, n long")
    pairs = stored(pairs.groupBy("before", "unit").agg(F.sum("n").alias("n")), "token-pairs")
    classes = spark.createDataFrame(pa.table({"unit": np.arange(vocabulary.units), "class": vocabulary.unit_classes()}))
    classed = pairs.join(F.broadcast(classes), "unit")
    by_class = classed.groupBy("before", F.col("class").alias("output")).agg(F.sum("n").alias("n")).withColumn("factor", F.lit(-1).cast("long"))
    within = classed.where(F.col("class") >= OWN_CLASS).select("before", F.col("unit").alias("output"), "n", F.col("class").alias("factor"))
    factors = by_class.unionByName(within).groupBy("factor").applyInPandas(_fitted(shared), "factor long, contexts binary, outputs binary")

    width, units = SIZE + 2, vocabulary.units
    class_contexts, class_outputs = np.zeros((units, width), np.float32), np.zeros((CLASSES, width), np.float32)
    contexts_within, outputs = np.zeros((CLASSES - OWN_CLASS, units, width), np.float32), np.zeros((units, width), np.float32)
    for row in stored(factors, "fitted-factors").toLocalIterator():  # one row per factor, of bounded size
        before, after = (np.frombuffer(v, np.float32).reshape(-1, width) for v in (row.contexts, row.outputs))
        if row.factor < 0:
            class_contexts, class_outputs = before, after
        else:
            contexts_within[row.factor - OWN_CLASS], outputs[vocabulary.unit_classes() == row.factor] = before, after
    others = np.ones(CLASSES)  # one more for tokens never seen
    for row in counts.mapInArrow(_other_members(shared), "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        others[row[0]] += row[1]
    return LanguageModel(vocabulary, Factors(class_contexts, class_outputs, contexts_within, outputs, -np.log10(others)), counts, n_tokens, n_distinct)


_PARTS = "row long, doc_id long, token binary, n long, n_tokens long, known long, counted double, model double"


def _scored_parts(shared):
    """Per text one row of sums over its frequent tokens, and a row for each of its other tokens."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, factors = shared.value
        classes = vocabulary.unit_classes()
        logs = np.log10(vocabulary.counts + 1.0)
        for batch in batches:
            columns: list[list] = [[] for _ in range(8)]
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = tokens(text)
                ids, units = vocabulary.encode(words)
                rest = units >= vocabulary.own
                model = factors.scores(units, classes[units]).sum() + factors.others[units[rest] - vocabulary.own].sum()
                model += logs[ids[rest & (ids >= 0)]].sum()
                frequent = ids[ids >= 0]
                known = int((vocabulary.counts[frequent] > 0).sum())
                others = Counter(words[i] for i in np.flatnonzero(ids < 0))
                # No token holds a space, so the row of sums meets no count.
                values = [(row, doc_id, b" %d" % row, 0, len(words), known, float(logs[frequent].sum()), float(model))]
                values += [(row, None, word, n, 0, 0, 0.0, 0.0) for word, n in others.items()]
                for column, value in zip(columns, zip(*values, strict=True), strict=True):
                    column.extend(value)
            names = [part.split()[0] for part in _PARTS.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return scored


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text (``doc_id``, ``text``): doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of single-token
    frequencies with one added to each. Missing and empty texts consist of an end. Each row is
    scored, also if its id is missing or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.factors))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = rows.mapInArrow(_scored_parts(shared), _PARTS)
    seen = F.coalesce("count", F.lit(0))
    sums = (
        parts.join(model.counts.toDF("token", "count"), "token", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("known") + F.when(seen > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("counted") + F.col("n") * F.log10(seen + 1)).alias("counted"),
            F.sum(F.col("model") + F.col("n") * F.log10(seen + 1)).alias("score"),
        )
    )
    size = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("counted") - F.col("n_tokens") * size).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of them by id is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_remainder(F.col("doc_id"), 7) == 2
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).alias("train_tokens"), "base_score", "score"
    )
