"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are fitted with the follow-the-regularised-leader update and an elastic-net penalty, which
leaves most of them at zero, and the scores are calibrated with a temperature on texts that the fit
did not see. Document frequencies are counted over every labelled text. The fit itself uses a
bounded sample (``rows_per_language``); prediction is one pass over the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from demandgrid.llm.common import fold_remainder, free_name, table

FEATURES = 1 << 15
ROWS_PER_LANGUAGE = 1500
UNDETERMINED = "und"
_CHUNK = 1 << 20


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character 1-, 2- and 3-grams of a text, spaces and line ends included."""
    counts = np.zeros(FEATURES, np.int64)
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(chars), _CHUNK):  # very long texts in pieces that overlap by an n-gram
        piece = chars[start : start + _CHUNK + 2]
        one = piece * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA77)
        three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE3D)
        for grams in (one[:_CHUNK], two[:_CHUNK], three[:_CHUNK]):
            counts += np.bincount(grams >> np.uint32(17), minlength=FEATURES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, index: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = _tfidf(index, counts, self.idf)
        return _softmax((values @ self.weights[index] + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` with 0 for a missing text or one without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        counts = ngram_counts(text)
        index = np.flatnonzero(counts)
        p = self.probabilities(index, counts[index])
        return self.languages[best := int(p.argmax())], float(p[best])


def _tfidf(index: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[index]
    return values / max(np.linalg.norm(values), 1e-12)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column(0):
            seen += ngram_counts(text.as_py()) > 0
    index = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(seen[index])], ["feature", "docs"])


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for language, order, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts = ngram_counts(text)
            index = np.flatnonzero(counts)
            rows.append((language, order, index.astype(np.int32).tobytes(), counts[index].astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows]) for i in range(4)] if rows else _EMPTY, ["lang", "ordering", "ids", "counts"])


_EMPTY = [pa.array([], t) for t in (pa.string(), pa.int64(), pa.binary(), pa.binary())]


def fit(
    labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, passes: int = 3
) -> LanguageModel:
    """Fit on a table of ``text``, ``lang`` and an integer ``ordering`` that picks the sample.

    Rows without a text or language are ignored. About ``rows_per_language`` texts of each language
    are fitted on, picked by the hash of ``ordering``. A table without labels gives a model that
    answers ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    n_docs = sum(sizes.values())
    if not n_docs:
        return LanguageModel((), np.zeros(FEATURES), np.zeros((FEATURES, 0)), np.zeros(0))
    languages = tuple(sorted(sizes))
    counted = labelled.select("text").mapInArrow(_document_frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    df = np.zeros(FEATURES)
    for row in counted.collect():  # at most FEATURES rows
        df[row.feature] = row.docs
    idf = np.log((1 + n_docs) / (1 + df)) + 1

    order = F.xxhash64(F.lit(7), "ordering")
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(min(1.0, rows_per_language / n))) for name, n in sizes.items()])
    sample = labelled.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20)).select("lang", order.alias("ordering"), "text")
    rows = sample.mapInArrow(_sparse_rows, "lang string, ordering long, ids binary, counts binary").collect()
    rows.sort(key=lambda r: (r.ordering, r.lang, bytes(r.ids)))
    examples = []
    for row in rows:
        index, counts = np.frombuffer(row.ids, np.int32), np.frombuffer(row.counts, np.float32)
        examples.append((languages.index(row.lang), index, counts))
    fitted, held = [e for i, e in enumerate(examples) if i % 5], examples[::5]

    n, z = np.zeros((FEATURES + 1, len(languages))), np.zeros((FEATURES + 1, len(languages)))

    def weights(index: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[index]) * np.maximum(np.abs(z[index]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[index])) / alpha + l2)

    for _ in range(passes):
        for label, index, counts in fitted or held:
            at = np.append(index, FEATURES)  # the last row is the bias
            x = np.append(_tfidf(index, counts, idf), 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    final = weights(slice(None))
    model = LanguageModel(languages, idf, final[:-1], final[-1])
    scores = [(label, _tfidf(i, c, idf) @ model.weights[i] + model.bias) for label, i, c in held]
    loss = lambda t: -sum(np.log(_softmax(s / t)[label] + 1e-300) for label, s in scores)
    return LanguageModel(languages, idf, final[:-1], final[-1], float(min(np.geomspace(0.02, 5, 60), key=loss)))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of every whole text, and the calibrated probability of it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES x languages numbers

    @F.pandas_udf("lang string, score double")
    def predicted(texts):
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    found = free_name(docs, "_found")
    return docs.withColumn(found, predicted(F.col(text))).select(
        *docs.columns, F.col(f"{found}.lang").alias(lang_pred), F.col(f"{found}.score").alias(score)
    )


def trained_on(docs: DataFrame, held_out: Column | None = None) -> LanguageModel:
    """Fit on the documents' own labels, leaving out those marked as held out."""
    rows = docs if held_out is None else docs.where(~held_out)
    return fit(rows.select("text", "lang", F.xxhash64("doc_id").alias("ordering")))


def keep_identified(docs: DataFrame, model: LanguageModel, wanted: list[str] | None = None) -> DataFrame:
    """The rows whose text has a language (one of the ``wanted``, if given); ``lang`` is filled in where it is missing.

    Missing texts and those without letters go. A model without languages, as a table without labels
    gives, tells nothing about a text. Then the letters alone decide.
    """
    if not model.languages:

        @F.pandas_udf("boolean")
        def lettered(texts: pd.Series) -> pd.Series:
            return pd.Series([has_letter(text) for text in texts], dtype=bool)

        return docs.where(lettered("text"))
    language, score = free_name(docs, "_language"), free_name(docs, "_score")
    found = identify(docs, model, lang_pred=language, score=score)
    known = found.where(F.col(language) != UNDETERMINED if wanted is None else F.col(language).isin(wanted))
    return known.withColumn("lang", F.coalesce("lang", language)).select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them by id is held out from the fit."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold_remainder(F.col("doc_id"), 4) == 2
    model = trained_on(docs, held_out)
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
