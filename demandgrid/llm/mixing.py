"""Mixing of sources to target weights, with a cap on how often a source may repeat.

Targets are found by water-filling: all words are shared out by weight, sources whose share exceeds
their cap are held at it, and the excess goes to the others by weight, until no source is above its
cap. Each source then repeats whole as often as its target allows; the remainder is one more
repetition of a seeded random part of its documents, the last of them cut to the missing words, so
that a source meets its target to within a few words.

Documents are never sorted or gathered by source. Within a source the seeded order is split into
buckets; only bucket sums and the one bucket that holds the cut are looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from demandgrid.llm.common import free_name, stored, table

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
SEED = 20
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code-point order with the missing one last, the weights in turn."""
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), rank % len(weights) + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The targets add up to all sizes, unless every source with a weight is at its cap.
    """
    cap, weight = F.col("source_size") * float(max_epochs), F.col("weight")
    level = 0.0
    while True:
        above = cap <= weight * level
        capped, free, total = sources.agg(
            F.sum(F.when(above, cap).otherwise(0.0)), F.sum(F.when(~above, weight).otherwise(0.0)), F.sum("source_size")
        ).first()
        if not free or (total - capped) / free <= level:
            break
        level = (total - capped) / free
    return sources.withColumn("target", F.least(cap, weight * level))


def mixing_plan(sized: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source: target, whole repetitions, and where in the seeded order the last one ends.

    ``sized`` has ``source``, ``size``, ``bucket`` and ``order_key`` (see ``seeded_order``).
    """
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "mix-buckets")
    sources = stored(weigh(buckets.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-sources")
    plan = (
        water_fill(sources, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    )
    at_bucket = _reached(buckets, plan.select(F.col("source").alias("of"), "rest"), "bucket")
    cut = at_bucket.select(F.col("source").alias("of"), F.col("bucket").alias("cut_bucket"), "rest")
    last = sized.join(F.broadcast(cut) if cut.count() < 100_000 else cut, _same("source", "of") & (F.col("bucket") == F.col("cut_bucket")))
    ties = last.groupBy("source", "order_key").agg(F.sum("size").alias("size"))
    at_key = _reached(ties, cut.select("of", "rest"), "order_key").select(
        F.col("source").alias("cut_source"), F.col("order_key").alias("cut_key"), (F.col("rest") / F.col("size")).alias("share")
    )
    plan = plan.select("source", "source_size", "target", "epochs")
    cut = cut.select("of", "cut_bucket")
    return stored(
        plan.join(cut, _same("source", "of"), "left").join(at_key, _same("source", "cut_source"), "left").drop("of", "cut_source"),
        "mix-plan",
    )


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _reached(parts: DataFrame, wanted: DataFrame, order: str) -> DataFrame:
    """Per source, the part in which the running size reaches the wanted rest, and what is wanted of it."""
    upto = F.sum("size").over(W.partitionBy("source").orderBy(order).rowsBetween(W.unboundedPreceding, 0))
    running = parts.where("size > 0").withColumn("upto", upto).join(wanted, _same("source", "of")).drop("of")
    before = F.col("upto") - F.col("size")
    return running.where((before <= F.col("rest")) & (F.col("rest") < F.col("upto"))).withColumn("rest", F.col("rest") - before)


def seeded_order(docs: DataFrame, doc_id: str, seed: int) -> tuple[Column, Column]:
    """Bucket and key that put the documents of a source in a random order, the same in every run."""
    n_buckets = max(1, math.isqrt(docs.count()))
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    return F.pmod(key, F.lit(n_buckets)), key


def taken_words(size: Column, bucket: Column, key: Column) -> Column:
    """Words that the mix takes of a document, given its source's row of the plan."""
    cut_bucket, cut_key = F.col("cut_bucket"), F.col("cut_key")
    part = (
        F.when((bucket < cut_bucket) | ((bucket == cut_bucket) & (key < cut_key)), size)
        .when((bucket == cut_bucket) & (key == cut_key), F.floor(size * F.col("share")))
        .otherwise(0)
    )
    return (size * F.col("epochs") + part).cast("long")


def mix_sizes(
    docs: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED, doc_id: str = "doc_id"
) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken.

    A missing source is a source of its own; missing and empty texts have size 0 and nothing is
    taken of them. No document is taken more than ``max_epochs`` times. Repeated rows count each.
    """
    bucket, key = seeded_order(docs, doc_id, seed)
    sized = stored(
        docs.select(F.col(doc_id).alias("doc_id"), "source", word_count(F.col("text")).alias("size"), bucket.alias("bucket"), key.alias("order_key")),
        "mix-sizes",
    )
    plan = mixing_plan(sized, weigh, max_epochs).withColumnRenamed("source", "of")
    taken = taken_words(F.col("size"), F.col("bucket"), F.col("order_key"))
    return sized.join(plan, _same("source", "of"), "left").select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(
    docs: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED, doc_id: str = "doc_id"
) -> DataFrame:
    """The mixed corpus: every row as often as the mix takes it, with ``repetition`` counting from 1.

    Columns are those of the documents. One document per source may end in a repetition that is cut
    after some words; all other repetitions are whole.
    """
    bucket, key = seeded_order(docs, doc_id, seed)
    text, of = F.col("text"), free_name(docs, "_of")
    sized = docs.select("source", word_count(text).alias("size"), bucket.alias("bucket"), key.alias("order_key"))
    plan = mixing_plan(stored(sized, "mix-sizes"), weigh, max_epochs)
    # The plan's columns travel in one struct, so they cannot clash with the documents' own.
    plan = plan.select(F.col("source").alias(of), F.struct(*[c for c in plan.columns if c != "source"]).alias(f"{of}plan"))
    size, words, number = free_name(docs, "_size"), free_name(docs, "_words"), free_name(docs, "repetition")
    p = F.col(f"{of}plan")
    part = (
        F.when((bucket < p["cut_bucket"]) | ((bucket == p["cut_bucket"]) & (key < p["cut_key"])), F.col(size))
        .when((bucket == p["cut_bucket"]) & (key == p["cut_key"]), F.floor(F.col(size) * p["share"]))
        .otherwise(0)
    )
    lengths = F.filter(
        F.concat(F.array_repeat(F.col(size), p["epochs"].cast("int")), F.array(part.cast("long"))), lambda n: n > 0
    )
    pieces = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    cut = F.when(F.col(words) < F.col(size), F.array_join(F.slice(pieces, 1, F.col(words).cast("int")), "")).otherwise(text)
    return (
        docs.withColumn(size, word_count(text))
        .join(plan, F.col("source").eqNullSafe(F.col(of)))
        .select(*docs.columns, size, F.posexplode(lengths).alias(number, words))
        .select(*[cut.alias(c) if c == "text" else F.col(c) for c in docs.columns], (F.col(number) + 1).alias(number))
    )


def mixed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all document sources takes of each document."""
    return mix_sizes(table(spark, tables_dir, "documents"))
