"""Similarity join of documents on the Jaccard overlap of their word n-grams, by MinHash banding.

Signatures are cut into bands; documents that agree on a whole band are candidates and are verified
on their full n-gram sets. Band and row counts follow from the similarity and the recall wanted.

Large groups of near copies are never expanded into all pairs. Documents with equal n-gram sets
count as one. In each band the rest is compared with one hub document first; what is thereby known
to be connected needs no further comparison. Documents with too many n-grams of their own to be
similar to any other are ruled out. Then all pairs that share a band, still lie in different groups
and could be similar by their counts are verified, so no connection is lost.

Links are counted afterwards. Similar documents lie in the same group, so each pair of different
n-gram sets within a group is compared once. Large groups are cut into blocks, and each pair of
blocks is compared as a whole: one matrix product gives the common n-grams of all its pairs, and
only a sum per document leaves it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from demandgrid.llm.common import stored, table, with_small
from demandgrid.llm.hashing import minhash, mix, ngrams, words
from demandgrid.operators.cells import connected_components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 256
BLOCK = 128  # documents


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective ones that still find a pair of this similarity with this recall."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes):
        chance = similarity**rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _gram_set(text: str | None, n: int) -> np.ndarray:
    return np.unique(ngrams(words(text)[0], n))


def _signatures(n: int, bands: int, rows: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = [], [np.zeros(0, np.uint64)]
            for text in batch.column(2):
                grams = _gram_set(text.as_py(), n)
                nodes.append(int(mix(mix(grams).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(grams) else None)
                if len(grams):
                    slots = minhash(grams, bands * rows).reshape(bands, rows).astype(np.uint64)
                    key = np.arange(bands, dtype=np.uint64)
                    for row in slots.T:
                        key = mix(key + row)
                    keys.append(key)
            offsets = np.append(0, np.cumsum([0 if node is None else bands for node in nodes])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), lists], ["doc_id", "text_key", "node", "bands"])

    return signed


def _gram_sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([_gram_set(text.as_py(), n).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), grams], ["node", "grams"])

    return sets


def _jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    def overlap(x: bytes, y: bytes) -> float:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        common = len(x) + len(y) - len(np.union1d(x, y))
        return common / max(1, len(x) + len(y) - common)

    return pd.Series([overlap(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def _open_bands(members: DataFrame) -> DataFrame:
    """The rows of those bands whose documents lie in more than one group."""
    spread = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(spread.where("low < high").select("band"), "band")


def _possible(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rows of documents that can have a partner in their band at all, with ``size`` and ``common``.

    ``common`` counts the n-grams that any other candidate has. A pair shares no more than that, so
    a document with many n-grams of its own is ruled out without comparing it to anything.
    """
    members = stored(members, "spread-members")
    grams = sets.join(members.select("node").distinct(), "node").mapInArrow(_gram_rows, "gram long, node long")
    known = grams.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("gram")
    common = grams.join(known, "gram").groupBy("node").agg(F.count("*").alias("common"))
    counted = sets.select("node", (F.octet_length("grams") / 8).cast("long").alias("size")).join(common, "node")
    members = stored(members.join(counted, "node"), "counted-members")
    smallest = members.groupBy("band").agg(F.min("size").alias("smallest"))
    union = F.col("size") + F.greatest("smallest", "common") - F.col("common")
    return members.join(smallest, "band").where(F.col("common") >= similarity * union).drop("smallest")


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = np.frombuffer(grams, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), node))], ["gram", "node"])


def _common(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, several = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), holders > 1
    wanted = several[column]
    owner, column = owner[wanted], (np.cumsum(several) - 1)[column[wanted]]
    order = np.argsort(column)
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(several.sum()), width):  # bounds the memory that long texts take
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held @ held.T
    return common


def _links_between(similarity: float):
    """For two blocks of a group, or one block and itself: how many similar documents each one has in the other."""

    def linked(blocks: pa.Table) -> pa.Table:
        block, copies = blocks["block"].to_numpy(), blocks["copies"].to_numpy()
        sets = [np.frombuffer(grams, np.uint64) for grams in blocks["grams"].to_pylist()]
        sizes, common = np.array([len(s) for s in sets]), _common(sets)
        similar = common / (sizes[:, None] + sizes - common) >= similarity
        if blocks["low"][0] == blocks["high"][0]:
            np.fill_diagonal(similar, False)
        else:
            similar &= block[:, None] != block
        return pa.table({"node": blocks["node"], "linked": similar @ copies})

    return linked


def _link_counts(groups: DataFrame, sets: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``linked``, the number of documents with another, similar n-gram set."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    members = groups.join(sizes, "component").join(copies, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    paired = members.join(sets, "node").select("component", "node", "copies", "grams", "block", other)
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    counted = paired.groupBy("component", "low", "high").applyInArrow(_links_between(similarity), "node long, linked long")
    return counted.groupBy("node").agg(F.sum("linked").alias("linked"))


def similar_documents(
    docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL, count_links: bool = True
) -> DataFrame:
    """Groups of documents connected by pairs of at least this similarity.

    Returns one row per document row: doc_id, text_key (hash of the text), class_id (smallest doc_id
    of the group), class_size, n_links (how many other documents are equal or similar to this one; null
    without ``count_links``) and is_first (true for exactly one row per group).
    Texts without words are each a group of their own. A text of fewer than ``n`` words is one n-gram.
    """
    bands, rows = choose_bands(similarity, recall)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = stored(
        keyed.mapInArrow(_signatures(n, bands, rows), "doc_id long, text_key long, node long, bands array<long>"), "signatures"
    )
    banded = signed.select(F.explode("bands").alias("band"), "node")
    several = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band")
    shared = stored(banded.join(with_small(stored(several, "shared-bands")), "band").distinct(), "band-members")
    nodes = stored(shared.select("node").distinct(), "candidate-nodes")

    # Full n-gram sets of one document for each candidate.
    first = signed.join(with_small(nodes), "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("of"))
    first = with_small(stored(first.select("node", F.col("of.doc_id").alias("id"), F.col("of.text_key").alias("key")), "candidate-texts"))
    texts = keyed.join(first, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select("node", "text")
    sets = stored(texts.mapInArrow(_gram_sets(n), "node long, grams binary").dropDuplicates(["node"]), "gram-sets")

    overlap = F.pandas_udf(_jaccard, "double")

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = sets.toDF("a", "grams_a"), sets.toDF("b", "grams_b")
        scored = pairs.join(a, "a").join(b, "b").withColumn("similarity", overlap("grams_a", "grams_b"))
        return stored(scored.where(F.col("similarity") >= similarity).select("a", "b"), "similar-pairs")

    def grouped(links: DataFrame) -> DataFrame:
        both = links.toDF("src", "dst").unionByName(links.toDF("dst", "src"))
        return stored(connected_components(nodes, both), "groups")

    # First each document against one hub, which connects most groups.
    hubs = shared.groupBy("band").agg(F.min("node").alias("hub"))
    links = verified(shared.join(hubs, "band").where("node != hub").groupBy(F.col("node").alias("a")).agg(F.min("hub").alias("b")))
    groups = grouped(links)

    # Then, in bands whose documents still lie in several groups, against the most typical one.
    members = stored(_possible(_open_bands(shared.join(groups, "node")), sets, similarity), "open-members")
    hubs = members.groupBy("band").agg(F.max(F.struct(F.col("common") / F.col("size"), "node", "component")).alias("hub"))
    apart = members.join(hubs, "band").where(F.col("component") != F.col("hub.component"))
    links = links.unionByName(verified(apart.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()))
    groups = grouped(links)

    # Last, every pair that could still connect two groups.
    members = stored(_open_bands(members.drop("component").join(groups, "node")), "open-members")
    # A pair that shares several bands is looked at in the lowest of them only.
    lower = members.groupBy("node").agg(F.collect_list("band").alias("bands"))
    members = members.join(lower, "node").withColumn("lower", F.filter("bands", lambda b: b < F.col("band"))).drop("bands")
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band").agg(F.max(F.struct("size", "component")).alias("main"))
    members = members.join(main.select("band", F.col("main.component").alias("main")), "band")
    minor = members.where("component != main").select("band", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "size", "common", "lower")])
    most = F.least("common", "common_a")
    rest = (
        minor.join(members, "band")
        .where("component != component_a and (component = main or node_a < node)")
        .where(most >= similarity * (F.col("size") + F.col("size_a") - most))
        .where(~F.arrays_overlap("lower", "lower_a"))
        .select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b"))
    )
    groups = grouped(links.unionByName(verified(rest)))

    copies = signed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    per_node = copies.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if count_links:
        per_node = per_node.join(_link_counts(groups, sets, copies, similarity), "node", "left")
        n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
    else:
        n_links = F.lit(None).cast("long")
    per_node = per_node.select("node", "component", n_links.alias("n_links"))
    rows_of = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key", "row")
    placed = stored(
        signed.select("doc_id", "text_key", "node", F.monotonically_increasing_id().alias("row")).join(per_node, "node", "left"), "placed-documents"
    )
    classes = placed.where("node is not null").groupBy("component").agg(F.min(rows_of).alias("first"), F.count("*").alias("size"))
    return placed.join(classes, "component", "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("class_size"),
        (F.coalesce("n_links", F.lit(0)) if count_links else F.col("n_links")).alias("n_links"),
        (F.col("node").isNull() | (F.col("row") == F.col("first.row"))).alias("is_first"),
    )


def drop_similar(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each group of similar ones, with all its columns."""
    kept = similar_documents(docs, n, similarity, count_links=False).where("is_first")
    # A missing id and text can stand in several rows that all stay, hence the count.
    kept = stored(kept.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.count("*").alias("_n")), "kept-documents")
    same = docs["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(docs["text"]) == kept["_key"])
    repeated = with_small(stored(docs.groupBy(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key")).count().where("count > 1").drop("count"), "repeated-rows"))
    again = docs["doc_id"].eqNullSafe(repeated["_id"]) & (F.xxhash64(docs["text"]) == repeated["_key"])
    single = docs.join(repeated, again, "left_anti").join(with_small(kept), same, "left_semi")
    several = docs.join(repeated, again, "left_semi").join(with_small(kept), same, "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id", "text"]))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and number of links of every document."""
    return similar_documents(table(spark, tables_dir, "documents")).drop("text_key", "is_first")
