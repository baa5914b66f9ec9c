"""Search for benchmark text in training documents with a positional inverted index.

The index holds a posting (document, term, position) for every occurrence of a benchmark word in the
corpus. A phrase is looked up from its rarest terms: their postings, shifted by the offset of the
term in the phrase, must meet in the same place. Only there are the other terms compared.

Texts are cut into words of letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from demandgrid.llm.common import ascii_lower, stored, table, with_small

WINDOW = 10
RAREST = 3
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LENGTH = "\n"  # cannot be a word; its posting holds the document's number of words


@dataclass(frozen=True)
class PositionalIndex:
    """``postings``: doc, term, position. ``documents``: doc, doc_id, text_key, n_words. ``items``: item, item_id, position, term, n_words."""

    postings: DataFrame
    documents: DataFrame
    items: DataFrame


def _words(text: Column) -> Column:
    """The words of a text; a gap at either end leaves an empty string there."""
    return F.split(F.coalesce(text, F.lit("")), _GAP)


def _n_words(words: Column) -> Column:
    return F.size(words) - (F.get(words, F.lit(0)) == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")


def build_index(docs: DataFrame, items: DataFrame) -> PositionalIndex:
    """Index the whole texts of ``docs`` (doc_id, text) for the words of ``items`` (item_id, text).

    Each row is a document of its own, also if its id is missing or repeated.
    """
    words = F.filter(_words(F.col("text")), lambda w: w != "")
    phrases = stored(
        items.select(F.monotonically_increasing_id().alias("item"), "item_id", words.alias("words")).select(
            "item", "item_id", F.size("words").alias("n_words"), F.posexplode("words").alias("position", "word")
        ).withColumn("word", ascii_lower(F.col("word"))).withColumn("term", F.xxhash64("word")),
        "benchmark-words",
    )
    vocabulary = phrases.select("word", "term").distinct().unionByName(
        docs.sparkSession.range(1).select(F.lit(_LENGTH).alias("word"), F.lit(0).cast("long").alias("term"))
    )
    cut = docs.select(
        F.monotonically_increasing_id().alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words")
    ).withColumn("n_words", _n_words(F.col("words")))
    found = (
        cut.select("doc", "doc_id", "text_key", "n_words", F.posexplode(F.concat("words", F.array(F.lit(_LENGTH)))).alias("position", "word"))
        .withColumn("word", ascii_lower(F.col("word")))
        .join(with_small(stored(vocabulary, "benchmark-vocabulary")), "word")
    )
    length = F.col("word") == _LENGTH
    index = stored(
        found.select(
            "doc",
            "term",
            "position",
            *[F.when(length, F.col(c)).alias(c) for c in ("doc_id", "text_key", "n_words")],
            length.alias("is_length"),
        ),
        "positional-index",
    )
    return PositionalIndex(
        index.where("not is_length").select("doc", "term", "position"),
        index.where("is_length").select("doc", "doc_id", "text_key", "n_words"),
        phrases.select("item", "item_id", "position", "term", "n_words"),
    )


def phrase_matches(index: PositionalIndex, window: int = WINDOW) -> DataFrame:
    """Every document word inside an exact occurrence of ``window`` consecutive words of an item.

    An item of fewer words must occur whole. Returns doc, position, item, item_id.
    """
    frequency = index.postings.groupBy("term").agg(F.count("*").alias("frequency"))
    items = stored(index.items.join(frequency, "term", "left").fillna(0, "frequency"), "item-terms")
    length = F.least(F.lit(window), F.col("n_words"))
    in_window = items.select(
        "*", F.explode(F.sequence(F.greatest(F.lit(0), F.col("position") - length + 1), F.least(F.col("position"), F.col("n_words") - length))).alias("start")
    )
    rarity = F.row_number().over(W.partitionBy("item", "start").orderBy("frequency", "position"))
    occurs = F.min("frequency").over(W.partitionBy("item", "start")) > 0
    rarest = stored(
        in_window.withColumn("rank", rarity).withColumn("occurs", occurs).where(F.col("occurs") & (F.col("rank") <= RAREST))
        .select("item", "term", F.col("position").alias("offset"), "n_words").distinct(),
        "rarest-terms",
    )
    # Lists of the rarest terms, shifted by their offsets: they meet where a window may occur.
    shifted = index.postings.join(with_small(rarest), "term").withColumn("shift", F.col("position") - F.col("offset"))
    places = shifted.groupBy("doc", "item", "shift", "n_words").agg(F.count("*").alias("met"))
    places = places.where(F.col("met") >= F.least(F.lit(RAREST), "n_words")).select("doc", "item", "shift")
    expected = stored(
        places.join(items.select("item", "item_id", "position", "term", "n_words"), "item").select(
            "doc", (F.col("shift") + F.col("position")).alias("position"), "term", "item", "item_id", "shift", F.col("position").alias("offset"), "n_words"
        ),
        "expected-words",
    )
    met = index.postings.join(with_small(expected), ["doc", "position", "term"])
    place = W.partitionBy("doc", "item", "shift")
    runs = met.withColumn("run", F.col("offset") - F.row_number().over(place.orderBy("offset")))
    run_length = F.count("*").over(W.partitionBy("doc", "item", "shift", "run"))
    return runs.withColumn("length", run_length).where(F.col("length") >= length).select("doc", "position", "item", "item_id")


def proximity_matches(index: PositionalIndex, within: int) -> DataFrame:
    """Places where all terms of an item stand within ``within`` words of its rarest term, in any order.

    Returns doc, item, item_id and the position of the rarest term.
    """
    frequency = index.postings.groupBy("term").agg(F.count("*").alias("frequency"))
    terms = index.items.select("item", "item_id", "term").distinct().join(frequency, "term")
    rank = F.row_number().over(W.partitionBy("item").orderBy("frequency", "term"))
    terms = terms.withColumn("rank", rank)
    needed = index.items.groupBy("item").agg(F.countDistinct("term").alias("needed"))
    listed = index.postings.join(terms, "term").withColumn("block", F.floor(F.col("position") / max(1, within)))
    anchors = listed.where("rank = 1").select(
        "doc", "item", "item_id", F.col("position").alias("at"), F.explode(F.array(*[F.col("block") + d for d in (-1, 0, 1)])).alias("block")
    )
    near = anchors.join(listed.select("doc", "item", "block", "position", "term"), ["doc", "item", "block"])
    return (
        near.where(F.abs(F.col("position") - F.col("at")) <= within)
        .groupBy("doc", "item", "item_id", "at")
        .agg(F.countDistinct("term").alias("n_terms"))
        .join(needed, "item")
        .where("n_terms = needed")
        .select("doc", "item", "item_id", F.col("at").alias("position"))
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: n_words, n_hit (words inside benchmark windows), items found, contaminated.

    ``text_key`` (the hash of the text) tells rows with the same ``doc_id`` apart. Missing and empty
    texts have no words and match nothing, on either side.
    """
    index = build_index(docs.select("doc_id", "text"), benchmark.select("item_id", "text"))
    hits = (
        phrase_matches(index, window)
        .groupBy("doc")
        .agg(F.countDistinct("position").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return index.documents.join(hits, "doc", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        items.alias("items"),
        "text_key",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any benchmark item."""
    found = contamination_report(docs, benchmark, window).where("contaminated")
    found = with_small(stored(found.select(F.col("doc_id").alias("_found_id"), F.col("text_key").alias("_found_key")).distinct(), "contaminated"))
    same = docs["doc_id"].eqNullSafe(found["_found_id"]) & (F.xxhash64(docs["text"]) == found["_found_key"])
    return docs.join(found, same, "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text found in each training document."""
    return contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("text_key")
