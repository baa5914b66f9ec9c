"""Removal of boilerplate lines by how often they occur within their own site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from demandgrid.llm.common import free_name, stored, table

MAX_SHARE = 0.05
MIN_PAGES = 3  # two copies of a page on a small site keep their text


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site, the hashes of lines on more than ``max_share`` of its pages and on ``min_pages`` or more.

    A site's list holds at most (distinct lines per page) / ``max_share`` hashes, however many
    pages it has. Blank lines never count. Pages without a site form one site of their own.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_key))
    lines = docs.select(F.col(site).alias("site"), F.explode(keys).alias("line"))
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    totals = docs.groupBy(F.col(site).alias("total_site")).agg(F.count("*").alias("total"))
    return (
        counts.join(totals, F.col("site").eqNullSafe(F.col("total_site")))
        .where(F.col("pages") > max_share * F.col("total"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    dropped: str | None = None,
    length: str | None = None,
) -> DataFrame:
    """The same rows with boilerplate lines cut out of their text; ``dropped`` names a column for their number.

    ``length`` names an existing column that holds the text's number of characters, to be kept right.

    Every row stays, also one whose text becomes empty; a missing text stays missing. Texts without
    boilerplate are unchanged to the character.
    """
    found = stored(boilerplate_lines(docs, site, text, max_share, min_pages), "boilerplate-lines")
    site_key, listed, kept = (free_name(docs, name) for name in ("_site", "_listed", "_kept"))
    found = found.toDF(site_key, listed)
    lines = F.split(text, "\n")
    clean = F.when(
        F.col(listed).isNotNull(), F.filter(lines, lambda x: ~F.array_contains(F.col(listed), _line_key(x)))
    ).otherwise(lines)
    cut = docs.join(found, F.col(site).eqNullSafe(F.col(site_key)), "left").withColumn(kept, clean)
    new = {text: F.array_join(kept, "\n")}
    if length:
        shorter = F.size(lines) > F.size(kept)
        new[length] = F.when(shorter, F.char_length(new[text]).cast(docs.schema[length].dataType)).otherwise(F.col(length))
    columns = [new.get(c, F.col(c)).alias(c) for c in docs.columns]
    if dropped:
        columns.append((F.size(lines) - F.size(kept)).alias(dropped))
    return cut.select(*columns)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, and how many it lost."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, dropped="n_dropped")
