"""The training-corpus pipeline: language ID, line dedup, near-duplicate removal, decontamination, mixing.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgrid.llm import decontamination, language_id, line_dedup, mixing, ngram_join
from demandgrid.llm.common import stored, table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop missing texts and texts without a letter, which have no language.

    No document goes for the language it is in, or for lack of a label.
    """
    return language_id.keep_identified(docs, language_id.trained_on(docs))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat across a source; n_chars follows the text."""
    return line_dedup.drop_boilerplate(docs, length="n_chars")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_similar(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources meet their weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", remove_boilerplate_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
