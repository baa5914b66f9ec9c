"""Token counts of documents without encoding them whole.

Each text is split into pre-tokens, of which texts have few different ones. A task encodes every different
pre-token of its texts once; a document's count is the sum over its pre-tokens. Token ids are never kept,
and no row leaves its task before it is counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from demandgrid.llm.byte_pairs import byte_pairs, lengths
from demandgrid.llm.common import in_pieces, table

LIMIT = 1024


def _counter(content):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_pairs(content.value)
        for batch in in_pieces(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            parts = [tokenizer.special.split(text) for text in texts]  # a special string between any two
            n_parts = lengths(parts)
            pieces = lengths(tokenizer.ids([part for of_text in parts for part in of_text]))
            ends = np.cumsum(n_parts)
            sums = np.concatenate([[0], np.cumsum(pieces)])
            n_tokens = sums[ends] - sums[ends - n_parts] + n_parts - 1
            n_bytes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return rows


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row (``doc_id``, ``text``).

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library. The count is the library's
    for the whole text, without begin and end tokens; a special string inside a text is one token. A
    missing text counts as an empty one, with no tokens. Every row is counted, also if its id is missing
    or repeated; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    byte_pairs(text)  # refuses other kinds of tokenizers here, not in a task
    content = docs.sparkSession.sparkContext.broadcast(text)  # executors need no file
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(_counter(content), f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
