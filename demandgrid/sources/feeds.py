"""Trip feed layouts and their harmonisation into one canonical trip schema.

Three feed layouts deliver the same facts under different column names and
types. Each :class:`Layout` lists, for the six canonical fields, the source
column names it may use; names are matched after trimming blanks and folding
case, so a CSV header such as ``" pickup_datetime"`` or
``"Lpep_dropoff_datetime"`` binds just like the Parquet names.

Typed sources are cast; text sources (the 2014 yellow layout, and every CSV
feed read without schema inference) are parsed strictly: trimmed, and null
unless they are a real ``YYYY-MM-DD HH:MM:SS`` time or a plain decimal number.
No row is dropped and no value is range-checked here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.functions import parsing

CANONICAL_FIELDS = ("pickup_ts", "dropoff_ts", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
TIME_FIELDS = ("pickup_ts", "dropoff_ts")
TRIP_COLUMNS = ("layout", "file_month") + CANONICAL_FIELDS
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("layout", T.StringType()),
        T.StructField("file_month", T.StringType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("pickup_lat", T.DoubleType()),
        T.StructField("pickup_lon", T.DoubleType()),
        T.StructField("dropoff_lat", T.DoubleType()),
        T.StructField("dropoff_lon", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    """Where one feed layout keeps the six canonical fields."""

    name: str
    table: str
    pickup_ts: str
    dropoff_ts: str
    pickup_lat: str = "pickup_latitude"
    pickup_lon: str = "pickup_longitude"
    dropoff_lat: str = "dropoff_latitude"
    dropoff_lon: str = "dropoff_longitude"

    def source(self, field: str) -> str:
        return getattr(self, field)


GREEN = Layout("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")
YELLOW_2014 = Layout("yellow_2014", "yellow_trips_2014", "pickup_datetime", "dropoff_datetime")
YELLOW_2015 = Layout("yellow_2015", "yellow_trips_2015", "tpep_pickup_datetime", "tpep_dropoff_datetime")
LAYOUTS = {layout.name: layout for layout in (GREEN, YELLOW_2014, YELLOW_2015)}

FILE_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})"


def _normalised(name: str) -> str:
    return name.strip().lower()


def resolve_column(df: DataFrame, wanted: str) -> str:
    """The actual column of ``df`` whose trimmed, lower-cased name equals ``wanted``."""
    matches = [c for c in df.columns if _normalised(c) == _normalised(wanted)]
    if not matches:
        raise ValueError(f"feed has no column {wanted!r}; columns are {df.columns}")
    if len(matches) > 1:
        raise ValueError(f"feed has several columns matching {wanted!r}: {matches}")
    return matches[0]


def _typed(df: DataFrame, source: str, field: str) -> Column:
    dtype = df.schema[source].dataType
    c = F.col(f"`{source}`")
    if field in TIME_FIELDS:
        if isinstance(dtype, T.StringType):
            return parsing.parse_timestamp(c)
        return c.cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return parsing.parse_decimal(c)
    return c.cast("double")


def file_month_column(df: DataFrame) -> Column:
    """``file_month`` if the feed has it, else the YYYY-MM found in the source file name."""
    present = [c for c in df.columns if _normalised(c) == "file_month"]
    if present:
        return F.col(f"`{present[0]}`").cast("string")
    name = F.col("_metadata.file_name")
    return F.nullif(F.regexp_extract(name, FILE_MONTH_PATTERN, 1), F.lit(""))


def harmonise(df: DataFrame, layout: Layout, carry=()) -> DataFrame:
    """Canonical trips of one raw feed: layout, file_month, the six typed fields, then ``carry``."""
    fields = [_typed(df, resolve_column(df, layout.source(f)), f).alias(f) for f in CANONICAL_FIELDS]
    return df.select(
        F.lit(layout.name).alias("layout"), file_month_column(df).alias("file_month"), *fields, *carry
    )


def read_raw(spark: SparkSession, path, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a raw feed. CSV is read with its header and every field as text."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths)


def read_feed(spark: SparkSession, path, layout: Layout, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read and harmonise one feed (a path, a glob or a list of them)."""
    return harmonise(read_raw(spark, path, fmt, options), layout)


def read_feed_table(spark: SparkSession, tables_dir: str, layout: Layout) -> DataFrame:
    """Harmonised trips of a layout's table inside a table folder."""
    from demandgrid.sources.tables import table_path

    return read_feed(spark, table_path(tables_dir, layout.table), layout)


def all_feeds(spark: SparkSession, tables_dir: str, layouts=(GREEN, YELLOW_2014, YELLOW_2015)) -> DataFrame:
    """Canonical trips of several layouts, unioned by name, duplicates kept."""
    frames = [read_feed_table(spark, tables_dir, layout) for layout in layouts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def month_pattern_filter(pattern: str) -> Column:
    """A file_month filter from a month or a glob of months ("2014-*", "2015-0[1-6]")."""
    if not re.fullmatch(r"[0-9\-*?\[\]]+", pattern):
        raise ValueError(f"not a month pattern: {pattern!r}")
    # Plain comparisons reach the Parquet scan; a regular expression does not.
    if not re.search(r"[*?\[]", pattern):
        return F.col("file_month") == pattern
    if re.fullmatch(r"[0-9\-]+\*", pattern):
        return F.col("file_month").startswith(pattern[:-1])
    regex = "^" + pattern.replace("*", ".*").replace("?", ".") + "$"
    return F.col("file_month").rlike(regex)
