"""URL filtering with a cascade of Bloom filters.

A single Bloom filter over a rule list also accepts some keys that are not listed. A cascade
removes those errors: the first level encodes the listed keys, the second encodes the keys of the
corpus that the first accepts by mistake, the third encodes the listed keys that the second
accepts, and so on until a level makes no mistake. For every key of the corpus the answer is then
exact, and a lookup reads a few bits held in the expression itself, with no join.

Size: with r rules and s distinct keys the cascade takes about 1.44 r log2(s / r) bits, so what is
shipped to the tasks is bounded by the rule list and grows only with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from demandgrid.llm.common import LOWER, UPPER, stored, table

ALLOW, BLOCK = "allow", "block"

# (action, host and path prefix): a rule covers its host and all subdomains.
DEFAULT_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter: its bits as comma-separated 64-bit words, and its hash functions."""

    words: str
    n_bits: int
    n_hashes: int
    seed: int

    def contains(self, key: Column) -> Column:
        # The cast of a constant text is folded into one array when the query is planned.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for position in _positions(key, self.n_bits, self.n_hashes, self.seed):
            word = F.get(words, F.shiftright(position, 6).cast("int"))
            found = found & (F.getbit(word, (position % 64).cast("int")) == 1)
        return found


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key is listed; exact for every key of the universe the cascade was built on."""
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.contains(key) & ~answer
        return answer


def _positions(key: Column, n_bits: int, n_hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * 64 + i), key), F.lit(n_bits)) for i in range(n_hashes)]


def _level(keys: DataFrame, n_keys: int, error: float, seed: int) -> BloomLevel:
    """Encode a table of distinct keys with the given rate of false positives."""
    n_hashes = max(1, round(-math.log2(error)))
    n_bits = 64 * math.ceil(max(1, n_keys) * n_hashes / math.log(2) / 64)
    bits = keys.select(F.explode(F.array(*_positions(F.col("key"), n_bits, n_hashes, seed))).alias("bit"))
    words = (
        bits.groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
        .collect()
    )
    values = ["0"] * (n_bits // 64)
    for row in words:
        values[row.word] = str(row.value)
    return BloomLevel(",".join(values), n_bits, n_hashes, seed)


def build_cascade(universe: DataFrame, listed: DataFrame) -> BloomCascade:
    """Build the cascade for the ``key`` column of both tables.

    Keys may repeat; null keys are ignored. Keys outside the universe keep a small chance of being
    taken for listed ones. An empty list gives a cascade that contains nothing.
    """
    listed = stored(listed.select("key").where("key is not null").distinct(), "listed-keys")
    n_listed = listed.count()
    if not n_listed:
        return BloomCascade(())
    # The estimate only sizes the first level; the levels below make up for any error in it.
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
    error = min(0.5, n_listed / (math.sqrt(2) * max(n_universe, 1)))
    levels = [_level(listed, n_listed, error, seed=0)]
    accepted = universe.select("key").where(levels[0].contains(F.col("key")))
    contested = stored(
        accepted.withColumn("listed", F.lit(False))
        .unionByName(listed.withColumn("listed", F.lit(True)))
        .groupBy("key")
        .agg(F.max("listed").alias("listed")),
        "contested-keys",
    )
    wrong, others = contested.where("not listed"), contested.where("listed")
    while n_wrong := wrong.count():
        levels.append(_level(wrong, n_wrong, 0.5, seed=len(levels)))
        wrong, others = others.where(levels[-1].contains(F.col("key"))), wrong
    return BloomCascade(tuple(levels))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(_url_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _rule_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every host and path prefix that could stand in the rule list and cover this URL."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    fitting = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.char_length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring(path, 1, n)))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", keep: Sequence[str] = ("page_id",), default: str = ALLOW
) -> DataFrame:
    """Judge every URL by the longest rule that covers it.

    ``rules`` has ``action`` (allow or block) and ``rule``: a host, then the start of the path. A
    rule covers its host and all subdomains. Of rules of equal length the one with the longer host
    wins; a rule listed with both actions blocks. Returns the ``keep`` columns and ``host``,
    ``path``, ``rule`` (null if none covers the URL) and ``verdict`` (then ``default``). Missing
    URLs and those without ``://`` have an empty host and path and fit no rule.
    """
    rules = stored(
        rules.where("rule is not null")
        .groupBy(F.regexp_replace("rule", "^[^/]*", "").alias("path"), F.regexp_extract("rule", "^[^/]*", 0).alias("host"))
        .agg(F.max(F.when(F.col("action") == BLOCK, 1).otherwise(0)).alias("blocks"))
        .select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), F.char_length("path").alias("n"), "blocks"),
        "url-rules",
    )
    lengths = sorted(row.n for row in rules.select("n").distinct().collect()) or [0]
    parts = pages.select(*keep, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keys = _rule_keys(F.col("host"), F.col("path"), lengths)
    listed = build_cascade(parts.select(F.explode(keys).alias("key")), rules)
    blocking = build_cascade(rules, rules.where("blocks = 1"))

    covering = F.filter(keys, listed.contains)
    longest = F.array_max(
        F.transform(covering, lambda k: F.struct(F.char_length(k).alias("n"), F.instr(k, "/").alias("h"), k.alias("rule")))
    )
    rule = F.col("rule")
    verdict = F.when(rule.isNull(), default).when(blocking.contains(rule), BLOCK).otherwise(ALLOW)
    return parts.withColumn("rule", longest["rule"]).withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the default rules on every crawled page."""
    rules = spark.createDataFrame(list(DEFAULT_RULES), "action string, rule string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)
