"""Cell-keyed operators: neighbourhood roll-ups, adjacency and connected hotspots.

Neighbourhood sums use a scatter: every cell sends its value to each cell of its
own 3x3 block (adjacency is symmetric, so the cells that receive from a cell are
exactly the cells in its block), and one aggregation adds up what each cell
received. That replaces a join of the counts with an adjacency table by a
9-way ``explode`` and a single partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import geohash as gh
from demandgrid.session import checkpointed

def block_offsets():
    """Array column of the nine (dy, dx) offsets of a 3x3 block."""
    return F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in gh.block_offsets()])


def neighbour_offsets():
    """Array column of the eight neighbour offsets with their position and direction."""
    return F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"), F.lit(name).alias("direction"), F.lit(dy).alias("dy"), F.lit(dx).alias("dx")
            )
            for pos, (name, dy, dx) in enumerate(gh.NEIGHBOUR_OFFSETS)
        ]
    )


def block_sum(counts: DataFrame, value: str, keys=(), precision: int = 6, code: str = "cell_code") -> DataFrame:
    """(keys, code, value, block_value): each cell with a value and the sum over its 3x3 block.

    Only cells that have a row in ``counts`` are returned; their block sum includes
    every neighbour that has a row.
    """
    scattered = counts.select(*keys, code, value, F.inline(block_offsets()))
    scattered = scattered.select(
        *keys,
        gh.neighbour_code(F.col(code), precision, F.col("dy"), F.col("dx")).alias("__target"),
        F.col(value).alias("__v"),
        ((F.col("dy") == 0) & (F.col("dx") == 0)).alias("__own"),
    ).where(F.col("__target").isNotNull())
    summed = scattered.groupBy(*keys, "__target").agg(
        F.sum(F.when(F.col("__own"), F.col("__v"))).alias(value),
        F.sum("__v").alias(f"block_{value}"),
    )
    return summed.where(F.col(value).isNotNull()).withColumnRenamed("__target", code)


def neighbours(cells: DataFrame, precision: int = 6, code: str = "cell_code") -> DataFrame:
    """(code, position, direction, neighbour_code) for the eight neighbours of each cell."""
    out = cells.select(code, F.inline(neighbour_offsets()))
    out = out.select(
        code,
        F.col("position").cast("int").alias("position"),
        "direction",
        gh.neighbour_code(F.col(code), precision, F.col("dy"), F.col("dx")).alias("neighbour_code"),
    )
    return out.where(F.col("neighbour_code").isNotNull())


def text_neighbours(cells: DataFrame, text: str = "cell") -> DataFrame:
    """(text, position, direction, neighbour) for geohash strings of any valid length."""
    staged = cells.select(text, gh.text_code(text).alias("__code"), F.char_length(text).alias("__len"))
    staged = staged.where(F.col("__code").isNotNull())
    ymask, xmask = gh.text_masks("__len")
    out = staged.select(text, "__code", "__len", ymask.alias("__ym"), xmask.alias("__xm"), F.inline(neighbour_offsets()))
    out = out.select(
        text,
        F.col("position").cast("int").alias("position"),
        "direction",
        "__len",
        gh.step_code("__code", F.col("__ym"), F.col("__xm"), F.col("dy"), F.col("dx")).alias("__n"),
    ).where(F.col("__n").isNotNull())
    return out.select(text, "position", "direction", gh.code_text_of_length("__n", "__len").alias("neighbour"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id of each node's connected component.

    ``nodes`` has a long column ``node``; ``edges`` has ``src`` and ``dst`` in both
    directions. Min-label propagation with pointer jumping: each round a node takes
    the smallest label among itself and its neighbours, then the label of its
    label. Labels only fall and always name a node of the same component, so at the
    fixed point every component carries its smallest id. Each round is
    checkpointed to the session's checkpoint folder to keep the lineage short.
    """
    labels = checkpointed(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "offer"), "dst")
            .groupBy("src")
            .agg(F.min("offer").alias("offer"))
            .withColumnRenamed("src", "node")
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("before"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        pointer = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(pointer, "label", "left").select(
            "node", "before", F.least("label", F.coalesce("jump", "label")).alias("label")
        )
        jumped = checkpointed(jumped)
        # the previous label travels with each node, so the check reads only this round
        changed = jumped.where(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
