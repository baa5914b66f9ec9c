"""Chat transcripts from reply trees.

A conversation with several replies to one message is a tree. Every path from its root to a leaf is
a possible dialogue. Paths are found by self-joins that double the distance to a known ancestor in
each round, so a thread of n messages takes log2(n) rounds; what is carried are sums and ids, never
lists. The best-scored paths are then formatted as one conversation each.

Template: ``<|turn|>role<|text|>text<|end|>`` per message. A control string inside a role or text
(of this template or of other common ones, such as ``</s>`` or ``[INST]``) gets a backslash after
its first character, one more than it already has; ``unescape`` takes one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from demandgrid.llm.common import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|/SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(?=" + _CONTROL + ")", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(?=" + _CONTROL + ")", "$1$2")


def nodes_from_turns(turns: DataFrame) -> DataFrame:
    """Reply-tree nodes of plain transcripts (``conv_id``, ``turn``, ``role``, ``text``): each row answers the one before.

    Rows with the same turn keep all their copies, ordered by role and text; rows without a turn
    come last.
    """
    order = W.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")])
    node = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text", F.lit(0.0).alias("score")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)
    )


def best_branches(nodes: DataFrame, n_best: int = 1) -> DataFrame:
    """The nodes of each tree's best root-to-leaf paths: tree, leaf, branch_score, depth, node.

    ``nodes`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null for a root) and
    ``score``. A branch scores the sum of its nodes (null: 0); ties go to the longer branch, then to
    the smaller leaf id. A node whose parent does not exist is a root. Nodes on a cycle have no root
    and belong to no path.
    """
    same_tree = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    ids = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    known = nodes.join(ids, same_tree("tree", "t") & (F.col("parent") == F.col("n")), "left")
    # Row per node: an ancestor `up` that lies `steps` above, and the scores from the node to below it.
    jump = stored(
        known.select("tree", "node", F.col("n").alias("up"), F.lit(1).cast("long").alias("steps"), F.coalesce("score", F.lit(0.0)).cast("double").alias("sum")),
        "reply-jumps",
    )
    leaves = jump.join(
        jump.select(F.col("tree").alias("t"), F.col("up").alias("n")).where("n is not null").distinct(),
        same_tree("tree", "t") & (F.col("node") == F.col("n")),
        "left_anti",
    ).select("tree", "node")
    # Nodes that have reached their root are done and take no part in further rounds.
    done, below = jump.where("up is null"), jump.where("up is not null")
    jumps, n_nodes = [below], max(1, jump.count())
    while 2 ** len(jumps) <= 2 * n_nodes and not below.isEmpty():
        above = below.unionByName(done).toDF("t", "n", "up2", "steps2", "sum2")
        further = stored(
            below.join(above, same_tree("tree", "t") & (F.col("up") == F.col("n"))).select(
                "tree", "node", F.col("up2").alias("up"), (F.col("steps") + F.col("steps2")).alias("steps"), (F.col("sum") + F.col("sum2")).alias("sum")
            ),
            "reply-jumps",
        )
        done, below = done.unionByName(further.where("up is null")), further.where("up is not null")
        jumps.append(below)
    rank = F.row_number().over(W.partitionBy("tree").orderBy(F.desc("sum"), F.desc("steps"), F.asc("node")))
    chosen = _rooted(done, leaves).withColumn("rank", rank).where(F.col("rank") <= n_best)
    path = stored(
        chosen.select("tree", F.col("node").alias("leaf"), F.col("sum").alias("branch_score"), F.col("steps").alias("depth"), "node"), "reply-paths"
    )
    # All ancestors of the chosen leaves: each round adds those 1, 2, 4, ... steps above what is known.
    for k, step in enumerate(jumps[:-1]):
        above = step.select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        further = path.join(above, same_tree("tree", "t") & (F.col("node") == F.col("n"))).select(
            "tree", "leaf", "branch_score", (F.col("depth") - 2**k).alias("depth"), F.col("up").alias("node")
        )
        path = stored(path.unionByName(further), "reply-paths")
    return path


def _rooted(done: DataFrame, leaves: DataFrame) -> DataFrame:
    leaves = leaves.toDF("t", "n")
    return done.join(leaves, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")), "left_semi")


def format_branches(nodes: DataFrame, n_best: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen branch: tree, leaf, branch_score, formatted, segments.

    ``segments`` cuts ``formatted`` into pieces of ``text`` with ``loss``: true on the texts of
    ``trained_role``, whose tokens count in training, and false on everything else. Missing roles
    and texts are empty.
    """
    path = best_branches(nodes, n_best).select(F.col("tree").alias("t"), F.col("node").alias("n"), "leaf", "branch_score", "depth")
    turns = nodes.join(path, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    branches = turns.groupBy("tree", "leaf", "branch_score").agg(
        F.sort_array(F.collect_list(F.struct("depth", role.alias("role"), text.alias("text")))).alias("turns")
    )
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return branches.withColumn("segments", pieces).select(
        "tree", "leaf", "branch_score", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def parse_turns(formatted: Column) -> Column:
    """Read a formatted conversation back into an array of (role, text)."""
    pattern = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
    roles = F.regexp_extract_all(formatted, F.lit(pattern), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(pattern), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text that counts in training, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
