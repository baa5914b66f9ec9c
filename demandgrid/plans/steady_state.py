"""Where cabs end up in the long run if each keeps taking the fares offered where it stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.plans.cell_reports import od_flows
from demandgrid.session import stored_table

FOLLOWED = 0.85
TOLERANCE = 0.001
STEPS = 16
WAITING = ""  # no cell has an empty name


def steady_state(flows: DataFrame, followed: float = FOLLOWED, tolerance: float = TOLERANCE) -> DataFrame:
    """Long-run share of moves that end in each cell of a flow table (origin, destination, trips).

    A cab follows one of its cell's trips with probability ``followed``; else, and where no trip starts,
    it goes to any cell. Returns cell, trips_out, trips_in, share, each share within ``tolerance`` of the
    exact one, as a part of it.

    Moves that follow no trip lead to a waiting place and from there to any cell, which leaves the cells'
    shares as they are and lets every step be a join and a sum, without totals in between. ``STEPS`` steps
    form one job. Then one exact round is made: shares get nearer to the exact ones by the factor
    ``followed`` at least with each, so its change bounds what is missing. Only sums reach the driver.
    """
    flows = stored_table(flows.select("origin", "destination", "trips"), "flows")
    ends = F.array(F.struct(F.col("origin").alias("cell"), F.lit(1).alias("out")), F.struct(F.col("destination").alias("cell"), F.lit(0).alias("out")))
    totals = flows.select("trips", F.inline(ends)).groupBy("cell").agg(
        F.sum(F.col("trips") * F.col("out")).alias("trips_out"), F.sum(F.col("trips") * (1 - F.col("out"))).alias("trips_in")
    )
    totals = stored_table(totals, "cell-totals")
    n = totals.count()
    if not n:
        return totals.withColumn("share", F.lit(0.0))
    outgoing = totals.select(F.col("cell").alias("origin"), "trips_out")
    rides = flows.join(outgoing, "origin").select("origin", "destination", (followed * F.col("trips") / F.col("trips_out")).alias("chance"))
    leaving = totals.select(F.col("cell").alias("origin"), F.lit(WAITING).alias("destination"), F.when(F.col("trips_out") > 0, 1 - followed).otherwise(1.0).alias("chance"))
    arriving = totals.select(F.lit(WAITING).alias("origin"), F.col("cell").alias("destination"), F.lit(1 / n).alias("chance"))
    rides = stored_table(rides, "ride-chances")
    moves = stored_table(rides.unionByName(leaving).unionByName(arriving), "move-chances")

    def moved(shares: DataFrame, chances: DataFrame) -> DataFrame:
        came = shares.withColumnRenamed("cell", "origin").join(chances, "origin").groupBy("destination")
        return came.agg(F.sum(F.col("share") * F.col("chance")).alias("share")).withColumnRenamed("destination", "cell")

    shares = totals.select("cell", F.lit(1 / n).alias("share"))
    while True:
        for _ in range(STEPS):
            shares = moved(shares, moves)
        shares = stored_table(shares, "shares")
        cells = shares.where(F.col("cell") != WAITING)
        whole = cells.agg(F.sum("share")).first()[0]
        before = cells.select("cell", (F.col("share") / whole).alias("before"))
        came = moved(before.withColumnRenamed("before", "share"), rides)
        after = stored_table(before.join(came, "cell", "left").na.fill(0.0, ["share"]), "exact-round")
        evenly = (1 - after.agg(F.sum("share")).first()[0]) / n
        share = F.col("share") + evenly
        change, smallest = after.agg(F.sum(F.abs(share - F.col("before"))), F.min(share)).first()
        if change * followed / (1 - followed) <= tolerance * smallest:
            return totals.join(after.select("cell", share.alias("share")), "cell")


def cab_steady_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run shares of the 5-character cells, from the valid trips of all feeds."""
    return steady_state(od_flows(spark, tables_dir))
