"""The flight network: centrality of airports and connections that avoid bad routes.

The number of airports is small and does not follow the number of flights, so
routes are aggregated first and the iterations run on tables of routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import checkpointed

DAMPING = 0.85


def airport_pagerank(flights: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """``(airport, pagerank)`` with every flight as a link from ORIGIN to DEST.

    Airports that no flight leaves spread their rank evenly. Iterates until the
    ranks change by less than ``tolerance`` in all.
    """
    links = flights.where("ORIGIN is not null and DEST is not null").groupBy("ORIGIN", "DEST").agg(F.count("*").alias("n"))
    leaving = links.groupBy("ORIGIN").agg(F.sum("n").alias("all"))
    links = checkpointed(links.join(leaving, "ORIGIN").select("ORIGIN", "DEST", (F.col("n") / F.col("all")).alias("share")))
    airports = links.select(F.col("ORIGIN").alias("airport")).union(links.select("DEST")).distinct()
    airports = checkpointed(airports.join(leaving.select(F.col("ORIGIN").alias("airport"), F.lit(True).alias("leaves")), "airport", "left"))
    n = airports.count()
    ranks = airports.withColumn("pagerank", F.lit(1.0 / max(n, 1)))
    change = 1.0
    while n and change > tolerance:
        # several rounds for each written table
        before = ranks
        for _ in range(5):
            stuck = ranks.agg(F.coalesce(F.sum(F.when(F.col("leaves").isNull(), F.col("pagerank"))), F.lit(0.0)).alias("d")).scalar()
            given = links.join(ranks, F.col("ORIGIN") == F.col("airport")).groupBy("DEST").agg(F.sum(F.col("share") * F.col("pagerank")).alias("s"))
            new = F.lit((1 - DAMPING) / n) + F.lit(DAMPING) * (F.coalesce("s", F.lit(0.0)) + stuck / F.lit(n))
            ranks = airports.join(given, F.col("airport") == F.col("DEST"), "left").select("airport", "leaves", new.alias("pagerank"))
        ranks = checkpointed(ranks)
        old = before.select("airport", F.col("pagerank").alias("old"))
        change = ranks.join(old, "airport").agg(F.sum(F.abs(F.col("pagerank") - F.col("old")))).first()[0]
    return ranks.select("airport", "pagerank")


def detours(flights: DataFrame) -> DataFrame:
    """For each route delayed more often than all flights together, the shortest way round.

    Ways use only routes that are delayed no more often than average. In each
    round the best known way from every origin grows by one route, until no way
    gets shorter. Returns ORIGIN, DEST, delayed_share, distance, detour_distance
    and path; the last two are null where no way exists.
    """
    flights = flights.where("ORIGIN <> DEST")
    delayed = F.count_if(F.col("DEP_DEL15") == 1) / F.nullif(F.count("DEP_DEL15"), F.lit(0))
    routes = flights.groupBy("ORIGIN", "DEST").agg(delayed.alias("delayed_share"), F.min("DISTANCE").cast("double").alias("distance"))
    overall = flights.agg(delayed).first()[0]
    routes = checkpointed(routes.where("delayed_share is not null"))
    poor, good = routes.where(F.col("delayed_share") > overall), routes.where(F.col("delayed_share") <= overall)
    steps = good.select(F.col("ORIGIN").alias("via"), F.col("DEST").alias("next"), F.col("distance").alias("more"))
    best = good.join(poor.select("ORIGIN").distinct(), "ORIGIN", "left_semi").select("ORIGIN", "DEST", "distance", F.array("ORIGIN", "DEST").alias("path"))
    state = None
    while True:
        best = checkpointed(best)
        now = best.agg(F.count("*"), F.sum("distance")).first()
        if now == state:
            break
        state = now
        longer = (
            best.join(steps, F.col("DEST") == F.col("via"))
            .where(~F.array_contains("path", F.col("next")))
            .select("ORIGIN", F.col("next").alias("DEST"), (F.col("distance") + F.col("more")).alias("distance"), F.array_append("path", F.col("next")).alias("path"))
        )
        shortest = F.min(F.struct("distance", F.size("path"), "path")).alias("w")
        best = best.union(longer).groupBy("ORIGIN", "DEST").agg(shortest).select("ORIGIN", "DEST", "w.distance", "w.path")
    found = best.select("ORIGIN", "DEST", F.col("distance").alias("detour_distance"), "path")
    return poor.join(found, ["ORIGIN", "DEST"], "left").select("ORIGIN", "DEST", "delayed_share", "distance", "detour_distance", "path")
