"""What was known some time before each flight: recent delays of its aircraft and airport.

An as-of join without a join: departures and the moments at which flights look back
are put in one order of time, and windows carry the departures forward. Windows are
cut into time buckets, so an airport or aircraft with a large share of all flights is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Earlier departures of the same aircraft that a flight sees.
LEGS = 5
MINUTE = 60_000_000
HOUR = 60 * MINUTE
AIRPORT_HOURS = 2
AIRCRAFT_BUCKET = 30 * 24 * HOUR
AIRPORT_BUCKET = 6 * HOUR

FLIGHT_KEYS = ("utc", "TAIL_NUM", "OP_CARRIER_AIRLINE_ID", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST")


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct row of ``flights``: its key columns, a 128-bit ``id``, and times in microseconds.

    ``cut`` is the moment two hours before departure and ``left`` the actual
    departure, null if the flight never left. Nulls are equal to each other.
    Only the few columns needed travel, not the whole wide row.
    """
    missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in flights.columns))
    id = F.struct(F.xxhash64(missing, *flights.columns).alias("x"), F.xxhash64(F.lit(1), *reversed(flights.columns), missing).alias("y"))
    times = [F.unix_micros("utc").alias("scheduled"), F.unix_micros("utc2H").alias("cut")]
    rows = flights.select(*FLIGHT_KEYS, "DEP_DELAY", *times, id.alias("id")).distinct()
    return rows.withColumn("left", F.col("scheduled") + F.round(F.col("DEP_DELAY") * MINUTE).cast("long"))


def _bucket(moment: str, size: int) -> Column:
    return F.floor(F.col(moment) / size)


def _newest(legs: Column) -> Column:
    return F.slice(F.reverse(legs), 1, LEGS + 1)


def with_aircraft_history(flights: DataFrame) -> DataFrame:
    """Adds ``recent``: delays of the last five known departures of the same aircraft, newest first.

    Each month of an aircraft is a window of its own. The last departures before
    a month are found from the few last ones of every earlier month.
    """
    leg = F.struct("left", "scheduled", "id", "DEP_DELAY")
    departures = flights.where("TAIL_NUM is not null and left is not null").select("TAIL_NUM", F.col("left").alias("at"), _bucket("left", AIRCRAFT_BUCKET).alias("bucket"), leg.alias("leg"))
    looks = flights.withColumn("at", F.col("cut")).withColumn("bucket", _bucket("cut", AIRCRAFT_BUCKET))

    # one leg more than asked for, since a flight that left very early must not see itself
    month = Window.partitionBy("TAIL_NUM", "bucket").orderBy(F.desc("leg"))
    last = departures.withColumn("place", F.row_number().over(month)).where(F.col("place") <= LEGS + 1)
    carried = last.select("TAIL_NUM", F.col("bucket"), "leg").unionByName(
        looks.where("TAIL_NUM is not null").select("TAIL_NUM", "bucket").distinct(), allowMissingColumns=True
    )
    # a month's own row comes first in it, so it sees only the months before
    order = Window.partitionBy("TAIL_NUM").orderBy("bucket", F.col("leg").asc_nulls_first())
    ranked = carried.withColumn("legs", F.count("leg").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = Window.partitionBy("TAIL_NUM").orderBy("legs").rangeBetween(-LEGS, 0)
    ranked = ranked.withColumn("before", _newest(F.collect_list("leg").over(earlier))).where("leg is null").select("TAIL_NUM", "bucket", "before")

    own = Window.partitionBy("TAIL_NUM", "bucket").orderBy("leg").rowsBetween(-LEGS, 0)
    stream = (
        departures.withColumn("newest", _newest(F.collect_list("leg").over(own)))
        .unionByName(ranked.withColumn("at", F.lit(-(1 << 62))), allowMissingColumns=True)
        .unionByName(looks.where("TAIL_NUM is not null"), allowMissingColumns=True)
    )
    # at the same moment departures come before those who look back
    sofar = Window.partitionBy("TAIL_NUM", "bucket").orderBy("at", F.col("leg").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.array().cast(stream.schema["newest"].dataType)
    seen = F.concat(F.coalesce(F.last("newest", True).over(sofar), none), F.coalesce(F.last("before", True).over(sofar), none))
    seen = stream.withColumn("seen", seen).where("id is not null")
    others = F.slice(F.filter("seen", lambda s: s["id"] != F.col("id")), 1, LEGS)
    recent = F.transform(others, lambda s: s["DEP_DELAY"])
    unknown = flights.where("TAIL_NUM is null").withColumn("recent", F.array().cast("array<double>"))
    return seen.withColumn("recent", recent).select(*flights.columns, "recent").union(unknown.select(*flights.columns, "recent"))


def with_airport_history(flights: DataFrame) -> DataFrame:
    """Adds ``outbound_delay``: mean delay of the departures from the same airport in the two hours before ``cut``."""
    reach = AIRPORT_HOURS * HOUR
    departures = flights.where("left is not null").select("ORIGIN", F.col("left").alias("at"), F.col("DEP_DELAY").alias("delay"))
    # a departure is seen for two hours, so it may belong to the next bucket as well
    buckets = F.array_distinct(F.array(_bucket("at", AIRPORT_BUCKET), F.floor((F.col("at") + reach - 1) / AIRPORT_BUCKET)))
    looks = flights.withColumn("at", F.col("cut")).withColumn("bucket", _bucket("cut", AIRPORT_BUCKET))
    stream = departures.withColumn("bucket", F.explode(buckets)).unionByName(looks, allowMissingColumns=True)
    lately = Window.partitionBy("ORIGIN", "bucket").orderBy("at").rangeBetween(1 - reach, 0)
    itself = F.coalesce((F.col("left") <= F.col("cut")) & (F.col("left") > F.col("cut") - reach), F.lit(False))
    total = F.sum("delay").over(lately) - F.when(itself, F.col("DEP_DELAY")).otherwise(0)
    count = F.count("delay").over(lately) - itself.cast("int")
    seen = stream.withColumn("total", total).withColumn("count", count).where("id is not null")
    return seen.withColumn("outbound_delay", F.when(F.col("count") > 0, F.col("total") / F.col("count"))).select(*flights.columns, "outbound_delay")


def flight_history(flights: DataFrame) -> DataFrame:
    """One row per distinct flight with the delays known two hours before its departure."""
    rows = with_airport_history(with_aircraft_history(distinct_flights(flights)))
    recent = F.col("recent")
    mean = F.aggregate(recent, F.lit(0.0), lambda total, delay: total + delay) / F.nullif(F.size(recent), F.lit(0))
    return rows.select(
        *FLIGHT_KEYS,
        *(F.get(recent, n).alias(f"prev_dep_delay_{n + 1}") for n in range(LEGS)),
        mean.alias("mean_prev_dep_delay"),
        "outbound_delay",
    )
