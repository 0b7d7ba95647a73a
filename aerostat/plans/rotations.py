"""What an aircraft does from one leg to the next, also across midnight.

An aircraft's legs follow each other over its whole life, but no window here holds more than
one of its days: legs are first linked within each (tail, day), then the last leg of a day is
linked to the first one of the next day flown, over at most two rows for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aerostat.functions.times import DAY_MINUTES, arrival_day, epoch_day, flight_date, minute_of_day
from aerostat.plans.aircraft import real_tail
from aerostat.plans.common import load_current_flights
from aerostat.plans.sequences import LATE_MINUTES
from aerostat.session import checkpointed, saved

IN_A_DAY = ("departs", "flight_num", "origin", "unique_carrier")


def aircraft_legs(flights: DataFrame) -> DataFrame:
    """Flown legs of known aircraft with a date and a scheduled departure, and their place in the aircraft's day."""
    legs = flights.where(real_tail() & (F.col("cancelled") == 0) & F.col("crs_dep_time").isNotNull())
    legs = legs.withColumn("flight_date", flight_date("year", "month", "day_of_month")).where("flight_date is not null")
    legs = legs.withColumn("departs", F.when(F.col("crs_dep_time") == 2400, 0).otherwise(F.col("crs_dep_time")))
    return legs.withColumn("place", F.row_number().over(_in_day()))


def _in_day() -> WindowSpec:
    return Window.partitionBy("tail_num", "flight_date").orderBy(*IN_A_DAY)


def with_previous_leg(legs: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``previous``: the ``fields`` of the aircraft's leg directly before, on whatever day; null for its first leg."""
    own = F.struct(*(value.alias(name) for name, value in fields.items()))
    marked = legs.select("*", F.lag(own).over(_in_day()).alias("previous"), F.lead("place").over(_in_day()).isNull().alias("closes"))
    marked = saved(marked)
    by_tail = Window.partitionBy("tail_num").orderBy("flight_date", "place")
    first = marked.where("place = 1 or closes").withColumn("previous", F.lag(own).over(by_tail)).where("place = 1")
    return marked.where("place > 1").unionByName(first).drop("closes")


def delay_roots(flights: DataFrame) -> DataFrame:
    """For each late departure the leg where its chain of delays began, and how many legs back that is.

    A late departure is caused by the aircraft's leg directly before if that one arrived late, at this
    airport, on the same day or the day before.  The root is the first leg on that way back which has no
    cause itself.  Missing delays are not late.
    """
    legs = with_previous_leg(aircraft_legs(flights), {name: F.col(name) for name in ("arr_delay", "dest", "flight_date")})
    before = F.col("previous")
    caused = (
        (F.col("dep_delay") >= LATE_MINUTES) & (before["arr_delay"] >= LATE_MINUTES) & (before["dest"] == F.col("origin"))
        & (F.date_diff("flight_date", before["flight_date"]) <= 1)
    )
    legs = saved(legs.select("tail_num", "flight_date", "place", "unique_carrier", "flight_num", "origin", "dep_delay",
                             F.coalesce(caused, F.lit(False)).alias("caused")))

    # Of each day, the last leg without a cause; a day without one hands on what it was given.
    root = F.struct("place", "flight_date", "flight_num", "origin")
    days = legs.groupBy("tail_num", "flight_date").agg(F.count(F.lit(1)).alias("n"), F.max(F.when(~F.col("caused"), root)).alias("last_root"))
    earlier = Window.partitionBy("tail_num").orderBy("flight_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("legs_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    handed_on = F.when(F.col("last_root").isNotNull(), F.struct("legs_before", "last_root"))
    days = days.select("tail_num", "flight_date", "legs_before", F.last(handed_on, ignorenulls=True).over(earlier).alias("given"))

    so_far = Window.partitionBy("tail_num", "flight_date").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = legs.withColumn("own_root", F.last(F.when(~F.col("caused"), root), ignorenulls=True).over(so_far)).where(F.col("dep_delay") >= LATE_MINUTES)
    found = late.join(days, ["tail_num", "flight_date"]).withColumn("root", F.coalesce("own_root", "given.last_root"))
    root_place = F.when(F.col("own_root").isNull(), F.col("given.legs_before")).otherwise(F.col("legs_before")) + F.col("root.place")
    return found.select(
        "flight_date", F.col("unique_carrier").alias("carrier"), "flight_num", "origin", "tail_num", "dep_delay",
        F.col("root.flight_date").alias("root_date"), F.col("root.flight_num").alias("root_flight_num"), F.col("root.origin").alias("root_origin"),
        (F.col("legs_before") + F.col("place") - root_place).cast("int").alias("legs_back"))


def ground_stays(flights: DataFrame) -> DataFrame:
    """Times that aircraft stand at an airport: ``airport``, and the minutes (since 1970) of ``arrival`` and ``departure``.

    A stay lasts from a leg's actual arrival to the actual departure of the aircraft's next leg, if that one
    starts there.  Stays without a known beginning and end, or of no length, are left out.
    """
    day, departs = epoch_day("flight_date").cast("long") * DAY_MINUTES, minute_of_day("crs_dep_time")
    arrives = minute_of_day("crs_arr_time")
    arrival = day + arrival_day(departs, arrives, F.col("crs_elapsed_time")) * DAY_MINUTES + arrives + F.col("arr_delay")
    legs = aircraft_legs(flights).select("tail_num", "flight_date", *IN_A_DAY, "place", "dest", arrival.alias("arrival"),
                                         (day + departs + F.col("dep_delay")).alias("departure"))
    linked = with_previous_leg(legs, {"dest": F.col("dest"), "arrival": F.col("arrival")})
    return linked.where((F.col("previous.dest") == F.col("origin")) & (F.col("previous.arrival") < F.col("departure"))).select(
        F.col("origin").alias("airport"), F.col("previous.arrival").alias("arrival"), "departure")


def most_at_once(stays: DataFrame) -> DataFrame:
    """Per airport and day with a stay in progress: the most stays in one minute, and the first such minute.

    Arrivals and departures are summed per minute first, so however many there are, a window holds the
    minutes of one day or the days of one airport.  Days without any take over the number of the day before.
    """
    change = lambda minute, by: F.struct(F.col(minute).alias("minute"), F.lit(by).alias("change"))
    changes = stays.select("airport", F.inline(F.array(change("arrival", 1), change("departure", -1))))
    changes = changes.groupBy("airport", "minute").agg(F.sum("change").alias("change")).withColumn("day", F.floor(F.col("minute") / DAY_MINUTES))
    so_far = Window.partitionBy("airport", "day").orderBy("minute")
    counted = changes.withColumn("more", F.sum("change").over(so_far))
    midnight = F.col("day") * DAY_MINUTES
    days = counted.groupBy("airport", "day").agg(
        F.sum("change").alias("change"), F.max(F.struct("more", (-F.col("minute")).alias("back"))).alias("top"), F.min("minute").alias("first"))
    quiet_start = F.when(F.col("first") > midnight, F.struct(F.lit(0).cast("long").alias("more"), (-midnight).alias("back")))
    by_day = Window.partitionBy("airport").orderBy("day")
    days = days.withColumn("top", F.greatest("top", quiet_start)).select(
        "*", F.sum("change").over(by_day).alias("after"), F.lead("day").over(by_day).alias("next_day"))
    busy = F.struct("day", (F.col("after") - F.col("change") + F.col("top.more")).alias("peak"), (-F.col("top.back")).alias("minute"))
    quiet = F.when(F.col("next_day") > F.col("day") + 1, F.transform(
        F.sequence(F.col("day") + 1, F.greatest(F.col("next_day") - 1, F.col("day") + 1)),
        lambda day: F.struct(day.alias("day"), F.col("after").alias("peak"), (day * DAY_MINUTES).alias("minute"))))
    rows = days.select("airport", F.inline(F.concat(F.array(busy), F.coalesce(quiet, F.array().cast("array<struct<day:bigint,peak:bigint,minute:bigint>>")))))
    return rows.where("peak > 0").select(
        "airport", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("peak").alias("peak_aircraft"),
        F.timestamp_add("MINUTE", F.col("minute"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("peak_at"))


def delay_root_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Each late departure with the first late leg of the same aircraft that led to it."""
    return delay_roots(load_current_flights(spark, folder))


def peak_aircraft_on_ground(spark: SparkSession, folder: str) -> DataFrame:
    """The most aircraft on the ground at once, per airport and day, for planning stands."""
    return most_at_once(ground_stays(load_current_flights(spark, folder)))


def repeated_rotations(flights: DataFrame, least_days: int = 2) -> DataFrame:
    """Sequences of airports that aircraft fly in consecutive legs on at least ``least_days`` aircraft days.

    Each leg starts where the one before ended.  A sequence can only be common if its beginning is, so each round
    extends the flown sequences that are still common by one leg; the work follows what repeats, and no aircraft's
    day is gathered in one row.  Returns ``airports``, ``legs`` and ``aircraft_days``.
    """
    day = ["tail_num", "flight_date"]
    legs = checkpointed(aircraft_legs(flights.where("diverted = 0")).select(*day, "place", "origin", "dest"))
    flown, found, number = legs.select(*day, "place", F.array("origin", "dest").alias("airports")), None, 1
    while True:
        number += 1
        longer = flown.withColumn("place", F.col("place") + 1).join(legs, [*day, "place"]).where(F.element_at("airports", -1) == F.col("origin"))
        longer = checkpointed(longer.select(*day, "place", F.concat("airports", F.array("dest")).alias("airports")))
        common = longer.groupBy("airports").agg(F.count_distinct(*day).alias("aircraft_days")).where(F.col("aircraft_days") >= least_days)
        common = checkpointed(common.select("airports", F.lit(number).alias("legs"), "aircraft_days"))
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found
        flown = longer.join(common.select("airports"), "airports", "left_semi")


def common_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of airports that aircraft fly again and again within one day."""
    return repeated_rotations(load_current_flights(spark, folder))
