"""The route network: airport importance, connectivity and reachability.

Nodes are the airport codes that flights use and edges the routes between
them, aggregated from the flights first; the iterations then run over that
route graph, whose size is bounded by the airport pairs, not by flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.delays import count_where
from aerostat.functions.times import arrival_day, flight_date, minute_of_day
from aerostat.operators.graph import breadth_first_hops, connected_components, core_depths, earliest_arrivals, pagerank
from aerostat.operators.ranking import top_k
from aerostat.plans.common import load_current_flights
from aerostat.session import checkpointed, saved


def _routes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per directed route, and how many of them flew as planned; saved,
    since nodes, edges and every iteration read it."""
    as_planned = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    return checkpointed(
        load_current_flights(spark, folder)
        .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
        .agg(F.count(F.lit(1)).alias("flights"), count_where(as_planned).alias("flown"))
    )


def _nodes(routes: DataFrame) -> DataFrame:
    ends = routes.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.where(F.col("node").isNotNull()).distinct()


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of each airport over routes weighted by flight counts
    (damping 0.85; flights from an airport to itself are skipped)."""
    routes = _routes(spark, folder)
    edges = routes.where(F.col("src") != F.col("dst")).select("src", "dst", F.col("flights").cast("double").alias("weight"))
    ranks = pagerank(_nodes(routes), edges)
    return ranks.select(F.col("node").alias("airport"), "rank")


def airport_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of airports linked by any flight in either direction, named by
    their smallest code, with their size."""
    routes = _routes(spark, folder)
    labels = connected_components(_nodes(routes), routes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("airport"), "component", "component_size"
    )


def _hub(routes: DataFrame) -> DataFrame:
    """The busiest departure airport, as one row with ``src``."""
    departures = routes.groupBy("src").agg(F.sum("flights").alias("n"))
    return top_k(departures, [F.desc("n"), F.asc("src")], 1).select("src")


def min_hops_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest flight legs from the busiest departure airport to each airport
    it reaches, over flights that were neither cancelled nor diverted."""
    routes = _routes(spark, folder)
    hub = _hub(routes).select(F.col("src").alias("node"), F.col("src").alias("source"))
    hops = breadth_first_hops(hub, routes.where("flown > 0"))
    return hops.select(F.col("node").alias("airport"), F.col("source").alias("hub"),
                       F.col("hops").cast("int"))


CHANGE_MINUTES = 30


def same_day_legs(flights: DataFrame) -> DataFrame:
    """Flights as planned that arrive on the day they leave: ``day``, ``src``, ``dst``, and the minutes on each airport's own clock."""
    departs, arrives = minute_of_day("crs_dep_time"), minute_of_day("crs_arr_time")
    planned = flights.where((F.col("cancelled") == 0) & (F.col("diverted") == 0) & (arrival_day(departs, arrives, F.col("crs_elapsed_time")) == 0))
    return planned.select(flight_date("year", "month", "day_of_month").alias("day"), F.col("origin").alias("src"), F.col("dest").alias("dst"),
                          departs.alias("departs"), arrives.alias("arrives")).where("day is not null")


def earliest_arrival_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the earliest scheduled arrival at every airport for journeys from the busiest departure airport.

    Journeys start at any time of the day and allow 30 minutes for each change.
    """
    flights = load_current_flights(spark, folder)
    hub = checkpointed(_hub(flights.groupBy(F.col("origin").alias("src")).agg(F.count(F.lit(1)).alias("flights")))).first()
    legs = saved(same_day_legs(flights))
    name = F.lit(hub["src"] if hub else None).cast("string")
    reached = earliest_arrivals(legs.select("day", name.alias("node")).distinct(), legs, CHANGE_MINUTES)
    return reached.select(F.col("day").alias("flight_date"), F.col("node").alias("airport"), name.alias("hub"),
                          F.col("arrives").alias("arrival_minute"), F.col("legs").cast("int").alias("legs"))


def core_airports(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each airport lies in the core of the regularly flown network, and how many neighbours it has there.

    Two airports are neighbours if the flights between them, in both directions, are at least the mean of all
    such pairs.  An airport without neighbours has depth 0.
    """
    routes = _routes(spark, folder)
    pairs = routes.where("src <> dst").groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.sum("flights").alias("flights"))
    total, number = pairs.agg(F.sum("flights"), F.count(F.lit(1))).first()
    regular = pairs.where(F.col("flights") * number >= F.lit(total))
    found = _nodes(routes).join(core_depths(regular), "node", "left")
    return found.select(F.col("node").alias("airport"), F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
                        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))
