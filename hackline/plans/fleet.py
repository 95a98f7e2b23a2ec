"""Fleet reports: trips under way at once, idle time of vendors, and supply of yellow cabs where green ones pick up.

The first two sweep over the moments at which trips begin and end. Moments are counted
before they are sorted, and sorted within a day, so that no sort holds more
than one day's distinct times of one group however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackline.functions.keys import KEY_COLUMNS
from hackline.functions.time import duration_seconds
from hackline.operators.graphs import shortest_paths
from hackline.operators.relational import lookup_side
from hackline.operators.temporal import count_overlaps, latest_before


def peak_trips_in_progress(keys: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each date, and the first moment with that many.

    A trip is under way from its pickup to just before its drop-off. Dates that
    only have a trip passing through count too; dates without one have no row.
    """
    moments = (keys.where("dropoff_datetime > pickup_datetime")
               .select(F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                                         F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
                       .alias("m"))
               .groupBy("m.at").agg(F.sum("m.change").alias("change"))
               .withColumn("trip_date", F.to_date("at")))
    level = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    days = (moments.withColumn("level", level).groupBy("trip_date")
            .agg(F.sum("change").alias("change"), F.min("at").alias("first"),
                 F.min(F.struct((-F.col("level")).alias("low"), "at")).alias("top")))
    # From here on there is one row per date, so a single ordered pass is small.
    order = Window.orderBy("trip_date")
    midnight = F.col("trip_date").cast("timestamp_ntz")
    before = F.coalesce(F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("trip_date", before.alias("before"), (before + F.col("change")).alias("after"),
                       (before - F.col("top.low")).alias("peak"), F.col("top.at").alias("at"), "first",
                       F.lead("trip_date").over(order).alias("next_date"))
    from_midnight = (F.col("first") > midnight) & (F.col("before") >= F.col("peak"))
    busy = days.select("trip_date", F.when(from_midnight, F.col("before")).otherwise(F.col("peak")).alias("peak_trips"),
                       F.when(from_midnight, midnight).otherwise(F.col("at")).alias("peak_at"))
    passing = (days.where((F.col("after") > 0) & (F.datediff("next_date", "trip_date") > 1))
               .select(F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next_date", 1))).alias("trip_date"),
                       F.col("after").alias("peak_trips"))
               .select("trip_date", "peak_trips", midnight.alias("peak_at")))
    return busy.unionByName(passing).where("peak_trips > 0")


def trip_gap_by_vendor(keys: DataFrame) -> DataFrame:
    """Time from a vendor's drop-off in a zone to its next pickup there, where nothing lies between.

    Gives the number of gaps and their nearest-rank median and 90th percentile in
    whole seconds. A pickup at the very moment of a drop-off is a gap of 0.
    """
    ends = F.array(F.struct(F.col("dropoff_location_id").alias("location_id"), F.col("dropoff_datetime").alias("at"),
                            F.lit(0).alias("pickup")),
                   F.struct(F.col("pickup_location_id").alias("location_id"), F.col("pickup_datetime").alias("at"),
                            F.lit(1).alias("pickup")))
    moments = (keys.where("dropoff_datetime > pickup_datetime").select("vendor_id", F.explode(ends).alias("m"))
               .select("vendor_id", "m.*").distinct().withColumn("day", F.to_date("at")))
    this = F.struct("at", "pickup")
    group = ["vendor_id", "location_id"]
    within = (moments.withColumn("next", F.lead(this).over(Window.partitionBy(*group, "day").orderBy("at", "pickup")))
              .select(*group, this.alias("this"), "next"))
    # The last moment of a day is followed by the first one of the next day that has any.
    days = moments.groupBy(*group, "day").agg(F.min(this).alias("first"), F.max(this).alias("this"))
    across = days.select(*group, "this", F.lead("first").over(Window.partitionBy(*group).orderBy("day")).alias("next"))
    lengths = (within.unionByName(across).where("this.pickup = 0 AND next.pickup = 1")
               .groupBy(*group, duration_seconds("this.at", "next.at").alias("seconds")).agg(F.count(F.lit(1)).alias("n")))
    rank = F.sum("n").over(Window.partitionBy(*group).orderBy("seconds"))
    total = F.sum("n").over(Window.partitionBy(*group))
    return (lengths.select(*group, "seconds", "n", rank.alias("rank"), total.alias("total")).groupBy(*group)
            .agg(F.sum("n").alias("gaps"),
                 F.min(F.when(F.col("rank") * 2 >= F.col("total"), F.col("seconds"))).alias("p50_seconds"),
                 F.min(F.when(F.col("rank") * 10 >= F.col("total") * 9, F.col("seconds"))).alias("p90_seconds")))


def yellow_supply_at_green_pickup(trips: DataFrame) -> DataFrame:
    """For each green trip, when a yellow cab had last become free in its pickup zone, and how long before.

    A drop-off at the moment of the pickup counts. Green trips without an earlier
    one stay, with nulls. Repeated reports of a trip give one row.
    """
    green = trips.where("service_type = 'Green'").select(*KEY_COLUMNS).distinct()
    free = trips.where("service_type = 'Yellow'").select(
        F.col("dropoff_location_id").alias("pickup_location_id"), F.col("dropoff_datetime").alias("last_yellow_dropoff"))
    return (latest_before(green, free, ["pickup_location_id"], "pickup_datetime", "last_yellow_dropoff")
            .withColumn("seconds_since", duration_seconds("last_yellow_dropoff", "pickup_datetime")))


def overlapping_trips_by_route(keys: DataFrame) -> DataFrame:
    """Per pickup and drop-off zone, how many trips could have been shared with another on the same route."""
    return (count_overlaps(keys, ["pickup_location_id", "dropoff_location_id"], "pickup_datetime", "dropoff_datetime")
            .withColumnRenamed("intervals", "trips"))


def zone_legs(keys: DataFrame, zones: DataFrame) -> DataFrame:
    """The median duration of trips from one real zone to another: ``src, dst, cost`` in seconds."""
    real = lookup_side(zones.where("borough NOT IN ('Unknown', 'N/A')").select("locationid"))
    times = (keys.where("dropoff_datetime > pickup_datetime AND pickup_location_id != dropoff_location_id")
             .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"),
                      duration_seconds("pickup_datetime", "dropoff_datetime").alias("cost")).agg(F.count(F.lit(1)).alias("n")))
    pair = Window.partitionBy("src", "dst")
    times = times.withColumns({"upto": F.sum("n").over(pair.orderBy("cost")), "all": F.sum("n").over(pair)})
    legs = times.where("2 * upto >= all").groupBy("src", "dst").agg(F.min("cost").alias("cost"))
    for end in ("src", "dst"):
        legs = legs.join(real, legs[end] == real["locationid"], "left_semi")
    return legs


def fastest_zone_routes(keys: DataFrame, zones: DataFrame) -> DataFrame:
    """The least travel time between any two zones, through others where that is quicker or no trip went directly."""
    legs = zone_legs(keys, zones).checkpoint()
    return (shortest_paths(legs).join(legs.withColumnRenamed("cost", "direct_seconds"), ["src", "dst"], "left")
            .select(F.col("src").alias("from_location_id"), F.col("dst").alias("to_location_id"),
                    F.col("cost").alias("seconds"), F.col("legs").cast("int").alias("legs"), "direct_seconds"))


# -- reference SQL (DuckDB, over the models named in staging.MODEL_CTES) --------

PEAK_TRIPS_SQL = """
, t AS (SELECT pickup_datetime AS p, dropoff_datetime AS d FROM fact_keys WHERE dropoff_datetime > pickup_datetime),
dates AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY))
                               AS DATE) AS day FROM t),
moments AS (SELECT DISTINCT p AS moment FROM t UNION SELECT CAST(day AS TIMESTAMP) FROM dates),
starts AS (SELECT p AS moment, count(*) AS n FROM t GROUP BY 1),
ends AS (SELECT d AS moment, count(*) AS n FROM t GROUP BY 1),
changes AS (SELECT moment, sum(n) AS n FROM (SELECT moment, n FROM starts UNION ALL SELECT moment, -n FROM ends
                                         UNION ALL SELECT moment, 0 FROM moments) GROUP BY 1),
levels AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS n FROM changes)
SELECT CAST(moment AS DATE) AS trip_date, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at
FROM levels GROUP BY 1 HAVING max(n) > 0
"""
TRIP_GAP_SQL = """
, t AS (SELECT * FROM fact_keys WHERE dropoff_datetime > pickup_datetime),
d AS (SELECT DISTINCT vendor_id, dropoff_location_id AS location_id, dropoff_datetime AS moment FROM t),
p AS (SELECT DISTINCT vendor_id, pickup_location_id AS location_id, pickup_datetime AS moment FROM t),
next_drop AS (SELECT *, lead(moment) OVER (PARTITION BY vendor_id, location_id ORDER BY moment) AS later FROM d),
gaps AS (SELECT n.vendor_id, n.location_id, epoch_us(min(p.moment)) // 1000000 - epoch_us(n.moment) // 1000000 AS s
         FROM next_drop n JOIN p ON p.vendor_id = n.vendor_id AND p.location_id = n.location_id
                                AND p.moment >= n.moment AND (n.later IS NULL OR p.moment < n.later)
         GROUP BY n.vendor_id, n.location_id, n.moment)
SELECT vendor_id, location_id, count(*) AS gaps, percentile_disc(0.5) WITHIN GROUP (ORDER BY s) AS p50_seconds,
       percentile_disc(0.9) WITHIN GROUP (ORDER BY s) AS p90_seconds
FROM gaps GROUP BY 1, 2
"""

YELLOW_SUPPLY_SQL = """
SELECT g.vendor_id, g.pickup_datetime, g.dropoff_datetime, g.pickup_location_id, g.dropoff_location_id,
       y.at AS last_yellow_dropoff, epoch_us(g.pickup_datetime) // 1000000 - epoch_us(y.at) // 1000000 AS seconds_since
FROM (SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
      FROM unioned WHERE service_type = 'Green') g
ASOF LEFT JOIN (SELECT dropoff_location_id AS zone, dropoff_datetime AS at FROM unioned WHERE service_type = 'Yellow') y
  ON g.pickup_location_id = y.zone AND g.pickup_datetime >= y.at
"""

ROUTE_OVERLAPS_SQL = """
SELECT a.pickup_location_id, a.dropoff_location_id, count(DISTINCT a.id) AS trips,
       count(DISTINCT a.id) FILTER (b.id IS NOT NULL) AS accompanied, count(b.id) // 2 AS overlapping_pairs
FROM (SELECT *, row_number() OVER () AS id FROM fact_keys WHERE dropoff_datetime > pickup_datetime) a
LEFT JOIN (SELECT *, row_number() OVER () AS id FROM fact_keys WHERE dropoff_datetime > pickup_datetime) b
  ON a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id
 AND a.pickup_datetime < b.dropoff_datetime AND b.pickup_datetime < a.dropoff_datetime
 AND (a.vendor_id, a.pickup_datetime, a.dropoff_datetime) <> (b.vendor_id, b.pickup_datetime, b.dropoff_datetime)
GROUP BY ALL
"""
