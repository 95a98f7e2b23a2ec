"""Operational and analytical reports over staged trips and trip facts.

Reports that count deduplicated trips and depend only on key fields (zones,
times, vendor) read the fact *key set* -- a partially aggregated distinct --
rather than materialising whole fact rows. Lookups against the zone
dimension are broadcast only after their size is checked. No report uses a
window without a partition key over unbounded data: trailing totals and
month-over-month changes are expressed as shifted joins of small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackline.functions.keys import KEY_COLUMNS
from hackline.functions.text import normalise_flag, normalise_name
from hackline.functions.time import duration_seconds, iso_weekday, month_text
from hackline.operators.relational import collect_objects, lookup_side
from hackline.plans.staging import SERVICES

def _rows() -> Column:
    return F.count(F.lit(1))


def _ratio(num, den):
    return (num.cast("double") / den.cast("double"))


def daily_trips_by_service(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(_rows().alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers"),
                 F.sum("trip_distance").alias("distance"), F.sum("fare_amount").alias("fare_sum"),
                 F.sum("total_amount").alias("total_sum")))


def monthly_revenue_by_service(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("service_type", month_text("pickup_datetime").alias("month"))
            .agg(_rows().alias("trips"), F.sum("fare_amount").alias("fare_sum"),
                 F.sum("tip_amount").alias("tip_sum"), F.sum("tolls_amount").alias("tolls_sum"),
                 F.sum("total_amount").alias("total_sum"),
                 _ratio(F.sum("total_amount"), F.count("total_amount")).alias("avg_total")))


def hourly_pickups_by_zone(keys: DataFrame) -> DataFrame:
    return (keys.groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
            .agg(_rows().alias("trips")))


def zone_to_zone_flows(keys: DataFrame) -> DataFrame:
    d = duration_seconds("pickup_datetime", "dropoff_datetime")
    return (keys.groupBy("pickup_location_id", "dropoff_location_id")
            .agg(_rows().alias("trips"), F.avg(d).cast("double").alias("avg_duration_seconds")))


def pickups_per_zone(keys: DataFrame) -> DataFrame:
    return keys.groupBy("pickup_location_id").agg(_rows().alias("trips"))


def top_pickup_zones_per_borough(keys: DataFrame, dim: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest pickup zones of each borough; ties go to the smaller location id.

    The window runs over per-zone counts (one row per zone), not over trips.
    """
    counts = pickups_per_zone(keys)
    side = lookup_side(dim.select("locationid", "borough", "zone"))
    ranked = counts.join(side, counts["pickup_location_id"] == side["locationid"], "inner")
    w = Window.partitionBy("borough").orderBy(F.col("trips").desc(), F.col("locationid").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("borough", F.col("rank").cast("int"), "locationid", "zone", "trips"))


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    per = (trips.groupBy("service_type", month_text("pickup_datetime").alias("month"),
                         "payment_type_description").agg(_rows().alias("trips")))
    totals = per.groupBy("service_type", "month").agg(F.sum("trips").alias("_all"))
    return (per.join(totals, ["service_type", "month"])
            .select("service_type", "month", "payment_type_description", "trips",
                    _ratio(F.col("trips"), F.col("_all")).alias("share")))


def tip_rate_by_pickup_zone(trips: DataFrame) -> DataFrame:
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                       & F.col("tip_amount").isNotNull())
    return (card.groupBy("pickup_location_id")
            .agg(_rows().alias("trips"), _ratio(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate")))


def trip_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles (``percentile_disc``) of whole-second durations.

    Trips are first counted per service and duration. The running sum then goes over
    distinct durations, not over trips. Trips without a duration count as trips only.
    """
    d = trips.select("service_type", duration_seconds("pickup_datetime", "dropoff_datetime").alias("d"))
    counts = d.groupBy("service_type", "d").agg(_rows().alias("n"))
    service = Window.partitionBy("service_type")
    known = F.when(F.col("d").isNotNull(), F.col("n"))
    ranked = counts.select("service_type", "d", "n", F.sum(known).over(service).alias("of"),
                           F.sum(known).over(service.orderBy("d")).alias("upto"))
    return (ranked.groupBy("service_type")
            .agg(F.sum("n").alias("trips"),
                 *[F.min(F.when(100 * F.col("upto") >= p * F.col("of"), F.col("d"))).cast("bigint").alias(f"p{p}")
                   for p in (50, 90, 99)]))


def idle_zones(keys: DataFrame, dim: DataFrame) -> DataFrame:
    used = keys.select(F.col("pickup_location_id").alias("_pu")).distinct()
    return (dim.join(used, dim["locationid"] == used["_pu"], "left_anti")
            .select("locationid", "borough", "zone"))


def vendor_monthly_share(keys: DataFrame) -> DataFrame:
    per = keys.groupBy(month_text("pickup_datetime").alias("month"), "vendor_id").agg(_rows().alias("trips"))
    totals = per.groupBy("month").agg(F.sum("trips").alias("_all"))
    return (per.join(totals, "month")
            .select("month", "vendor_id", "trips", _ratio(F.col("trips"), F.col("_all")).alias("share")))


def airport_trip_summary(keys: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips from and to each airport zone per month, both directions taken from one count per pair of zones."""
    airports = lookup_side(dim.where(F.col("service_zone") == "Airports").select("locationid"))
    month = month_text("pickup_datetime").alias("month")
    pairs = keys.groupBy("pickup_location_id", "dropoff_location_id", month).agg(_rows().alias("trips"))
    ends = F.array(*(F.struct(F.lit(name).alias("direction"), F.col(f"{name}_location_id").alias("locationid"))
                     for name in ("pickup", "dropoff")))
    return (pairs.select(F.explode(ends).alias("end"), "month", "trips").select("end.*", "month", "trips")
            .join(airports, "locationid").groupBy("locationid", "direction", "month")
            .agg(F.sum("trips").alias("trips")))


def rolling_7day_trips(keys: DataFrame) -> DataFrame:
    """Daily trips and the trailing seven-day total.

    Each day's count is spread to the six following days and summed by target
    day, so the total is a distributed aggregate rather than a window over one
    global partition. A day's own count travels along, so no join is needed.
    """
    daily = keys.groupBy(F.to_date("pickup_datetime").alias("_day")).agg(_rows().alias("n"))
    return (daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "_day", "n")
            .groupBy(F.date_add("_day", F.col("_k")).alias("pickup_date"))
            .agg(F.sum(F.when(F.col("_k") == 0, F.col("n"))).alias("trips"), F.sum("n").alias("trips_7d"))
            .where("trips IS NOT NULL"))


def month_over_month_growth(trips: DataFrame) -> DataFrame:
    """Monthly trips per service beside the month before: each count also goes to the following month."""
    monthly = (trips.groupBy("service_type", F.trunc("pickup_datetime", "month").alias("_m"))
               .agg(_rows().alias("n")))
    return (monthly.select("service_type", "_m", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("_k"))
            .groupBy("service_type", F.add_months("_m", F.col("_k")).alias("_m"))
            .agg(*(F.sum(F.when(F.col("_k") == k, F.col("n"))).alias(name)
                   for k, name in enumerate(("trips", "prev_trips"))))
            .where("trips IS NOT NULL")
            .select("service_type", F.date_format("_m", "yyyy-MM").alias("month"), "trips", "prev_trips",
                    (_ratio(F.col("trips"), F.col("prev_trips")) - 1).alias("growth")))


def weekday_hour_heatmap(keys: DataFrame) -> DataFrame:
    return (keys.groupBy(iso_weekday("pickup_datetime").cast("int").alias("weekday"),
                         F.hour("pickup_datetime").alias("hour")).agg(_rows().alias("trips")))


def trip_distance_histogram(trips: DataFrame, top: int = 30) -> DataFrame:
    d = F.col("trip_distance")
    bin_start = (F.when(d < 0, F.lit(-1)).when(d >= top, F.lit(top))
                 .otherwise(F.floor(d)).cast("int"))
    return (trips.where(d.isNotNull()).groupBy("service_type", bin_start.alias("bin_start"))
            .agg(_rows().alias("trips")))


def borough_flow_matrix(keys: DataFrame, dim: DataFrame) -> DataFrame:
    side = lookup_side(dim.select("locationid", "borough"))
    pu = side.select(F.col("locationid").alias("_pu"), F.col("borough").alias("pickup_borough"))
    do = side.select(F.col("locationid").alias("_do"), F.col("borough").alias("dropoff_borough"))
    flows = keys.groupBy("pickup_location_id", "dropoff_location_id").agg(_rows().alias("n"))
    return (flows.join(pu, flows["pickup_location_id"] == pu["_pu"])
            .join(do, flows["dropoff_location_id"] == do["_do"])
            .groupBy("pickup_borough", "dropoff_borough").agg(F.sum("n").alias("trips")))


def fare_per_mile_by_zone(trips: DataFrame) -> DataFrame:
    ok = trips.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0))
    return (ok.groupBy("pickup_location_id")
            .agg(_rows().alias("trips"), _ratio(F.sum("fare_amount"), F.sum("trip_distance")).alias("fare_per_mile")))


def service_zone_mix(keys: DataFrame, dim: DataFrame) -> DataFrame:
    side = lookup_side(dim.select("locationid", "service_zone"))
    pickups = keys.groupBy("pickup_location_id").agg(_rows().alias("n"))
    return (pickups.join(side, pickups["pickup_location_id"] == side["locationid"])
            .groupBy("service_zone").agg(F.sum("n").alias("trips")))


def fare_zscore_outliers(trips: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Rows whose fare is more than ``threshold`` population standard deviations from
    their service's mean. The per-service moments are one row per service."""
    fare = F.col("fare_amount").cast("double")
    stats = (trips.where(F.col("fare_amount").isNotNull()).groupBy("service_type")
             .agg(F.avg(fare).alias("_m"), F.stddev_pop(fare).alias("_s")))
    z = (fare - F.col("_m")) / F.col("_s")
    return (trips.join(lookup_side(stats.checkpoint()), "service_type")
            .where((F.col("_s") > 0) & (F.abs(z) > threshold))
            .select("service_type", *KEY_COLUMNS, "fare_amount", z.alias("z")))


def trips_by_rate_code(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("service_type", "ratecode_id")
            .agg(_rows().alias("trips"), _ratio(F.sum("fare_amount"), F.count("fare_amount")).alias("avg_fare")))


def store_and_forward_share(trips: DataFrame) -> DataFrame:
    flag = normalise_flag("store_and_fwd_flag")
    stored = F.count_if(flag == "Y")
    known = F.count_if(flag.isin("Y", "N"))
    return (trips.groupBy("service_type", "vendor_id")
            .agg(_rows().alias("trips"), stored.alias("stored"), known.alias("known"))
            .withColumn("share", F.when(F.col("known") > 0, _ratio(F.col("stored"), F.col("known")))))


def zone_name_collisions(dim: DataFrame) -> DataFrame:
    key = normalise_name("zone")
    return (dim.where(F.col("zone").isNotNull())
            .groupBy(key.alias("name_key"))
            .agg(F.sort_array(F.collect_set("locationid")).alias("ids"))
            .withColumn("n", F.size("ids").cast("int"))
            .where(F.col("n") >= 2))


def tip_share_by_payment_type(trips: DataFrame) -> DataFrame:
    """Tips as a share of fares per service, month and payment type.

    Drivers only learn of card tips, so cash rows should show none: a cash
    share above zero points at a vendor reporting tips it cannot know.
    """
    fares = F.sum("fare_amount")
    return (trips.groupBy("service_type", month_text("pickup_datetime").alias("month"),
                          "payment_type_description")
            .agg(_rows().alias("trips"), F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
                 F.sum("tip_amount").alias("tip_sum"), fares.alias("fare_sum"),
                 F.when(fares > 0, _ratio(F.sum("tip_amount"), fares)).alias("tip_share")))


def trip_speed_outliers(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Rows that cover a distance at an impossible average speed.

    A row with a positive distance is flagged when it took no time at all (or
    ended before it began), or when distance over whole-second duration is
    above ``max_mph``. Neither the fare rules nor the time rules catch these.
    ``mph`` is NULL for rows without a positive duration.
    """
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    miles = F.col("trip_distance").cast("double")
    mph = F.when(seconds > 0, miles * F.lit(3600.0) / seconds)
    flagged = (F.col("trip_distance") > 0) & ((seconds <= 0) | (mph > F.lit(max_mph)))
    return (trips.where(flagged)
            .select("service_type", *KEY_COLUMNS, "trip_distance", seconds.alias("duration_seconds"),
                    mph.alias("mph")))


def kept_service_per_trip(trips: DataFrame) -> DataFrame:
    """Each distinct trip key with the service the fact table keeps for it (the least).

    ``trips`` carries the union's service labels. Each label is replaced by
    its position in the sorted label list, so the least label is an integer
    minimum, which Spark aggregates by hash rather than by sorting. Only the
    key fields and that position travel through the shuffle, and the grouping
    is partially aggregated, so a key repeated many times costs one row per
    map task.
    """
    labels = F.array(*[F.lit(label) for label in sorted(SERVICES)])
    position = F.array_position(labels, F.col("service_type"))
    kept = trips.groupBy(*KEY_COLUMNS).agg(F.min(F.when(position > 0, position)).alias("_pos"))
    return kept.select(*KEY_COLUMNS, F.try_element_at(labels, F.col("_pos").cast("int")).alias("service_type"))


def shared_ride_share(trips: DataFrame) -> DataFrame:
    """Share of trips with more than one passenger, per pickup zone and hour, among those that report a number."""
    known, shared = F.col("known"), F.col("shared")
    return (trips.groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count("passenger_count").alias("known"),
                 F.count_if(F.col("passenger_count") > 1).alias("shared"))
            .withColumn("share", F.when(known > 0, shared.cast("double") / known)))


#: What a trip's total is made of; a delivery format may lack some of these columns.
TOTAL_ITEMS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge", "ehail_fee", "airport_fee", "cbd_congestion_fee"]


def unexplained_totals(raw: DataFrame) -> DataFrame:
    """Per monthly file, trips whose total differs from the sum of its items, and the money in question.

    A missing item counts as nothing. Trips without a total are counted, not compared.
    """
    def cents(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value), value).cast("decimal(18,2)")

    present = {c.lower() for c in raw.columns}
    items = [F.coalesce(cents(c), F.lit(0).cast("decimal(18,2)")) for c in TOTAL_ITEMS if c in present]
    difference = cents("total_amount") - sum(items[1:], items[0])
    return (raw.select("source_file", difference.cast("decimal(18,2)").alias("difference"))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("difference").isNull()).alias("no_total"),
                 F.count_if(F.col("difference") != 0).alias("mismatched"),
                 F.coalesce(F.sum("difference"), F.lit(0)).cast("decimal(28,2)").alias("unexplained")))


def service_share_by_zone(trips: DataFrame) -> DataFrame:
    """Green against yellow pickups per pickup zone and month, over deduplicated trips."""
    kept = kept_service_per_trip(trips)
    green = F.count_if(F.col("service_type") == "Green")
    return (kept.groupBy("pickup_location_id", month_text("pickup_datetime").alias("month"))
            .agg(_rows().alias("trips"), green.alias("green_trips"),
                 F.count_if(F.col("service_type") == "Yellow").alias("yellow_trips"),
                 _ratio(green, _rows()).alias("green_share")))


def congestion_surcharge_by_borough(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Congestion surcharge collected per pickup borough, month and service.

    ``raw`` holds one row per delivered trip with ``service_type``,
    ``pickup_location_id``, ``pickup_datetime`` and ``congestion_surcharge``
    (cents-exact decimal). Rows are summed per location first, so the zone
    lookup joins a few rows per zone and month rather than every trip;
    locations missing from the lookup fall under a NULL borough.
    """
    per_zone = (raw.groupBy("service_type", "pickup_location_id",
                            month_text("pickup_datetime").alias("month"))
                .agg(_rows().alias("trips"),
                     F.count_if(F.col("congestion_surcharge") > 0).alias("charged_trips"),
                     F.sum("congestion_surcharge").alias("surcharge_sum")))
    zones = lookup_side(dim.select(F.col("locationid").alias("_loc"), "borough"))
    return (per_zone.join(zones, per_zone["pickup_location_id"] == zones["_loc"], "left")
            .groupBy("borough", "month", "service_type")
            .agg(F.sum("trips").alias("trips"), F.sum("charged_trips").alias("charged_trips"),
                 F.sum("surcharge_sum").alias("surcharge_sum")))


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by service, month and pickup borough, with every subtotal and the grand total.

    ``all_services``, ``all_months`` and ``all_boroughs`` tell a total from trips
    whose borough is unknown. Trips are summed per zone first, and only those sums are joined and totalled.
    """
    per_zone = (trips.groupBy("service_type", month_text("pickup_datetime").alias("month"), "pickup_location_id")
                .agg(_rows().alias("n"), F.sum("fare_amount").alias("fares"), F.sum("total_amount").alias("totals")))
    boroughs = lookup_side(zones.select(F.col("locationid").alias("pickup_location_id"), "borough"))
    kept = {"all_services": "service_type", "all_months": "month", "all_boroughs": "borough"}
    return (per_zone.join(boroughs, "pickup_location_id", "left").cube(*kept.values())
            .agg(*((F.grouping(c) == 1).alias(name) for name, c in kept.items()), F.sum("n").alias("trips"),
                 F.sum("fares").cast("decimal(28,2)").alias("fare_sum"), F.sum("totals").cast("decimal(28,2)").alias("total_sum")))


def disputed_trip_amounts(trips: DataFrame) -> DataFrame:
    """Trips that were reported with different fares or totals, with every report and the money at stake.

    ``trips`` has the ``source_file`` of each report. Equal reports of one file are counted, not listed again.
    """
    counted = trips.groupBy(*KEY_COLUMNS, "source_file", "fare_amount", "total_amount").agg(_rows().alias("n"))
    amounts = F.transform("reports", lambda r: F.struct(r["fare_amount"], r["total_amount"]))
    totals = F.transform("reports", lambda r: r["total_amount"])
    return (collect_objects(counted, KEY_COLUMNS, "reports").where(F.size(F.array_distinct(amounts)) > 1)
            .withColumn("at_stake", F.array_max(totals) - F.array_min(totals)))


# -- reference SQL (DuckDB, over the models named in staging.MODEL_CTES) --------

_SECONDS = "(epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000)"
_MONTH = "strftime(pickup_datetime, '%Y-%m')"

DAILY_TRIPS_SQL = """
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(passenger_count) AS passengers, sum(trip_distance) AS distance, sum(fare_amount) AS fare_sum,
       sum(total_amount) AS total_sum
FROM unioned GROUP BY 1, 2
"""
MONTHLY_REVENUE_SQL = f"""
SELECT service_type, {_MONTH} AS month, count(*) AS trips, sum(fare_amount) AS fare_sum,
       sum(tip_amount) AS tip_sum, sum(tolls_amount) AS tolls_sum, sum(total_amount) AS total_sum,
       avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM unioned GROUP BY 1, 2
"""
HOURLY_PICKUPS_SQL = """
SELECT pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM fact_keys GROUP BY 1, 2
"""
ZONE_FLOWS_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg({_SECONDS}) AS avg_duration_seconds
FROM fact_keys GROUP BY 1, 2
"""
TOP_PICKUP_ZONES_SQL = """
SELECT borough, rank, locationid, zone, trips FROM (
  SELECT d.borough, CAST(row_number() OVER (PARTITION BY d.borough ORDER BY c.trips DESC, d.locationid) AS INTEGER)
         AS rank, d.locationid, d.zone, c.trips
  FROM (SELECT pickup_location_id, count(*) AS trips FROM fact_keys GROUP BY 1) c
  JOIN dim d ON c.pickup_location_id = d.locationid)
WHERE rank <= 3
"""
PAYMENT_MIX_SQL = f"""
SELECT service_type, month, payment_type_description, trips,
       trips / sum(trips) OVER (PARTITION BY service_type, month) AS share
FROM (SELECT service_type, {_MONTH} AS month, payment_type_description, count(*) AS trips
      FROM unioned GROUP BY 1, 2, 3)
"""
TIP_RATE_SQL = """
SELECT pickup_location_id, count(*) AS trips, CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate
FROM unioned WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY 1
"""
DURATION_PERCENTILES_SQL = f"""
SELECT service_type, count(*) AS trips,
       CAST(quantile_disc({_SECONDS}, 0.5) AS BIGINT) AS p50,
       CAST(quantile_disc({_SECONDS}, 0.9) AS BIGINT) AS p90,
       CAST(quantile_disc({_SECONDS}, 0.99) AS BIGINT) AS p99
FROM unioned GROUP BY 1
"""
IDLE_ZONES_SQL = """
SELECT locationid, borough, zone FROM dim
WHERE locationid NOT IN (SELECT pickup_location_id FROM fact_keys WHERE pickup_location_id IS NOT NULL)
"""
VENDOR_SHARE_SQL = f"""
SELECT month, vendor_id, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
FROM (SELECT {_MONTH} AS month, vendor_id, count(*) AS trips FROM fact_keys GROUP BY 1, 2)
"""
AIRPORT_SUMMARY_SQL = f"""
SELECT d.locationid, 'pickup' AS direction, {_MONTH} AS month, count(*) AS trips
FROM fact_keys k JOIN dim d ON k.pickup_location_id = d.locationid WHERE d.service_zone = 'Airports' GROUP BY 1, 2, 3
UNION ALL
SELECT d.locationid, 'dropoff', {_MONTH}, count(*)
FROM fact_keys k JOIN dim d ON k.dropoff_location_id = d.locationid WHERE d.service_zone = 'Airports' GROUP BY 1, 2, 3
"""
ROLLING_7DAY_SQL = """
SELECT a.pickup_date, a.trips, sum(b.trips) AS trips_7d
FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM fact_keys GROUP BY 1) a
JOIN (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM fact_keys GROUP BY 1) b
  ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2
"""
MONTH_OVER_MONTH_SQL = """
SELECT a.service_type, strftime(a.m, '%Y-%m') AS month, a.trips, b.trips AS prev_trips,
       CAST(a.trips AS DOUBLE) / b.trips - 1 AS growth
FROM (SELECT service_type, date_trunc('month', pickup_datetime) AS m, count(*) AS trips FROM unioned GROUP BY 1, 2) a
LEFT JOIN (SELECT service_type, date_trunc('month', pickup_datetime) AS m, count(*) AS trips FROM unioned GROUP BY 1, 2) b
  ON a.service_type = b.service_type AND b.m = a.m - INTERVAL 1 MONTH
"""
WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips
FROM fact_keys GROUP BY 1, 2
"""
DISTANCE_HISTOGRAM_SQL = """
SELECT service_type, CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance >= 30 THEN 30
                               ELSE floor(trip_distance) END AS INTEGER) AS bin_start, count(*) AS trips
FROM unioned WHERE trip_distance IS NOT NULL GROUP BY 1, 2
"""
BOROUGH_FLOWS_SQL = """
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips
FROM fact_keys k JOIN dim p ON k.pickup_location_id = p.locationid JOIN dim d ON k.dropoff_location_id = d.locationid
GROUP BY 1, 2
"""
FARE_PER_MILE_SQL = """
SELECT pickup_location_id, count(*) AS trips,
       CAST(sum(fare_amount) AS DOUBLE) / CAST(sum(trip_distance) AS DOUBLE) AS fare_per_mile
FROM unioned WHERE fare_amount > 0 AND trip_distance > 0 GROUP BY 1
"""
SERVICE_ZONE_MIX_SQL = """
SELECT d.service_zone, count(*) AS trips FROM fact_keys k JOIN dim d ON k.pickup_location_id = d.locationid GROUP BY 1
"""
FARE_ZSCORE_SQL = f"""
SELECT u.service_type, u.vendor_id, u.pickup_datetime, u.dropoff_datetime, u.pickup_location_id,
       u.dropoff_location_id, u.fare_amount, (CAST(u.fare_amount AS DOUBLE) - s.m) / s.s AS z
FROM unioned u
JOIN (SELECT service_type, avg(CAST(fare_amount AS DOUBLE)) AS m, stddev_pop(CAST(fare_amount AS DOUBLE)) AS s
      FROM unioned WHERE fare_amount IS NOT NULL GROUP BY 1) s ON u.service_type = s.service_type
WHERE s.s > 0 AND abs((CAST(u.fare_amount AS DOUBLE) - s.m) / s.s) > 4
"""
RATE_CODE_SQL = """
SELECT service_type, ratecode_id, count(*) AS trips, avg(CAST(fare_amount AS DOUBLE)) AS avg_fare
FROM unioned GROUP BY 1, 2
"""
STORE_AND_FORWARD_SQL = """
SELECT service_type, vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS stored,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) IN ('Y', 'N')) AS known,
       CASE WHEN known > 0 THEN CAST(stored AS DOUBLE) / known END AS share
FROM unioned GROUP BY 1, 2
"""
ZONE_NAME_COLLISIONS_SQL = """
SELECT lower(trim(zone)) AS name_key, list_sort(list(locationid)) AS ids, CAST(count(*) AS INTEGER) AS n
FROM dim WHERE zone IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
TIP_SHARE_SQL = f"""
SELECT service_type, {_MONTH} AS month, payment_type_description, count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips, sum(tip_amount) AS tip_sum, sum(fare_amount) AS fare_sum,
       CASE WHEN sum(fare_amount) > 0
            THEN CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) END AS tip_share
FROM unioned GROUP BY 1, 2, 3
"""
SPEED_OUTLIERS_SQL = f"""
SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       trip_distance, {_SECONDS} AS duration_seconds,
       CASE WHEN {_SECONDS} > 0 THEN CAST(trip_distance AS DOUBLE) * 3600.0 / {_SECONDS} END AS mph
FROM unioned
WHERE trip_distance > 0
  AND ({_SECONDS} <= 0 OR CAST(trip_distance AS DOUBLE) * 3600.0 / {_SECONDS} > 100.0)
"""
SHARED_RIDE_SQL = """
SELECT pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       count(passenger_count) AS known, count(*) FILTER (WHERE passenger_count > 1) AS shared,
       count(*) FILTER (WHERE passenger_count > 1) / nullif(count(passenger_count), 0) AS share
FROM unioned GROUP BY 1, 2
"""
SERVICE_SHARE_SQL = f"""
SELECT pickup_location_id, {_MONTH} AS month, count(*) AS trips,
       count(*) FILTER (WHERE service_type = 'Green') AS green_trips, count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips,
       count(*) FILTER (WHERE service_type = 'Green') / count(*) AS green_share
FROM (SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
             min(service_type) AS service_type
      FROM unioned GROUP BY 1, 2, 3, 4, 5)
GROUP BY 1, 2
"""
CONGESTION_SURCHARGE_SQL = """
SELECT d.borough, strftime(r.pickup_datetime, '%Y-%m') AS month, r.service_type, count(*) AS trips,
       count(*) FILTER (WHERE r.congestion_surcharge > 0) AS charged_trips, sum(r.congestion_surcharge) AS surcharge_sum
FROM (SELECT 'Green' AS service_type, CAST(PULocationID AS INTEGER) AS pickup_location_id,
             lpep_pickup_datetime AS pickup_datetime,
             CAST(congestion_surcharge AS DECIMAL(18,2)) AS congestion_surcharge
      FROM green_trips WHERE VendorID IS NOT NULL
      UNION ALL
      SELECT 'Yellow', CAST(PULocationID AS INTEGER), tpep_pickup_datetime,
             CAST(congestion_surcharge AS DECIMAL(18,2))
      FROM raw_yellow WHERE VendorID IS NOT NULL) r
LEFT JOIN dim d ON r.pickup_location_id = d.locationid
GROUP BY 1, 2, 3
"""

REVENUE_SUBTOTALS_SQL = """
SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS month, borough, grouping(service_type) = 1 AS all_services,
       grouping(strftime(pickup_datetime, '%Y-%m')) = 1 AS all_months, grouping(borough) = 1 AS all_boroughs,
       count(*) AS trips, sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum
FROM unioned LEFT JOIN dim ON pickup_location_id = locationid
GROUP BY CUBE (service_type, strftime(pickup_datetime, '%Y-%m'), borough)
"""
