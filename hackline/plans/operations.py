"""Operational jobs around the models: the full model build with its tests,
upserting a month into the fact table, quarantining rows that break the data
rules, and table recovery and cloning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackline.functions.keys import KEY_COLUMNS
from hackline.functions.time import month_text
from hackline.operators.quality import quality_report, raise_on_errors
from hackline.operators.relational import lookup_side
from hackline.plans import checks, staging
from hackline.sources.files import load_seed, uppercase_columns
from hackline.sources.tables import (
    clone_table, drop_table, ensure_namespace, register_table, remove_partitions, replace_table, restore_table,
    show_partitions, table_exists, table_location, write_partitions,
)

#: Tables written by ``build_trip_models``.
RAW_GREEN, RAW_YELLOW = "raw.green_tripdata", "raw.yellow_tripdata"
STG_GREEN, STG_YELLOW = "stg_green_tripdata", "stg_yellow_tripdata"
UNIONED, FACTS, ZONES = "int_trips_unioned", "core.fct_trips", "dim_zones"
TEST_RESULTS = "core.model_test_results"
#: The stored zone lookup and its columns.
ZONE_SEED = "taxi_zone_lookup"
ZONE_SEED_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"


def build_trip_models(raw_green: DataFrame, raw_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Ingest, stage, union, deduplicate and test; returns the stored test report.

    Each model is written (or, for staging, exposed as a view) before the next
    reads it, so the tests run on exactly what was published. The report is
    stored as ``core.model_test_results``; ``assert_build_passed`` turns an
    error-severity failure into a failed run.
    """
    spark = raw_green.sparkSession
    for ns in ("raw", "core"):
        ensure_namespace(spark, ns)
    green_src = replace_table(uppercase_columns(raw_green), RAW_GREEN)
    yellow_src = replace_table(uppercase_columns(raw_yellow), RAW_YELLOW)
    staging.stage_green(green_src).createOrReplaceTempView(STG_GREEN)
    staging.stage_yellow(yellow_src).createOrReplaceTempView(STG_YELLOW)
    stg_green, stg_yellow = spark.table(STG_GREEN), spark.table(STG_YELLOW)
    unioned = replace_table(staging.trips_unioned(stg_green, stg_yellow), UNIONED)
    facts = replace_table(staging.trip_facts(unioned), FACTS)
    dim = replace_table(staging.zone_dimension(zones), ZONES)
    report = checks.model_test_suite(spark, stg_green, stg_yellow, dim, facts)
    return replace_table(report, TEST_RESULTS)


def assert_build_passed(report: DataFrame) -> None:
    """Fail the run when an error-severity test failed; warnings never fail it."""
    raise_on_errors(report.collect())


def merge_into_facts(facts: DataFrame, month_trips: DataFrame) -> DataFrame:
    """The fact table after upserting one month of unioned staged trips.

    A new key is inserted with one of its rows; a key present before keeps one
    row among its old row and the month's rows, by the fact table's own rule.
    Keys the month does not touch keep their stored row unchanged. One
    shuffle on the trip key; a hot key is combined on the map side.
    """
    kept = staging.first_row_per_key(
        facts.drop("trip_id").unionByName(month_trips.drop("vendor_name")),
        KEY_COLUMNS, ["service_type", "fare_amount"])
    return staging.with_trip_id(kept)


def with_pickup_month(facts: DataFrame) -> DataFrame:
    """Adds ``pickup_month`` as a number like 202412, by which the stored facts are partitioned."""
    month = F.year("pickup_datetime") * 100 + F.month("pickup_datetime")
    return facts.withColumn("pickup_month", F.coalesce(month, F.lit(0)))


def store_facts_by_month(trips: DataFrame, table: str) -> DataFrame:
    """Store the fact table of unioned staged trips, partitioned by pickup month.

    Rows get their ``trip_id`` once they are dealt by month, as its text would be the largest part of what is moved.
    """
    dealt = with_pickup_month(staging.kept_trips(trips)).hint("rebalance", F.col("pickup_month"))
    return replace_table(with_pickup_month(staging.with_trip_id(dealt)), table, ["pickup_month"])


def _month_name() -> Column:
    """'yyyy-MM' of ``pickup_month``."""
    return F.format_string("%04d-%02d", F.floor(F.col("pickup_month") / 100), F.col("pickup_month") % 100)


def upsert_month(spark: SparkSession, table: str, month_trips: DataFrame,
                 check: Callable[[DataFrame], None] = lambda merged: None) -> DataFrame:
    """Merge newly landed staged trips into the stored facts; returns the table.

    The pickup time is part of the trip key, so only the pickup months that the
    new trips have can change. Those are rewritten; the others keep their files.
    The months are switched one by one, so a failure can leave some of them merged;
    merging again completes it. ``check`` sees the stored rows of the merged months
    before anything is switched; if it raises, the table stays as it was.
    """
    months = [r[0] for r in with_pickup_month(month_trips).select("pickup_month").distinct().collect()]
    touched = spark.table(table).where(F.col("pickup_month").isin(months)).drop("pickup_month")
    if not months:
        return spark.table(table)
    merged = write_partitions(with_pickup_month(merge_into_facts(touched, month_trips)), table, "pickup_month")
    check(spark.read.parquet(merged))
    return show_partitions(spark, table, merged)


def close_month(table: str, quarantine: str, delivered: DataFrame, staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Merge a month's files into the published facts, and report what became of their rows by pickup month.

    ``delivered`` has ``vendor_id`` and ``pickup_datetime`` of every row, ``staged`` the staged
    trips with their ``source_file``. Trips from unknown zones go to the table ``quarantine``. The merged
    months are published only if they pass all error-level data tests; otherwise this raises and the facts stay.
    Closing a month again adds nothing. The report is stored as ``core.month_close_report``.
    """
    spark = staged.sparkSession
    known = lookup_side(zones.select(F.col("locationid").alias("pickup_location_id")))
    held = replace_table(staged.join(known, "pickup_location_id", "left_anti"), quarantine)
    accepted = staged.join(known, "pickup_location_id", "left_semi").drop("source_file")
    names = ["delivered", "no_vendor", "held_back", "merged", "facts_before", "facts_after"]
    month = with_pickup_month(delivered).groupBy("pickup_month")
    n = F.count(F.lit(1))
    parts = [month.agg(n.alias("delivered"), F.count_if(F.col("vendor_id").isNull()).alias("no_vendor")),
             with_pickup_month(held).groupBy("pickup_month").agg(n.alias("held_back")),
             with_pickup_month(accepted.select(*KEY_COLUMNS).distinct()).groupBy("pickup_month").agg(n.alias("merged")),
             spark.table(table).groupBy("pickup_month").agg(n.alias("facts_before")).checkpoint()]

    def check(merged: DataFrame) -> None:
        raise_on_errors(quality_report(spark, checks.fact_errors(merged, zones)).collect())

    upsert_month(spark, table, accepted, check)
    parts.append(spark.table(table).groupBy("pickup_month").agg(n.alias("facts_after")))
    report = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
              .groupBy("pickup_month").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names)).where("delivered > 0")
              .withColumn("new_trips", F.col("facts_after") - F.col("facts_before")))
    return replace_table(report.select(_month_name().alias("month"), "delivered", "no_vendor", "held_back", "new_trips",
                                       (F.col("merged") - F.col("new_trips")).alias("known_trips"), "facts_after"), "core.month_close_report")


def apply_zone_delivery(spark: SparkSession, table: str, zones: DataFrame, delivered_on: str) -> DataFrame:
    """Bring the history of the zone lookup up to a complete delivery of it; returns the stored history.

    A zone has one row per version, valid from ``valid_from`` until just before ``valid_to``.
    Versions that the delivery confirms stay; changed and missing zones end on its date. Applying
    the latest delivery again changes nothing. ``zones`` has ``locationid, borough, zone, service_zone``.
    """
    texts = ["borough", "zone", "service_zone"]
    day = F.lit(delivered_on).cast("date")
    new = zones.select("locationid", *texts).withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})
    if not table_exists(spark, table):
        return replace_table(new, table)
    history = spark.table(table)
    same = reduce(lambda a, b: a & b, (F.col(f"h.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ["locationid", *texts]))
    current = history.where("valid_to IS NULL")
    ended = current.alias("h").join(new.alias("d"), same, "left_anti").withColumn("valid_to", day)
    kept = current.alias("h").join(new.alias("d"), same, "left_semi")
    added = new.alias("d").join(current.alias("h"), same, "left_anti")
    return replace_table(reduce(DataFrame.unionByName, [history.where("valid_to IS NOT NULL"), ended, kept, added]), table)


def reconcile_load(delivered: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of each pickup month in every stage of the load; raises if a month does not add up.

    ``delivered`` has ``vendor_id`` and ``pickup_datetime`` of every source row.
    Repeats are counted among the staged trips, independently of the facts.
    """
    names = ["delivered", "no_vendor", "staged", "repeats", "facts"]

    def per_month(df: DataFrame, **counts) -> DataFrame:
        return (df.groupBy(month_text("pickup_datetime").alias("month"))
                .agg(*(counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names)))

    per_key = staged.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    stages = [per_month(delivered, delivered=F.count(F.lit(1)), no_vendor=F.count_if(F.col("vendor_id").isNull())),
              per_month(per_key, staged=F.sum("n"), repeats=F.sum(F.col("n") - 1)),
              per_month(facts, facts=F.count(F.lit(1)))]
    report = replace_table(reduce(DataFrame.unionByName, stages).groupBy("month")
                           .agg(*(F.sum(n).alias(n) for n in names)), "core.load_reconciliation")
    wrong = report.where("delivered != no_vendor + staged OR staged != repeats + facts").orderBy("month").take(10)
    if wrong:
        raise RuntimeError(f"trips are unaccounted for: {wrong}")
    return report


def seed_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Load the zone lookup from its CSV file into table ``taxi_zone_lookup``; a faulty file leaves the old table."""
    zones = load_seed(spark, path, ZONE_SEED_SCHEMA)
    number = F.coalesce("LocationID", F.raise_error(F.lit("a zone has no LocationID")).cast("int"))
    return replace_table(zones.withColumn("LocationID", number), ZONE_SEED)


def split_quarantine(raw: DataFrame, zone_ids: DataFrame, clean_table: str,
                     quarantine_table: str) -> DataFrame:
    """Write rows breaking no rule to ``clean_table`` and the rest, with reasons,
    to ``quarantine_table``; returns the quarantine table.

    Both tables come from one scan and one write: the rows are stored
    partitioned by whether they have a reason, and each table is registered
    over its own partition folder, so together they hold exactly the input.
    """
    spark = raw.sparkSession
    flagged = checks.quarantine_reasons(raw, zone_ids).withColumn(
        "quarantined", F.size("reasons") > 0)
    everything = quarantine_table + "_all"
    stored = replace_table(flagged, everything, partition_by=["quarantined"])
    root = table_location(spark, everything).rstrip("/")
    # Reading only the partition column touches no data pages.
    present = {str(r["quarantined"]).lower() for r in stored.select("quarantined").distinct().collect()}
    for value, name in (("false", clean_table), ("true", quarantine_table)):
        folder = f"{root}/quarantined={value}"
        if value not in present:
            flagged.drop("quarantined").limit(0).write.parquet(folder)
        register_table(spark, name, folder)
    return spark.table(quarantine_table)


def _readable(spark: SparkSession, name: str) -> bool:
    try:
        return spark.table(name).count() >= 0
    except AnalysisException:
        return False


def restore_after_drop(spark: SparkSession, name: str) -> DataFrame:
    """Drop ``name``, show that reading it fails, restore it, and count both times."""
    before = spark.table(name).count()
    version = drop_table(spark, name, if_exists=False)
    failed = not _readable(spark, name)
    after = restore_table(spark, name, version)
    return spark.createDataFrame([(before, failed, after)],
                                 "rows_before bigint, read_failed_after_drop boolean, rows_after bigint")


def clone_and_replace(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Zero-copy clone ``src`` as ``dst``, count it, then empty the clone and recount the source."""
    source_rows = spark.table(src).count()
    clone_rows = clone_table(spark, src, dst)
    replace_table(spark.table(dst).limit(0), dst)
    source_after = spark.table(src).count()
    return spark.createDataFrame([(source_rows, clone_rows, source_after)],
                                 "source_rows bigint, clone_rows bigint, source_rows_after bigint")


def recover_facts(spark: SparkSession, table: str, clone: str, month: int) -> DataFrame:
    """Drop the stored facts, bring them back, clone them and take one month out of the clone.

    Returns the rows of each pickup month after every step. Nothing is copied: the
    restored table and the clone are entries over the files that were there.
    ``month`` is a number like 202412. Counting by month reads no column of the files.
    """
    steps = []

    def count(step: str, name: str) -> None:
        rows = spark.table(name).groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n"))
        steps.append(rows.withColumn("step", F.lit(step)).checkpoint())

    count("rows_before", table)
    version = drop_table(spark, table, if_exists=False)
    if _readable(spark, table):
        raise RuntimeError(f"{table} can be read after it was dropped")
    register_table(spark, table, version)
    count("rows_restored", table)
    clone_table(spark, table, clone)
    count("rows_cloned", clone)
    remove_partitions(spark, clone, "pickup_month", [month])
    count("rows_after", table)
    count("clone_after", clone)
    return (reduce(DataFrame.unionByName, steps).groupBy(_month_name().alias("month"))
            .agg(*(F.sum(F.when(F.col("step") == s, F.col("n")).otherwise(0)).alias(s)
                   for s in ("rows_before", "rows_restored", "rows_cloned", "rows_after", "clone_after"))))


# -- reference SQL (DuckDB, over the models named in staging.MODEL_CTES) --------

LOAD_RECONCILIATION_SQL = """
SELECT month, sum(d) AS delivered, sum(v) AS no_vendor, sum(s) AS staged, sum(s) - sum(f) AS repeats, sum(f) AS facts
FROM (SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS month, 1 AS d, CAST(VendorID IS NULL AS INT) AS v, 0 AS s, 0 AS f
      FROM green_trips
      UNION ALL SELECT strftime(tpep_pickup_datetime, '%Y-%m'), 1, CAST(VendorID IS NULL AS INT), 0, 0 FROM raw_yellow
      UNION ALL SELECT strftime(pickup_datetime, '%Y-%m'), 0, 0, 1, 0 FROM unioned
      UNION ALL SELECT strftime(pickup_datetime, '%Y-%m'), 0, 0, 0, 1 FROM fact_keys)
GROUP BY 1
"""

MONTH_CLOSE_SQL = """
, raw_rows AS (
  SELECT VendorID AS v, lpep_pickup_datetime AS t, lpep_dropoff_datetime AS d, PULocationID AS z, DOLocationID AS o, source_file FROM green_trips
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, source_file FROM raw_yellow),
marked AS (SELECT *, strftime(t, '%Y-%m') AS month, source_file LIKE '%2024-12%' AS here, z IN (SELECT locationid FROM dim) AS placed FROM raw_rows),
trips AS (SELECT month, bool_or(here) AS merged, bool_or(NOT here) AS known
          FROM marked WHERE v IS NOT NULL AND placed GROUP BY month, v, t, d, z, o),
counts AS (SELECT month, count(*) FILTER (merged AND NOT known) AS new_trips, count(*) FILTER (merged AND known) AS known_trips,
                  count(*) AS facts_after FROM trips GROUP BY 1)
SELECT month, count(*) AS delivered, count(*) FILTER (v IS NULL) AS no_vendor, count(*) FILTER (v IS NOT NULL AND NOT placed) AS held_back,
       coalesce(any_value(new_trips), 0) AS new_trips, coalesce(any_value(known_trips), 0) AS known_trips,
       coalesce(any_value(facts_after), 0) AS facts_after
FROM marked LEFT JOIN counts USING (month) WHERE here GROUP BY 1
"""

RECOVERED_FACTS_SQL = """
SELECT strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS rows_before, count(*) AS rows_restored,
       count(*) AS rows_cloned, count(*) AS rows_after,
       count(*) FILTER (strftime(pickup_datetime, '%Y-%m') <> '2024-12') AS clone_after
FROM fact_keys
GROUP BY 1
"""
