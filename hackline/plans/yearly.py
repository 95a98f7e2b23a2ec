"""The yearly yellow load and the questions asked of the year table.

The load reads a year's monthly files despite schema drift, repairs the two
times and two money columns, writes a candidate, shows a preview and a
profile, and publishes the year table only if an approval predicate accepts
the profile. A rejection leaves any published table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackline.functions.money import to_money
from hackline.functions.time import duration_seconds, month_text
from hackline.operators.relational import filter_between, group_equal_rows, replace_columns
from hackline.sources.files import load_by_name, month_file_names
from hackline.sources.tables import AuditResult, publish_audited, show_partitions, write_partitions

REPAIRED = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "total_amount"]


def _col(df: DataFrame, name: str):
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`")
    raise KeyError(name)


def repair_year(raw: DataFrame) -> DataFrame:
    """Times as wall-clock timestamps and money at cents first, the rest unchanged after."""
    return replace_columns(raw, {
        "tpep_pickup_datetime": _col(raw, "tpep_pickup_datetime"),
        "tpep_dropoff_datetime": _col(raw, "tpep_dropoff_datetime"),
        "fare_amount": to_money(_col(raw, "fare_amount")),
        "total_amount": to_money(_col(raw, "total_amount")),
    })


def choose_year_files(raw: DataFrame, service: str, year: int, months=range(1, 13)) -> DataFrame:
    """Rows of the service's monthly files of ``year``; absent months are simply empty.

    The choice is a predicate on ``source_file``, so Parquet row-group
    statistics skip other deliveries at the scan.
    """
    names = month_file_names(service, year, months)
    return raw.where(_col(raw, "source_file").isin(names))


def year_rows(raw: DataFrame, year: int = 2024) -> DataFrame:
    """The repaired rows of a year: every row of the chosen files, nothing else filtered."""
    return repair_year(choose_year_files(raw, "yellow", year))


def load_profile(df: DataFrame, ts_col: str = "tpep_pickup_datetime",
                 amount_col: str = "total_amount") -> DataFrame:
    """One row: total_rows, unique_dates, min_amount, max_amount, avg_amount (one scan)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.to_date(F.col(ts_col))).alias("unique_dates"),
        F.min(amount_col).alias("min_amount"),
        F.max(amount_col).alias("max_amount"),
        F.avg(amount_col).alias("avg_amount"),
    )


def approve_nonempty(profile: dict) -> bool:
    """Default approval: publish any load with at least one row."""
    return (profile.get("total_rows") or 0) > 0


def load_year(spark: SparkSession, paths: list[str], year: int, table: str,
              approve=approve_nonempty, prepare=None) -> AuditResult:
    """Load, repair, audit and (if approved) publish the year table ``table``."""
    month_file_names("yellow", year)  # validates the year before any work
    raw = load_by_name(spark, paths, prepare=prepare)
    rows = year_rows(raw, year)
    return publish_audited(rows, table, approve, REPAIRED, load_profile, ["source_file"])


def replace_month_file(spark: SparkSession, table: str, delivered: DataFrame, file: str) -> DataFrame:
    """Put a corrected delivery of monthly file ``file`` in place of the rows the year table has from it.

    ``delivered`` has the file's rows with real timestamps; columns go by name, ignoring
    case. The new rows are stored and compared before the table changes, in one step, so
    a failure leaves it as it was. The rows of other files are neither read nor written.
    Returns for each file its rows before and after, and how many rows were removed
    and added, where equal rows pair off one to one.
    """
    stored = spark.table(table)
    repaired = repair_year(delivered)
    have = {c.lower() for c in repaired.columns}
    new = repaired.select(*((_col(repaired, f.name) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in stored.schema))
    location = write_partitions(new.withColumn("source_file", F.lit(file)), table, "source_file")
    counts = stored.groupBy("source_file").count()
    before = dict(counts.collect())  # one row for each monthly file
    sides = [df.where(F.col("source_file") == file).withColumn("_copies", F.lit(sign))
             for df, sign in ((stored, -1), (spark.read.parquet(location), 1))]
    copies = group_equal_rows(sides[0].unionByName(sides[1]), stored.columns).agg(F.sum("_copies").alias("n"))
    change = copies.agg(F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0)).alias("removed"),
                        F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)).alias("added")).first()
    after = dict(show_partitions(spark, table, location).groupBy("source_file").count().collect())
    return spark.createDataFrame(
        [(name, before.get(name, 0), after.get(name, 0), *(change if name == file else (0, 0)))
         for name in sorted({*before, *after})],
        "source_file string, rows_before bigint, rows_after bigint, removed bigint, added bigint")


def zero_fare_count(year_table: DataFrame) -> DataFrame:
    """Trips whose fare, at cents, is exactly zero."""
    return year_table.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("n"))


def vendors_in_range(year_table: DataFrame, lo: str = "2024-03-01", hi: str = "2024-03-15",
                     date_col: str | None = None) -> DataFrame:
    """Distinct vendors with a drop-off in [lo, hi] (inclusive; a date bound means midnight).

    When the table carries a drop-off date column, a date predicate is added
    beside the timestamp one so that files and row groups outside the range
    are skipped; it never replaces the exact bound.
    """
    df = year_table
    if date_col and date_col in df.columns:
        df = df.where(F.col(date_col).between(F.lit(lo[:10]).cast("date"), F.lit(hi[:10]).cast("date")))
    return filter_between(df, "tpep_dropoff_datetime", lo, hi).select("VendorID").distinct()


def surcharge_totals_by_month(year_table: DataFrame) -> DataFrame:
    """Per pickup month: trips and the sums of the three yellow surcharges."""
    return (year_table.groupBy(month_text("tpep_pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("congestion_surcharge").alias("congestion"),
                 F.sum("Airport_fee").alias("airport"),
                 F.sum("cbd_congestion_fee").alias("cbd")))


def longest_trips_top_k(year_table: DataFrame, k: int = 10) -> DataFrame:
    """The k longest trips by whole-second duration; ties by pickup time, then zones.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition, so no global sort of the year happens.
    """
    d = year_table.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                          "DOLocationID", "VendorID",
                          duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
                          .alias("duration_seconds"))
    top = d.orderBy(F.col("duration_seconds").desc(), F.col("tpep_pickup_datetime").asc(),
                    F.col("PULocationID").asc(), F.col("DOLocationID").asc()).limit(k)
    # A k-row frame: numbering it in one partition is bounded by k.
    w = F.row_number().over(Window.orderBy(
        F.col("duration_seconds").desc(), F.col("tpep_pickup_datetime").asc(),
        F.col("PULocationID").asc(), F.col("DOLocationID").asc()))
    return top.select(w.alias("rank"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
                      "PULocationID", "DOLocationID", "VendorID", "duration_seconds")


# -- reference SQL (DuckDB, over the models named in staging.MODEL_CTES) --------

YEAR_ROWS_SQL = "SELECT * FROM year_rows"
LOAD_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS unique_dates,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount,
       round(avg(total_amount), 6) AS avg_amount
FROM year_rows
"""
ZERO_FARE_COUNT_SQL = "SELECT count(*) AS n FROM year_rows WHERE fare_amount = 0"
VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM year_rows
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00'
"""
SURCHARGE_TOTALS_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
       sum(congestion_surcharge) AS congestion, sum(Airport_fee) AS airport, sum(cbd_congestion_fee) AS cbd
FROM year_rows GROUP BY 1
"""
LONGEST_TRIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d DESC, tpep_pickup_datetime, PULocationID, DOLocationID) AS INTEGER) AS rank,
       tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, VendorID, d AS duration_seconds
FROM (SELECT *, epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS d
      FROM year_rows)
ORDER BY rank LIMIT 10
"""
