"""Landed trip files as streams, and the streaming jobs built on them.

Each delivery format is a file stream with its declared schema over an input
of its own: one file, or a folder whose files may have any name. The formats are aligned by name into one
stream, exactly as the batch loader aligns them. Spark's file source keeps a
durable log of the files it has taken, so a restarted query never reads a
file twice, and a file landed again under the same name adds nothing.

Stateful jobs keep their state in the checkpoint folder given to them and are
run with ``availableNow``: process everything that has landed, then stop.
Running totals that are rewritten on every batch (complete mode) go to one
sub-folder per batch; readers take the newest. Appending jobs use the file
sink, whose own log makes each batch's output visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackline.sources.files import align_by_name


#: Spark passes over files much older than the newest one unless told otherwise.
ANY_AGE = "36500d"
BATCH_BYTES = 8 << 30


def landed_files(spark: SparkSession, landing: str, formats: list[tuple[str, str]],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """One stream over every delivery format: ``formats`` is ``[(input, schema DDL), ...]``.

    ``prepare`` runs per format before alignment (for example, turning epoch
    microseconds into timestamps). Each micro-batch takes new files up to about
    ``batch_bytes`` of each format, oldest first, or everything new for None. A
    file counts as new however old it is, and an input may appear later.
    """
    frames = []
    for name, ddl in formats:
        reader = spark.readStream.schema(ddl).option("maxFileAge", ANY_AGE)
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # As a pattern, the path may have no match yet.
        df = reader.parquet(f"{landing.rstrip('/')}/[{name[0]}]{name[1:]}")
        frames.append(prepare(df) if prepare else df)
    return align_by_name(frames, ("source_file",))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, spark: SparkSession, settings: dict[str, str] | None = None) -> None:
    """Process what has landed, with ``settings`` of the session for this query only."""
    settings = settings or {}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if query.exception() is not None:
        raise query.exception()


def running_totals(totals: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep a streaming aggregate up to date in ``out_dir``; returns the newest totals.

    Every micro-batch writes the full current totals to ``out_dir/batch=<id>``.
    A batch replayed after a failure rewrites its own folder, so replays
    never double count; the state itself lives in ``checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint), totals.sparkSession)
    return newest_totals(totals.sparkSession, out_dir)


def newest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals written by the latest batch under ``out_dir``."""
    stored = spark.read.parquet(out_dir)
    newest = stored.agg(F.max("batch")).first()[0]  # folder names answer this
    return stored.where(F.col("batch") == newest).drop("batch")


def append_to_folder(stream: DataFrame, out_dir: str, checkpoint: str, large_state: bool = False,
                     closing_batch: bool = True) -> DataFrame:
    """Append a stream to Parquet files in ``out_dir`` exactly once; returns what is stored.

    ``large_state`` keeps the state on the executors' disks, for state that grows with the data.
    After the last new file, a batch without rows emits what the watermark has closed and clears the state.
    Where that emits nothing, as for inner joins, without ``closing_batch`` the state is cleared when new files come.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB} if large_state else {}
    if not closing_batch:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    _run(stream.writeStream.outputMode("append").format("parquet")
         .option("path", out_dir).option("checkpointLocation", checkpoint), stream.sparkSession, settings)
    return stream.sparkSession.read.parquet(out_dir)


def load_new_files(spark: SparkSession, src: str, dst: str, schema: str, checkpoint: str) -> DataFrame:
    """Append the rows of every Parquet file landed in ``src`` to ``dst``, each file once.

    The file source's log in ``checkpoint`` remembers which files were taken,
    so a rerun after new files land adds only those, and a rerun with nothing
    new adds nothing. Returns everything stored in ``dst``.
    """
    stream = (spark.readStream.schema(schema)
              .option("pathGlobFilter", "*.parquet")
              .parquet(src)
              .withColumn("source_file", F.col("_metadata.file_name")))
    return append_to_folder(stream, dst, checkpoint)


# -- the streaming jobs --------------------------------------------------------

def trip_counts_by_hour(staged: DataFrame) -> DataFrame:
    """Staged trips per service and pickup hour; nothing is dropped for lateness."""
    hour = F.date_trunc("hour", F.col("pickup_datetime")).cast("timestamp_ntz")
    return staged.groupBy("service_type", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))


def within_file_month(raw: DataFrame, pickup: str) -> DataFrame:
    """Rows picked up before the month after their file's month ends.

    A pickup dated years ahead is an error of the meter's clock. Left in, it
    would move the watermark past every real trip still to come.
    """
    month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")), "yyyy-MM-dd")
    known = F.col("source_file").rlike(r"\d{4}-\d{2}")
    return raw.where(~F.coalesce(known, F.lit(False)) | (F.col(pickup) < F.add_months(F.when(known, month), 2)))


def windowed_counts(staged: DataFrame, lateness: str = "3 days", width: str = "1 hour") -> DataFrame:
    """Pickups per zone and hour window, each window closed once the watermark passes it.

    Rows that arrive after their window closed are dropped, so state holds only
    the open windows. Monthly files bring trips up to three days late. Pass
    the rows through ``within_file_month`` first, as the watermark follows the greatest pickup seen.
    """
    # Watermarks need an instant; with the session pinned to UTC the wall-clock
    # pickup converts to one without shifting.
    event = F.col("pickup_datetime").cast("timestamp")
    w = F.window(F.col("_event_time"), width)
    return (staged.withColumn("_event_time", event)
            .withWatermark("_event_time", lateness)
            .groupBy(w.alias("w"), "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "pickup_location_id", "trips"))


def first_of_each_key(staged: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Each key's first arriving row; the keys already emitted are the checkpointed state."""
    return staged.dropDuplicates(keys).select(*cols)


def quality_counts(raw: DataFrame, accepted_vendors: list[int], accepted_payments: list[int]) -> DataFrame:
    """Per landed file: rows and the rows breaking each data rule."""
    v, p, fare = F.col("vendor_id"), F.col("payment_type"), F.col("fare_amount")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("no_vendor"),
        F.count_if(v.isNotNull() & ~v.isin(accepted_vendors)).alias("bad_vendor"),
        F.count_if(p.isNotNull() & ~p.isin(accepted_payments)).alias("bad_payment"),
        F.count_if(fare <= 0).alias("nonpositive_fare"))


def busy_periods(staged: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Spells of pickups per vendor and zone in which no two neighbours are more than ``gap`` apart.

    Nothing is dropped for lateness: a late pickup can join two periods into one.
    """
    return (staged.withColumn("_at", F.col("pickup_datetime").cast("timestamp"))
            .groupBy(F.session_window("_at", gap), "vendor_id", "pickup_location_id")
            .agg(F.min("pickup_datetime").alias("period_start"), F.max("pickup_datetime").alias("period_end"),
                 F.count(F.lit(1)).alias("trips")).drop("session_window"))


def paired_reports(green: DataFrame, yellow: DataFrame, keys: list[str]) -> DataFrame:
    """Reports of one trip by both services, from files of the same or neighbouring months.

    Both streams have ``source_file``, whose month is the clock: once both services
    have brought a month, reports of two months before it are forgotten. Files may
    come in any order within a month.
    """
    def side(staged: DataFrame, name: str) -> DataFrame:
        month = F.to_timestamp(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), "yyyy-MM")
        return (staged.select(*(F.col(k).alias(f"{name}_{k}") for k in keys), month.alias(f"{name}_month"),
                              F.col("source_file").alias(f"{name}_file"), F.col("total_amount").alias(f"{name}_total"))
                .withWatermark(f"{name}_month", "32 days"))

    same = [F.col(f"green_{k}") == F.col(f"yellow_{k}") for k in keys]
    near = F.expr("yellow_month BETWEEN green_month - INTERVAL 31 DAYS AND green_month + INTERVAL 31 DAYS")
    return (side(green, "green").join(side(yellow, "yellow"), [*same, near])
            .select(*(F.col(f"green_{k}").alias(k) for k in keys), "green_file", "yellow_file", "green_total", "yellow_total"))


def zone_revenue(staged: DataFrame) -> DataFrame:
    """Trips and summed total amount per pickup zone."""
    return staged.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
