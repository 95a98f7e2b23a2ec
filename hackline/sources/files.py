"""Reading trip files.

Monthly trip files drift in schema between deliveries: names change case,
integer columns become bigint, doubles become bigint, epoch-microsecond
integers become real timestamps, and new columns appear. Spark's own
``mergeSchema`` rejects several of these changes, so ``load_by_name`` groups
the files by their stored schema (read from the Parquet footers in a
distributed job), scans each group once, aligns columns by name ignoring case,
widens types, and unions the groups. The plan has one branch per distinct
schema, never one per file.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
    ShortType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

#: Monthly file name of a service, e.g. ``yellow_tripdata_2024-03.parquet``.
MONTH_FILE_PATTERN = r"^([a-z]+)_tripdata_(\d{4})-(\d{2})\.parquet$"

FIRST_YEAR, LAST_YEAR = 2000, 2030


def month_file_name(service: str, year: int, month: int) -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}.parquet"


def month_file_names(service: str, year: int, months: Iterable[int] = range(1, 13)) -> list[str]:
    """The monthly file names of one service and year. The year must be 2000-2030."""
    if not FIRST_YEAR <= int(year) <= LAST_YEAR:
        raise ValueError(f"year {year} is outside {FIRST_YEAR}-{LAST_YEAR}")
    return [month_file_name(service, year, m) for m in months]


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parquet with its embedded schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; every column is a string."""
    return spark.read.csv(path, header=True)


def load_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A lookup CSV read with a declared schema; malformed rows and other headers fail the read.

    Texts stay as they are, spaces and line breaks included. A blank field is null, a quoted one (``""``) empty.
    """
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST", enforceSchema=False, multiLine=True,
                          escape='"', lineSep="\n", nullValue="\0", emptyValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


# ---------------------------------------------------------------------------
# Stored schemas of files, read from Parquet footers on the executors.

# The footer reader runs in Python workers; ship this module's functions by
# value so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOOTER_SCHEMA = "path string, position int, column_name string, data_type string"


def _arrow_type_name(t) -> str:
    import pyarrow as pa
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


def _open_footer_schema(path: str):
    import pyarrow.parquet as pq
    from pyarrow import fs
    if path.startswith("file:"):
        local = re.sub(r"^file:(//)?", "", path)
        return pq.read_schema(local)
    uri = re.sub(r"^s3a:", "s3:", path)
    filesystem, inner = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(inner) as handle:
        return pq.read_schema(handle)


def _footer_rows(batches: Iterator) -> Iterator:
    import pandas as pd
    for batch in batches:
        out = []
        for path in batch["path"]:
            schema = _open_footer_schema(path)
            for i, field in enumerate(schema, start=1):
                out.append((path, i, field.name, _arrow_type_name(field.type)))
        yield pd.DataFrame(out, columns=["path", "position", "column_name", "data_type"])


def list_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per Parquet file under ``paths`` (files or folders); contents are not read."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(list(paths))
            .select("path"))


def file_schemas(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Stored columns of every Parquet file: path, 1-based position, name as stored, SQL type.

    Footers are read by the executors, a batch of files per task, so the
    listing scales with the number of files rather than with the driver.
    """
    return list_parquet_files(spark, paths).mapInPandas(_footer_rows, _FOOTER_SCHEMA)


# ---------------------------------------------------------------------------
# Loading by name across drifting schemas.

_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def wider_type(a: DataType, b: DataType) -> DataType:
    """The type both ``a`` and ``b`` widen to without loss of meaning."""
    if a == b:
        return a
    ta, tb = type(a), type(b)
    if ta in _INTEGRAL_RANK and tb in _INTEGRAL_RANK:
        return a if _INTEGRAL_RANK[ta] >= _INTEGRAL_RANK[tb] else b
    numeric = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return DoubleType()
    times = (TimestampType, TimestampNTZType)
    if isinstance(a, times) and isinstance(b, times):
        return TimestampNTZType()
    return StringType()


# Stored schemas already read in this process, keyed by (path, mtime, size):
# a rewritten file gets a new key, so the cache never serves a stale schema.
_FOOTER_CACHE: dict[tuple, tuple] = {}


def _list_files(spark: SparkSession, paths: list[str]) -> list[tuple]:
    """(path, mtime, size) of every Parquet file under ``paths``; contents are not read."""
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true")
               .load(list(paths))
               .select("path", F.col("modificationTime").cast("long").alias("mtime"), "length")
               .collect())
    return sorted((r["path"], r["mtime"], r["length"]) for r in listing)


def _read_footers(spark: SparkSession, missing: list[tuple]) -> dict[str, list]:
    """Each file's stored columns, read by the executors."""
    found: dict[str, list] = {}
    todo = spark.createDataFrame([(p,) for p, _, _ in missing], "path string")
    for r in todo.mapInPandas(_footer_rows, _FOOTER_SCHEMA).collect():
        found.setdefault(r["path"], []).append((r["position"], r["column_name"], r["data_type"]))
    return found


def _group_files_by_schema(spark: SparkSession, files: list[tuple]) -> list[list[str]]:
    missing = [f for f in files if f not in _FOOTER_CACHE]
    if missing:
        found = _read_footers(spark, missing)
        for key in missing:
            _FOOTER_CACHE[key] = tuple(sorted(found.get(key[0], [])))
    groups: dict[tuple, list[str]] = {}
    for key in files:
        groups.setdefault(_FOOTER_CACHE[key], []).append(key[0])
    return list(groups.values())


def _group_paths_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """File paths grouped by identical stored schema, in order of first appearance.

    The listing is a metadata-only scan; footers are read only for files this
    process has not seen in their current version.
    """
    return _group_files_by_schema(spark, _list_files(spark, paths))


def align_by_name(frames: list[DataFrame], last: tuple[str, ...] = ()) -> DataFrame:
    """Union frames matching columns by name ignoring case, widening types.

    The first spelling of a name wins; a column absent from a frame is NULL
    there. Columns named in ``last`` (ignoring case) are moved to the end.
    """
    names: dict[str, str] = {}
    types: dict[str, DataType] = {}
    for df in frames:
        for field in df.schema.fields:
            key = field.name.lower()
            if key not in names:
                names[key] = field.name
                types[key] = field.dataType
            else:
                types[key] = wider_type(types[key], field.dataType)
    tail = [k.lower() for k in last if k.lower() in names]
    names = {**{k: v for k, v in names.items() if k not in tail}, **{k: names[k] for k in tail}}
    out = None
    for df in frames:
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = []
        for key, name in names.items():
            if key in present:
                col = F.col(f"`{present[key]}`")
                if df.schema[present[key]].dataType != types[key]:
                    col = col.cast(types[key])
                cols.append(col.alias(name) if present[key] != name else col)
            else:
                cols.append(F.lit(None).cast(types[key]).alias(name))
        aligned = df.select(*cols)
        out = aligned if out is None else out.unionByName(aligned)
    return out


# Aligned frames already built in this process, keyed by the inputs and the
# listing they were built from; a changed file changes the key. Frames are
# lazy plans, so this keeps no data.
_FRAME_CACHE: dict[tuple, DataFrame] = {}


def load_by_name(spark: SparkSession, paths: str | list[str],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 last: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Load Parquet files whose schemas differ, matching columns by name ignoring case.

    ``prepare`` runs on each schema group before the union, e.g. to turn
    epoch-microsecond integers into timestamps where a group stores them so.
    Columns named in ``last`` end the schema (the delivery's file name, by default).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = _list_files(spark, paths)
    if not files:
        raise FileNotFoundError(f"no Parquet files under {paths}")
    # Only a step that names itself can be told from another; any other is applied anew.
    same = getattr(prepare, "cache_key", None)
    key = (id(spark), tuple(paths), tuple(files), same, last)
    if key not in _FRAME_CACHE or (prepare and same is None):
        frames = []
        for group in _group_files_by_schema(spark, files):
            df = spark.read.parquet(*group)
            frames.append(prepare(df) if prepare else df)
        aligned = align_by_name(frames, last)
        if prepare and same is None:
            return aligned
        _FRAME_CACHE[key] = aligned
    return _FRAME_CACHE[key]


def month_glob(folder: str, service: str, year: int, months: Iterable[int] = range(1, 13)) -> str:
    """One brace glob naming the service's monthly files of ``year`` in ``folder``.

    A glob matches whichever of its members exist, so months that were never
    delivered are skipped rather than failing the read.
    """
    names = month_file_names(service, year, months)
    return f"{folder.rstrip('/')}/{{{','.join(names)}}}"


def scan_months(spark: SparkSession, folder: str, service: str, year: int,
                months: Iterable[int] = range(1, 13),
                prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """A year's monthly files of one service (default all twelve), aligned by name.

    Months absent from ``folder`` are skipped; if none is present the read
    fails. Each row names its monthly file in ``source_file``.
    """
    return load_by_name(spark, month_glob(folder, service, year, months),
                        prepare=_then_source_file(prepare))


def scan_service(spark: SparkSession, folder: str,
                 prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every Parquet file under one service's folder (recursively), aligned by name."""
    return load_by_name(spark, folder, prepare=_then_source_file(prepare))


def _then_source_file(prepare: Callable[[DataFrame], DataFrame] | None):
    def step(df: DataFrame) -> DataFrame:
        return with_source_file(prepare(df) if prepare else df)

    if prepare is None or hasattr(prepare, "cache_key"):
        step.cache_key = ("with_source_file", getattr(prepare, "cache_key", None))
    return step


def infer_schema(spark: SparkSession, paths: str | list[str]) -> StructType:
    """One table schema for many files, as ``load_by_name`` would produce."""
    return load_by_name(spark, paths).schema


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Strip surrounding double quotes from each name and upper-case it.

    Two names that collide after upper-casing are an error.
    """
    new = [n.strip('"').upper() for n in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.toDF(*new)


def with_source_file(df: DataFrame) -> DataFrame:
    """Make sure every row names its monthly file in ``source_file``.

    Rows read straight from monthly files take the file's name; tables that
    already carry the column keep it.
    """
    if any(c.lower() == "source_file" for c in df.columns):
        return df
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def schema_groups(spark: SparkSession, paths: str | list[str]) -> list[DataFrame]:
    """One DataFrame per distinct stored schema among the files, each as stored."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return [spark.read.parquet(*group) for group in _group_paths_by_schema(spark, paths)]
