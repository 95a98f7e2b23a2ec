"""Table lifecycle on plain Parquet and the session catalog.

Every write goes to a new, never-reused data directory; the catalog entry is
then pointed at it. That gives replace, undrop and zero-copy clone without a
table format:

* replace: write a new directory, then re-point (or drop and re-create) the entry;
* drop: remove the catalog entry only, the files stay and can be restored;
* replace partitions: write a new directory for some partitions and point those at it;
* clone: a view of the source's files; it refuses inserts, and replacing it
  writes a new directory for it, so the source is never touched.

A table's version is the directory that holds its rows. Once partitions were
replaced or removed, its rows lie in several directories, and the version is
a small stored record of each partition's folder instead.

Limits: one writer per table; drop-and-create is not atomic; superseded directories are left in place.
"""

from __future__ import annotations

import logging
import os
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hackline.session import warehouse_dir

_LOG = logging.getLogger(__name__)
#: How the name of a record of partition folders ends, and the table property that names a version.
_RECORD = ".partitions"
_VERSION = "hackline.version"
#: A task writes the files of so many partitions side by side. Only rows of further partitions are sorted first.
OPEN_PARTITIONS = 16
#: The folder name of rows without a partition value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _split(name: str) -> tuple[str, str]:
    if "." in name:
        db, table = name.split(".", 1)
        return db, table
    return "default", name


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace (database) if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def source_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Resolve ``namespace.name``, creating the namespace when needed."""
    ensure_namespace(spark, namespace)
    return spark.table(f"`{namespace}`.`{name}`")


def list_columns(df: DataFrame) -> list[str]:
    return list(df.columns)


def table_version(spark: SparkSession, name: str) -> str:
    """What ``register_table`` needs to show the table as it is now: its data directory or partition record."""
    db, table = _split(name)
    for r in spark.sql(f"SHOW TBLPROPERTIES `{db}`.`{table}`").collect():
        if r["key"] == _VERSION:
            return r["value"]
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{table}`").collect():
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def table_location(spark: SparkSession, name: str) -> str:
    """The one directory that holds all rows of a table."""
    version = table_version(spark, name)
    if version.endswith(_RECORD):
        raise ValueError(f"the partitions of table {name} lie in several directories")
    return version


def table_exists(spark: SparkSession, name: str) -> bool:
    db, table = _split(name)
    return spark.catalog.tableExists(f"`{db}`.`{table}`")


def new_data_dir(spark: SparkSession, name: str) -> str:
    db, table = _split(name)
    return f"{warehouse_dir(spark)}/{db}.db/{table}/{uuid.uuid4().hex}"


def _kind(spark: SparkSession, name: str) -> str | None:
    db, table = _split(name)
    return spark.catalog.getTable(f"`{db}`.`{table}`").tableType if table_exists(spark, name) else None


def _is_view(spark: SparkSession, name: str) -> bool:
    return _kind(spark, name) == "VIEW"


def _drop_entry(spark: SparkSession, name: str) -> None:
    """Remove a catalog entry whose files stay. Spark would delete those of a managed table, so it is refused."""
    db, table = _split(name)
    kind = _kind(spark, name)
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its rows")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS `{db}`.`{table}`")


# -- versions ------------------------------------------------------------------

def _folders(spark: SparkSession, version: str) -> tuple[str, dict[str, str]]:
    """A version's main directory, and the folder of each partition (``column=value``) it has."""
    if version.endswith(_RECORD):
        record = {r["partition"]: r["folder"] for r in spark.read.parquet(version).collect()}
        return record.pop(""), record
    folders = {os.path.dirname(f) for f in spark.read.parquet(version).inputFiles()}
    return version, {os.path.basename(f): f for f in folders if "=" in os.path.basename(f)}


def _write_record(spark: SparkSession, name: str, main: str, folders: dict[str, str]) -> str:
    """Store which folder each partition has; returns the new version. There is one row for each partition."""
    version = new_data_dir(spark, name) + _RECORD
    spark.createDataFrame([("", main), *folders.items()], "partition string, folder string").coalesce(1).write.parquet(version)
    return version


def _partition(spec: str) -> str:
    column, value = spec.split("=", 1)
    if not re.fullmatch(r"[\w.-]+", value):
        raise ValueError(f"partition value {value} needs escaping")
    return f"PARTITION (`{column}` = {'NULL' if value == _NO_VALUE else repr(value)})"


def register_table(spark: SparkSession, name: str, version: str) -> None:
    """Make ``name`` show a version (a data directory or partition record), replacing any previous entry."""
    db, table = _split(name)
    ensure_namespace(spark, db)
    recorded = version.endswith(_RECORD)
    main, folders = _folders(spark, version) if recorded else (version, {})
    _drop_entry(spark, name)
    spark.sql(f"CREATE TABLE `{db}`.`{table}` USING parquet LOCATION '{main}'")
    if folders:
        added = " ".join(f"{_partition(spec)} LOCATION '{folder}'" for spec, folder in folders.items())
        spark.sql(f"ALTER TABLE `{db}`.`{table}` ADD {added}")
    if recorded:
        spark.sql(f"ALTER TABLE `{db}`.`{table}` SET TBLPROPERTIES ('{_VERSION}' = '{version}')")
    elif any(c.isPartition for c in spark.catalog.listColumns(f"`{db}`.`{table}`")):
        # Folder partitions are known to the catalog only once recovered.
        spark.sql(f"ALTER TABLE `{db}`.`{table}` RECOVER PARTITIONS")


def _register_clone(spark: SparkSession, name: str, version: str) -> None:
    """Make ``name`` a view of a version's files."""
    db, table = _split(name)
    ensure_namespace(spark, db)
    query = f"SELECT * FROM parquet.`{version}`"
    if version.endswith(_RECORD):
        main, folders = _folders(spark, version)
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(main).columns)
        by_directory: dict[str, list[str]] = {}
        for spec, folder in folders.items():
            by_directory.setdefault(os.path.dirname(folder), []).append(spec)
        parts = [f"SELECT {columns} FROM parquet.`{main}` WHERE false"]
        for directory, specs in by_directory.items():
            column = specs[0].split("=", 1)[0]
            values = ", ".join(repr(spec.split("=", 1)[1]) for spec in specs)
            parts.append(f"SELECT {columns} FROM parquet.`{directory}` "
                         f"WHERE coalesce(string(`{column}`), '{_NO_VALUE}') IN ({values})")
        query = " UNION ALL ".join(parts)
    _drop_entry(spark, name)
    spark.sql(f"CREATE VIEW `{db}`.`{table}` TBLPROPERTIES ('{_VERSION}' = '{version}') AS {query}")


# -- writing -------------------------------------------------------------------

def write_data_dir(df: DataFrame, location: str, partition_by: list[str] | None = None, file_rows: int = 0,
                   in_order: bool = False) -> None:
    """Store ``df`` in a new directory; ``file_rows`` bounds the rows of a file.

    Rows go straight to the files of their partitions, so that no task holds its rows to sort them.
    ``in_order`` says that each task's rows are sorted by partition already; one file is open at a time then.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_PARTITIONS if partition_by and not in_order else 0)
    try:
        writer.parquet(location)
    finally:
        conf.set(name, before)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None, file_rows: int = 0,
                  in_order: bool = False) -> DataFrame:
    """Create or replace table ``name`` from ``df``, as ``write_data_dir`` stores it; returns the stored table."""
    spark = df.sparkSession
    location = new_data_dir(spark, name)
    write_data_dir(df, location, partition_by, file_rows, in_order)
    register_table(spark, name, location)
    return spark.table(name)


def write_partitions(df: DataFrame, name: str, column: str) -> str:
    """Store new partitions for table ``name`` without showing them yet; returns their directory."""
    location = new_data_dir(df.sparkSession, name)
    write_data_dir(df, location, [column])
    return location


def show_partitions(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Point the partitions of ``name`` that ``location`` holds at it; all others keep their files.

    Each partition changes in one catalog step, and the files it had stay in place.
    If a step fails, partitions before it have changed: repeat the call, or register the version from before.
    """
    db, table = _split(name)
    main, folders = _folders(spark, table_version(spark, name))
    _, new = _folders(spark, location)
    version = _write_record(spark, name, main, folders | new)
    for spec, folder in new.items():
        spark.sql(f"ALTER TABLE `{db}`.`{table}` ADD IF NOT EXISTS {_partition(spec)} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE `{db}`.`{table}` {_partition(spec)} SET LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE `{db}`.`{table}` SET TBLPROPERTIES ('{_VERSION}' = '{version}')")
    spark.catalog.refreshTable(f"`{db}`.`{table}`")
    return spark.table(name)


def remove_partitions(spark: SparkSession, name: str, column: str, values: list) -> DataFrame:
    """Take whole partitions out of a table or a clone. Their files stay, for other tables and for a restore."""
    main, folders = _folders(spark, table_version(spark, name))
    gone = {f"{column}={_NO_VALUE if v is None else v}" for v in values}
    version = _write_record(spark, name, main, {spec: f for spec, f in folders.items() if spec not in gone})
    (_register_clone if _is_view(spark, name) else register_table)(spark, name, version)
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a model without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> str | None:
    """Drop the catalog entry; returns the table's version for a later restore."""
    if not table_exists(spark, name):
        if if_exists:
            return None
        raise ValueError(f"table {name} does not exist")
    version = table_version(spark, name)
    _drop_entry(spark, name)
    return version


def restore_table(spark: SparkSession, name: str, version: str) -> int:
    """Bring a dropped table back from its version, without copying; returns its row count."""
    register_table(spark, name, version)
    return spark.table(name).count()


def clone_table(spark: SparkSession, src: str, dst: str, deep: bool = False) -> int:
    """Replace ``dst`` with a copy of ``src``; returns the clone's row count.

    The default clone is a view of the files that hold the source's rows now.
    It copies no data, and rows cannot be inserted into it. ``deep=True`` writes a real copy instead.
    """
    if deep:
        replace_table(spark.table(src), dst)
    else:
        _register_clone(spark, dst, table_version(spark, src))
    return spark.table(dst).count()


@dataclass
class AuditResult:
    published: bool
    candidate_location: str
    preview: list
    profile: dict


def publish_audited(df: DataFrame, name: str, approve, preview_cols: list[str],
                    profile_fn, partition_by: list[str] | None = None) -> AuditResult:
    """Write a candidate, log a preview of 3 rows and its profile, then publish only if approved.

    ``approve`` receives the profile as a dict. A rejection leaves any published
    table of that name unchanged; the candidate directory stays for inspection.
    """
    spark = df.sparkSession
    location = new_data_dir(spark, name + "_candidate")
    write_data_dir(df, location, partition_by)
    stored = spark.read.parquet(location)
    sample = [r.asDict() for r in stored.select(*preview_cols).limit(3).collect()]
    profile = profile_fn(stored).collect()[0].asDict()
    _LOG.info("%s: preview %s, profile %s", name, sample, profile)
    accepted = bool(approve(profile))
    if accepted:
        register_table(spark, name, location)
    return AuditResult(accepted, location, sample, profile)
