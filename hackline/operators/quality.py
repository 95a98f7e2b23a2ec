"""Data-quality checks.

Each check returns a DataFrame of violations; no rows means the check passes.
``quality_report`` counts the violations of many checks in one row per check
and grades them by severity. ``warn`` checks never fail a run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackline.functions.time import duration_hours


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return df.where(_c(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(_c(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its row count."""
    return df.where(_c(col).isNotNull() & ~_c(col).isin(values)).groupBy(col).count()


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(_c(col).isNotNull()).join(keys, _c(col) == F.col("_parent_key"), "left_anti")


def check_positive(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """``(id, value)`` rows whose value is zero or negative; NULL passes."""
    return df.where(_c(col) <= 0).select(id_col, col)


def check_freshness(df: DataFrame, ts_col: str, as_of: str, warn_hours: float = 6,
                    error_hours: float = 12) -> DataFrame:
    """Newest timestamp, its age in hours at ``as_of`` and the status it earns."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    age = duration_hours(F.col("newest"), as_of_ts)
    return (df.agg(F.max(ts_col).alias("newest"))
            .select(F.col("newest"), age.alias("age_hours"))
            .withColumn("status", F.when(F.col("age_hours") > error_hours, "error")
                        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass")))


def diff_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows in one frame and not the other (as bags), tagged 'missing' or 'unexpected'."""
    cols = expected.columns
    a = actual.select(*cols)
    missing = expected.exceptAll(a).withColumn("diff", F.lit("missing"))
    unexpected = a.exceptAll(expected).withColumn("diff", F.lit("unexpected"))
    return missing.unionByName(unexpected)


@dataclass
class Check:
    """A named violation query and its severity ('warn' or 'error')."""
    name: str
    violations: DataFrame
    severity: str = "error"
    count_expr: Column | None = None


def quality_report(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """One row per check: test, failures, severity, status ('pass' or the severity).

    Violations that are grouped (one row per offending value) are counted by
    the check's ``count_expr``; others by their row count.
    """
    parts = []
    for check in checks:
        expr = check.count_expr if check.count_expr is not None else F.count(F.lit(1))
        parts.append(check.violations.agg(expr.cast("bigint").alias("failures"))
                     .select(F.lit(check.name).alias("test"),
                             F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures"),
                             F.lit(check.severity).alias("severity")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))


def raise_on_errors(report_rows: list) -> None:
    """Fail the run when an error-severity check has failures."""
    bad = [r["test"] for r in report_rows if r["severity"] == "error" and r["failures"] > 0]
    if bad:
        raise DataQualityError(f"error-severity tests failed: {', '.join(bad)}")


class DataQualityError(RuntimeError):
    pass
