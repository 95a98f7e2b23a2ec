"""Physical layouts of a stored table, and what a range scan reads from them.

A shuffled layout spreads every time range over every file, so a range
filter can skip nothing. A clustered layout range-partitions rows by a
timestamp and sorts each file by it, and also partitions the folder by the
timestamp's date: a range query then prunes whole date folders and, inside
the remaining files, Parquet row groups whose min/max statistics miss the
range. An interleaved layout orders rows by several columns together, so that a
range on each of them skips files.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hackline.functions.time import epoch_seconds
from hackline.sources.tables import replace_table

#: Without a number from the caller, a layout has a file for so many rows, and this many at least. One task sorts the rows of a file.
FILE_ROWS, LEAST_FILES = 1_000_000, 16
#: A layout on several columns has at least about so many files, as each skips only a part of them.
LEAST_CELLS = 256


def files_for(rows: int) -> int:
    """How many files a layout has for so many rows."""
    return max(LEAST_FILES, -(-rows // FILE_ROWS))


def _file_count(df: DataFrame, files: int | None) -> int:
    return files or files_for(df.count())


def write_shuffled(df: DataFrame, name: str, seed: int = 42, files: int | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` in a random, seed-repeatable row order.

    A row's place follows from a hash of the seed and all its columns, however
    the input is split. Rows are dealt to files by that hash and sorted by it inside each file: one shuffle, no sampling pass, and every file covers the whole
    time range, which is the point of this baseline.
    """
    r = F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in df.columns))
    shuffled = (df.withColumn("_order", r)
                .repartition(_file_count(df, files), "_order")
                .sortWithinPartitions("_order")
                .drop("_order"))
    return replace_table(shuffled, name)


def write_clustered(df: DataFrame, name: str, ts_col: str, date_col: str,
                    files: int | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` clustered and sorted by ``ts_col``.

    ``date_col`` (the calendar date of ``ts_col``) is added and used as the
    folder partition. ``repartitionByRange`` samples the timestamp to cut
    ranges of even size, so a hot hour does not make one huge file. Sorting by the
    date first changes no order, but spares the write a second sort by folder.
    """
    clustered = (df.withColumn(date_col, F.to_date(F.col(ts_col)))
                 .repartitionByRange(_file_count(df, files), F.col(ts_col))
                 .sortWithinPartitions(date_col, ts_col))
    return replace_table(clustered, name, partition_by=[date_col], in_order=True)


def _with_places(df: DataFrame, values: dict[str, Column], cuts: dict[str, list]) -> DataFrame:
    """Add a column for each of ``values``: how many of its ``cuts`` are not greater than it; all of them for null.

    The cuts are searched by halving in compiled code. Comparisons with each cut written out make an expression too
    long for the JVM to compile.
    """
    found = {name: sorted({float(c) for c in cuts[name] or [] if math.isfinite(c)}) for name in values}
    search = Bucketizer(inputCols=[f"{name}_value" for name in values], outputCols=list(values), handleInvalid="keep",
                        splitsArray=[[-math.inf, *(found[name] or [0.0]), math.inf] for name in values])
    placed = search.transform(df.withColumns({f"{name}_value": v.cast("double") for name, v in values.items()}))
    return (placed.withColumns({name: F.least(F.col(name), F.lit(len(found[name]))).cast("int") for name in values})
            .drop(*search.getInputCols()))


def _spots(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """The columns as numbers, whole seconds for times."""
    return {f"_place_{k}": F.col(c) if isinstance(df.schema[c].dataType, NumericType) else epoch_seconds(c) for k, c in enumerate(columns)}


def measure(df: DataFrame, columns: list[str], bits: int = 6) -> Row:
    """What ``write_interleaved`` has to know, found in one pass: the number of ``rows``, and where to cut each column."""
    shares = [k / 2 ** bits for k in range(1, 2 ** bits)]
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *(F.percentile_approx(v, shares, 10_000).alias(name) for name, v in _spots(df, columns).items())).first()


def write_interleaved(df: DataFrame, name: str, columns: list[str], bits: int = 6, measured: Row | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` so that a range on any of ``columns`` skips files.

    Each column is cut into up to 2^bits ranges of about as many rows. The
    bits of a row's range numbers are interleaved (a Z-order curve), and rows are sorted
    by that, so every file holds a small range of every column. Even a value
    that many rows share is spread by the other columns. ``measured`` is what ``measure``
    found with the same ``columns`` and ``bits``, if the caller has it already.
    """
    if measured is None:
        measured = measure(df, columns, bits)
    rows, spots = measured["rows"], _spots(df, columns)
    curve = reduce(Column.bitwiseOR, (F.shiftleft(F.shiftright(c, bit).bitwiseAND(1).cast("bigint"), bit * len(columns) + k)
                                      for k, c in enumerate(spots) for bit in range(bits)))
    ordered = (_with_places(df, spots, measured.asDict()).withColumn("_curve", curve)
               .repartitionByRange(files_for(rows), "_curve", *columns)
               .sortWithinPartitions("_curve", *columns).drop("_curve", *spots))
    return replace_table(ordered, name, file_rows=min(FILE_ROWS, -(-rows // LEAST_CELLS) or 1))


def scan_rows_read(executed: DataFrame) -> int | None:
    """Rows the file scans of an already executed DataFrame produced.

    Read from the SQL metrics of the final physical plan after an action has
    run; ``None`` when the plan exposes no scan metric.
    """
    qe = executed._jdf.queryExecution()
    plan = qe.executedPlan()
    if plan.nodeName().startswith("AdaptiveSparkPlan"):
        plan = plan.finalPhysicalPlan()
    total, found = 0, False
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if "Scan" in name:
            metrics = node.metrics()
            if metrics.contains("numOutputRows"):
                total += int(metrics.apply("numOutputRows").value())
                found = True
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        if name.startswith("AdaptiveSparkPlan"):
            stack.append(node.finalPhysicalPlan())
        elif "QueryStage" in name:
            # Query stages are leaves of the adaptive plan; their subtree is ``plan``.
            stack.append(node.plan())
    return total if found else None
