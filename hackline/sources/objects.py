"""Rows kept as self-describing objects, so that a table need not know the columns of its files.

Each row of a delivery becomes one VARIANT value with every field under its stored
name and with its own type. Files with new, missing or retyped columns go into the
same table, and typed columns are taken out when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hackline.functions.time import micros_to_timestamp


def row_to_object(df: DataFrame, leave_out: tuple[str, ...] = ()) -> Column:
    """The whole row as one object; null fields stay fields."""
    return F.to_variant_object(F.struct(*[F.col(f"`{n}`") for n in df.columns if n not in leave_out]))


def field_names(obj: str) -> Column:
    """The names of an object's fields as they were stored, sorted by code point."""
    # No value is needed. Asking for lists makes any other value null, which is far cheaper than to copy it.
    return F.sort_array(F.map_keys(F.try_variant_get(F.col(obj), "$", "map<string,array<boolean>>")))


def _spellings(df: DataFrame, obj: str, names: list[str], known: list[list[str]] | None) -> dict[str, list[str]]:
    """How the objects spell each of ``names``, by its lower-case form."""
    if known is None:
        kinds = df.select(field_names(obj).alias("names")).distinct()
    else:
        kinds = df.sparkSession.createDataFrame([(k,) for k in known], "names array<string>")
    lower = F.transform("names", F.lower)
    clash = F.raise_error(F.concat(F.lit("field names differ in case only: "), F.array_join("names", ", "))).cast("array<string>")
    single = F.when(F.size(F.array_distinct(lower)) < F.size(lower), clash).otherwise(F.col("names"))
    found: dict[str, list[str]] = {}
    for lowered, name in (kinds.select(F.explode(single).alias("name")).select(F.lower("name").alias("lower"), "name")
                          .where(F.col("lower").isin([n.lower() for n in names])).distinct().sort("name").collect()):
        found.setdefault(lowered, []).append(name)
    return found


def _field(obj: str, name: str, kind: str) -> Column:
    quote = '"' if "'" in name else "'"
    return F.variant_get(F.col(obj), f"$[{quote}{name}{quote}]", kind)


def read_fields(df: DataFrame, obj: str, schema: str, keep: tuple[str, ...] = (), known: list[list[str]] | None = None) -> DataFrame:
    """The ``keep`` columns, then the fields that ``schema`` declares, found by name ignoring case.

    A field that an object lacks is null. Where a timestamp is asked for, whole
    numbers count as epoch microseconds. Two fields of one object whose names
    differ in case only make the read fail. The names in use are looked up once, in all
    objects unless ``known`` lists the field names of each kind of object, so that each
    field is then taken by its own name and no other is touched.
    """
    fields = StructType.fromDDL(schema)
    spelled = _spellings(df, obj, fields.names, known)
    kinds = {f.name.lower(): f.dataType.simpleString() for f in fields}
    # What a time is stored as has to be seen before it is read; all else is read at once.
    first = {n: "variant" if kind == "timestamp_ntz" else kind for n, kind in kinds.items()}
    values = {f"_value_{n}": F.coalesce(*(_field(obj, s, kind) for s in spelled.get(n, [])), F.lit(None).cast(kind))
              for n, kind in first.items()}
    rows = df.select(*keep, *(value.alias(name) for name, value in values.items()))

    def typed(name: str, kind: str) -> Column:
        value = F.col(f"`_value_{name.lower()}`")
        if kind != "timestamp_ntz":
            return value
        whole = F.schema_of_variant(value) == "BIGINT"
        return F.when(whole, micros_to_timestamp(F.try_variant_get(value, "$", "bigint"))).otherwise(
            F.variant_get(F.when(~whole, value), "$", kind))

    return rows.select(*keep, *(typed(f.name, f.dataType.simpleString()).alias(f.name) for f in fields))
