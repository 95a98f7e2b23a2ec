"""Column functions and schema helpers on small rows built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, TimestampNTZType

from hackline.functions import (
    decode_codes, duration_hours, micros_to_timestamp, normalise_flag, normalise_name,
    payment_description, surrogate_key, to_integer, to_money, vendor_name,
)
from hackline.sources.files import align_by_name, month_file_names, uppercase_columns, wider_type


def test_epoch_micros_become_wall_clock(spark):
    df = spark.createDataFrame([(0,), (1_709_251_200_123_456,), (None,)], "v bigint")
    got = [r[0] for r in df.select(micros_to_timestamp("v")).collect()]
    assert got == [datetime.datetime(1970, 1, 1), datetime.datetime(2024, 3, 1, 0, 0, 0, 123456), None]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (2.675,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(to_money("v")).collect()]
    assert got[1] == Decimal("-2.50") and got[3] is None and got[4] is None


def test_integer_codes_round_doubles(spark):
    df = spark.createDataFrame([(1.0,), (2.5,), (-2.5,), (None,)], "v double")
    got = [r[0] for r in df.select(to_integer("v", DoubleType())).collect()]
    assert got == [1, 3, -3, None]


def test_decoders(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (6,), (0,), (None,)], "c int")
    rows = df.select(vendor_name("c"), payment_description("c")).collect()
    assert [r[0] for r in rows] == ["Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other",
                                    None, None, None]
    assert [r[1] for r in rows] == ["Credit card", "Cash", "Dispute", "Voided trip", "Empty", "Empty"]
    assert df.select(decode_codes("c", {}, "x")).first()[0] == "x"


def test_flag_and_name_normalisation(spark):
    df = spark.createDataFrame([(" y",), ("N ",), ("n",), ("?",), (None,)], "f string")
    assert [r[0] for r in df.select(normalise_flag("f")).collect()] == ["Y", "N", "N", "?", None]
    names = spark.createDataFrame([("  JFK Airport ",)], "z string")
    assert names.select(normalise_name("z")).first()[0] == "jfk airport"


def test_duration_uses_whole_seconds(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 1, 0, 0, 0, 900000), datetime.datetime(2024, 1, 1, 1, 0, 0, 100000))],
        "a timestamp_ntz, b timestamp_ntz")
    assert df.select(duration_hours("a", "b")).first()[0] == 1.0


def test_surrogate_key_keeps_nulls_apart(spark):
    rows = [(None, 1), (1, None), (None, None), (1, 1)]
    df = spark.createDataFrame(rows, "a int, b int")
    keys = [r[0] for r in df.select(surrogate_key(df, ["a", "b"])).collect()]
    assert len(set(keys)) == 4 and all(len(k) == 32 for k in keys)


def test_uppercase_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], '`"a"` int, b int')
    assert uppercase_columns(df).columns == ["A", "B"]
    with pytest.raises(ValueError):
        uppercase_columns(spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "A"))


def test_type_widening_and_alignment(spark):
    assert wider_type(IntegerType(), LongType()) == LongType()
    assert wider_type(LongType(), DoubleType()) == DoubleType()
    assert wider_type(TimestampNTZType(), StringType()) == StringType()
    old = spark.createDataFrame([(1, 2.0, "f1")], "VendorID int, fare double, source_file string")
    new = spark.createDataFrame([(3, 4.0, 0.75, "f2")], "vendorid bigint, FARE double, cbd double, source_file string")
    out = align_by_name([old, new], ("source_file",))
    assert out.columns == ["VendorID", "fare", "cbd", "source_file"]
    assert out.schema["VendorID"].dataType == LongType()
    assert sorted(out.collect(), key=lambda r: r[0]) == [(1, 2.0, None, "f1"), (3, 4.0, 0.75, "f2")]


def test_year_bounds():
    assert month_file_names("yellow", 2024)[0] == "yellow_tripdata_2024-01.parquet"
    with pytest.raises(ValueError):
        month_file_names("yellow", 1999)
