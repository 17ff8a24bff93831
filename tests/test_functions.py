import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import columns as c
from marketlens.sources import epoch_seconds, load_csv_seed, scan_time_range, scan_trailing_window


def test_ratio_rounded_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 3), (1, 3), (5, 0), (None, 2), (15, 100000)], "n long, d long")
    got = [r.v for r in df.select(c.ratio_rounded("n", "d", 4).alias("v")).collect()]
    assert got == [0.125, -0.125, 1.0, 0.3333, None, None, 0.0002]
    got = [r.v for r in df.select(c.ratio_rounded("n", "d", 4, then_divide_by=100).alias("v")).collect()]
    assert got[0] == pytest.approx(0.00125)


def test_epoch_helpers(spark):
    assert epoch_seconds("2025-04-23") == 1745366400
    assert epoch_seconds("2025-04-23 23:59:59") == 1745452799
    df = spark.createDataFrame([(1745452799,), (1745366400,), (1745366399,)], "t long")
    assert [r.d for r in df.select(c.epoch_day("t").alias("d")).collect()] == [
        dt.date(2025, 4, 23), dt.date(2025, 4, 23), dt.date(2025, 4, 22)]
    assert df.select(c.date_to_epoch("2025-04-23 00:00:00").alias("e")).first().e == 1745366400


def test_strings_arrays_and_maps(spark):
    df = spark.createDataFrame([("a_b_c", ["x", None]), ("abc", ["y"]), (None, None)], "s string, a array<string>")
    rows = df.select(
        c.str_count_char("s", "_").alias("n"),
        c.str_split_first("s", "_").alias("first"),
        c.map_lookup("s", {"abc": "ABC"}).alias("m"),
        c.array_has("a", "y").alias("has"),
        c.has_null_element("a").alias("null_el"),
        c.array_term_count("a").alias("size"),
        c.str_concat(F.col("s"), F.lit("!")).alias("cat"),
    ).collect()
    assert [r.n for r in rows] == [2, 0, None]
    assert [r.first for r in rows] == ["a", "abc", None]
    assert [r.m for r in rows] == ["a_b_c", "ABC", None]
    assert [r.has for r in rows] == [None, True, None]
    assert [r.null_el for r in rows][:2] == [True, False]
    assert [r.cat for r in rows] == ["a_b_c!", "abc!", None]


def test_time_range_scans(spark):
    df = spark.createDataFrame([(d,) for d in ["2023-08-20", "2023-08-21", "2023-08-27", "2023-08-28"]], "day string")
    days = lambda out: [r.day for r in out.collect()]
    assert days(scan_time_range(df, "day", "2023-08-21", "2023-08-28", "left")) == ["2023-08-21", "2023-08-27"]
    assert days(scan_time_range(df, "day", "2023-08-21", "2023-08-28", "both")) == ["2023-08-21", "2023-08-27", "2023-08-28"]
    assert days(scan_time_range(df, "day", None, "2023-08-21", "neither")) == ["2023-08-20"]
    dates = spark.createDataFrame([(dt.date(2024, 10, 29),), (dt.date(2024, 10, 30),)], "date date")
    assert [r.date for r in scan_trailing_window(dates, "date", 6, "2025-04-30").collect()] == [dt.date(2024, 10, 30)]


def test_csv_seed_loads_typed_and_fails_fast(spark, scratch):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("price", T.DecimalType(10, 2))])
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        f.write("id,price\n1,49.00\n2,149.5\n")
    rows = load_csv_seed(spark, good, schema).collect()
    assert [(r.id, r.price) for r in rows] == [(1, Decimal("49.00")), (2, Decimal("149.50"))]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("id,price\nx,1\n")
    swapped = os.path.join(scratch, "swapped.csv")
    with open(swapped, "w") as f:
        f.write("price,id\n1,2\n")
    for path in (bad, swapped):
        with pytest.raises(Exception):
            load_csv_seed(spark, path, schema).collect()


def test_date_math_and_null_helpers(spark):
    df = spark.createDataFrame(
        [("2023-08-20 10:00:00", dt.date(2023, 8, 20), 0.00015, 1.0, 0.0, ["a", "b"], "7")],
        "h string, d date, x double, a double, b double, w array<string>, s string")
    r = df.select(
        c.date_parse("h", "yyyy-MM-dd HH:mm:ss").alias("ts"),
        c.date_truncate("d", "week").alias("week"),
        c.date_truncate("d", "month").alias("month"),
        c.date_truncate("d", "day").alias("day"),
        c.date_offset("2025-04-30", 6).alias("since"),
        c.math_round("x", 4).alias("r"),
        c.math_safe_divide("a", "b").alias("q"),
        c.null_coalesce(F.lit(None).cast("int"), 0).alias("z"),
        c.array_join_terms("w", " OR ").alias("j"),
        c.literal_array(["x", "y"]).alias("lit"),
        c.try_bigint("s").alias("n"),
    ).first()
    assert r.ts == dt.datetime(2023, 8, 20, 10, 0)
    assert (r.week, r.month, r.day) == (dt.date(2023, 8, 14), dt.date(2023, 8, 1), dt.date(2023, 8, 20))
    assert r.since == dt.date(2024, 10, 30)
    assert r.r == 0.0002 and r.q is None and r.z == 0
    assert r.j == "a OR b" and r.lit == ["x", "y"] and r.n == 7


def test_scan_table_from_folder_and_catalog(spark, sf001):
    from marketlens.plans import shop
    from marketlens.sources import scan_table

    orders = scan_table(spark, sf001, "shop_orders")
    orders.createOrReplaceTempView("shop_orders")
    from_catalog = scan_table(spark, "table:", "shop_orders")
    assert from_catalog.schema == orders.schema and from_catalog.count() == orders.count()
    # a whole job runs against catalog tables the same way
    a = sorted(tuple(r) for r in shop.run_unexpected_order_status(spark, "table:").collect())
    b = sorted(tuple(r) for r in shop.run_unexpected_order_status(spark, sf001).collect())
    assert a == b
