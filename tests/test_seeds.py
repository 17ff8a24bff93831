"""CSV seeds return every value unchanged. All texts are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from marketlens.plans import shop
from marketlens.sources import load_csv_seed, read_seed, write_seed
from marketlens.sources.tables import scan_table

TEXTS = [
    None, "", " ", "  a b  ", "\t", 'say "hi"', '"', '""', ",", "a,b", "\\", "\\N", "a\\", '\\"', "\\n", "line\nbreak", "\r\n", "\r", "\n",
    "%", "%0A", "%25", "%250A", "%5CN", "NULL", "null", "#x", "größer 😀", "﻿", " ", "\x00", "'", "a;b", "-", "0",
]
SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("d", T.DateType()), T.StructField("p", T.DecimalType(10, 2))])


def test_values_come_back_unchanged(spark, scratch):
    rows = [(i, a, TEXTS[-i], None if i % 3 else dt.date(2024, 2, 29), None if i % 5 else Decimal("-0.10")) for i, a in enumerate(TEXTS)]
    rows += [(None, None, None, None, None), (None, "", "", None, None), (7, "x", "y", dt.date(1, 1, 1), Decimal("99999999.99"))] * 2
    write_seed(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/seed")
    got = [tuple(r) for r in read_seed(spark, f"{scratch}/seed", SCHEMA).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_columns_are_matched_by_name(spark, scratch):
    columns = ["p", "b", "extra", "n", "d", "a"]
    rows = spark.createDataFrame([(1, "left", "right", None, Decimal("2.50"))], SCHEMA).selectExpr("*", "'e' AS extra")
    write_seed(rows.select(*columns), f"{scratch}/seed")
    assert [tuple(r) for r in read_seed(spark, f"{scratch}/seed", SCHEMA).collect()] == [(1, "left", "right", None, Decimal("2.50"))]


@pytest.mark.parametrize("text", ["n,a\nx,1\n", "n,a\n1\n", "n,a\n1,2,3\n", "n,b\n1,2\n", "n,a\n1.5,1\n"])
def test_malformed_files_stop_the_load(spark, scratch, text):
    with open(os.path.join(scratch, "bad.csv"), "w") as f:
        f.write(text)
    with pytest.raises(Exception):
        read_seed(spark, os.path.join(scratch, "bad.csv"), T.StructType(SCHEMA.fields[:2])).collect()


def test_foreign_seeds_may_hold_line_breaks(spark, scratch):
    with open(os.path.join(scratch, "notes.csv"), "w") as f:
        f.write('n,a\n1,"two\nlines"\n2,one\n')
    rows = load_csv_seed(spark, os.path.join(scratch, "notes.csv"), T.StructType(SCHEMA.fields[:2])).collect()
    assert [tuple(r) for r in rows] == [(1, "two\nlines"), (2, "one")]


def test_marts_from_seeds_equal_marts_from_tables(spark, scratch, odd):
    for table in shop.SEED_TABLES:
        names = shop.seed_schema(table).names
        write_seed(scan_table(spark, odd, table).select(*reversed(names)).orderBy(names[-1]), f"{scratch}/{table}")
    got = shop.marts_from_seeds(spark, scratch, f"{scratch}/marts")
    want = shop.mart_rows(shop.run_customer_analytics_mart(spark, odd), shop.run_product_performance_mart(spark, odd))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
