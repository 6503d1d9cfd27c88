"""Operator-level behaviour on small rows built by the tests."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tidyload.datasets import ORDERS, STORED
from tidyload.operators import (
    duplicate_count,
    duplicate_rows,
    fill_defaults,
    normalize_missing,
    null_key_rows,
    parse_dates,
    parse_timestamps,
    preview,
    profile_columns,
    table_counts,
)
from tidyload.sources.csv import read_csv
from tidyload.sources.tables import append_catalog, create_tables, read_table


def test_frame_parsers_skip_missing_columns(spark):
    df = spark.createDataFrame([("2021-01-02 03:04:05", "2021-01-02", "x")], "a string, b string, c string")
    out = parse_dates(parse_timestamps(df, ["a", "zz"]), ["b"]).first()
    assert str(out.a) == "2021-01-02 03:04:05" and str(out.b) == "2021-01-02" and out.c == "x"
    fmt = parse_timestamps(spark.createDataFrame([("14/03/2022 10:00",)], "a string"), ["a"], "dd/MM/yyyy HH:mm")
    assert str(fmt.first().a) == "2022-03-14 10:00:00"


def test_missing_values_and_defaults(spark):
    df = spark.createDataFrame([(float("nan"), None, None), (1.5, 2, "t")], "v double, n bigint, s string")
    assert normalize_missing(df, ["v", "s"]).first().v is None
    filled = fill_defaults(df, {"v": 0.0, "n": 0}).collect()
    assert [(r.v, r.n) for r in filled] == [(0.0, 0), (1.5, 2)]
    with pytest.raises(KeyError):
        fill_defaults(df, {"absent": 0})


def test_duplicate_rows_and_counts_with_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5), (None, 6)], "k string, v int")
    rows = sorted(((r.k, r.v, r.copies) for r in duplicate_rows(df, ["k"]).collect()), key=str)
    assert rows == sorted([("a", 1, 2), ("a", 2, 2), (None, 4, 3), (None, 5, 3), (None, 6, 3)], key=str)
    d = duplicate_count(df, ["k"]).first()
    assert (d.row_count, d.distinct_keys, d.surplus_rows, d.null_key_surplus) == (6, 3, 3, 2)
    assert duplicate_count(null_key_rows(df, ["k"]), ["k"]).first().surplus_rows == 2
    assert duplicate_count(df.filter("false"), ["k"]).first().surplus_rows == 0


def test_profile_preview_counts(spark):
    df = spark.createDataFrame([("f", 2, None), ("f", 1, "x")], "source_file string, source_row bigint, t string")
    prof = {r.column_name: (r.ordinal, r.data_type, r.row_count, r.non_null_count)
            for r in profile_columns(df, "t1").collect()}
    assert prof == {"source_file": (1, "string", 2, 2), "source_row": (2, "bigint", 2, 2), "t": (3, "string", 2, 1)}
    assert [r.source_row for r in preview(df, ["source_file", "source_row"], 1).collect()] == [1]
    assert {r.table_name: r.row_count for r in table_counts({"a": df, "b": df.limit(1)}).collect()} == {"a": 2, "b": 1}


def test_csv_type_inference(spark, scratch):
    path = os.path.join(scratch, "x.csv")
    with open(path, "w") as f:
        f.write("i,d,s,e,t\n1,1.5,a,NULL,2021-01-01\n-2,2e3,3,,2021-01-02\nNA,,b,N/A,junk\n")
    df = read_csv(spark, path, {"t": "timestamp_ntz"}, multiline=False, infer_rest=True)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert (types["i"], types["d"], types["s"], types["e"], types["t"]) == ("bigint", "double", "string", "double",
                                                                              "timestamp_ntz")
    rows = df.orderBy("source_seq").collect()
    assert [r.i for r in rows] == [1, -2, None] and math.isclose(rows[1].d, 2000.0) and rows[2].t is None


def test_catalog_tables(spark, scratch):
    db = "tidyload_test_" + os.path.basename(scratch).replace("-", "_")
    names = create_tables(spark, db, list(STORED.values()), location=os.path.join(scratch, "db"))
    assert len(names) == 3
    batch = spark.createDataFrame([("o1", "c1", "delivered")], "order_id string, customer_id string, "
                                  "order_status string").select(
        "*", *[F.lit("2021-01-01 00:00:00").cast("timestamp_ntz").alias(c) for c in ORDERS.column_names[3:]])
    res = append_catalog(batch, f"{db}.orders", ORDERS)
    assert res.written and res.rows == 1
    assert read_table(spark, f"{db}.orders", ["order_id"], catalog=True).collect()[0].order_id == "o1"
    from tidyload.sources.tables import LoadRejected
    with pytest.raises(LoadRejected, match="primary_key"):
        append_catalog(batch, f"{db}.orders", ORDERS)
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_jdbc_created_table_keeps_stored_limits():
    from tidyload.sources.jdbc import column_types

    text = column_types(STORED["reviews"])
    assert "review_id VARCHAR(50)" in text and "review_comment_title VARCHAR(255)" in text
    assert "review_score SMALLINT" in text and "review_creation_date DATE" in text
    assert "payment_value DECIMAL(10,2)" in column_types(STORED["payments"])
