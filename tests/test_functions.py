import pytest
from pyspark.sql import functions as F

from tidyload.functions import NULL_TOKENS, letter_terms, parse_amount, parse_timestamp, parse_whole, without_token


def test_null_tokens_exact(spark):
    vals = list(NULL_TOKENS) + [" NULL", "Null", "  ", "x", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = [r.o for r in df.select(without_token("v").alias("o")).collect()]
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == [" NULL", "Null", "  ", "x", None]


def test_timestamps_strict(spark):
    cases = {
        "2021-07-01 10:11:12": "2021-07-01 10:11:12",
        "2021-07-01": "2021-07-01 00:00:00",
        "2021-07-01 00:00:00": "2021-07-01 00:00:00",
        "2022-02-30 08:15:00": None,
        "2021-07-01 24:00:00": None,
        "14/03/2022 10:00": None,
        "TBD": None,
        "2018": None,
        "2021-07-01 10:11:12+02:00": None,
        "2018-01-02 junk": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (str(r.t) if r.t else None) for r in df.select("v", parse_timestamp("v").alias("t")).collect()}
    assert got == cases
    assert spark.range(1).select(parse_timestamp(F.lit("2021-07-01")).alias("t")).schema["t"].dataType \
        .simpleString() == "timestamp_ntz"


def test_whole_numbers(spark):
    df = spark.createDataFrame([("2",), ("2.0",), ("2.",), ("0",), ("-3",), (None,)], "v string")
    assert [r.n for r in df.select(parse_whole("v", "v").alias("n")).collect()] == [2, 2, 2, 0, -3, None]


@pytest.mark.parametrize("bad", ["2.5", "x", "1e3", " 2"])
def test_whole_numbers_fail_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception, match="not a whole number"):
        df.select(parse_whole("v", "v")).collect()


def test_amounts_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("10.126",), ("10.125",), ("-10.125",), ("5",), ("0.004",), (None,)], "v string")
    got = [str(r.a) if r.a is not None else None for r in df.select(parse_amount("v", "v").alias("a")).collect()]
    assert got == ["10.13", "10.13", "-10.13", "5.00", "0.00", None]
    with pytest.raises(Exception, match="not a decimal amount"):
        spark.createDataFrame([("12,50",)], "v string").select(parse_amount("v", "v")).collect()


def test_letter_terms(spark):
    df = spark.createDataFrame([("Ótimo, NÃO! não 3x😀ok",)], "v string")
    assert df.select(letter_terms("v").alias("t")).first().t == ["ótimo", "não", "não", "x", "ok"]


def test_durations_ignore_the_session_time_zone(spark):
    from tidyload.functions.timestamps import as_utc_instant, micros_between

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 2021-03-14 is a daylight-saving change in New York; wall-clock hours must not shift.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_ntz'2021-03-13 12:00:00' AS a, timestamp_ntz'2021-03-15 12:00:00.5' AS b")
        row = df.select(micros_between("a", "b").alias("d"), as_utc_instant("a").alias("z")).first()
        assert row.d == 48 * 3_600_000_000 + 500_000
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert str(df.select(as_utc_instant("a").alias("z")).first().z) == "2021-03-13 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_closing_line_break_is_not_part_of_a_value(spark):
    from tidyload.functions.numbers import DECIMAL_SHAPE, FLOAT_SHAPE, INTEGER_SHAPE, WHOLE_SHAPE
    from tidyload.functions.timestamps import parse_timestamp

    df = spark.createDataFrame([("2021-07-01\n", "5\n"), ("2021-07-01", "5")], "t string, n string")
    rows = df.select(parse_timestamp("t").isNotNull(), *[F.col("n").rlike(p) for p in (
        WHOLE_SHAPE, DECIMAL_SHAPE, INTEGER_SHAPE, FLOAT_SHAPE)]).collect()
    assert [set(r) for r in rows] == [{False}, {True}]
