import datetime as dt

from pyspark.sql import functions as F

from stratum.functions import (blank_to_null, load_date_from_path, normalize_status, parse_strict_timestamp,
                               to_declared_double, to_whole_int)


def test_blank_to_null_keeps_other_whitespace(spark):
    df = spark.createDataFrame([("",), ("   ",), (" P1",), ("\tP1",), (" ",), (None,)], "v string")
    got = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert got == [None, None, " P1", "\tP1", " ", None]


def test_normalize_status_trims_spaces_only(spark):
    df = spark.createDataFrame([(" PENDING ",), ("Cancelled",), (" completed",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_status("s")).collect()]
    assert got == ["pending", "cancelled", " completed", None]


def test_strict_timestamp(spark):
    texts = ["2026-03-20 10:00:00", "2026-3-20 10:00:00", "2026-02-30 10:00:00", "2026-03-20T10:00:00",
             " 2026-03-20 10:00:00", "2026-03-20 10:00:00.5", "2026-03-20", "20/03/2026 10:00",
             "2026-13-01 10:00:00", "2026-03-20 10:00:00+01:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_strict_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 20, 10, 0, 0)
    assert got[1:] == [None] * (len(texts) - 1)


def test_load_date_from_path(spark):
    paths = ["raw/orders/load_date=2026-04-02/a.json", "raw/orders/manual/b.json",
             "raw/orders/load_date=2026-04-02/retry/load_date=2026-03-31/c.json",
             "raw/orders/load_date=2026-04-31/d.json", "raw/load_date=x/load_date=2026-01-05/e.json"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(load_date_from_path("p")).collect()]
    assert got == ["2026-04-02", None, "2026-04-02", "2026-04-31", "2026-01-05"]


def test_numeric_text_conversion(spark):
    texts = ["2", "2.0", "-3", "1.5", "two", "1 pc", "NaN", "1e2", "99999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_whole_int("t"), to_declared_double("t")).collect()
    assert [r[0] for r in rows] == [2, 2, -3, None, None, None, None, 100, None, None]
    assert [r[1] for r in rows][:4] == [2.0, 2.0, -3.0, 1.5]
    assert rows[6][1] is None and rows[7][1] == 100.0
