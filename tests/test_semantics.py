"""Edge cases of times, periods, month brackets, cell lookup, bins and filters, on rows built here."""

import datetime as dt
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashgrid.functions import date_of_ns, hour_of_ns, ns_to_timestamp, period_key
from flashgrid.operators.aggregate import Bins, grid_totals
from flashgrid.operators.correction import travel_time_ns
from flashgrid.operators.filters import filter_detector_box, filter_latlon_box, filter_period
from flashgrid.operators.lut import month_bracket
from flashgrid.operators.periods import parse_periods, slice_by_periods
from flashgrid.operators.products import event_time_from_frames
from flashgrid.operators.regrid import GridSpec
from flashgrid.plans.pipeline import to_ns, utc

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_period_tokens(spark):
    rows = [
        (1, "20241231"), (2, "2025032515"), (3, "202503251545"), (4, "20250304103308"),
        (5, "20250304..20250305"), (6, "20250304..2025030412"), (7, "2025030"), (8, "20250230"),
        (9, "20250305..20250304"), (10, None), (11, ""), (12, " 20250304"), (13, "2025030424"),
        (14, "20250304..2025030412..20250305"), (15, "２０２５０３０４"), (16, "20250304.."), (17, "20250715..2025071512"),
    ]
    df = spark.createDataFrame(rows, "request_id INT, period STRING")
    got = {r.request_id: r for r in parse_periods(df).collect()}

    def span(i):
        r = got[i]
        return (r.valid, r.start and r.start.replace(tzinfo=UTC), r.end and r.end.replace(tzinfo=UTC))

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert span(1) == (True, _ts(2024, 12, 31), _ts(2025, 1, 1))
    assert span(2) == (True, _ts(2025, 3, 25, 15), _ts(2025, 3, 25, 16))
    assert span(3) == (True, _ts(2025, 3, 25, 15, 45), _ts(2025, 3, 25, 15, 46))
    assert span(4) == (True, _ts(2025, 3, 4, 10, 33, 8), _ts(2025, 3, 4, 10, 33, 9))
    assert span(5) == (True, _ts(2025, 3, 4), _ts(2025, 3, 5))
    assert span(6) == (True, _ts(2025, 3, 4), _ts(2025, 3, 4, 12))
    assert span(9) == (True, _ts(2025, 3, 5), _ts(2025, 3, 4))  # inverted: kept, matches nothing
    assert span(17) == (True, _ts(2025, 7, 15), _ts(2025, 7, 15, 12))
    for bad in (7, 8, 10, 11, 12, 13, 14, 15, 16):
        assert span(bad) == (False, None, None), bad


def test_period_parsing_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1, "2025071512")], "request_id INT, period STRING")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = parse_periods(df).select(F.unix_micros("start").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.s == to_ns(_ts(2025, 7, 15, 12)) // 1000


@pytest.mark.parametrize("wrap", ["calendar", "legacy"])
def test_month_bracket(spark, wrap):
    dates = [dt.date(2025, 3, 25), dt.date(2024, 3, 1), dt.date(2025, 1, 1), dt.date(2024, 1, 1),
             dt.date(2025, 12, 31), dt.date(2025, 7, 14), dt.date(2025, 7, 16), dt.date(2025, 3, 15)]
    df = spark.createDataFrame([(d,) for d in dates], "date DATE")
    got = {r.date: (r.month1, r.month2, r.elapsed_days, r.span_days) for r in month_bracket(df, "date", wrap).collect()}
    assert got[dt.date(2025, 3, 25)] == (3, 4, 10, 31)
    assert got[dt.date(2024, 3, 1)] == (2, 3, 15, 29)
    assert got[dt.date(2025, 7, 14)] == (6, 7, 29, 30)
    assert got[dt.date(2025, 7, 16)] == (7, 8, 1, 31)
    assert got[dt.date(2025, 3, 15)] == (3, 3, 0, 0)
    if wrap == "calendar":
        assert got[dt.date(2025, 1, 1)] == (12, 1, 17, 31)
        assert got[dt.date(2025, 12, 31)] == (12, 1, 16, 31)
    else:
        assert got[dt.date(2025, 1, 1)] == (12, 1, -348, -334)
        assert got[dt.date(2024, 1, 1)] == (12, 1, -349, -335)
        assert got[dt.date(2025, 12, 31)] == (12, 1, 16, -334)


def test_nearest_label(spark):
    spec = GridSpec()
    rows = [(0.0, 0.0), (-0.0625, -0.0625), (0.0625, 0.0625), (-90.0, 120.0), (None, 0.0), (float("nan"), 1.0),
            (89.99, -179.0)]
    df = spark.createDataFrame(rows, "lat DOUBLE, lon DOUBLE")
    iy, ix = spec.nearest_label(F.col("lat"), F.col("lon"))
    got = [(r.iy, r.ix) for r in df.select(iy.alias("iy"), ix.alias("ix")).collect()]
    assert got == [(720, 720), (720, 720), (719, 721), (1439, 1439), (None, None), (None, None), (0, 0)]


def test_time_expressions(spark):
    raw = to_ns(_ts(2025, 7, 14, 0, 0, 0)) + 50_000_000
    df = spark.createDataFrame([(raw, 119.2578125, 1_700_000_000_000_000_000 + 0, 0)],
                               "t LONG, ms DOUBLE, start LONG, idx INT")
    r = df.select(
        (F.col("t") - travel_time_ns(F.lit(120.0))).alias("corrected"),
        travel_time_ns(F.col("ms")).alias("travel"),
        event_time_from_frames("start", "idx").alias("frame_end"),
    ).first()
    assert r.travel == 119_257_812
    assert r.frame_end == 1_700_000_000_000_000_000 + 1_000_000
    day = spark.createDataFrame([(r.corrected,)], "t LONG").select(
        date_of_ns("t").alias("d"), period_key("t").alias("p"), hour_of_ns("t").alias("h"),
        ns_to_timestamp("t").alias("ts")).first()
    assert day.d == dt.date(2025, 7, 13) and day.p == "20250713" and day.h == 23


def test_ns_to_timestamp_floors_to_microseconds(spark):
    t = to_ns(_ts(2025, 7, 14, 12, 0, 0)) + 123_456_789
    r = spark.createDataFrame([(t,)], "t LONG").select(F.unix_micros(ns_to_timestamp("t")).alias("u")).first()
    assert r.u == (t - 789) // 1000


def test_filter_latlon_box(spark):
    df = spark.createDataFrame([(10.0, 15.0), (10.01, 0.0), (None, 0.0), (float("nan"), 1.0), (-5.0, -10.0)],
                               "latitude DOUBLE, longitude DOUBLE")
    got = [(r.latitude, r.longitude) for r in filter_latlon_box(df, (10.0, -5.0, -10.0, 15.0)).collect()]
    assert got == [(10.0, 15.0), (-5.0, -10.0)]
    assert filter_latlon_box(df, (10.0, -5.0, 15.0, -10.0)).count() == 0


def test_filter_detector_box_and_period(spark):
    df = spark.createDataFrame([(600, 400, 5), (620, 430, 10), (599, 410, None), (610, 431, 7)],
                               "central_pixel_detector_row INT, central_pixel_detector_column INT, time_ns LONG")
    assert filter_detector_box(df, (600, 620, 400, 430)).count() == 2
    assert [r.time_ns for r in filter_period(df, 5, 10).collect()] == [5, 7]


def test_grid_totals_bins(spark):
    rows = [(85.0, 85.0), (-85.0, -85.0), (0.0, 0.0), (85.01, 0.0), (None, 1.0), (float("nan"), 2.0)]
    df = spark.createDataFrame(rows, "latitude DOUBLE, longitude DOUBLE")
    sparse = {(r.latitude, r.longitude): r.total for r in grid_totals(df, dense=False).collect()}
    assert sparse == {(84.5, 84.5): 1, (-84.5, -84.5): 1, (0.5, 0.5): 1}
    dense = grid_totals(df)
    assert dense.count() == 28_900 and dense.agg(F.sum("total")).first()[0] == 3
    empty = grid_totals(df.limit(0))
    assert empty.count() == 28_900 and empty.agg(F.sum("total")).first()[0] == 0
    overshoot = grid_totals(spark.createDataFrame([(11.0, 0.5)], "latitude DOUBLE, longitude DOUBLE"),
                            lat_bins=Bins(0.0, 10.0, 3.0), lon_bins=Bins(0.0, 1.0, 1.0), dense=False).first()
    assert overshoot.latitude == 10.5


def test_bins_match_numpy_histogram(spark):
    import numpy as np

    for lo, hi, reso in ((0.0, 1.0, 0.1), (-85.0, 85.0, 1.0), (0.0, 10.0, 3.0), (-1.0, 2.0, 0.3)):
        b = Bins(lo, hi, reso)
        edges = np.arange(lo, hi + reso, reso)
        xs = sorted(set([float(e) for e in edges] + [float(x) for x in np.linspace(lo - 0.5, edges[-1] + 0.5, 97)]))
        df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
        got = [r.k for r in df.select(b.index(F.col("x")).alias("k")).collect()]
        for x, k in zip(xs, got):
            counts, _ = np.histogram([x], bins=edges)
            want = int(np.argmax(counts)) if counts.sum() else None
            assert k == want, (lo, hi, reso, x, k, want)


def test_slice_by_periods_overlaps_and_bounds(spark):
    day = to_ns(_ts(2025, 7, 15))
    rows = spark.createDataFrame([(1, day - 1), (2, day), (3, day + 12 * 3600 * 10**9), (4, None)], "id INT, time_ns LONG")
    req = parse_periods(spark.createDataFrame(
        [(1, "20250715"), (2, "2025071512"), (3, "20250716..20250715"), (4, "bad"), (5, "20250714..20250716"),
         (6, "20250715..99991231"), (7, "00010101..00010103"), (8, "99991231")],
        "request_id INT, period STRING"))
    got = sorted((r.request_id, r.id) for r in slice_by_periods(rows, req).collect())
    assert got == [(1, 2), (1, 3), (2, 3), (5, 1), (5, 2), (5, 3), (6, 2), (6, 3)]


def test_to_ns_matches_spark(spark):
    t = utc(2025, 7, 14, 1, 2, 3)
    r = spark.createDataFrame([(t,)], T.StructType([T.StructField("t", T.TimestampType())])).select(
        F.unix_micros("t").alias("u")).first()
    assert r.u * 1000 == to_ns(t)
