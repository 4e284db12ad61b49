"""Granule scans, LUT scans, store periods and store round trips."""

import pytest

from flashgrid.operators.regrid import GridSpec, regrid_nearest
from flashgrid.plans.pipeline import PRODUCTS, to_ns, utc
from flashgrid.sources.store import read_corrected, with_period, write_corrected


def test_store_period_granularity(spark):
    t = to_ns(utc(2025, 7, 14, 23, 59, 30)) + 5
    df = spark.createDataFrame([(t,)], "time_ns LONG")
    assert with_period(df, "day").first().period == "20250714"
    assert with_period(df, "hour").first().period == "2025071423"
    assert with_period(df, "minute").first().period == "202507142359"
    with pytest.raises(ValueError):
        with_period(df, "second")


def test_store_round_trip_replaces_only_written_partitions(spark, tmp_path):
    cols = ["product", "period", *PRODUCTS["l2lfl"].columns]
    base = to_ns(utc(2025, 7, 14))
    day = 86_400 * 10**9

    def rows(tag, days):
        return spark.createDataFrame(
            [("l2lfl", None, i, f"g{tag}", base + d * day + i, None, 1.0, 2.0, float(tag), 1, 1.0, 1, 1, 0.5)
             for d in days for i in range(3)],
            "product STRING, period STRING, flash_id LONG, granule_name STRING, time_ns LONG, time TIMESTAMP, "
            "latitude DOUBLE, longitude DOUBLE, radiance DOUBLE, flash_duration INT, flash_footprint DOUBLE, "
            "number_of_groups INT, number_of_events INT, flash_filter_confidence DOUBLE",
        ).transform(with_period).select(*cols)

    store = str(tmp_path / "store")
    write_corrected(rows(1, [0, 1]), store)
    write_corrected(rows(2, [1]), store)
    got = read_corrected(spark, store)
    assert got.schema["period"].dataType.simpleString() == "string"
    by_period = {r.period: r.radiance for r in got.select("period", "radiance").distinct().collect()}
    assert by_period == {"20250714": 1.0, "20250715": 2.0}
    assert read_corrected(spark, store, ["l2lfl"], ["20250715"]).count() == 3


def test_regrid_nearest_fills_uncovered_and_keeps_nulls(spark):
    pts = spark.createDataFrame(
        [(1, 45.0, 5.0, None), (2, 45.05, 5.3, 2.0)], "source_id LONG, lat DOUBLE, lon DOUBLE, v DOUBLE")
    spec = GridSpec(res=0.25, ny=8, nx=8, north=46.0, west=4.5)
    g = {(r.iy, r.ix): (r.covered, r.v) for r in regrid_nearest(pts, ["v"], spec, 20_000.0, fill=-1.0).collect()}
    assert len(g) == 64
    assert g[(3, 1)] == (True, None)
    assert g[(0, 7)] == (False, -1.0)
