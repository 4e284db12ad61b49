"""Approximate jobs against exact answers computed here, within their stated error bounds."""

import numpy as np

from conftest import data_dir
from flashgrid.plans import audit_jobs, correction_jobs


def test_distinct_flashes_per_cell_within_bound(spark):
    root = data_dir("sf0.1")
    rows = correction_jobs.correct_flashes_to_store(spark, root).select("flash_id", "latitude", "longitude").toPandas()
    rows = rows.dropna()
    rows = rows[(rows.latitude >= -85) & (rows.latitude <= 85) & (rows.longitude >= -85) & (rows.longitude <= 85)]
    ky = np.minimum(np.floor(rows.latitude + 85), 169)
    kx = np.minimum(np.floor(rows.longitude + 85), 169)
    rows = rows.assign(latitude=-85 + ky + 0.5, longitude=-85 + kx + 0.5)
    exact = rows.groupby(["latitude", "longitude"]).agg(total=("flash_id", "size"), distinct=("flash_id", "nunique"))
    got = correction_jobs.approx_distinct_flashes_per_cell(spark, root).toPandas().set_index(["latitude", "longitude"])
    assert set(got.index) == set(exact.index)
    got = got.loc[exact.index]
    assert (got.total.values == exact.total.values).all()
    err = np.abs(got.distinct_flashes.values - exact.distinct.values)
    assert (err <= np.maximum(0.05 * exact.distinct.values, 2)).all()


def test_top_pixels_follow_the_heavy_hitter_rule(spark):
    root = data_dir("sf0.1")
    ev = spark.read.parquet(root + "/flash_events.parquet").select(
        "sector", "central_pixel_detector_row", "central_pixel_detector_column").toPandas()
    n = len(ev)
    counts = ev.groupby(list(ev.columns)).size()
    got = {(r.sector, r.row, r.col): r.approx_rows for r in audit_jobs.approx_top_pixels(spark, root).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, c in got.items():
        assert counts[key] >= 0.005 * n and abs(c - counts[key]) <= 0.005 * n


def test_radiance_quantiles_within_rank_error(spark):
    root = data_dir("sf0.1")
    got = audit_jobs.radiance_quantiles_by_product(spark, root).collect()
    assert len(got) == 9
    for r in got:
        vals = spark.read.parquet(f"{root}/{r.source_table}.parquet").select("radiance").toPandas().radiance
        vals = vals[np.isfinite(vals)].to_numpy()
        assert r.n == len(vals)
        assert r.value in set(vals)
        below = (vals < r.value).sum() / len(vals)
        upto = (vals <= r.value).sum() / len(vals)
        assert below <= r.quantile + 0.01 and upto >= r.quantile - 0.01
