"""Request-driven jobs against per-request brute force on the real tables."""

import datetime as dt
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from flashgrid.operators.periods import parse_periods, slice_by_periods
from flashgrid.plans.pipeline import  to_ns, utc

UTC = dt.timezone.utc


def test_many_short_requests_give_each_row_few_candidates(spark):
    start = to_ns(utc(2025, 7, 14))
    minute = 60 * 10**9
    times = spark.range(0, 1440 * minute, 7 * 10**9 + 1).select((F.col("id") + start).alias("time_ns"))
    micros = F.col("id") * (minute // 1000) + start // 1000
    requests = spark.range(1440).select(
        F.col("id").alias("request_id"), F.lit(True).alias("valid"), F.timestamp_micros(micros).alias("start"),
        F.timestamp_micros(micros + minute // 1000).alias("end"))
    everything = parse_periods(spark.createDataFrame([(-1, "10000101..99991231")], "request_id long, period string")).drop("period")
    sliced = slice_by_periods(times, requests.unionByName(everything))
    got = sorted(map(tuple, sliced.select("time_ns", "request_id").collect()))
    assert got == sorted((t.time_ns, k) for t in times.collect() for k in (-1, (t.time_ns - start) // minute))
    # Before the exact test, a row meets the requests that share one of its buckets.
    bits = int(minute - 1).bit_length()
    shared = [(start + k * minute >> bits, start + (k + 1) * minute - 1 >> bits) for k in range(1440)]
    per_bucket = Counter(b for pair in shared for b in set(pair))
    assert max(per_bucket.values()) + 1 <= 10
