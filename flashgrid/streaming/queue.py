"""The download queue kept up to date as listing rows stream in.

Remote offers and local files meet on their ``(prefix, start_date, counter)`` key.  The
queue's state has one row for each key: whether a local file was seen, which remote names
offered it, and when it was last listed.  Products that are held and haven't been listed for
some time leave the state, so it doesn't grow with the age of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashgrid.sources.catalog import local_match_keys, remote_offers

KEYS = ["prefix", "start_date", "counter"]


def listed_keys(listing: DataFrame) -> DataFrame:
    """The keys of listing rows: ``has_local, remote_names, last_listed`` for each row; for tables and streams."""
    remote = remote_offers(listing, keep=("listed_at",)).where("valid").select(
        *KEYS, F.lit(False).alias("has_local"), F.array("file_name").alias("remote_names"), F.col("listed_at").alias("last_listed"))
    local = local_match_keys(listing, dedupe=False, keep=("listed_at",)).select(
        *KEYS, F.lit(True).alias("has_local"), F.array().cast("array<string>").alias("remote_names"), F.col("listed_at").alias("last_listed"))
    return remote.unionByName(local)


def merge_queue(before: DataFrame, batch: DataFrame, keep_days: int = 30) -> DataFrame:
    """The state after some more listed keys.

    A product that is held and wasn't listed in the ``keep_days`` before the newest listing is
    forgotten; if it is offered again later, it is queued until its file is listed again.
    """
    both = before.unionByName(batch).groupBy(*KEYS).agg(
        F.max("has_local").alias("has_local"), F.array_distinct(F.flatten(F.collect_set("remote_names"))).alias("remote_names"),
        F.max("last_listed").alias("last_listed"))
    newest = before.unionByName(batch).agg(F.max("last_listed")).first()[0]
    return both.where(~F.col("has_local") | (F.col("last_listed") >= F.lit(newest) - F.expr(f"INTERVAL {int(keep_days)} DAYS")))


def queue_from_state(state: DataFrame) -> DataFrame:
    """Remote names still lacking a local file: ``file_name, prefix, start_date, counter``."""
    return state.where(~F.col("has_local")).select(
        F.explode("remote_names").alias("file_name"), *KEYS
    ).distinct()
