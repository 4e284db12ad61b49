"""Data-quality operators over decoded products: copies, late rows and cross-product consistency.

All checks are aggregations keyed by product ids, so they run as partial/final
hash aggregations and equi-joins between products, never as per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import parse_stamp, timestamp_to_ns
from flashgrid.sources.catalog import stamps


def duplicate_granules(df: DataFrame, table: str, granule_col: str = "granule_name") -> DataFrame:
    """Granules holding rows delivered more than once (all columns equal, NaN = NaN, NULL = NULL).

    Rows are first grouped by all their columns (copies meet in one group), then
    per granule: ``n_rows``, ``distinct_rows`` and ``extra_copies``.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_granule = per_row.groupBy(granule_col).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_granule.withColumn("extra_copies", F.col("n_rows") - F.col("distinct_rows")).where(
        F.col("extra_copies") > 0
    ).select(F.lit(table).alias("source_table"), F.col(granule_col).alias("granule_name"),
             "n_rows", "distinct_rows", "extra_copies")


def granule_start_ns(granule_col: str = "granule_name") -> Column:
    """Start of a granule: the second 14-digit stamp of its name, in nanoseconds."""
    return timestamp_to_ns(parse_stamp(F.get(stamps(F.col(granule_col)), 1)))


def late_rows(df: DataFrame, time: Column, table: str, granule_col: str = "granule_name") -> DataFrame:
    """Per granule, rows observed before the granule's start and the largest lead in ns."""
    start = granule_start_ns(granule_col)
    staged = df.select(F.col(granule_col).alias("granule_name"), time.alias("_t"), start.alias("_s"))
    late = staged.where(F.col("_t") < F.col("_s"))
    return late.groupBy("granule_name").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max(F.col("_s") - F.col("_t")).alias("max_lead_ns")
    ).select(F.lit(table).alias("source_table"), "granule_name", "late_rows", "max_lead_ns")


def declared_vs_found(
    parents: DataFrame, children: DataFrame, parent_key: str, declared_col: str, child_key: str
) -> DataFrame:
    """Parents whose declared child count differs from the distinct children delivered.

    ``found`` is 0 for a parent without children.  Children are reduced to distinct
    (parent, child) pairs before counting, so repeats do not inflate counts.
    """
    declared = parents.groupBy(parent_key).agg(F.first(declared_col, ignorenulls=True).alias("declared"))
    found = children.select(parent_key, child_key).distinct().groupBy(parent_key).agg(
        F.count(F.lit(1)).alias("found")
    )
    out = declared.join(found, parent_key, "left").withColumn("found", F.coalesce(F.col("found"), F.lit(0)).cast("long"))
    return out.where(~F.col("declared").eqNullSafe(F.col("found"))).select(parent_key, "declared", "found")
