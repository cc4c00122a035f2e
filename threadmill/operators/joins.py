"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct, xxhash64

from threadmill.model import Dump
from threadmill.workspace import checkpoint

MAX_LISTED_SITES = 10_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by column name, filling missing columns with nulls. Aggregating the result can replace outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A lookup table just grouped by the join keys violates the
    first condition, and a downstream aggregation violates the second. Adding the keys' hash as a join key satisfies
    both, and gives the sort a fixed-width leading key.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def pad_missing_keys(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a null-filled row to ``lookup_df`` for each unmatched key in ``df``. Keys containing a null never match."""
    lookup_df = lookup_df.dropna(subset=keys)
    all_keys = lookup_df.select(*keys, lit(True).alias("_found")).union(
        df.select(*keys, lit(False))
    )
    missing_keys = (
        all_keys.groupBy(*keys)
        .agg(bool_or("_found").alias("_found"))
        .filter(~col("_found"))
    )
    return union_by_name(lookup_df, missing_keys.drop("_found"))


def padded_join(df: DataFrame, padded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emulate a left join that tolerates skew on both sides. ``padded_df`` must come from ``pad_missing_keys``.

    AQE can split only the left side of a left join, but either side of an inner join. Padding guarantees a match
    for every row, so the inner join drops none.
    """
    join_key = struct(*keys)
    return lookup_join(
        df.withColumn("_key", join_key),
        padded_df.withColumn("_key", join_key).drop(*keys),
        ["_key"],
    ).drop("_key")


def make_site_filter(
    sites: DataFrame, max_listed: int = MAX_LISTED_SITES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the given ``sites``.

    Up to ``max_listed`` sites become a predicate that is pushed down to the scan to prune partitions and row
    groups. Longer lists use a semi join.
    """
    site_names = [row.site for row in sites.select("site").take(max_listed + 1)]
    if len(site_names) <= max_listed:
        is_selected = col("site").isin(site_names)
        return lambda df: df.filter(is_selected)
    selected_sites = checkpoint(sites.select("site"))
    return lambda df: lookup_join(df, selected_sites, ["site"], "left_semi")


def filter_dump_by_sites(dump: Dump, sites: DataFrame) -> Dump:
    """Filter every table in the dump to the given ``sites``."""
    site_filter = make_site_filter(sites)
    return Dump(lambda table: site_filter(dump.read(table)))
