"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from threadmill.functions.values import millis_between
from threadmill.model import USER_KEY, Dump
from threadmill.operators import views

PERCENTILES = (25, 50, 75, 90, 99)

# 2**14 registers give HyperLogLog a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch tracking k items has a count error below this factor * row count / k.
_FREQUENT_ITEMS_ERROR = 3.5


def _label_rollup_total(dimension: str) -> Column:
    return coalesce(dimension, lit("*")).alias(dimension)


def active_users(dump: Dump) -> DataFrame:
    """Estimate distinct posters and commenters per site and year. Totals, labelled ``*``, merge the same sketches."""
    year = lpad(F.year("created").cast("string"), 4, "0")
    sketches = (
        views.user_activity(dump)
        .groupBy("site", year.alias("activity_year"))
        .agg(hll_sketch_agg(xxhash64(*USER_KEY), _HLL_LG_CONFIG_K).alias("users"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("users")).alias("active_users")
    totals = sketches.cube("site", "activity_year").agg(estimate)
    return totals.select(
        _label_rollup_total("site"),
        _label_rollup_total("activity_year"),
        "active_users",
    )


def answer_delay_quantiles(dump: Dump) -> DataFrame:
    """Estimate percentiles of the time to first answer, per site and across all sites (labelled ``*``)."""
    threads = views.with_first_answer(views.questions(dump.posts), dump.posts)
    delays = threads.select(
        "site", millis_between("created", "first_answer").alias("delay")
    ).dropna()
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        greatest("delay", lit(0)), fractions, _QUANTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), "quantiles")).alias(
        "pct", "delay_ms"
    )
    return (
        delays.rollup("site")
        .agg(count("*").alias("question_count"), quantiles.alias("quantiles"))
        .select(_label_rollup_total("site"), "question_count", by_percentile)
        .select("site", "pct", "question_count", "delay_ms")
    )


def most_voted_posts(dump: Dump, min_share: float = 0.005) -> DataFrame:
    """Return every post with at least ``min_share`` of its site's votes, and none with less than half that share.

    The sketch is sized for an error below ``min_share / 4``, and estimates are filtered at ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k = call_function(
        "approx_top_k",
        col("post_id"),
        lit(math.ceil(2 / min_share)),
        lit(max_items_tracked),
    )
    return (
        dump.votes.filter(col("post_id").isNotNull())
        .groupBy("site")
        .agg(top_k.alias("frequent"), count("*").alias("site_votes"))
        .select(
            "site", inline("frequent").alias("post_id", "estimated_votes"), "site_votes"
        )
        .filter(col("estimated_votes") >= 0.75 * min_share * col("site_votes"))
    )
