"""Allocate exact block quotas to shards, as if all blocks were globally shuffled. Uses only built-in functions.

Each tree node holds a range of shards and a block count per source. The left child gets its proportional share of the
blocks from one multivariate hypergeometric draw, and the right child gets the rest. Each source's counts therefore sum
to its quota, and shard sizes differ by at most one block. The cost scales with shards and sources, not with documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threadmill.llm.columns import let, hash_uniform

# Outcomes more than this many standard deviations from the mean are too rare to sample with a 52-bit random number.
_SAMPLING_RADIUS = 10
_LEVELS_PER_STAGE = 6


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: the outcome that maximises log probability plus Gumbel noise is an exact sample. This
    needs only the ratios of consecutive probabilities, which avoids factorials and a normalisation pass.
    """
    safe_population = greatest(population, lit(1))
    mean = successes / safe_population * draws
    margin = _SAMPLING_RADIUS * (sqrt(mean * (1 - successes / safe_population)) + 2)
    low = greatest(lit(0), draws + successes - population, floor(mean - margin))
    high = least(successes, draws, ceil(mean + margin))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            score.alias("score"),
            outcome.alias("outcome"),
        )

    def update_best(acc: Column, outcome: Column) -> Column:
        score = acc["log_weight"] - log(-log(hash_uniform(seed, outcome)))
        remaining_failures = population - successes - draws + outcome
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1)
        )
        best_outcome = when(score > acc["score"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["log_weight"] + log(pmf_ratio),
            greatest(score, acc["score"]),
            best_outcome,
        )

    return aggregate(
        sequence(low, high), make_state(lit(0.0), lit(float("-inf")), low), update_best
    )["outcome"]


def sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement from ``counts``, which sum to ``total``."""

    def make_state(
        population: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            drawn.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        return let(
            sample_hypergeometric(
                acc["population"],
                count,
                acc["wanted"],
                xxhash64(seed, size(acc["drawn"])),
            ),
            lambda k: make_state(
                acc["population"] - count,
                acc["wanted"] - k,
                array_append(acc["drawn"], k),
            ),
        )

    return aggregate(
        counts, make_state(total, draws, array().cast("array<bigint>")), sample_category
    )["drawn"]


def _child_nodes(seed: int) -> Column:
    """Return the child nodes of the current row. A single-shard node has itself as its only child."""
    shard, shards, total, counts, starts = map(
        col, ("shard", "shards", "total", "counts", "starts")
    )
    left_shards = shiftright(shards + 1, 1)
    left_total = call_function("div", total, shards) * left_shards + least(
        total % shards, left_shards
    )

    def make_node(*fields: Column) -> Column:
        names = ("shard", "shards", "total", "counts", "starts")
        return struct(*(field.alias(name) for field, name in zip(fields, names)))

    def split_node(left_counts: Column) -> Column:
        right_counts = zip_with(counts, left_counts, lambda parent, left: parent - left)
        right_starts = zip_with(starts, left_counts, lambda start, left: start + left)
        return array(
            make_node(shard, left_shards, left_total, left_counts, starts),
            make_node(
                shard + left_shards,
                shards - left_shards,
                total - left_total,
                right_counts,
                right_starts,
            ),
        )

    drawn = sample_multivariate_hypergeometric(
        counts, total, left_total, xxhash64(lit(seed), shard, shards)
    )
    return F.filter(let(drawn, split_node), lambda child: child["total"] > 0)


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split the ``quota`` of each ``source_no`` (0, 1, ...) into rows with ``shard``, ``start`` and ``count``.

    Each row is a range of ``count`` slots from ``start``. A source's ranges are disjoint and cover its quota exactly.
    """
    ordered_quotas = sort_array(collect_list(struct("source_no", "quota")))["quota"]
    nodes = quotas.agg(
        F.sum("quota").alias("total"), ordered_quotas.alias("counts")
    ).withColumns(
        {
            "shard": lit(0),
            "shards": lit(num_shards),
            "starts": transform("counts", lambda count: count * 0),
        }
    )
    children = inline(_child_nodes(seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(1 << (level - 3), "shard")
    leaves = nodes.select(
        "shard", posexplode(arrays_zip("starts", "counts")).alias("source_no", "slots")
    )
    ranges = leaves.select("shard", "source_no", "slots.*").toDF(
        "shard", "source_no", "start", "count"
    )
    return ranges.filter(col("count") > 0)
