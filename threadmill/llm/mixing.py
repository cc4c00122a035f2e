"""Mix sources by target weight into shards that each hold a random sample of the mix. Uses only built-in functions.

Each source's documents are concatenated in random order, once per epoch, up to the source's target. That stream is
split into blocks of a fixed word count, and a document belongs to the block in which it starts. A splitting tree sets
how many blocks each shard gets from each source, a permutation selects them, and a per-partition sort orders the rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.columns import (
    with_positional_names,
    select_exact,
    positional_column,
    sanitize_text,
    word_count,
)
from threadmill.llm.selection import with_document_key
from threadmill.llm.splitting_tree import split_quotas
from threadmill.operators.joins import lookup_join
from threadmill.workspace import materialize

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 6_364_136_223_846_793_061
_RANGE_BUCKET_BITS = 16


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a mix.

    The mix targets ``total_share`` times the corpus word count and samples each document at most ``max_epochs`` times.
    It has ``min_shards`` shards, or more if they would exceed ``shard_blocks``, so that each can be sorted in one task.
    The sharding settings affect where documents are placed, but not which are sampled.
    """

    total_share: float = 1.0
    max_epochs: int = 1
    min_shards: int = 1024
    shard_blocks: int = 16_384
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.total_share < 0
            or min(
                self.max_epochs, self.min_shards, self.shard_blocks, self.block_words
            )
            < 1
        ):
            raise ValueError(
                "A mix needs a share that is not negative, an epoch, a shard and a word per block."
            )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(source.alias("source")).alias("origin")


def _all_sources_window() -> WindowSpec:
    """Return a global window for a table with one row per source. The constant partition key avoids a Spark warning."""
    return Window.partitionBy(xxhash64("origin") * 0)


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources sorted by code point, nulls last."""
    sources = (
        select_exact(documents, "source")
        .distinct()
        .select("source", _null_safe_source_key(col("source")))
    )
    rank = (
        row_number().over(_all_sources_window().orderBy(asc_nulls_last("source"))) - 1
    )
    return sources.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[rank % len(weight_cycle)].alias(
            "weight"
        ),
    )


def _build_sampling_units(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per distinct document with its ``size``, number of ``copies`` and random sort key (``turn``)."""
    size = word_count(sanitize_text(positional_column(documents, "text")))
    rows = with_document_key(documents).select(
        "key",
        _null_safe_source_key(positional_column(documents, "source")),
        size.alias("size"),
    )
    sort_key = xxhash64(lit(seed), "key")
    return rows.groupBy("key", "origin", "size").agg(
        count("*").alias("copies"),
        (count("*") * col("size")).alias("words"),
        sort_key.alias("turn"),
        shiftright(sort_key, 64 - _RANGE_BUCKET_BITS).alias("stretch"),
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, ``target`` in words and ``quota`` in blocks by water-filling.

    Sources reach their cap in order of cap per unit weight. Treating each prefix of that order as capped gives a level
    of words per unit weight for the rest. The highest level is the one that iterative redistribution would converge to.
    """
    source_weights = (
        select_exact(weights, "source", "weight")
        .groupBy(_null_safe_source_key(col("source")))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = (
        units.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(config.max_epochs)).otherwise(0.0)

    cap_ratio_window = _all_sources_window().orderBy(try_divide(cap, weight), "origin")
    budget = config.total_share * F.sum("source_size").over(_all_sources_window())
    preceding_cap = zeroifnull(
        F.sum(cap).over(cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    preceding_weight = zeroifnull(
        F.sum(weight).over(cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    level = try_divide(
        budget - preceding_cap,
        F.sum(weight).over(_all_sources_window()) - preceding_weight,
    )
    target = least(cap, weight * F.max("level").over(_all_sources_window()))
    return sources.withColumn("level", level).select(
        "origin",
        "source_size",
        (row_number().over(_all_sources_window().orderBy("origin")) - 1).alias(
            "source_no"
        ),
        target.alias("target"),
        ceil(target / config.block_words).alias("quota"),
    )


def _with_start_offsets(units: DataFrame) -> DataFrame:
    """Add each document's ``start`` offset in its source's random order, using a separate prefix sum per range bucket."""

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("words").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("words")

    fine_buckets = units.groupBy("origin", "stretch").agg(F.sum("words").alias("words"))
    fine_buckets = fine_buckets.withColumn(
        "section", shiftright("stretch", _RANGE_BUCKET_BITS // 2)
    )
    coarse_buckets = fine_buckets.groupBy("origin", "section").agg(
        F.sum("words").alias("words")
    )
    offsets = coarse_buckets.withColumn(
        "start", sum_preceding_words(Window.partitionBy("origin").orderBy("section"))
    )
    for children, bucket_column, order_columns in (
        (fine_buckets, "section", ["stretch"]),
        (units, "stretch", ["turn", "key"]),
    ):
        local_offset = sum_preceding_words(
            Window.partitionBy("origin", bucket_column).orderBy(*order_columns)
        )
        offsets = children.join(
            offsets.select("origin", bucket_column, "start"), ["origin", bucket_column]
        )
        offsets = offsets.withColumn("start", col("start") + local_offset)
    return offsets


def _sample_documents(ordered_units: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document and ``epoch`` in which it is sampled, with its ``block``.

    The last epoch stops before the first document that would exceed the target. Of the remaining documents, the one
    closest in size to the gap is added if it brings the total closer to the target.
    """
    ordered_units = ordered_units.filter(col("words") > 0)
    full_epochs = floor(try_divide("target", "source_size"))
    remaining_words = col("target") - full_epochs * col("source_size") - col("start")
    fits = col("words") <= remaining_words

    gaps = ordered_units.filter(~fits & (remaining_words > 0)).select(
        "source_no", remaining_words.alias("gap"), col("start").alias("gap_start")
    )
    fit_error = F.abs(col("words") - col("gap"))
    candidates = lookup_join(ordered_units.filter(~fits), gaps, ["source_no"]).filter(
        fit_error < col("gap")
    )
    gap_sample = struct(
        "key",
        "source_size",
        col("gap_start").alias("start"),
        full_epochs.alias("epoch"),
    )
    best_fits = candidates.groupBy("source_no").agg(
        min_by(gap_sample, struct(fit_error, "turn", "key")).alias("closer")
    )

    epochs = full_epochs + fits.cast("int")
    base_samples = ordered_units.filter(epochs > 0).select(
        "source_no",
        "key",
        "source_size",
        "start",
        explode(sequence(lit(0), epochs - 1)).alias("epoch"),
    )
    position = col("epoch") * col("source_size") + col("start")
    block = call_function("div", position, lit(block_words))
    samples = base_samples.unionByName(best_fits.select("source_no", "closer.*"))
    return samples.select(
        "source_no", "key", col("epoch").cast("int"), block.alias("block")
    )


def _assign_block_shards(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each source by permuting the slots allocated by the splitting tree."""
    num_shards = max(
        config.min_shards,
        math.ceil((targets.agg(F.sum("quota")).first()[0] or 0) / config.shard_blocks),
    )
    ranges = split_quotas(targets, num_shards, config.seed).join(
        targets.select("source_no", "quota"), "source_no"
    )
    num_partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = explode(sequence(col("start"), col("start") + col("count") - 1))
    shift = xxhash64(lit(config.seed), "source_no")
    block = pmod(
        col("slot").cast("decimal(17, 0)") * lit(_STRIDE) + shift, col("quota")
    ).cast("bigint")
    slots = ranges.repartition(num_partitions, "shard").withColumn("slot", slot)
    return slots.select("source_no", block.alias("block"), "shard")


def _build_sampling_plan(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per distinct document, with its samples in ``draws`` as an array of (epoch, shard) structs."""
    units = materialize(_build_sampling_units(documents, config.seed), "mix-sizes")
    targets = materialize(
        _compute_source_targets(units, weights, config), "mix-targets"
    )
    ordered_units = materialize(
        lookup_join(_with_start_offsets(units), targets, ["origin"]), "mix-order"
    )
    # Materialize the blocks, or Spark would estimate their size from the few source rows and broadcast them.
    blocks = materialize(_assign_block_shards(targets, config), "mix-blocks")
    samples = lookup_join(
        _sample_documents(ordered_units, config.block_words),
        blocks,
        ["source_no", "block"],
    )
    samples_by_epoch = sort_array(collect_list(struct("epoch", "shard")))
    return ordered_units.join(
        samples.groupBy("source_no", "key").agg(samples_by_epoch.alias("draws")),
        ["source_no", "key"],
        "left",
    )


def plan_mix(documents: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``shards`` for every row.

    Sizes are in words. The mix is divided among sources by ``weights`` (``source``, ``weight``); whatever a source
    cannot supply within ``max_epochs`` is redistributed to the others. Null is treated as a regular source, and sources
    without a positive weight are not sampled. Documents are never split, so a source misses its target by at most half
    a document. Null and empty texts have size 0 and are never sampled. Rows with the same source, id and text are
    sampled or skipped together; otherwise null and duplicate ids have no effect. Ties are broken by hash, so the
    result is deterministic.
    """
    shards = coalesce(col("draws.shard"), array())
    rows = _build_sampling_plan(documents, weights, config).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    sampled_words = (col("size") * F.size(shards)).alias("taken")
    return rows.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
        shards.alias("shards"),
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    shard_column: str | None = None,
) -> DataFrame:
    """Return the full rows selected by ``plan_mix``, once per sample, partitioned by shard and randomly ordered in each.

    If ``shard_column`` is set, the shard number is appended as a last column with that name.
    """
    sampled_keys = (
        _build_sampling_plan(documents, weights, config)
        .filter(col("draws").isNotNull())
        .select("origin", "key", "draws")
    )
    rows = with_document_key(documents).select(
        "*", _null_safe_source_key(positional_column(documents, "source"))
    )
    sampled_rows = lookup_join(
        rows, materialize(sampled_keys, "mix-draws"), ["origin", "key"]
    ).select("*", inline("draws"))
    shuffled = sampled_rows.repartition("shard").sortWithinPartitions(
        "shard", xxhash64("epoch", "key", lit(config.seed))
    )
    internal_names = with_positional_names(documents).columns
    output_names = documents.columns
    if shard_column is not None:
        internal_names = [*internal_names, "shard"]
        output_names = [*output_names, shard_column]
    return shuffled.select(internal_names).toDF(*output_names)
