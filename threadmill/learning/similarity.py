"""Answerers with similar sets of tags. The search is exact: every user gets peers as good as their best ones.

* Users with equal sets are searched for once, as one profile.
* Sets are ordered rarest tag first, and two sets are compared under the first tag that they share. A set is listed
  under a tag only if enough of it remains from there on to reach the threshold, which keeps common tags' lists short.
* A long list is cut into blocks. Each is first compared with itself; then a profile meets all other blocks, in a tile
  each, unless its peers so far are as good as any in the list can be. A tile passes on only its best pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from threadmill.model import USER_KEY, Dump
from threadmill.operators import views
from threadmill.operators.joins import lookup_join
from threadmill.operators.ordering import top_n_per_group
from threadmill.operators.tasks import map_rows
from threadmill.session import task_count
from threadmill.workspace import materialize

_TAG_CHUNK_SIZE = 4_096


def _build_prefix_index(
    profiles: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """A row per ``tag`` and ``profile`` on its list, with the set's ``size`` and its ``rest`` from that tag on."""
    held = profiles.select("profile", "site", explode("tags").alias("name"))
    counted = (
        held.groupBy("name", "site")
        .count()
        .withColumn("tag", monotonically_increasing_id())
    )
    rarest_first = sort_array(collect_list(struct("count", "tag")))["tag"].alias("tags")
    ordered = (
        lookup_join(held, materialize(counted, "tags"), ["name", "site"])
        .groupBy("profile")
        .agg(rarest_first)
    )
    ordered = materialize(ordered.withColumn("size", size("tags")), "ordered-sets")

    remaining = col("size") - col("skipped")
    listed = ordered.select(
        "profile", "size", posexplode("tags").alias("skipped", "tag")
    )
    listed = listed.filter(remaining / col("size") >= threshold)
    lists = listed.groupBy("tag").agg(
        F.count("*").alias("length"), F.min("skipped").alias("least_skipped")
    )
    blocks = ceil(col("length") / block_size)
    in_company = lookup_join(listed, lists.filter(col("length") > 1), ["tag"])
    return in_company.join(ordered.drop("size"), "profile").select(
        "tag",
        "profile",
        "size",
        F.slice("tags", col("skipped") + 1, remaining).alias("rest"),
        (remaining / (col("size") + col("least_skipped"))).alias("bound"),
        blocks.alias("blocks"),
        pmod(xxhash64("profile", "tag"), blocks).alias("block"),
    )


def _intersection_sizes(
    rests: list[list[int]], askers: np.ndarray, offered: np.ndarray
) -> np.ndarray:
    """How many tags each asking set shares with each offered one."""
    owner = np.repeat(np.arange(len(rests)), list(map(len, rests)))
    _, tag, holders = np.unique(
        np.concatenate(rests), return_inverse=True, return_counts=True
    )
    is_shared = holders > 1
    owner = owner[is_shared[tag]]
    column = (np.cumsum(is_shared) - 1)[tag[is_shared[tag]]]
    overlaps = np.zeros((len(askers), len(offered)))
    for start in range(0, is_shared.sum(), _TAG_CHUNK_SIZE):
        within = (column >= start) & (column < start + _TAG_CHUNK_SIZE)
        holds = np.zeros((len(rests), column[within].max() - start + 1), np.float32)
        holds[owner[within], column[within] - start] = 1
        overlaps += holds[askers] @ holds[offered].T
    return overlaps


def _top_k_per_tile(tiles: DataFrame, threshold: float, count: int) -> DataFrame:
    """For each profile that ``asks`` in a tile, the ``count`` most similar among the others that are ``offered``.

    Two sets that also share an earlier tag get too low a value here. It never counts: under that earlier tag they
    get the true one, unless ``count`` others are at least as similar.
    """

    def compare(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, key=lambda row: row[:3]):
            *columns, rests = list(zip(*tile))[3:]
            asks, is_offered, profiles, sizes = map(np.array, columns)
            askers = np.flatnonzero(asks)
            offered = np.flatnonzero(is_offered)
            shared = _intersection_sizes(rests, askers, offered)
            similarity = shared / (sizes[askers, None] + sizes[offered] - shared)
            similarity[askers[:, None] == offered] = -1
            best = np.argpartition(-similarity, min(count, len(offered) - 1))[:, :count]
            values = np.take_along_axis(similarity, best, axis=1)
            row, rank = np.nonzero(values >= threshold)
            found = (
                profiles[askers[row]],
                profiles[offered[best[row, rank]]],
                values[row, rank],
            )
            yield from zip(*(column.tolist() for column in found))

    key = ["tag", "asking_block", "offered_block"]
    by_tile = tiles.repartition(
        task_count(tiles.sparkSession), *key
    ).sortWithinPartitions(*key)
    members = by_tile.select(*key, "asks", "offered", "profile", "size", "rest")
    return map_rows(members, compare, "profile bigint, other bigint, similarity double")


def _assign_tiles(
    entries: DataFrame, asking_block: Column, offered_block: Column
) -> DataFrame:
    tiled = entries.withColumns(
        {"asking_block": asking_block, "offered_block": offered_block}
    )
    own = col("block")
    return tiled.withColumns(
        {"asks": col("asking_block") == own, "offered": col("offered_block") == own}
    )


def _find_nearest_profiles(
    profiles: DataFrame, threshold: float, count: int, block_size: int
) -> DataFrame:
    """``profile``, ``other`` and ``similarity`` of each profile's ``count`` most similar others."""

    def best(found: DataFrame) -> DataFrame:
        pairs = found.groupBy("profile", "other").agg(
            F.max("similarity").alias("similarity")
        )
        return top_n_per_group(
            pairs, ["profile"], [desc("similarity"), "other"], count, "place"
        )

    entries = materialize(
        _build_prefix_index(profiles, threshold, block_size), "tag-lists"
    )
    own = col("block")
    nearest = best(_top_k_per_tile(_assign_tiles(entries, own, own), threshold, count))
    crowded = entries.filter(col("blocks") > 1)
    if not crowded.isEmpty():
        nearest = materialize(nearest, "nearest-so-far")
        to_beat = nearest.filter(col("place") == count).select("profile", "similarity")
        hopeful = crowded.join(to_beat, "profile", "left").filter(
            col("bound") > zeroifnull("similarity")
        )
        asking = _assign_tiles(
            hopeful.drop("similarity"),
            own,
            explode(sequence(lit(0), col("blocks") - 1)),
        )
        asked = lookup_join(
            crowded,
            hopeful.select("tag", own.alias("asking_block")).distinct(),
            ["tag"],
        )
        tiles = asking.unionByName(
            _assign_tiles(asked, col("asking_block"), own)
        ).filter("asking_block != offered_block")
        nearest = best(
            nearest.drop("place").union(_top_k_per_tile(tiles, threshold, count))
        )
    return nearest.drop("place")


def find_similar_sets(
    sets: DataFrame, threshold: float = 0.4, peers: int = 5, block_size: int = 1_000
) -> DataFrame:
    """For rows of ``site``, ``user_id`` and ``tags``: each user's most similar ``peers`` by Jaccard similarity.

    ``block_size`` sets how much one task compares at a time. It can only decide between equally similar peers.
    """
    # Users with equal sets tie everywhere, so any peers + 1 of them can stand for all.
    users = materialize(sets.withColumn("tags", sort_array("tags")), "tag-sets")
    profiles = materialize(
        top_n_per_group(users, ["site", "tags"], ["user_id"], peers + 1, "place")
        .groupBy("site", "tags")
        .agg(collect_list("user_id").alias("members"))
        .withColumn("profile", monotonically_increasing_id()),
        "profiles",
    )
    own = profiles.select("profile", "profile", lit(1.0))
    pairs = _find_nearest_profiles(profiles, threshold, peers, block_size).union(own)
    others = profiles.select(
        col("profile").alias("other"), explode("members").alias("peer_id")
    )
    best_first = [desc("similarity"), "peer_id"]
    nearest = top_n_per_group(
        lookup_join(pairs, others, ["other"]),
        ["profile"],
        best_first,
        peers + 1,
        "place",
    )
    offered = lookup_join(
        users, nearest.join(profiles, "profile"), ["site", "tags"]
    ).filter("user_id != peer_id")
    return top_n_per_group(offered, USER_KEY, best_first, peers, "place").select(
        "site", "user_id", "peer_id", "similarity"
    )


def similar_answerers(
    dump: Dump, min_tags: int = 5, threshold: float = 0.4, peers: int = 5
) -> DataFrame:
    """For each answerer with at least ``min_tags`` tags, the peers on the site who answer the most similar tags."""
    answers = views.answers(dump.posts).filter(col("user_id").isNotNull())
    answered_tags = views.explode_tags(views.with_question(answers, dump.posts))
    sets = answered_tags.groupBy(USER_KEY).agg(collect_set("tag").alias("tags"))
    return find_similar_sets(sets.filter(size("tags") >= min_tags), threshold, peers)
