"""User graph analytics. Edges point from the asker to the answerer; self-answers are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, greatest, least

from threadmill.graph.components import connected_components
from threadmill.graph.cores import core_numbers
from threadmill.graph.network import Network, add_group_name_and_size
from threadmill.graph.ranking import page_rank
from threadmill.model import Dump
from threadmill.operators import views

_EDGE_KEY = ["site", "asker_id", "answerer_id"]


def _join_askers_to_answerers(answers: DataFrame, posts: DataFrame) -> DataFrame:
    non_self_answers = views.with_question(answers, posts).filter(
        col("asker_id") != col("user_id")
    )
    return non_self_answers.withColumnRenamed("user_id", "answerer_id")


def answer_edges(dump: Dump) -> DataFrame:
    """Count answers and accepted answers per asker-answerer pair, and flag whether the reverse edge exists."""
    edges = (
        _join_askers_to_answerers(
            views.with_vote_counts(views.answers(dump.posts), dump.votes), dump.posts
        )
        .groupBy(_EDGE_KEY)
        .agg(
            count("*").alias("answer_count"),
            count_if(col("acceptance") > 0).alias("accepted_count"),
        )
    )
    pair_window = Window.partitionBy(
        least("asker_id", "answerer_id"), greatest("asker_id", "answerer_id"), "site"
    )
    return edges.withColumn("is_mutual", count("*").over(pair_window) == 2)


def build_answer_network(dump: Dump) -> Network:
    """Build the asker-answerer graph for all sites, with edges weighted by answer count."""
    pairs = (
        _join_askers_to_answerers(views.answers(dump.posts), dump.posts)
        .groupBy(_EDGE_KEY)
        .count()
    )
    return Network.from_pairs(pairs, "asker_id", "answerer_id", "count")


def expertise_rank(dump: Dump) -> DataFrame:
    """Compute PageRank for each user in the graph, so answering users who answer others carries more weight."""
    return page_rank(build_answer_network(dump)).select(
        "site", col("name").alias("user_id"), "score"
    )


def user_components(dump: Dump) -> DataFrame:
    """Return the connected component of each user in the graph, identified by its smallest user ID."""
    components = add_group_name_and_size(
        connected_components(build_answer_network(dump)),
        "component_id",
        "component_size",
    )
    return components.select(
        "site", col("name").alias("user_id"), "component_id", "component_size"
    )


def user_core_numbers(dump: Dump) -> DataFrame:
    """Return the neighbour count and k-core number of each user in the graph."""
    cores = core_numbers(build_answer_network(dump))
    return cores.select(
        "site", col("name").alias("user_id"), "neighbour_count", "core_number"
    )
