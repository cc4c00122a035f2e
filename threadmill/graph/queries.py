"""Query entry points that run the graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.graph import people, subjects
from threadmill.sources.tables import read_dump


def answer_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's asker-answerer edges with accepted answer counts and reciprocity."""
    return people.answer_edges(read_dump(spark, data_dir))


def user_expertise_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's expertise using PageRank on the asker-answerer graph."""
    return people.expertise_rank(read_dump(spark, data_dir))


def user_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each site's asker-answerer graph."""
    return people.user_components(read_dump(spark, data_dir))


def user_network_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's k-core number in their site's asker-answerer graph."""
    return people.user_core_numbers(read_dump(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each site's tags into communities by co-occurrence."""
    return subjects.tag_communities(read_dump(spark, data_dir))
