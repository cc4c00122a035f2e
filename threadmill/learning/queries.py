"""Query entry points that run the models on a data directory.

Fitted models and evaluation reports are written to the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmill.learning import (
    prediction,
    regression,
    roles,
    similarity,
    suggestions,
    topics,
)
from threadmill.sources.tables import read_dump
from threadmill.workspace import new_scratch_path


def approx_similar_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each answerer, find the users on the same site with the most similar set of answered tags."""
    return similarity.similar_answerers(read_dump(spark, data_dir))


def upvote_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress answer upvotes on reputation, badges and comments for each site."""
    return regression.upvote_regression(read_dump(spark, data_dir))


def predict_answer_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each answer is accepted, using a model trained on older answers."""
    return prediction.predict_acceptance(
        read_dump(spark, data_dir), new_scratch_path(spark, "model")
    )


def predict_question_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the views of each question, using a model trained on older questions."""
    return prediction.predict_views(
        read_dump(spark, data_dir), new_scratch_path(spark, "model")
    )


def predict_newcomer_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an author posts again within 180 days, based on their first week."""
    return prediction.predict_return(
        read_dump(spark, data_dir), new_scratch_path(spark, "model")
    )


def cluster_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the authors of all sites into five roles."""
    return roles.cluster_authors(read_dump(spark, data_dir))


def recommend_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five likely answerers for each new question."""
    return suggestions.recommend_answerers(read_dump(spark, data_dir))


def suggest_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each new question based on its title."""
    return suggestions.suggest_tags(read_dump(spark, data_dir))


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's question topics with their most representative tags and words."""
    return topics.question_topics(read_dump(spark, data_dir))
