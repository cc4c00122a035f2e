"""K-means clustering of authors into roles, such as one-time askers and prolific answerers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    lit,
    log1p,
)

from threadmill.model import ANSWER, QUESTION, USER_KEY, Dump
from threadmill.operators import views
from threadmill.operators.features import badge_counts
from threadmill.workspace import checkpoint

AUTHOR_FEATURES = ["question_count", "answer_count", "upvotes", "badge_count"]


def build_author_features(dump: Dump) -> DataFrame:
    """Count each author's questions, answers, received upvotes and badges."""
    return (
        views.with_vote_counts(views.filter_owned_posts(dump.posts), dump.votes)
        .groupBy(USER_KEY)
        .agg(
            count_if(col("post_type_id") == QUESTION).alias("question_count"),
            count_if(col("post_type_id") == ANSWER).alias("answer_count"),
            F.sum("upvotes").alias("upvotes"),
        )
        .join(badge_counts(dump.badges), USER_KEY, "left")
        .select("site", "user_id", *AUTHOR_FEATURES)
        .fillna(0)
    )


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return the squared Euclidean distance from ``point`` to each centroid."""
    return array(
        *(
            sum((col("point")[i] - mean) ** 2 for i, mean in enumerate(centroid))
            for centroid in centroids
        )
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return (
        array_position(distances, array_min(distances)) - 1 if centroids else lit(0)
    ).cast("int")


def reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Return ``num_clusters`` centroids with no empty cluster.

    The centroid of an empty cluster is replaced by the point farthest from its nearest centroid.
    """
    while True:
        non_empty = sorted(
            index
            for (index,) in points.select(_nearest_centroid(centroids))
            .distinct()
            .collect()
        )
        centroids = [centroids[index] for index in non_empty]
        if len(centroids) == num_clusters:
            return centroids
        centroids.append(
            points.orderBy(array_min(_squared_distances(centroids)).desc(), "point")
            .first()
            .point
        )


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means to distinct points weighted by ``count`` and return the centroids."""
    first_rows = points.take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return [row.point for row in first_rows]
    weighted_points = points.select(array_to_vector("point").alias("features"), "count")
    model = KMeans(
        k=num_clusters, seed=0, weightCol="count", maxIter=100, tol=0.005
    ).fit(weighted_points)
    return reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_clusters
    )


def cluster_authors(dump: Dump, num_clusters: int = 5) -> DataFrame:
    """Assign a ``cluster_no`` to the authors of all sites, with clusters numbered from least to most active.

    Most authors share the same few small counts, so the model is fitted to distinct points weighted by frequency.
    """
    point = array(*(log1p(feature) for feature in AUTHOR_FEATURES)).alias("point")
    authors = checkpoint(build_author_features(dump))
    distinct_features = (
        authors.groupBy(AUTHOR_FEATURES).count().sortWithinPartitions(AUTHOR_FEATURES)
    )
    centroids = sorted(
        _fit_centroids(
            checkpoint(distinct_features.select(point, "count")), num_clusters
        ),
        key=sum,
    )
    return (
        authors.select("*", point)
        .withColumn("cluster_no", _nearest_centroid(centroids))
        .drop("point")
    )
