"""Per-site ridge regression, solved in closed form with a single aggregation over all sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, log1p

from threadmill.model import Dump
from threadmill.operators import views

PREDICTORS = {
    "reputation": "reputation_slope",
    "badge_count": "badges_slope",
    "comment_count": "comments_slope",
}


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def upvote_regression(dump: Dump, penalty: float = 1.0) -> DataFrame:
    """Regress answer upvotes on author reputation, badge count and comment count, all transformed as ln(1 + x).

    The intercept is not penalised, so the slopes come from the centred normal equations, solved by Cramer's rule.
    """
    answers = views.with_author_stats(
        views.with_vote_and_comment_counts(views.answers(dump.posts), dump), dump
    )
    variables = [*PREDICTORS, "upvotes"]
    log_df = answers.filter(col("reputation").isNotNull()).withColumns(
        {name: log1p(name) for name in variables}
    )

    def ridge_scatter(a: str, b: str) -> Column:
        return covar_pop(*sorted((a, b))) * count("*") + (penalty if a == b else 0.0)

    normal_matrix = [[ridge_scatter(a, b) for b in PREDICTORS] for a in PREDICTORS]
    rhs = [ridge_scatter(name, "upvotes") for name in PREDICTORS]
    slopes = {
        name: _determinant([*normal_matrix[:row], rhs, *normal_matrix[row + 1 :]])
        / _determinant(normal_matrix)
        for row, name in enumerate(PREDICTORS)
    }
    intercept = avg("upvotes") - sum(
        slope * avg(name) for name, slope in slopes.items()
    )
    return log_df.groupBy("site").agg(
        count("*").alias("answer_count"),
        F.round(intercept, 9).alias("intercept"),
        *(
            F.round(slopes[name], 9).alias(output_col)
            for name, output_col in PREDICTORS.items()
        ),
    )
