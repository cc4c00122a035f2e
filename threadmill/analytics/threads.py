"""Reports on questions, their answers and their engagement metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from threadmill.analytics.sites import daily_post_votes
from threadmill.functions.values import millis_between
from threadmill.model import ANSWER, POST_KEY, QUESTION, QUESTION_KEY, Dump
from threadmill.operators import views
from threadmill.operators.features import vote_counts
from threadmill.operators.joins import lookup_join
from threadmill.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from threadmill.workspace import checkpoint, materialize

# Question metrics to correlate, mapped to their source columns.
CORRELATION_METRICS = {
    "badges": "badge_count",
    "comments": "comment_count",
    "downvotes": "downvotes",
    "reputation": "reputation",
    "upvotes": "upvotes",
    "views": "views",
}


def question_threads(dump: Dump) -> DataFrame:
    """Compute each question's answer counts, time to first answer, and thread-wide upvote and comment totals."""
    is_answer = col("post_type_id") == ANSWER
    posts = views.deduplicate_posts(
        dump.posts.filter(col("post_type_id").isin(QUESTION, ANSWER))
    )
    thread_id = when(is_answer, col("question_id")).otherwise(col("post_id"))
    threads = (
        views.with_vote_and_comment_counts(posts, dump)
        .groupBy("site", thread_id.alias("post_id"))
        .agg(
            bool_or(~is_answer).alias("has_question"),
            count_if(is_answer).alias("answer_count"),
            count_distinct(when(is_answer, col("user_id"))).alias("answerer_count"),
            count_if(is_answer & (col("acceptance") > 0)).alias("accepted_answers"),
            F.min(when(~is_answer, col("created"))).alias("asked"),
            F.min(when(is_answer, col("created"))).alias("first_answer"),
            F.sum("upvotes").alias("thread_upvotes"),
            F.sum("comment_count").alias("thread_comments"),
        )
    )
    return threads.filter("has_question").select(
        "site",
        "post_id",
        "answer_count",
        "answerer_count",
        "accepted_answers",
        millis_between("asked", "first_answer").alias("first_answer_ms"),
        "thread_upvotes",
        "thread_comments",
    )


def answer_ranking(dump: Dump) -> DataFrame:
    """Rank each question's answers by score (ties share a rank) and by creation time.

    Score ranks use a window over a question's distinct scores, which stays small regardless of the answer count.
    """
    scored = views.with_question(
        views.with_vote_counts(views.answers(dump.posts), dump.votes), dump.posts
    ).select(
        *QUESTION_KEY,
        "post_id",
        "created",
        (col("upvotes") - col("downvotes")).alias("score"),
        (col("acceptance") > 0).alias("accepted"),
    )
    numbered = with_row_number(
        scored, QUESTION_KEY, [asc_nulls_last("created"), "post_id"], "arrival_no"
    )
    score_key = [*QUESTION_KEY, "score"]
    cum_count = F.sum("count").over(
        Window.partitionBy(QUESTION_KEY).orderBy(desc("score"))
    )
    ranks = (
        numbered.groupBy(score_key)
        .count()
        .select(*score_key, (cum_count - col("count") + 1).alias("score_rank"))
    )
    return lookup_join(numbered, ranks, score_key).select(
        "site",
        "post_id",
        "question_id",
        "score",
        "accepted",
        "score_rank",
        "arrival_no",
    )


def top_questions(dump: Dump, top_n: int = 10) -> DataFrame:
    """Return each site's ``top_n`` most viewed questions with vote counts. Only those questions' votes are shuffled."""
    questions = views.questions(dump.posts).filter(col("views").isNotNull())
    ranked = top_n_per_group(
        questions, ["site"], [desc("views"), "post_id"], top_n, "view_rank"
    )
    top = materialize(
        ranked.select(
            "site", "view_rank", "post_id", "title", col("views").alias("view_count")
        ),
        "top",
    )
    votes = vote_counts(
        lookup_join(dump.votes, top.select(POST_KEY), POST_KEY, "left_semi")
    )
    return top.join(votes, POST_KEY, "left").select(
        *top.columns, "upvotes", "downvotes"
    )


def vote_bursts(dump: Dump, min_votes: int = 5, lookback_days: int = 30) -> DataFrame:
    """Find daily vote spikes on posts older than ``lookback_days``.

    A spike is a day with at least ``min_votes`` votes and more votes than the preceding ``lookback_days`` combined.
    """
    lookback_window = (
        Window.partitionBy(POST_KEY).orderBy("age").rangeBetween(-lookback_days, -1)
    )
    day_votes = col("upvotes") + col("downvotes")
    return (
        daily_post_votes(dump)
        .withColumns(
            {
                "day_votes": day_votes,
                "previous_votes": zeroifnull(F.sum(day_votes).over(lookback_window)),
            }
        )
        .filter(
            (day_votes >= min_votes)
            & (day_votes > col("previous_votes"))
            & (col("age") > lookback_days)
        )
        .select("site", "post_id", "vote_date", "day_votes", "previous_votes")
    )


def feature_correlations(dump: Dump) -> DataFrame:
    """Compute Spearman's rank correlation per site for each pair of question metrics.

    Each distinct value is ranked once from a histogram. Its mean rank is doubled and centred to make it an integer,
    so the sums of products are exact and independent of row order.
    """
    questions = views.with_author_stats(
        views.with_vote_and_comment_counts(views.questions(dump.posts), dump), dump
    )
    metric_columns = [
        col(column).alias(name) for name, column in CORRELATION_METRICS.items()
    ]
    complete_rows = checkpoint(questions.select(*POST_KEY, *metric_columns).dropna())
    values = complete_rows.unpivot(
        POST_KEY, list(CORRELATION_METRICS), "measure", "value"
    )

    value_key = ["value", "site", "measure"]
    histogram = with_running_totals(
        values.groupBy(value_key).count(),
        ["site", "measure"],
        ["value"],
        seen=col("count"),
    )
    centred_rank = 2 * col("seen") - col("count") - col("seen_total")
    ranks = (
        lookup_join(
            values, histogram.select(*value_key, centred_rank.alias("rank")), value_key
        )
        .groupBy(POST_KEY)
        .agg(
            *(
                F.max(when(col("measure") == name, col("rank"))).alias(name)
                for name in CORRELATION_METRICS
            )
        )
    )

    def dot_product(a: str, b: str) -> Column:
        return F.sum(
            col(a).cast("decimal(13, 0)") * col(b).cast("decimal(13, 0)")
        ).cast("double")

    sum_squares = {name: dot_product(name, name) for name in CORRELATION_METRICS}
    pairs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            count("*").alias("question_count"),
            F.round(
                try_divide(dot_product(a, b), sqrt(sum_squares[a] * sum_squares[b])), 9
            ).alias("correlation"),
        )
        for a, b in combinations(sorted(CORRELATION_METRICS), 2)
    ]
    return (
        ranks.groupBy("site")
        .agg(array(*pairs).alias("pairs"))
        .select("site", inline("pairs"))
    )
