"""Predict answer acceptance, question views and new-user retention, using a time-based train/test split."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    greatest,
    length,
    lit,
    log,
    log1p,
    signum,
    struct,
    when,
    zeroifnull,
)

from threadmill.functions.values import as_time, millis_between, parse_tags
from threadmill.learning.models import (
    apply_classifier,
    fit_and_score_classifier,
    inputs,
    fit_and_score_regressor,
)
from threadmill.model import ANSWER, POST_KEY, QUESTION, QUESTION_KEY, USER_KEY, Dump
from threadmill.operators import views
from threadmill.operators.features import (
    VOTE_TYPES,
    comment_counts,
    vote_count_aggregates,
)
from threadmill.operators.joins import lookup_join
from threadmill.workspace import checkpoint

_MILLIS_PER_MINUTE = 60_000


def _is_test(test_from: date) -> Column:
    return (col("created").cast("date") >= lit(test_from)).alias("is_test")


def _log_minutes(start_col: str, end_col: str) -> Column:
    return log1p(
        greatest(millis_between(start_col, end_col) / _MILLIS_PER_MINUTE, lit(0))
    )


def _with_latest_time(
    df: DataFrame, reference_df: DataFrame, time_col: str
) -> DataFrame:
    return df.withColumn("latest", reference_df.select(F.max(time_col)).scalar())


def build_answer_examples(dump: Dump) -> DataFrame:
    """Build author, comment and competing-answer features for answers with a creation time. Votes are not read."""
    answers_with_comments = views.answers(dump.posts).join(
        comment_counts(dump.comments), POST_KEY, "left"
    )
    answers = checkpoint(
        views.with_author_stats(answers_with_comments, dump)
        .filter(col("created").isNotNull())
        .withColumn("standing", log1p(zeroifnull("reputation")))
    )
    answer_stats = answers.groupBy(QUESTION_KEY).agg(
        count("*").alias("answers"),
        F.min("created").alias("first_answer"),
        F.max("standing").alias("best_standing"),
    )
    threads = views.with_question(answer_stats, dump.posts, "left")
    features = inputs(
        col("standing"),
        col("reputation").isNull(),
        col("best_standing") - col("standing"),
        log1p("badge_count"),
        log1p("comment_count"),
        log("answers"),
        col("answers") == 1,
        col("created") == col("first_answer"),
        _log_minutes("asked", "created"),
        col("asked").isNull(),
        col("asker_id").isNull(),
        col("asker_id") == col("user_id"),
    )
    return lookup_join(answers, threads, QUESTION_KEY, "left").select(
        "site", "post_id", "created", features
    )


def predict_acceptance(
    dump: Dump, output_root: str, test_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the probability that each answer is accepted, and save the model to ``<output_root>/model``."""
    examples = views.with_vote_counts(build_answer_examples(dump), dump.votes).select(
        "site",
        "post_id",
        _is_test(test_from),
        (col("acceptance") > 0).alias("accepted"),
        "inputs",
    )
    return fit_and_score_classifier(examples, "accepted", output_root)


def score_answers(dump: Dump, model_path: str) -> DataFrame:
    """Apply a saved acceptance model to the answers of a later dump."""
    return apply_classifier(
        LogisticRegressionModel.load(model_path),
        build_answer_examples(dump).drop("created"),
    )


def predict_views(
    dump: Dump, output_root: str, test_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict ln(1 + views) for each question from its age, votes, comments, answers, tags and author."""
    questions = views.with_first_answer(
        views.questions(dump.posts).dropna(subset=["created", "views"]), dump.posts
    )
    enriched = views.with_author_stats(
        views.with_vote_and_comment_counts(questions, dump), dump
    )
    features = inputs(
        _log_minutes("created", "latest"),
        *(
            log1p(name)
            for name in (
                "upvotes",
                "downvotes",
                "comment_count",
                "reputation",
                "badge_count",
            )
        ),
        col("upvotes") == 0,
        col("answered"),
        col("reputation").isNull(),
        array_size(parse_tags("tags")),
        log1p(length("title")),
    )
    examples = _with_latest_time(
        enriched, views.with_typed_post_columns(dump.posts), "created"
    ).select(
        "site",
        "post_id",
        _is_test(test_from),
        log1p("views").alias("log_views"),
        features,
    )
    return fit_and_score_regressor(
        examples, "log_views", output_root
    ).withColumnRenamed("prediction", "predicted_log_views")


def _early_engagement(first_posts: DataFrame, dump: Dump, days: int) -> DataFrame:
    """Count the votes and comments that each post received within ``days`` of its creation.

    Vote timestamps are truncated to midnight, so the window for votes opens at the start of the post's creation day.
    """
    event_time = as_time("creation_date").alias("time")
    events = dump.votes.select(*POST_KEY, event_time, "vote_type_id").unionByName(
        dump.comments.select(*POST_KEY, event_time, lit(True).alias("is_comment")),
        allowMissingColumns=True,
    )
    start = when(col("is_comment"), col("created")).otherwise(
        col("created").cast("date").cast("timestamp_ntz")
    )
    return (
        lookup_join(events, first_posts.select(*POST_KEY, "created"), POST_KEY)
        .filter(col("time").between(start, col("created") + lit(timedelta(days=days))))
        .groupBy(POST_KEY)
        .agg(*vote_count_aggregates(), count("is_comment").alias("comment_count"))
    )


def predict_return(
    dump: Dump,
    output_root: str,
    test_from: date = date(2022, 10, 1),
    first_days: int = 7,
    horizon_days: int = 180,
) -> DataFrame:
    """Predict the probability that an author posts again within ``horizon_days`` of their first post.

    Features come only from that post, its engagement within ``first_days``, and the account age. Authors whose
    horizon extends past the end of the dump are excluded, because their label is not known yet.
    """
    horizon_end = col("created") + lit(timedelta(days=horizon_days))
    posts = views.with_typed_post_columns(dump.posts).dropna(
        subset=["user_id", "created"]
    )
    first_post = F.min(struct("created", "post_id", "post_type_id")).alias("first")
    first_posts = posts.groupBy(USER_KEY).agg(first_post).select(*USER_KEY, "first.*")
    eligible_posts = checkpoint(
        _with_latest_time(first_posts, posts, "created").filter(
            horizon_end <= col("latest")
        )
    )
    returning_users = (
        lookup_join(
            posts.select(*USER_KEY, col("created").alias("later")),
            eligible_posts,
            USER_KEY,
        )
        .filter((col("later") > col("created")) & (col("later") <= horizon_end))
        .select(*USER_KEY, lit(True).alias("came_back"))
        .distinct()
    )
    features = inputs(
        *(log1p(name) for name in (*VOTE_TYPES, "comment_count")),
        signum(col("upvotes") - col("downvotes")),
        col("post_type_id") == QUESTION,
        col("post_type_id") == ANSWER,
        _log_minutes("joined", "created"),
        col("joined").isNull(),
    )
    examples = (
        eligible_posts.join(
            _early_engagement(eligible_posts, dump, first_days), POST_KEY, "left"
        )
        .join(views.aggregate_user_accounts(dump.users), USER_KEY, "left")
        .join(returning_users, USER_KEY, "left")
        .select(
            "site",
            "user_id",
            _is_test(test_from),
            col("came_back").isNotNull().alias("came_back"),
            features,
        )
    )
    return fit_and_score_classifier(examples, "came_back", output_root)
