"""Reports on user reputation, post reception and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lit,
    months_between,
    product,
    struct,
    when,
    zeroifnull,
)

from threadmill.functions.values import as_date, as_time, truncate_to_month
from threadmill.model import ANSWER, POST_KEY, QUESTION, UPVOTE, USER_KEY, Dump
from threadmill.operators import views
from threadmill.operators.features import join_author_details, badge_counts
from threadmill.operators.joins import lookup_join
from threadmill.operators.ordering import with_as_of_totals
from threadmill.workspace import checkpoint

# Inclusive lower bound of each reputation band, in descending order.
REPUTATION_BANDS = {"1000+": 1000, "100-999": 100, "10-99": 10, "0-9": 0}


def author_profiles(dump: Dump) -> DataFrame:
    """Build one profile per author. Badges are joined after the aggregation to avoid counting them once per post."""
    is_answer = col("post_type_id") == ANSWER
    author_stats = (
        views.with_vote_and_comment_counts(views.filter_owned_posts(dump.posts), dump)
        .groupBy(USER_KEY)
        .agg(
            count("*").alias("post_count"),
            count_if(col("post_type_id") == QUESTION).alias("question_count"),
            count_if(is_answer).alias("answer_count"),
            count_if(is_answer & (col("acceptance") > 0)).alias("accepted_answers"),
            F.sum("upvotes").alias("upvotes"),
            F.sum("downvotes").alias("downvotes"),
            F.sum("comment_count").alias("comments_received"),
            F.min("created").alias("first_post_at"),
            F.max("created").alias("last_post_at"),
        )
    )
    return (
        author_stats.join(badge_counts(dump.badges), USER_KEY, "left")
        .join(views.aggregate_user_accounts(dump.users), USER_KEY, "left")
        .select(
            "site",
            "user_id",
            "post_count",
            "question_count",
            "answer_count",
            "accepted_answers",
            "upvotes",
            "downvotes",
            "comments_received",
            zeroifnull("badge_count").alias("badge_count"),
            "reputation",
            "first_post_at",
            "last_post_at",
        )
    )


def author_history_at_post(dump: Dump) -> DataFrame:
    """Return each post with its author's post, badge and upvote counts and account age as of its creation time.

    Votes have only date granularity, so each vote takes effect at the end of its day.
    """
    posts = checkpoint(
        views.filter_owned_posts(dump.posts).select(
            *POST_KEY, "user_id", col("created").alias("time")
        )
    )
    dated_posts = posts.filter(col("time").isNotNull())
    end_of_day = as_date("creation_date").cast("timestamp_ntz") + lit(
        timedelta(days=1, microseconds=-1)
    )
    daily_upvotes = (
        dump.votes.filter(col("vote_type_id") == UPVOTE)
        .groupBy(*POST_KEY, end_of_day.alias("time"))
        .agg(count("*").alias("weight"))
    )
    badges = dump.badges.filter(col("badge_id").isNotNull()).withColumn(
        "time", as_time("award_date")
    )
    history = with_as_of_totals(
        dated_posts,
        USER_KEY,
        earlier_posts=dated_posts.withColumn("weight", lit(1)),
        earlier_badges=badges.withColumn("weight", lit(1)),
        earlier_upvotes=lookup_join(daily_upvotes, posts.drop("time"), POST_KEY),
    )
    account_age = datediff(col("time").cast("date"), col("joined").cast("date")).cast(
        "bigint"
    )
    return join_author_details(
        history, views.aggregate_user_accounts(dump.users)
    ).select(
        "site",
        "post_id",
        "user_id",
        "earlier_posts",
        "earlier_badges",
        "earlier_upvotes",
        account_age.alias("account_age_days"),
    )


def reception_by_reputation(dump: Dump) -> DataFrame:
    """Compute the mean vote counts and acceptance rate of answers by site and author reputation band."""
    band_exprs = [
        when(col("reputation") >= lower_bound, name)
        for name, lower_bound in REPUTATION_BANDS.items()
    ]
    answers = views.with_vote_counts(views.answers(dump.posts), dump.votes)
    return (
        join_author_details(answers, views.aggregate_user_accounts(dump.users))
        .groupBy("site", coalesce(*band_exprs, lit("unknown")).alias("reputation_band"))
        .agg(
            count("*").alias("answer_count"),
            avg("upvotes").alias("mean_upvotes"),
            avg("downvotes").alias("mean_downvotes"),
            (count_if(col("acceptance") > 0) / count("*")).alias("accepted_share"),
        )
    )


def cohort_retention(dump: Dump) -> DataFrame:
    """Compute retention per monthly signup cohort: users who posted or commented in that and each later month."""
    cohort_key = ["site", "cohort_month"]
    user_cohorts = (
        views.aggregate_user_accounts(dump.users)
        .select(*USER_KEY, truncate_to_month(col("joined")).alias("cohort_month"))
        .dropna()
    )
    active_months = (
        views.user_activity(dump)
        .select(*USER_KEY, truncate_to_month(col("created")).alias("month"))
        .distinct()
    )
    active_counts = (
        active_months.join(user_cohorts, USER_KEY)
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            *cohort_key,
            months_between("month", "cohort_month").cast("int").alias("months_since")
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy(cohort_key).agg(count("*").alias("cohort_size"))
    return active_counts.join(cohort_sizes, cohort_key).withColumn(
        "retention", col("active_users") / col("cohort_size")
    )


def lifetime_survival(
    dump: Dump, period_days: int = 30, churn_after_days: int = 90
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of user lifetimes for each site.

    A user has churned if last seen more than ``churn_after_days`` before the site's latest visit. All other users
    are right-censored.
    """
    last_day = col("last_seen").cast("date")
    lifetime_days = datediff(last_day, col("joined").cast("date"))
    last_visits = checkpoint(
        views.aggregate_user_accounts(dump.users)
        .filter(lifetime_days >= 0)
        .groupBy(
            "site",
            floor(lifetime_days / period_days).cast("int").alias("period_no"),
            last_day.alias("last_day"),
        )
        .count()
    )
    site_window = Window.partitionBy("site")
    is_churned = datediff("latest_day", "last_day") > churn_after_days
    periods = (
        lookup_join(
            last_visits,
            last_visits.groupBy("site").agg(F.max("last_day").alias("latest_day")),
            ["site"],
        )
        .groupBy("site", "period_no")
        .agg(
            F.sum("count").alias("users"),
            F.sum(when(is_churned, col("count")).otherwise(0)).alias("left_count"),
        )
        .withColumn(
            "at_risk", F.sum("users").over(site_window.orderBy(desc("period_no")))
        )
    )
    survival = product(1 - col("left_count") / col("at_risk")).over(
        site_window.orderBy("period_no")
    )
    return periods.select(
        "site", "period_no", "at_risk", "left_count", survival.alias("survival")
    )


def first_post_return(dump: Dump) -> DataFrame:
    """Count returning authors by site and by whether their first post's net score is positive, negative or zero."""
    first_posts = (
        views.with_typed_post_columns(dump.posts)
        .dropna(subset=["user_id", "created"])
        .groupBy(USER_KEY)
        .agg(
            F.min(struct("created", "post_id"))["post_id"].alias("post_id"),
            (F.max("created") > F.min("created")).alias("returned"),
        )
    )
    score = col("upvotes") - col("downvotes")
    reception = (
        when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )
    return (
        views.with_vote_counts(first_posts, dump.votes)
        .groupBy("site", reception.alias("reception"))
        .agg(
            count("*").alias("author_count"),
            count_if("returned").alias("returned_count"),
        )
        .withColumn("return_share", col("returned_count") / col("author_count"))
    )


def badge_activity_effect(dump: Dump, days: int = 30) -> DataFrame:
    """Count posts by each badge's holders in the ``days`` before and after they first earned it.

    To avoid joining every award to every post by its holder, the holder's cumulative post count is looked up as of
    three timestamps: the window start, the award time and the window end.
    """
    award_key = [*USER_KEY, "badge_name"]
    first_awards = (
        dump.badges.dropna(subset=["badge_id", *award_key])
        .groupBy(award_key)
        .agg(F.min(as_time("award_date")).alias("awarded"))
        .filter(col("awarded").isNotNull())
    )
    as_of_times = first_awards.withColumn("side", explode(lit([-1, 0, 1]))).select(
        *award_key,
        "side",
        (col("awarded") + col("side") * lit(timedelta(days=days))).alias("time")
    )
    posts = views.filter_owned_posts(dump.posts).withColumns(
        {"time": col("created"), "weight": lit(1)}
    )
    posts_at_start, posts_at_award, posts_at_end = (
        F.max(when(col("side") == side, col("posts"))) for side in (-1, 0, 1)
    )
    return (
        with_as_of_totals(as_of_times, USER_KEY, posts=posts)
        .groupBy(award_key)
        .agg(
            (posts_at_award - posts_at_start).alias("before"),
            (posts_at_end - posts_at_award).alias("after"),
        )
        .groupBy("site", "badge_name")
        .agg(
            count("*").alias("holder_count"),
            F.sum("before").alias("posts_before"),
            F.sum("after").alias("posts_after"),
            count_if(col("after") > col("before")).alias("more_active"),
        )
    )
