"""Site-level summary and trend reports.

Window functions here run over aggregates (months, age bands or distinct counts), never over a site's raw rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from threadmill.functions.values import as_date, as_time, truncate_to_month
from threadmill.model import (
    ANSWER,
    DOWNVOTE,
    POST_KEY,
    QUESTION,
    UPVOTE,
    USER_KEY,
    Dump,
)
from threadmill.operators import views
from threadmill.operators.features import vote_count_aggregates
from threadmill.operators.joins import lookup_join, union_by_name

VOTE_AGE_BANDS = (0, 1, 7, 30, 365)


def site_summary(dump: Dump) -> DataFrame:
    """Compute each site's post, user, vote, comment and badge counts, and its share of answered questions."""
    is_question = col("post_type_id") == QUESTION
    posts_by_site = views.with_first_answer(
        views.deduplicate_posts(dump.posts), dump.posts
    ).groupBy("site")
    counts = union_by_name(
        posts_by_site.agg(
            count("*").alias("post_count"),
            count_if(is_question).alias("question_count"),
            count_if(col("post_type_id") == ANSWER).alias("answer_count"),
            count_if(is_question & col("answered")).alias("answered"),
        ),
        dump.users.groupBy("site").agg(count_distinct("user_id").alias("user_count")),
        dump.votes.select("site", lit(1).alias("vote_count")),
        dump.comments.select("site", lit(1).alias("comment_count")),
        dump.badges.select(
            "site", col("badge_id").isNotNull().cast("int").alias("badge_count")
        ),
    )
    totals = counts.groupBy("site").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    )
    return totals.withColumn(
        "answered_share", try_divide("answered", "question_count")
    ).drop("answered")


def monthly_activity(dump: Dump) -> DataFrame:
    """Count questions, answers, comments, votes and active users per site and month."""
    created_at = as_time("creation_date").alias("created")
    posts = views.deduplicate_posts(
        dump.posts.filter(col("post_type_id").isin(QUESTION, ANSWER))
    )
    post_kind = when(col("post_type_id") == QUESTION, "question").otherwise("answer")
    events = union_by_name(
        posts.select(*USER_KEY, "created", post_kind.alias("kind")),
        dump.comments.select(*USER_KEY, created_at, lit("comment").alias("kind")),
        dump.votes.select("site", created_at, lit("vote").alias("kind")),
    )
    event_kinds = ("question", "answer", "comment", "vote")
    return (
        events.filter(col("created").isNotNull())
        .groupBy(*USER_KEY, truncate_to_month(col("created")).alias("activity_month"))
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in event_kinds))
        .groupBy("site", "activity_month")
        .agg(
            *(F.sum(kind).alias(f"{kind}_count") for kind in event_kinds),
            count("user_id").alias("active_users"),
        )
    )


def unanswered_backlog(dump: Dump) -> DataFrame:
    """Count the questions asked and first answered per site and month, and the unanswered backlog at month end."""
    threads = views.with_first_answer(views.questions(dump.posts), dump.posts).filter(
        col("created").isNotNull()
    )
    answered_at = when(
        col("first_answer").isNotNull(), greatest("created", "first_answer")
    )
    events = threads.select(
        "site",
        stack(lit(2), lit(True), col("created"), lit(False), answered_at).alias(
            "asking", "time"
        ),
    )
    active_months = (
        events.filter(col("time").isNotNull())
        .groupBy("site", truncate_to_month(col("time")).alias("month"))
        .agg(
            count_if("asking").alias("asked"),
            count_if(~col("asking")).alias("answered"),
        )
    )
    month_window = Window.partitionBy("site").orderBy("month")
    month_ranges = active_months.withColumns(
        {
            "backlog": F.sum(col("asked") - col("answered")).over(month_window),
            "quiet_until": coalesce(
                add_months(lead("month").over(month_window), -1), "month"
            ),
        }
    )
    month_sequence = sequence("month", "quiet_until", expr("interval 1 month"))
    all_months = month_ranges.withColumn("backlog_month", explode(month_sequence))
    has_activity = col("backlog_month") == col("month")
    counts = [
        when(has_activity, col(name)).otherwise(0).alias(name)
        for name in ("asked", "answered")
    ]
    return all_months.select("site", "backlog_month", *counts, "backlog")


def daily_post_votes(dump: Dump) -> DataFrame:
    """Count upvotes and downvotes per post and ``vote_date``, with the post's ``age`` in days on that date.

    Rows without a valid post creation date or vote date are dropped.
    """
    daily_votes = (
        dump.votes.filter(col("vote_type_id").isin(UPVOTE, DOWNVOTE))
        .groupBy(*POST_KEY, as_date("creation_date").alias("vote_date"))
        .agg(*vote_count_aggregates())
    )
    joined = lookup_join(
        daily_votes,
        views.deduplicate_posts(dump.posts).select(*POST_KEY, "created"),
        POST_KEY,
    )
    age_days = datediff("vote_date", col("created").cast("date"))
    return joined.select(
        *POST_KEY, "vote_date", age_days.alias("age"), "upvotes", "downvotes"
    ).dropna(subset="age")


def vote_age_profile(dump: Dump) -> DataFrame:
    """Compute each site's distribution of upvotes and downvotes by post age at the time of the vote."""
    age_band = greatest(
        lit(0), *(when(col("age") >= start, start) for start in VOTE_AGE_BANDS)
    )
    band_counts = (
        daily_post_votes(dump)
        .groupBy("site", age_band.alias("age_from"))
        .agg(F.sum("upvotes").alias("upvotes"), F.sum("downvotes").alias("downvotes"))
    )
    votes = F.sum(col("upvotes") + col("downvotes"))
    window = Window.partitionBy("site")
    return band_counts.withColumn(
        "cumulative_share", votes.over(window.orderBy("age_from")) / votes.over(window)
    )


def contribution_inequality(dump: Dump) -> DataFrame:
    """Compute each site's Gini coefficient of posts per author and the top 1% of authors' share of posts.

    Both are derived from a histogram of posts per author. A site with T posts has fewer than sqrt(2T) distinct
    post counts, so there is no need to sort its authors or compare them pairwise.
    """
    author_post_counts = (
        views.filter_owned_posts(dump.posts)
        .groupBy(USER_KEY)
        .agg(count("*").alias("posts"))
    )
    posts = col("posts")
    authors = col("authors")
    authors_above = col("ahead")
    total_authors = col("everyone")
    window = Window.partitionBy("site")
    histogram = (
        author_post_counts.groupBy("site", "posts")
        .agg(count("*").alias("authors"))
        .withColumns(
            {
                "ahead": F.sum(authors).over(window.orderBy(posts.desc())) - authors,
                "everyone": F.sum(authors).over(window),
            }
        )
    )
    authors_below = total_authors - authors_above - authors
    pairwise_diff_sum = F.sum(
        (authors * posts).cast("double") * (authors_below - authors_above)
    )
    top_author_count = greatest(
        lit(0), least(authors, ceil(total_authors / 100) - authors_above)
    )
    author_count = F.sum(authors)
    post_count = F.sum(authors * posts)
    return histogram.groupBy("site").agg(
        author_count.alias("author_count"),
        post_count.alias("post_count"),
        (pairwise_diff_sum / (author_count.cast("double") * post_count)).alias("gini"),
        (F.sum(top_author_count * posts) / post_count).alias("top_share"),
    )
