"""Tag reports: usage statistics, co-occurrence, yearly trends and top answerers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
    year,
    zeroifnull,
)

from threadmill.functions.values import parse_tags
from threadmill.model import Dump
from threadmill.operators import views
from threadmill.operators.joins import lookup_join
from threadmill.operators.ordering import top_n_per_group, with_running_totals
from threadmill.workspace import checkpoint

TAG_KEY = ["tag", "site"]


def tag_statistics(dump: Dump) -> DataFrame:
    """Compute each tag's question count, answered share, upvotes, and total and exact median views.

    The median is derived from a histogram of view counts, so no task has to hold all of a tag's questions.
    """
    questions = views.with_vote_counts(
        views.with_first_answer(views.questions(dump.posts), dump.posts), dump.votes
    )
    histogram = (
        views.explode_tags(questions)
        .groupBy(*TAG_KEY, "views")
        .agg(
            F.count("*").alias("questions"),
            count_if("answered").alias("answered"),
            F.sum("upvotes").alias("votes"),
        )
    )
    count = col("questions")
    running_count = col("seen")
    total = col("seen_total")
    cumulative = with_running_totals(
        histogram, TAG_KEY, ["views"], seen=when(col("views").isNotNull(), count)
    )

    def min_views(condition: Column) -> Column:
        return F.min(when(condition, col("views")))

    return cumulative.groupBy("site", "tag").agg(
        F.sum(count).alias("question_count"),
        (F.sum("answered") / F.sum(count)).alias("answered_share"),
        F.sum("votes").alias("upvotes"),
        F.sum(count * col("views")).alias("total_views"),
        (
            (
                min_views(2 * running_count >= total)
                + min_views(2 * running_count > total)
            )
            / 2
        ).alias("median_views"),
    )


def _count_tag_sets(posts: DataFrame) -> DataFrame:
    """Count ``questions`` per site and raw ``tags`` string."""
    return (
        views.questions(posts)
        .groupBy("tags", "site")
        .agg(F.count("*").alias("questions"))
    )


def count_tag_pairs(posts: DataFrame) -> DataFrame:
    """Count the questions for each tag pair. Pairs are generated by exploding the tag array, avoiding a self-join.

    Rows of (tag, subsequent tags) are rebalanced before the second explode, so the pairs of a question with very
    many tags are spread across tasks.
    """
    tag_sets = _count_tag_sets(posts).withColumn("tags", sort_array(parse_tags("tags")))
    later_tags = F.slice("tags", col("place") + 2, size("tags"))
    return (
        tag_sets.select("*", posexplode("tags").alias("place", "tag_a"))
        .select("site", "questions", "tag_a", later_tags.alias("later_tags"))
        .hint("rebalance")
        .withColumn("tag_b", explode("later_tags"))
        .groupBy("site", "tag_a", "tag_b")
        .agg(F.sum("questions").alias("pair_count"))
    )


def tag_cooccurrence(dump: Dump) -> DataFrame:
    """Compute each tag pair's co-occurrence count and lift (observed count over that expected under independence)."""
    tag_sets = _count_tag_sets(dump.posts)
    tag_counts = (
        views.explode_tags(tag_sets)
        .groupBy(TAG_KEY)
        .agg(F.sum("questions").cast("double"))
    )
    is_tagged = size(parse_tags("tags")) > 0
    totals = tag_sets.groupBy("site").agg(
        F.sum(when(is_tagged, col("questions"))).cast("double").alias("tagged")
    )
    pairs = lookup_join(count_tag_pairs(dump.posts), totals, ["site"])
    for side in "ab":
        pairs = lookup_join(
            pairs,
            tag_counts.toDF(f"tag_{side}", "site", f"uses_{side}"),
            [f"tag_{side}", "site"],
        )
    lift = col("pair_count") * col("tagged") / (col("uses_a") * col("uses_b"))
    return pairs.select("site", "tag_a", "tag_b", "pair_count", lift.alias("lift"))


def tag_yearly_trends(dump: Dump) -> DataFrame:
    """Compute each tag's yearly question count, share of the site's questions, year-over-year change and rank.

    Ranks are computed with a window over each year's distinct counts rather than over all of its tags.
    """
    year_key = ["site", "post_year"]
    questions = views.questions(dump.posts).select(
        "site", year("created").alias("post_year"), "tags"
    )
    # Append a null tag as a sentinel for the yearly total, so one pass computes both per-tag and total counts.
    tags_with_sentinel = array_append(
        coalesce(parse_tags("tags"), array()), lit(None).cast("string")
    )
    all_counts = checkpoint(
        questions.filter(col("post_year").isNotNull())
        .withColumn("tag", explode(tags_with_sentinel))
        .groupBy("tag", *year_key)
        .agg(F.count("*").alias("question_count"))
    )
    counts = all_counts.filter(col("tag").isNotNull())
    totals = all_counts.filter(col("tag").isNull()).select(
        *year_key, col("question_count").alias("year_questions")
    )

    rank_key = [*year_key, "question_count"]
    cum_count = F.sum("count").over(
        Window.partitionBy(year_key).orderBy(desc("question_count"))
    )
    ranks = (
        counts.groupBy(rank_key)
        .count()
        .join(totals, year_key)
        .withColumn("year_rank", cum_count - col("count") + 1)
    )
    prev_year_window = (
        Window.partitionBy(TAG_KEY).orderBy("post_year").rangeBetween(-1, -1)
    )
    return lookup_join(counts, ranks, rank_key).select(
        "site",
        "tag",
        "post_year",
        "question_count",
        (col("question_count") / col("year_questions")).alias("year_share"),
        (
            col("question_count")
            - zeroifnull(F.sum("question_count").over(prev_year_window))
        ).alias("count_change"),
        "year_rank",
    )


def tag_top_answerers(dump: Dump, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` users for each tag by total answer score."""
    answers = views.with_vote_counts(
        views.answers(dump.posts).filter(col("user_id").isNotNull()), dump.votes
    )
    scores = (
        views.explode_tags(views.with_question(answers, dump.posts))
        .groupBy("user_id", *TAG_KEY)
        .agg(
            F.sum(col("upvotes") - col("downvotes")).alias("score"),
            F.count("*").alias("answer_count"),
        )
    )
    ranked = top_n_per_group(
        scores,
        TAG_KEY,
        [desc("score"), desc("answer_count"), "user_id"],
        top_n,
        "expert_rank",
    )
    return ranked.select(
        "site", "tag", "expert_rank", "user_id", "score", "answer_count"
    )
