"""Per-site topic modelling of questions.

Sites differ in vocabulary and in breadth, so there is no shared model with a fixed number of topics. Instead:

1. A question's seed terms are its tags or, if it has none, its one or two highest-weighted title words. Each community
   in the seed co-occurrence graph forms a topic, as does each seed that never co-occurs with another.
2. Tagged questions are used to learn which title words and tags are indicators of each topic.
3. Every question with an indicator term, tagged or not, is assigned a topic by a weighted vote of those terms. Other
   questions fall back to the topic of their seeds, or stay unassigned if they have none.
4. A topic is described by the terms that contribute most to its divergence from the rest of its site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    log,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from threadmill.analytics.tags import count_tag_pairs
from threadmill.functions.values import parse_tags, extract_words
from threadmill.graph.communities import detect_communities
from threadmill.graph.network import Network, add_group_name_and_size
from threadmill.model import POST_KEY, Dump
from threadmill.operators import views
from threadmill.operators.joins import lookup_join
from threadmill.operators.ordering import top_n_per_group, with_running_totals
from threadmill.workspace import checkpoint, materialize

_TERM_KEY = ["term", "site"]
_TOPIC_KEY = ["topic", "site"]
# Every term has a tag or word prefix, so the empty string is a safe topic name for unassigned questions.
_TAG, _WORD, _REST = "#", " ", ""
# A topic must hold more than this share of an indicator term's occurrences, so a term indicates at most one topic.
_INDICATOR_MIN_SHARE = 0.5
# The term must also be more than this many times as frequent in the topic as in the site's other questions.
_INDICATOR_MIN_LIFT = 1.5


def _add_prefix(prefix: str, names: Column) -> Column:
    return transform(coalesce(names, array()), lambda name: concat(lit(prefix), name))


def _extract_question_terms(posts: DataFrame) -> DataFrame:
    tags = _add_prefix(_TAG, parse_tags("tags"))
    words = _add_prefix(_WORD, extract_words("title"))
    is_tagged = (size(tags) > 0).alias("tagged")
    return views.questions(posts).select(
        *POST_KEY, is_tagged, concat(tags, words).alias("terms")
    )


def _select_title_seeds(terms: DataFrame, site_term_counts: DataFrame) -> DataFrame:
    """Select each untagged question's highest-weighted word, plus the second if it has at least half that weight.

    The TF-IDF-style weight favours words that are common among untagged questions but rare across the site.
    """
    untagged = terms.filter(~col("tagged"))
    shared_terms = (
        untagged.groupBy(_TERM_KEY)
        .count()
        .filter(col("count") > 1)
        .join(site_term_counts, _TERM_KEY)
    )
    weight = col("count") * log((col("site_questions") + 1) / col("site_uses"))
    weighted_terms = lookup_join(
        untagged, shared_terms.select(*_TERM_KEY, weight.alias("weight")), _TERM_KEY
    )
    top_terms = top_n_per_group(
        weighted_terms, POST_KEY, [desc("weight"), "term"], 2, "place"
    )
    is_close = 2 * col("weight") >= F.max("weight").over(Window.partitionBy(POST_KEY))
    return (
        top_terms.withColumn("is_close", is_close)
        .filter("is_close")
        .select(terms.columns)
    )


def _cluster_seeds(posts: DataFrame, title_seeds: DataFrame) -> DataFrame:
    """Assign a ``topic`` to each seed that co-occurs with another, using community detection."""
    tag_pairs = count_tag_pairs(posts).withColumns(
        {name: concat(lit(_TAG), name) for name in ("tag_a", "tag_b")}
    )
    seed_pairs = title_seeds.groupBy(POST_KEY).agg(
        F.min("term").alias("tag_a"), F.max("term").alias("tag_b")
    )
    word_pairs = (
        seed_pairs.filter("tag_a != tag_b").groupBy("site", "tag_a", "tag_b").count()
    )
    network = Network.from_pairs(
        tag_pairs.union(word_pairs), "tag_a", "tag_b", "pair_count"
    )
    return add_group_name_and_size(detect_communities(network), "topic", "size").select(
        col("name").alias("term"), "site", "topic"
    )


def _select_topic_by_vote(votes: DataFrame) -> DataFrame:
    """Select the ``topic`` with the highest total ``vote`` for each question."""
    totals = votes.groupBy(*POST_KEY, "tagged", "topic").agg(
        F.sum(col("vote").cast("decimal(8, 7)")).alias("votes")
    )
    return totals.groupBy(*POST_KEY, "tagged").agg(
        F.max(struct("votes", "topic"))["topic"].alias("topic")
    )


def _topic_term_counts(
    terms: DataFrame, topics: DataFrame, site_term_counts: DataFrame
) -> DataFrame:
    """Count each term's occurrences per topic, and join the topic's ``question_count`` and the site-level counts."""
    topic_sizes = topics.groupBy(_TOPIC_KEY).agg(count("*").alias("question_count"))
    term_counts = (
        terms.join(topics, POST_KEY)
        .groupBy(*_TERM_KEY, "topic")
        .agg(count("*").alias("uses"))
    )
    return lookup_join(
        lookup_join(term_counts, site_term_counts, _TERM_KEY), topic_sizes, _TOPIC_KEY
    )


def _assign_topics(
    posts: DataFrame,
    questions: DataFrame,
    terms: DataFrame,
    site_term_counts: DataFrame,
) -> DataFrame:
    title_seeds = checkpoint(_select_title_seeds(terms, site_term_counts))
    seeds = terms.filter(col("term").startswith(_TAG)).union(title_seeds)
    seeds = lookup_join(seeds, _cluster_seeds(posts, title_seeds), _TERM_KEY, "left")
    seed_topics = checkpoint(
        _select_topic_by_vote(
            seeds.withColumns({"topic": coalesce("topic", "term"), "vote": lit(1)})
        )
    )

    uses = col("uses")
    site_uses = col("site_uses")
    background_rate = zeroifnull(
        try_divide(site_uses - uses, col("site_questions") - col("question_count"))
    )
    is_indicator = (uses > _INDICATOR_MIN_SHARE * site_uses) & (
        uses / col("question_count") > _INDICATOR_MIN_LIFT * background_rate
    )
    # Adding one to the vote's denominator keeps a term seen only once or twice from outvoting a frequent one.
    indicators = _topic_term_counts(
        terms, seed_topics.filter("tagged"), site_term_counts
    ).filter(is_indicator)
    indicators = indicators.select(
        *_TERM_KEY, "topic", (uses / (site_uses + 1)).alias("vote")
    )
    indicator_topics = _select_topic_by_vote(
        lookup_join(terms, indicators, _TERM_KEY)
    ).withColumnRenamed("topic", "pointed")
    joined = questions.join(seed_topics, POST_KEY, "left").join(
        indicator_topics, POST_KEY, "left"
    )
    return joined.select(
        *POST_KEY, coalesce("pointed", "topic", lit(_REST)).alias("topic")
    )


def question_topics(dump: Dump, terms_shown: int = 8) -> DataFrame:
    """Return one row per site and topic, with its size and its most representative tags and title words.

    Topics are numbered by descending size. Unassigned questions are reported as ``topic_no`` 0, so a site's counts
    sum to its total number of questions.
    """
    questions = materialize(_extract_question_terms(dump.posts), "question-terms")
    terms = questions.select(*POST_KEY, "tagged", explode("terms").alias("term"))
    site_sizes = questions.groupBy("site").agg(count("*").alias("site_questions"))
    site_term_counts = terms.groupBy(_TERM_KEY).agg(count("*").alias("site_uses"))
    site_term_counts = checkpoint(lookup_join(site_term_counts, site_sizes, ["site"]))
    assignments = checkpoint(
        _assign_topics(dump.posts, questions, terms, site_term_counts)
    )

    lift = (
        col("uses") / col("site_uses") * col("site_questions") / col("question_count")
    )
    term_counts = _topic_term_counts(terms, assignments, site_term_counts).withColumn(
        "mark", left("term", lit(1))
    )
    sort_order = [(col("uses") * log(lift)).desc(), desc("uses"), "term"]
    top_terms = top_n_per_group(
        term_counts, [*_TOPIC_KEY, "mark"], sort_order, terms_shown, "place"
    )

    def concat_terms(prefix: str) -> Column:
        ranked_term = when(
            col("mark") == prefix, struct("place", substr("term", lit(2)).alias("name"))
        )
        return array_join(sort_array(collect_list(ranked_term))["name"], ", ")

    term_lists = concat_terms(_TAG).alias("typical_tags"), concat_terms(_WORD).alias(
        "typical_words"
    )
    descriptions = top_terms.groupBy(_TOPIC_KEY).agg(*term_lists)
    is_assigned = col("topic") != _REST
    topic_sizes = with_running_totals(
        assignments.groupBy(_TOPIC_KEY).agg(count("*").alias("question_count")),
        ["site"],
        [is_assigned, desc("question_count"), "topic"],
        topic_no=is_assigned.cast("int"),
        questions=col("question_count"),
    )
    share = (col("question_count") / col("questions_total")).alias("question_share")
    topics = topic_sizes.join(descriptions, _TOPIC_KEY, "left").fillna(
        "", ["typical_tags", "typical_words"]
    )
    return topics.select(
        "site", "topic_no", "question_count", share, "typical_tags", "typical_words"
    )
