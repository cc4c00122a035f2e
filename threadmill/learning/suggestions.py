"""Answerer and tag recommendations for new questions.

Both use the same model. Past questions have features (tags or title words, in the ``cues`` column) and outcomes
(answerers or tags). For each site, the model estimates the probability of each outcome given each feature, smoothed
towards the outcome's site-wide prior when the feature is rare. An outcome's score for a new question is its maximum
score over the question's features.

Because the score is a maximum, each of a question's top k outcomes is also in the top k of one of its features.
Keeping k per feature is therefore lossless, and avoids joining a question with all of a site's users or tags.

The default hyperparameters were tuned for the most hits on the six months before each model's ``test_from``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from threadmill.functions.values import parse_tags, extract_words
from threadmill.model import POST_KEY, Dump
from threadmill.operators import views
from threadmill.operators.joins import lookup_join
from threadmill.operators.ordering import top_n_per_group
from threadmill.workspace import checkpoint

_FEATURE_KEY = ["cue", "site"]
# Tags and words are never empty, so the empty string is a safe sentinel for the site-wide prior.
_PRIOR_FEATURE = ""
# Weights are scaled by this factor and summed as integers, so that row order cannot affect tie-breaking.
_WEIGHT_SCALE = 1 << 20


def _explode_features(features: Column) -> Column:
    return explode(array_append(coalesce(features, array()), _PRIOR_FEATURE)).alias(
        "cue"
    )


def fit_outcome_scores(
    examples: DataFrame, prior_weight: float, fallback_discount: float
) -> DataFrame:
    """Compute each ``outcome``'s ``score`` per site and ``cue``, from rows of ``cues``, ``outcome`` and ``weight``.

    The site-wide prior adds ``prior_weight`` pseudo-counts to every feature. When used on its own as a fallback, it
    is multiplied by ``fallback_discount``; lower values favour outcomes that are backed by a specific feature.
    """
    cooccurrences = checkpoint(
        examples.select("site", _explode_features(col("cues")), "outcome", "weight")
        .groupBy(*_FEATURE_KEY, "outcome")
        .agg(
            F.sum(greatest(ceil(col("weight") * _WEIGHT_SCALE), lit(1))).alias(
                "together"
            )
        )
    )
    feature_totals = cooccurrences.groupBy(_FEATURE_KEY).agg(
        F.sum("together").alias("seen")
    )
    counts = lookup_join(cooccurrences, feature_totals, _FEATURE_KEY)
    priors = counts.filter(col("cue") == _PRIOR_FEATURE).select(
        "outcome", "site", (col("together") / col("seen")).alias("overall")
    )
    pseudo_count = prior_weight * _WEIGHT_SCALE
    smoothed = (col("together") + pseudo_count * col("overall")) / (
        col("seen") + pseudo_count
    )
    score = when(col("cue") == _PRIOR_FEATURE, fallback_discount * smoothed).otherwise(
        smoothed
    )
    return lookup_join(counts, priors, ["outcome", "site"]).select(
        *_FEATURE_KEY, "outcome", score.alias("score")
    )


def predict_top_outcomes(
    questions: DataFrame, outcome_scores: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` outcomes for each question's ``cues``, or all of its site's outcomes if there are fewer."""
    sort_order = [desc("score"), "outcome"]
    top_per_feature = top_n_per_group(
        outcome_scores, _FEATURE_KEY, sort_order, k, "place"
    )
    question_scores = (
        lookup_join(
            questions.select(*POST_KEY, _explode_features(col("cues"))),
            top_per_feature,
            _FEATURE_KEY,
        )
        .groupBy(*POST_KEY, "outcome")
        .agg(F.max("score").alias("score"))
    )
    top_outcomes = top_n_per_group(
        question_scores, POST_KEY, sort_order, k, "choice_no"
    )
    return top_outcomes.select("site", "post_id", "choice_no", "outcome")


def recommend_answerers(
    dump: Dump,
    test_from: date = date(2024, 1, 1),
    k: int = 5,
    half_life_days: int = 180,
    prior_weight: float = 10,
    fallback_discount: float = 0.3,
) -> DataFrame:
    """Recommend answerers for each question created on or after ``test_from``, training only on earlier posts.

    An answer's weight halves every ``half_life_days``, because users become inactive over time.
    """
    age_days = datediff(lit(test_from), col("created").cast("date"))
    answers = views.answers(dump.posts).filter(
        col("user_id").isNotNull() & (age_days > 0)
    )
    examples = views.with_question(answers, dump.posts, "left").select(
        "site",
        when(col("asked").cast("date") < lit(test_from), parse_tags("tags")).alias(
            "cues"
        ),
        col("user_id").alias("outcome"),
        F.pow(0.5, age_days / half_life_days).alias("weight"),
    )
    test_questions = (
        views.questions(dump.posts)
        .filter(age_days <= 0)
        .withColumn("cues", parse_tags("tags"))
    )
    outcome_scores = fit_outcome_scores(examples, prior_weight, fallback_discount)
    return predict_top_outcomes(test_questions, outcome_scores, k).withColumnRenamed(
        "outcome", "user_id"
    )


def suggest_tags(
    dump: Dump,
    test_from: date = date(2023, 7, 1),
    k: int = 3,
    prior_weight: float = 5,
    fallback_discount: float = 1.0,
) -> DataFrame:
    """Suggest tags from the title of each question created on or after ``test_from``, training only on earlier ones."""
    is_test = col("created").cast("date") >= lit(test_from)
    questions = views.questions(dump.posts).withColumn("cues", extract_words("title"))
    examples = views.explode_tags(questions.filter(~is_test)).withColumns(
        {"outcome": col("tag"), "weight": lit(1)}
    )
    outcome_scores = fit_outcome_scores(examples, prior_weight, fallback_discount)
    return predict_top_outcomes(
        questions.filter(is_test), outcome_scores, k
    ).withColumnRenamed("outcome", "tag")
