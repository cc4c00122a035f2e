"""Query entry points that run the analytics reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import authors, quality, sites, sketches, tags, threads
from threadmill.sources.tables import read_dump
from threadmill.workspace import new_scratch_path


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per site that reference a missing post or user."""
    return quality.find_orphan_references(read_dump(spark, data_dir))


def feature_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each site's vote and comment totals in the feature table with the source tables."""
    return quality.reconcile_features(read_dump(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, which fan out feature rows or inflate counts."""
    return quality.find_duplicate_keys(read_dump(spark, data_dir))


def attribute_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loaded attribute: null, empty and distinct counts, and maximum length."""
    return quality.profile_attributes(read_dump(spark, data_dir))


def post_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts into clean and quarantine partitions and return the rule violations."""
    return quality.validate_posts(
        read_dump(spark, data_dir).posts, new_scratch_path(spark, "validated")
    )


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's record counts and share of answered questions."""
    return sites.site_summary(read_dump(spark, data_dir))


def monthly_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions, answers, comments, votes and active users per site and month."""
    return sites.monthly_activity(read_dump(spark, data_dir))


def unanswered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions still unanswered at the end of each month."""
    return sites.unanswered_backlog(read_dump(spark, data_dir))


def vote_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of votes by post age at the time of the vote."""
    return sites.vote_age_profile(read_dump(spark, data_dir))


def contribution_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's Gini coefficient of posts per author and the top 1% of authors' share of posts."""
    return sites.contribution_inequality(read_dump(spark, data_dir))


def question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each question's answers, time to first answer, acceptance, votes and comments."""
    return threads.question_threads(read_dump(spark, data_dir))


def answer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each question's answers by score and by creation time."""
    return threads.answer_ranking(read_dump(spark, data_dir))


def top_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ten most viewed questions with their vote counts."""
    return threads.top_questions(read_dump(spark, data_dir))


def vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which an old post had a spike in votes."""
    return threads.vote_bursts(read_dump(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between question views, votes, comments, and author reputation and badges."""
    return threads.feature_correlations(read_dump(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post features into one profile per author."""
    return authors.author_profiles(read_dump(spark, data_dir))


def author_history_at_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its author's point-in-time statistics as of its creation."""
    return authors.author_history_at_post(read_dump(spark, data_dir))


def reception_by_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize answer reception by author reputation band."""
    return authors.reception_by_reputation(read_dump(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention for each sign-up cohort."""
    return authors.cohort_retention(read_dump(spark, data_dir))


def user_lifetime_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user lifetime survival per site, treating still-active users as right-censored."""
    return authors.lifetime_survival(read_dump(spark, data_dir))


def first_post_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often authors post again, by the reception of their first post."""
    return authors.first_post_return(read_dump(spark, data_dir))


def badge_activity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' posting activity in the 30 days before and after first earning each badge."""
    return authors.badge_activity_effect(read_dump(spark, data_dir))


def tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's question count, views, votes and answered share."""
    return tags.tag_statistics(read_dump(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift of each tag pair."""
    return tags.tag_cooccurrence(read_dump(spark, data_dir))


def tag_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's yearly share of its site's questions."""
    return tags.tag_yearly_trends(read_dump(spark, data_dir))


def tag_top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring answerers for each tag."""
    return tags.tag_top_answerers(read_dump(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users by site and year, with totals."""
    return sketches.active_users(read_dump(spark, data_dir))


def approx_answer_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time to first answer."""
    return sketches.answer_delay_quantiles(read_dump(spark, data_dir))


def approx_most_voted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posts with a large estimated share of their site's votes (heavy hitters)."""
    return sketches.most_voted_posts(read_dump(spark, data_dir))
