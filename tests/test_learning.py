"""Tests that compare models with exact solutions and simple baselines on held-out rows, and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.samples import generate_edge_case_tables, format_timestamp
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_reference_sql,
    create_df,
    read_report_rows,
    read_stored_rows,
    to_tuples,
)
from threadmill.analytics.authors import author_profiles
from threadmill.learning import (
    prediction,
    queries,
    roles,
    similarity,
    suggestions,
    topics,
)
from threadmill.model import Dump
from threadmill.sources.tables import read_dump


def make_dump(spark, **tables) -> Dump:
    return Dump(
        lambda table: create_df(
            spark, table.stored_name, tables.get(table.stored_name, [])
        )
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_regression_matches_closed_form_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for site, rows in run_reference_sql(
        data_dir,
        """SELECT a.site, list([reputation, coalesce(badge_count, 0), comments, up]) FROM received a
        JOIN account u ON u.site = a.site AND u.user_id = a.owner_user_id
        LEFT JOIN badges_of b ON b.site = a.site AND b.user_id = a.owner_user_id
        WHERE post_type_id = '2' AND reputation IS NOT NULL GROUP BY a.site""",
    ):
        values = np.log1p(np.array(rows, float))
        design = np.c_[np.ones(len(rows)), values[:, :3]]
        coefficients = np.linalg.solve(
            design.T @ design + np.diag([0, 1, 1, 1]), design.T @ values[:, 3]
        )
        expected.append((site, len(rows), *coefficients))
    assert_same_rows(to_tuples(queries.upvote_regression(spark, data_dir)), expected)


def assert_valid_top_peers(rows, tag_sets):
    def jaccard(a, b):
        return len(tag_sets[a] & tag_sets[b]) / len(tag_sets[a] | tag_sets[b])

    users_by_site = defaultdict(list)
    peers_by_user = defaultdict(list)
    for user in tag_sets:
        users_by_site[user[0]].append(user)
    for site, user, peer, score in rows:
        assert user != peer and score == jaccard((site, user), (site, peer)) >= 0.4
        peers_by_user[site, user].append(peer)
    assert all(len(set(peers)) == len(peers) <= 5 for peers in peers_by_user.values())
    top_scores = (
        sorted(
            jaccard(user, other) for other in users_by_site[user[0]] if other != user
        )[-5:]
        for user in tag_sets
    )
    expected_sum = sum(
        score for scores in top_scores for score in scores if score >= 0.4
    )
    assert sum(row[3] for row in rows) == pytest.approx(expected_sum)


def test_similar_answerers_match_brute_force_scores(spark, large_sample_dir):
    user_tags = run_reference_sql(
        large_sample_dir,
        """SELECT a.site, a.owner_user_id, list(DISTINCT tag) AS seen
        FROM answer a JOIN question_tag q ON q.site = a.site AND q.post_id = a.parent_id
        WHERE a.owner_user_id IS NOT NULL GROUP BY ALL HAVING len(seen) >= 5""",
    )
    rows = to_tuples(queries.approx_similar_answerers(spark, large_sample_dir))
    assert_valid_top_peers(
        rows, {(site, user): set(tags) for site, user, tags in user_tags}
    )


@pytest.mark.parametrize("block_size", [1_000, 100])
def test_finds_peers_in_large_groups_of_duplicate_and_near_duplicate_sets(
    spark, block_size
):
    rng = random.Random(4)
    tag_sets = {("equal", str(user)): set("abcde") for user in range(300)}
    tag_sets |= {
        ("near", str(user)): {*"abc", f"x{user}", f"y{user}"} for user in range(900)
    }
    tag_sets |= {
        ("dense", str(user)): set(rng.sample("abcdefghijklmnop", rng.randint(5, 9)))
        for user in range(900)
    }
    df = create_df(
        spark,
        "site string, user_id string, tags array<string>",
        [(*u, list(t)) for u, t in tag_sets.items()],
    )
    assert_valid_top_peers(
        to_tuples(similarity.find_similar_sets(df, block_size=block_size)), tag_sets
    )


@pytest.mark.parametrize("users", [2_000, 20_000])
def test_finds_all_top_peers_distinguished_only_by_rare_tags(spark, users):
    rng = random.Random(7)
    users_by_tag = defaultdict(list)
    rare_tags = [rng.sample(range(200_000), 16) for _ in range(users)]
    for user, tags in enumerate(rare_tags):
        for tag in tags:
            users_by_tag[tag].append(user)
    overlap_counts = (
        Counter(peer for tag in tags for peer in users_by_tag[tag] if peer != user)
        for user, tags in enumerate(rare_tags)
    )
    expected_sum = sum(
        (20 + count) / (52 - count)
        for peers in overlap_counts
        for _, count in peers.most_common(5)
    )
    rows = [
        ("a", str(user), list(map(str, [*range(-20, 0), *tags])))
        for user, tags in enumerate(rare_tags)
    ]

    peers_df = similarity.find_similar_sets(
        create_df(spark, "site string, user_id string, tags array<string>", rows)
    )

    assert peers_df.agg(F.sum("similarity")).first()[0] == pytest.approx(expected_sum)


def test_acceptance_model_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    dump = read_dump(spark, sample_dir)
    scored_df = prediction.predict_acceptance(dump, str(tmp_path))
    labels_sql = "SELECT site, post_id, created >= '2023-07-01', accepted FROM received"
    expected = run_reference_sql(
        sample_dir, f"{labels_sql} WHERE post_type_id = '2' AND created IS NOT NULL"
    )
    assert to_multiset(scored_df.drop("probability")) == to_multiset(expected)

    test_pdf = scored_df.where("is_test").toPandas()
    auc = roc_auc(test_pdf.accepted, test_pdf.probability)
    assert auc >= 0.65
    assert read_report_rows(tmp_path, "quality")[0]["auc"] == pytest.approx(
        auc, abs=1e-3
    )
    rescored_df = prediction.score_answers(dump, str(tmp_path / "model"))
    assert_same_rows(
        to_tuples(rescored_df), to_tuples(scored_df.drop("is_test", "accepted"))
    )


def test_views_model_beats_mean_baseline(spark, sample_dir, tmp_path):
    scored_df = prediction.predict_views(read_dump(spark, sample_dir), str(tmp_path))
    labels_sql = (
        "SELECT site, post_id, created >= '2023-07-01', ln(1 + views) FROM question"
    )
    expected = run_reference_sql(
        sample_dir, f"{labels_sql} WHERE created IS NOT NULL AND views IS NOT NULL"
    )
    assert_same_rows(to_tuples(scored_df.drop("predicted_log_views")), expected)

    scored_pdf = scored_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    rmse = np.sqrt(np.mean((test_pdf.log_views - test_pdf.predicted_log_views) ** 2))
    baseline_rmse = np.sqrt(
        np.mean(
            (test_pdf.log_views - scored_pdf.log_views[~scored_pdf.is_test].mean()) ** 2
        )
    )
    assert rmse <= 0.85 * baseline_rmse
    expected_report = {
        "test_rows": len(test_pdf),
        "rmse": rmse,
        "rmse_of_training_mean": baseline_rmse,
    }
    assert read_report_rows(tmp_path, "quality") == [pytest.approx(expected_report)]


def test_retention_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    scored_df = prediction.predict_return(read_dump(spark, sample_dir), str(tmp_path))
    expected = run_reference_sql(
        sample_dir,
        """SELECT site, owner_user_id, began >= '2022-10-01', bool_or(created > began AND created <= horizon)
        FROM (
            SELECT *, min(created) OVER (PARTITION BY site, owner_user_id) AS began, max(created) OVER () AS latest,
                began + INTERVAL 180 DAY AS horizon
            FROM post WHERE owner_user_id IS NOT NULL AND created IS NOT NULL
        ) WHERE horizon <= latest GROUP BY ALL""",
    )
    assert to_multiset(scored_df.drop("probability")) == to_multiset(expected)
    test_pdf = scored_df.where("is_test").toPandas()
    assert roc_auc(test_pdf.came_back, test_pdf.probability) >= 0.6


def test_retention_model_ignores_votes_and_comments_after_first_week(
    spark, sample_dir, tmp_path
):
    tables = {
        name: read_stored_rows(sample_dir, name)
        for name in ("qa_posts", "qa_users", "qa_votes", "qa_comments")
    }
    posts = sorted(
        run_reference_sql(
            sample_dir,
            "SELECT site, post_id, created FROM post WHERE created IS NOT NULL",
        )
    )[::2]

    def predict_with_extra_events(delay: timedelta | None) -> list[tuple]:
        extra_events = [
            (site, "x", post, "2", format_timestamp(created + delay))
            for site, post, created in posts
            if delay
        ]
        overrides = {
            name: tables[name] + extra_events for name in ("qa_votes", "qa_comments")
        }
        output = str(tmp_path / str(delay and delay.days))
        return sorted(
            to_tuples(
                prediction.predict_return(
                    make_dump(spark, **tables | overrides), output
                )
            )
        )

    baseline = predict_with_extra_events(None)
    assert_same_rows(
        predict_with_extra_events(timedelta(days=7, milliseconds=1)), baseline
    )
    assert [
        row[-1] for row in predict_with_extra_events(timedelta(days=6))
    ] != pytest.approx([row[-1] for row in baseline])


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    test_keys = set(
        run_reference_sql(
            awkward_dir, "SELECT site, post_id FROM post WHERE created >= '2023-07-01'"
        )
    )
    keys_with_views = set(
        run_reference_sql(
            awkward_dir, "SELECT site, post_id FROM post WHERE views IS NOT NULL"
        )
    )
    relabelled_tables = tables | {
        "qa_votes": [
            vote for vote in tables["qa_votes"] if (vote[0], vote[2]) not in test_keys
        ],
        "qa_posts": [
            (*p[:5], "4242", *p[6:]) if p[:2] in test_keys & keys_with_views else p
            for p in tables["qa_posts"]
        ],
    }
    for predict, table, label in (
        (prediction.predict_acceptance, "qa_votes", "accepted"),
        (prediction.predict_views, "qa_posts", "log_views"),
    ):
        before_df = predict(
            make_dump(spark, **tables), str(tmp_path / label / "before")
        )
        after_df = predict(
            make_dump(spark, **tables | {table: relabelled_tables[table]}),
            str(tmp_path / label / "after"),
        )
        assert all(np.isfinite(row[-1]) for row in to_tuples(before_df))
        assert to_multiset(before_df.select(label)) != to_multiset(
            after_df.select(label)
        )
        assert_same_rows(
            to_tuples(before_df.drop(label)), to_tuples(after_df.drop(label))
        )


@pytest.mark.parametrize("test_from", [date(2000, 1, 1), date(2022, 1, 1)])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, test_from):
    timestamps = [format_timestamp(datetime(year, 1, 1)) for year in (2021, 2023)]
    posts = [
        ("a", post_type + created, post_type, None, created, "5", "7")
        for post_type in "12"
        for created in timestamps
    ]
    for predict in (
        prediction.predict_acceptance,
        prediction.predict_views,
        prediction.predict_return,
    ):
        rows = to_tuples(
            predict(
                make_dump(spark, qa_posts=posts),
                str(tmp_path / predict.__name__),
                test_from,
            )
        )
        assert rows and all(0 <= row[-1] <= 2 for row in rows)


def test_author_clusters_have_low_within_cluster_variance(spark, sample_dir):
    clustered_df = queries.cluster_authors(spark, sample_dir)
    profiles_df = author_profiles(read_dump(spark, sample_dir))
    assert to_multiset(clustered_df.drop("cluster_no")) == to_multiset(
        profiles_df.select("site", "user_id", *roles.AUTHOR_FEATURES)
    )

    clustered_pdf = clustered_df.toPandas()
    points = np.log1p(clustered_pdf[roles.AUTHOR_FEATURES])
    centroids = points.groupby(clustered_pdf.cluster_no).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) == clustered_pdf.cluster_no) >= 0.95
    assert (
        distances[clustered_pdf.index, clustered_pdf.cluster_no].sum()
        <= 0.35 * ((points - points.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize("kinds", [1, 5])
def test_few_distinct_author_profiles_get_separate_clusters(spark, kinds):
    owners = [str(user) for user in range(kinds) for _ in range(user + 1)]
    posts = [
        (site, str(i), "1", None, None, None, owner)
        for site in "ab"
        for i, owner in enumerate(owners)
    ]
    clustered_df = roles.cluster_authors(make_dump(spark, qa_posts=posts))
    assert to_multiset(clustered_df.select("user_id", "cluster_no")) == {
        (str(user), user): 2 for user in range(kinds)
    }


def test_empty_clusters_are_reseeded_with_farthest_points(spark):
    points_df = spark.createDataFrame(
        [([value],) for value in (0.0, 1.0, 5.0, 9.0)], "point array<double>"
    )
    assert roles.reseed_empty_clusters(points_df, [[99.0], [1.0], [1.0]], 3) == [
        [1.0],
        [9.0],
        [5.0],
    ]


def assert_beats_popularity_baseline(
    rows, questions, item_counts, ground_truth, count, factor
):
    """Assert that suggestions are well formed and get at least `factor` times the hits of a per-site popularity baseline."""
    ranked_items = defaultdict(list)
    suggested = defaultdict(list)
    for site, item, _ in sorted(item_counts, key=lambda row: (-row[2], row[1])):
        ranked_items[site].append(item)
    for site, post, rank, item in sorted(rows):
        assert (
            item in ranked_items[site]
            and item not in suggested[site, post]
            and rank == len(suggested[site, post]) + 1
        )
        suggested[site, post].append(item)
    expected_sizes = {
        (site, post): len(ranked_items[site][:count])
        for site, post in questions
        if ranked_items[site]
    }
    assert {
        question: len(items) for question, items in suggested.items()
    } == expected_sizes
    hits = sum(
        (*question, item) in ground_truth
        for question in questions
        for item in suggested[question]
    )
    baseline_hits = sum(
        (*question, item) in ground_truth
        for question in questions
        for item in ranked_items[question[0]][:count]
    )
    assert hits >= factor * baseline_hits


@pytest.mark.parametrize(
    "tables, factor", [("large_sample_dir", 1.25), ("awkward_dir", 0)]
)
def test_recommended_answerers_beat_popularity_baseline(request, spark, tables, factor):
    data_dir = request.getfixturevalue(tables)
    owned_answers_sql = "FROM answer WHERE owner_user_id IS NOT NULL"
    assert_beats_popularity_baseline(
        to_tuples(queries.recommend_answerers(spark, data_dir)),
        run_reference_sql(
            data_dir, "SELECT site, post_id FROM question WHERE created >= '2024-01-01'"
        ),
        run_reference_sql(
            data_dir,
            f"SELECT site, owner_user_id, count(*) {owned_answers_sql} AND created < '2024-01-01' GROUP BY ALL",
        ),
        set(
            run_reference_sql(
                data_dir, f"SELECT site, parent_id, owner_user_id {owned_answers_sql}"
            )
        ),
        count=5,
        factor=factor,
    )


@pytest.mark.parametrize("tables, factor", [("sample_dir", 1.4), ("awkward_dir", 0)])
def test_suggested_tags_beat_popularity_baseline(request, spark, tables, factor):
    data_dir = request.getfixturevalue(tables)
    assert_beats_popularity_baseline(
        to_tuples(queries.suggest_question_tags(spark, data_dir)),
        run_reference_sql(
            data_dir, "SELECT site, post_id FROM question WHERE created >= '2023-07-01'"
        ),
        run_reference_sql(
            data_dir,
            "SELECT site, tag, count(*) FROM question_tag WHERE created < '2023-07-01' GROUP BY ALL",
        ),
        set(run_reference_sql(data_dir, "SELECT site, post_id, tag FROM question_tag")),
        count=3,
        factor=factor,
    )


def test_answerer_with_minimum_timestamp_is_still_a_candidate(spark):
    posts = [("a", "1", "2", None, "0001-01-01T00:00:00.000", None, "7")]
    posts += [("a", "2", "1", None, "2024-02-01T00:00:00.000")]
    assert to_tuples(
        suggestions.recommend_answerers(make_dump(spark, qa_posts=posts))
    ) == [("a", "2", 1, "7")]


def test_future_answers_and_target_tags_do_not_leak_into_suggestions(
    spark, awkward_dir
):
    dump = read_dump(spark, awkward_dir)
    is_future_answer = (col("post_type_id") == "2") & (col("creation_date") >= "2024")
    without_future_answers = Dump.of(
        posts=dump.posts.where(~is_future_answer.eqNullSafe(True))
    )
    assert to_multiset(
        suggestions.recommend_answerers(without_future_answers)
    ) == to_multiset(suggestions.recommend_answerers(dump))
    without_target_tags = Dump.of(
        posts=dump.posts.withColumn(
            "tags", when(col("creation_date") < "2023-07", col("tags"))
        )
    )
    assert to_multiset(suggestions.suggest_tags(without_target_tags)) == to_multiset(
        suggestions.suggest_tags(dump)
    )


def test_planted_topics_are_recovered_including_untagged_questions(spark):
    rng = random.Random(6)
    planted_topics = {
        90: (["bread", "oven", "yeast"], ["dough", "crust", "flour"]),
        60: (["bike", "gears", "tyres"], ["chain", "saddle", "spoke"]),
        30: (["chess"], ["rook", "gambit", "pawn"]),
    }
    posts = [("a", "blank", "1")]
    for size, (tags, words) in planted_topics.items():
        for i in range(size):
            post_tags = "|".join(rng.choices(tags, k=2)) if i % 5 else None
            title = f"How to fix {rng.choice(words)}?"
            posts.append(
                ("a", f"{size}.{i}", "1", None, None, None, None, post_tags, title)
            )

    unassigned_row, *topic_rows = sorted(
        to_tuples(
            topics.question_topics(
                make_dump(spark, qa_posts=posts + posts[:9]), terms_shown=3
            )
        )
    )

    assert unassigned_row == ("a", 0, 1, 1 / 181, "", "")
    actual = [
        (topic_no, size, *(sorted(text.split(", ")) for text in texts))
        for _, topic_no, size, _, *texts in topic_rows
    ]
    assert actual == [
        (topic_no, size, *map(sorted, terms))
        for topic_no, (size, terms) in enumerate(planted_topics.items(), start=1)
    ]


def test_topics_are_inferred_from_titles_alone_and_cover_all_questions(
    spark, sample_dir
):
    rng, posts = random.Random(8), read_stored_rows(sample_dir, "qa_posts")
    baking_words = ["dough", "crust", "flour"]
    chess_words = ["rook", "gambit", "pawn"]
    planted_topics = [
        ("untagged", 25, None, baking_words),
        ("untagged", 15, None, chess_words),
    ]
    planted_topics += [
        ("mixed", 30, None, baking_words),
        ("mixed", 10, "<chess>", chess_words),
    ]
    for site, size, tags, words in planted_topics:
        titles = (
            "How to fix {} and {}?".format(*rng.sample(words, 2)) for _ in range(size)
        )
        posts += [
            (site, f"{size}.{i}", "1", None, None, None, None, tags, title)
            for i, title in enumerate(titles)
        ]

    topic_rows = to_tuples(
        topics.question_topics(make_dump(spark, qa_posts=posts), terms_shown=3)
    )

    actual = [
        (row[0], *row[2:4], sorted(row[5].split(", ")))
        for row in topic_rows
        if row[0] in ("untagged", "mixed")
    ]
    assert sorted(actual) == sorted(
        (site, size, size / 40, sorted(words))
        for site, size, _, words in planted_topics
    )
    question_counts = Counter(
        site for site, _, size, *_ in topic_rows for _ in range(size)
    )
    assert question_counts == Counter(post[0] for post in set(posts) if post[2] == "1")
