"""Tests for URL rules on hand-picked cases and for the tree model on held-out URLs. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, create_df
from threadmill.llm import queries
from threadmill.llm.url_filter import Rule, classify_urls

CASES = [
    ("http://shop.com/", "shop.com", "/", "com/", "allow"),
    (
        "HTTP://Blog.EXAMPLE.com/en/A?x=/y#z",
        "blog.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://net/fr/1\n2#", "net", "/fr/1\n2", "net/fr/", "block"),
    ("/go?to=http://É.net/es/x://y", "É.net", "/es/x://y", "net/es/", "block"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://a.org/" + "é.b" * 30_000, "a.org", "/" + "é.b" * 30_000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_longest_matching_rule_wins_and_default_is_allow_without_training_data(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            "page_id bigint, url string",
            [(page_id, case[0]) for page_id, case in cases],
        )
    )
    classified_df = classify_urls(
        pages_df,
        queries.URL_RULES,
        create_labelled_df(spark, [("http://unlabelled/", None)]),
    )
    assert to_multiset(classified_df.drop("block_score")) == to_multiset(
        (page_id, *case[1:]) for page_id, case in cases
    )


def test_block_rule_wins_ties_and_invalid_verdict_raises(spark):
    pages_df = create_df(spark, "page_id bigint, url string", [(1, "http://a/")])
    empty_labels_df = create_labelled_df(spark, [])
    assert (
        classify_urls(
            pages_df, [Rule("allow", "a"), Rule("block", "a")], empty_labels_df
        )
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError):
        classify_urls(pages_df, [Rule("maybe", "a")], empty_labels_df)


def test_tree_model_learns_xor_feature_interaction(spark):
    rng, examples = random.Random(4), []
    for _ in range(1_500):
        tld, num_params = rng.choice(["org", "org", "zip"]), rng.choice([0, 1, 1, 4])
        query = "&".join(
            f"{rng.choice('abc')}={rng.randint(0, 999)}" for _ in range(num_params)
        )
        url = f"http://{'w' * rng.randint(3, 30)}{rng.randint(0, 10**6)}.{tld}/page?{query}"
        examples.append((url, (tld == "zip") != (num_params > 2)))
    held_out = examples[1_000:]
    pages_df = create_df(
        spark,
        "page_id bigint, url string",
        [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
    )

    classified_df = classify_urls(
        pages_df, [], create_labelled_df(spark, examples[:1_000]), max_examples=600
    )

    assert sum(
        (row.verdict == "block") == held_out[row.page_id][1]
        for row in classified_df.collect()
    ) >= 0.98 * len(held_out)


def test_unmatched_sample_hosts_are_blocked_only_if_spam_like(spark, sample_dir):
    classified_df = queries.url_filters(spark, sample_dir)
    rows = classified_df.collect()
    is_correct = [
        (row.verdict == "block") == ("-" in row.host)
        for row in rows
        if row.rule is None
    ]
    assert len(rows) == len(read_sample_rows(sample_dir, "pages", "url")) and sum(
        is_correct
    ) >= 0.95 * len(is_correct)
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )
