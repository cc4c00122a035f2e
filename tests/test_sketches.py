"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest

from tests.support import run_reference_sql, create_df, read_stored_rows, to_tuples
from threadmill.analytics import queries, sketches
from threadmill.model import Dump


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_within_five_percent(spark, data_dir):
    exact = run_reference_sql(
        data_dir,
        """SELECT coalesce(site, '*'), coalesce(year(created)::TEXT, '*'), count(DISTINCT (site, user_id))
        FROM (SELECT site, user_id, created FROM remark UNION ALL SELECT site, owner_user_id, created FROM post)
        WHERE user_id IS NOT NULL AND created IS NOT NULL GROUP BY CUBE (site, year(created))""",
    )
    estimates = to_tuples(queries.approx_active_users(spark, data_dir))
    assert len(estimates) == len(exact)
    expected = {(site, year): users for site, year, users in exact}
    assert {(site, year): users for site, year, users in estimates} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_delay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for site, delay in run_reference_sql(
        data_dir,
        """SELECT q.site, greatest(min(epoch_ms(a.created) - epoch_ms(q.created)), 0)
        FROM question q JOIN answer a ON a.site = q.site AND a.parent_id = q.post_id
        WHERE q.created IS NOT NULL AND a.created IS NOT NULL GROUP BY q.site, q.post_id""",
    ):
        delays[site].append(delay)
        delays["*"].append(delay)

    rows = sorted(to_tuples(queries.approx_answer_delay_quantiles(spark, data_dir)))

    assert [row[:2] for row in rows] == [
        (site, pct) for site in sorted(delays) for pct in (25, 50, 75, 90, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for site, pct, count, estimate in rows:
        assert count == len(delays[site]) and estimate in delays[site]
        assert (
            sum(delay < estimate for delay in delays[site])
            <= (pct + 1) * count / 100 + 1
        )
        assert (
            sum(delay <= estimate for delay in delays[site])
            >= (pct - 1) * count / 100 - 1
        )


def test_most_voted_posts_finds_all_heavy_hitters_in_long_tail(spark, sample_dir):
    post_ids = [f"rare {number}" for number in range(198_501)]
    post_ids[::200] = ["just in"] * 993
    post_ids += ["just in"] * 7 + ["just out"] * 499 + ["between"] * 993
    votes = read_stored_rows(sample_dir, "qa_votes") + [
        ("crowd", str(i), post_id) for i, post_id in enumerate(post_ids)
    ]
    counts = Counter((vote[0], vote[2]) for vote in votes if vote[2] is not None)
    totals = Counter(vote[0] for vote in votes if vote[2] is not None)

    rows = to_tuples(
        sketches.most_voted_posts(Dump.of(votes=create_df(spark, "qa_votes", votes)))
    )

    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    } <= {row[:2] for row in rows}
    for site, post_id, estimate, total in rows:
        assert total == totals[site]
        assert (
            counts[site, post_id]
            >= 0.0025 * total
            >= abs(estimate - counts[site, post_id])
        )
