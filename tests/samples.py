"""Small synthetic test inputs. Much of the text is intentionally malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import quoteattr

from threadmill.model import DUMP_TABLES

SMALL_DUMP = {
    "Posts.xml": """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" CreationDate="t1" ViewCount="100" OwnerUserId="10" Tags="&lt;c++&gt;&lt;sql&gt;" />
  <row Id="2" PostTypeId="2" ParentId="1" CreationDate="t2" OwnerUserId="11" Score="7" />
  <row Id="10" PostTypeId="1" CreationDate="t3" ViewCount="0" Tags="a,&quot;b&quot;" />
  <row Id="4" PostTypeId="2" ParentId="10" CreationDate="t4" OwnerUserId="99" />
  <row Id="5" PostTypeId="5" CreationDate="t5" OwnerUserId="-1" Tags="" />
</posts>
""",
    "Users.xml": """<users>
  <row Id="-1" Reputation="1" CreationDate="u1" LastAccessDate="a1" />
  <row Id="10" Reputation="101" CreationDate="u2" LastAccessDate="a2" />
  <row Id="11" Reputation="5" CreationDate="u3" />
  <row Id="12" Reputation="9" CreationDate="u4" LastAccessDate="a4" />
  <row Reputation="77" />
</users>
""",
    "Votes.xml": """<votes>
  <row PostId="1" VoteTypeId="2" />
  <row PostId="1" VoteTypeId="2" />
  <row PostId="1" VoteTypeId="3" />
  <row PostId="2" VoteTypeId="1" />
  <row PostId="2" VoteTypeId="1" />
  <row PostId="2" VoteTypeId="2" />
  <row PostId="10" VoteTypeId="5" />
  <row PostId="10" VoteTypeId="02" />
  <row PostId="10" />
  <row PostId="777" VoteTypeId="2" />
  <row VoteTypeId="2" />
</votes>
""",
    "Comments.xml": """<comments>
  <row Id="1" PostId="1" />
  <row PostId="1" />
  <row Id="3" PostId="4" />
  <row Id="4" PostId="01" />
</comments>
""",
    "Badges.xml": """<badges>
  <row Id="1" UserId="10" />
  <row Id="2" UserId="10" />
  <row UserId="10" />
  <row Id="4" UserId="99" />
  <row UserId="-1" />
  <row Id="6" UserId="12" />
  <row Id="7" />
</badges>
""",
}
CSV_HEADER = (
    "PostId,PostTypeId,CreationDate,UserId,Tags,Comments,ParentId,Acceptance,Upvotes,Downvotes,"
    "UserDate,LastAccess,Reputation,Badges,ViewCount,SourceId"
)


def small_dump_csv(site: str) -> list[str]:
    """Return the expected feature rows for ``SMALL_DUMP`` as CSV lines, computed by hand."""
    return [
        f"1,1,t1,10,<c++><sql>,2,,0,2,1,u2,a2,101,2,100,{site}",
        f"2,2,t2,11,,,1,2,1,0,u3,,5,,,{site}",
        f'10,1,t3,,"a,""b""",,,0,0,0,,,,,0,{site}',
        f"4,2,t4,99,,1,10,,,,,,,1,,{site}",
        f"5,5,t5,-1,,,,,,,u1,a1,1,0,,{site}",
    ]


def dump_files(**overrides: str | bytes | None) -> dict[str, bytes]:
    """Return ``SMALL_DUMP`` with the given files replaced, or omitted if None, e.g. ``dump_files(Votes="<votes />")``."""
    files = {
        **SMALL_DUMP,
        **{f"{name}.xml": content for name, content in overrides.items()},
    }
    return {
        name: text.encode() if isinstance(text, str) else text
        for name, text in files.items()
        if text is not None
    }


def write_site(root: Path, site: str, **overrides: str | bytes | None) -> None:
    (root / site).mkdir(parents=True, exist_ok=True)
    for name, content in dump_files(**overrides).items():
        (root / site / name).write_bytes(content)


def make_dump_lines(
    site: str, first_id: int = 0, **overrides: str | None
) -> list[tuple]:
    """Build the ``dump_lines`` table rows for one site."""
    lines = [
        (name, line)
        for name, content in dump_files(**overrides).items()
        for line in content.decode().splitlines()
    ]
    return [
        (first_id + 3 * i, site, name, line) for i, (name, line) in enumerate(lines)
    ]


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds")


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with frequent ties, duplicates, ID collisions, boundary and invalid values."""
    rng = random.Random(seed)
    choice = rng.choice
    sites = ["007", "_a b%2F+[é]", "hobby"]
    # The first timestamp does not exist in time zones that skip that hour for daylight saving time.
    base_times = [
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 4, 14),
        datetime(2023, 6, 30, 23, 30),
        datetime(2024, 1, 1),
    ]
    offsets = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(days=1),
        timedelta(days=30),
        timedelta(days=180),
    ]
    timestamps = [
        format_timestamp(base + offset + timedelta(milliseconds=ms))
        for base in base_times
        for offset in offsets
        for ms in (0, 1)
    ]
    timestamps += [
        None,
        "",
        "soon",
        "2022-02-30T10:15:00.000",
        "2022-02-03 10:15:00.000",
        "2022-02-03T10:15:00.000\n",
    ]
    numbers = [
        "0",
        "007",
        "9",
        "10",
        "10",
        "100",
        "1000",
        "999999999",
        "1234567890",
        "1,204",
        "5\n",
        "-3",
        "",
        None,
    ]
    user_ids = ["1", "2", "3", "4", "5", "01", "-1", "", "é", "\U0001f600", "～", None]
    post_ids = [*map(str, range(1, 50)), "01", "", "\U0001f600", "～"]
    hot_post_ids = [*post_ids[:6], "", "404", None]
    tags = ["a", "b", "c", "A", " a", "c#", 'x,"y"\\', "l\r\nf", "\U0001f600", "～", ""]
    badges = ["x", "X", None]

    def make_tag_string() -> str | None:
        sampled_tags = rng.choices(tags, k=rng.randrange(5))
        return choice(
            [
                "".join(f"<{tag}>" for tag in sampled_tags),
                "|" + "|".join(sampled_tags) + "|",
                "|".join(sampled_tags),
                None,
            ]
        )

    def make_post(site: str, post_id: str) -> tuple:
        post_type = (
            "1"
            if post_id in post_ids[:4]
            else choice(["1"] * 4 + ["2"] * 8 + ["5", "02", "1\n", None])
        )
        title = choice(["How to a?", "Why c# and node.js", "", None])
        return (
            site,
            post_id,
            post_type,
            choice(hot_post_ids),
            choice(timestamps),
            choice(numbers),
            choice(user_ids),
            make_tag_string(),
            title,
        )

    def make_vote(site: str, vote_id: int) -> tuple:
        vote_type = choice(["1", "2", "2", "2", "2", "3", "3", "02", " 2", None])
        return (
            site,
            str(vote_id),
            choice(choice([post_ids, hot_post_ids, post_ids[:1]])),
            vote_type,
            choice(timestamps),
        )

    def make_tables(
        site_names: list[str], first_vote_id: int
    ) -> dict[str, list[tuple]]:
        rows_by_table = {
            "qa_posts": [
                make_post(site, post_id) for site in site_names for post_id in post_ids
            ],
            "qa_users": [
                (
                    site,
                    choice(user_ids),
                    choice(numbers),
                    choice(timestamps),
                    choice(timestamps),
                )
                for site in site_names * 16
            ],
            "qa_votes": [
                make_vote(site, first_vote_id + i)
                for site in site_names
                for i in range(400)
            ],
            "qa_comments": [
                (
                    site,
                    choice(hot_post_ids),
                    choice(post_ids),
                    choice(user_ids),
                    choice(timestamps),
                )
                for site in site_names * 150
            ],
            "qa_badges": [
                (
                    site,
                    choice(hot_post_ids),
                    choice(user_ids),
                    choice(badges),
                    choice(timestamps),
                )
                for site in site_names * 40
            ],
        }
        return {
            name: rows + rng.choices(rows, k=len(rows) // 8)
            for name, rows in rows_by_table.items()
        }

    tables = make_tables(sites, 0)
    tables["qa_votes"].append(("only votes", "1", None, None, None))
    tables["qa_posts"].append(
        ("one answer", "1", "2", None, timestamps[0], None, "1", None, None)
    )

    incoming_sites = [*sites[:2], "new"]
    incoming_tables = make_tables(incoming_sites, 300)
    malformed_lines = [
        "",
        "<row/>",
        '<row Id="1" Id="2" />',
        '<row Id="a & b" />',
        '<row Id="1',
        "<row /> junk",
        "</row>",
    ]
    lines = [
        ("only tags", "Tags.xml", '<row Id="1" />'),
        ("hobby", "Posts.xml", "<posts />"),
    ]
    lines += [
        ("no rows", table.file_name, f"<{table.name} />") for table in DUMP_TABLES
    ]
    for site in incoming_sites:
        for table in DUMP_TABLES:
            xml_rows = [
                "<row"
                + "".join(
                    f" {k}={quoteattr(v)}"
                    for k, v in zip(table.columns, values)
                    if v is not None
                )
                + " />"
                for row_site, *values in incoming_tables[table.stored_name]
                + tables[table.stored_name][::3]
                if row_site == site and rng.random() < 0.8
            ]
            xml_rows = rng.sample(
                xml_rows + malformed_lines, len(xml_rows + malformed_lines)
            )
            file_lines = [
                '\ufeff<?xml version="1.0"?>',
                f"<{table.name}>",
                *xml_rows,
                f"</{table.name}>",
            ]
            lines += [(site, table.file_name, text) for text in file_lines]
    numbered_lines = [(i * 7 - 50, *line) for i, line in enumerate(lines)]
    tables["dump_lines"] = rng.sample(numbered_lines, len(numbered_lines))

    manifest_sites = [
        None,
        "007",
        "",
        " hidden",
        "Hat",
        sites[1],
        "007",
        'x,"y"\nz',
        "no rows",
        "../up",
        "hobby",
        "new",
        "007",
    ]
    tables["site_manifest"] = [
        (10 * i, choice([None, "", "https://x/y"]), name)
        for i, name in enumerate(manifest_sites)
    ][::-1]

    def make_listing_page() -> str | None:
        hrefs = rng.choices(
            [
                "/d/a.com.7z",
                "/d/b.net.7z",
                "/d/c&amp;d.com.7z.com.7z",
                "",
                "/d/",
                " /e ",
            ],
            k=3,
        )
        css_classes = [
            "stealth download-pill",
            " stealth\n download-pill ",
            "download-pill stealth",
        ]
        return choice(
            [
                None,
                *[
                    "".join(
                        f'<A CLASS="{choice(css_classes)}" href="{href}">x</a>'
                        for href in hrefs
                    )
                ]
                * 4,
            ]
        )

    tables["listing_pages"] = [
        (100 - i, choice(["u1", "u2"]), choice(base_times), make_listing_page())
        for i in range(24)
    ]
    return tables
