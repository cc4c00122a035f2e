"""Tests for converting XML dump folders to CSV exports and tables. Dumps are synthetic, and some are deliberately malformed."""

import csv
import itertools
from collections import defaultdict

import pytest

from tests.by_hand import expected_feature_rows
from tests.samples import (
    CSV_HEADER,
    SMALL_DUMP,
    make_dump_lines,
    small_dump_csv,
    write_site,
)
from tests.support import (
    to_multiset,
    read_exported_rows,
    read_files,
    create_df,
    read_report_rows,
    read_stored_files,
    read_stored_rows,
)
from threadmill.model import FEATURE_SCHEMA, Dump
from threadmill.operators.delivery import Delivery
from threadmill.operators.features import post_features
from threadmill.plans.convert import (
    convert_dumps,
    convert_listed_dumps,
    export_in_source_order,
)
from threadmill.plans.load import load_tables, load_typed_features
from threadmill.plans.queries import manifest_ordered_export, whole_files_to_csv
from threadmill.plans.site_export import SiteExport
from threadmill.session import tuned
from threadmill.sources import csv_files, dump_folders
from threadmill.sources.tables import read_dump, create_string_table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_dump_layout_variants_produce_same_csv(spark, tmp_path):
    posts = SMALL_DUMP["Posts.xml"]
    votes = SMALL_DUMP["Votes.xml"]
    variants = {
        "plain": {},
        "a:b": {},
        "007": {"Posts": "\ufeff" + posts.replace("\n", "\r\n")},
        "_unclosed {root}": {"Posts": posts.replace("</posts>", "")},
        "bad byte+%41": {
            "Votes": votes.encode().replace(
                b"<votes>", b'<votes>\n<row PostId="4" X="\xff" />'
            )
        },
        "one line": {"Posts": posts.replace("\n", "")},
        "wrapped": {"Votes": votes.replace(" VoteTypeId", "\n    VoteTypeId")},
        "commented and cut": {"Posts": posts.replace("</posts>", "<!-- the end -->")},
        "commented": {
            "Posts": posts.replace("<posts>", '<posts>\n<!--\n<row Id="6" />\n-->')
        },
    }
    for site, overrides in variants.items():
        write_site(tmp_path / "xml", site, **overrides)
    write_site(
        tmp_path / "xml",
        "nested",
        Posts='<posts>\n<old>\n<row Id="6" />\n</old>\n</posts>',
    )
    write_site(tmp_path / "xml", "zero bytes", Posts="")
    write_site(tmp_path / "xml", "unusable:[name]")

    report = convert_dumps(spark, str(tmp_path / "xml"), str(tmp_path / "csv")).files

    expected = {site: sorted(small_dump_csv(site)) for site in variants}
    assert read_exported_rows(tmp_path / "csv") == expected | {
        "nested": ["," * 15 + "nested"],
        "zero bytes": [],
    }
    expected_malformed = [
        ("bad byte+%41", "Votes.xml", "loaded", 11, 1),
        ("commented and cut", "Posts.xml", "loaded", 5, 1),
    ]
    assert to_multiset(report.filter("malformed_count > 0")) == to_multiset(
        expected_malformed
    )
    assert to_multiset(report.filter("status = 'missing'").select("site")) == {
        ("unusable:[name]",): 5
    }


def test_sample_conversion_matches_reference_implementation(spark, sample_dir):
    files_by_site = defaultdict(dict)
    for site, name, content in read_stored_rows(sample_dir, "dump_files"):
        files_by_site[site][name] = content
    expected = [
        row
        for site, files in files_by_site.items()
        for row in expected_feature_rows(site, files)
    ]
    assert expected and to_multiset(
        whole_files_to_csv(spark, sample_dir)
    ) == to_multiset(expected)


def test_on_missing_fails_skips_or_treats_files_as_empty(spark, tmp_path):
    write_site(tmp_path / "xml", "whole")
    write_site(tmp_path / "xml", "part", Badges=None)
    source = str(tmp_path / "xml")
    output = tmp_path / "csv"

    with pytest.raises(FileNotFoundError, match="part/Badges.xml"):
        convert_dumps(spark, source, str(output), on_missing="fail")
    assert not output.exists()

    convert_dumps(spark, source, str(output), layout="lines")
    assert list(read_exported_rows(output)) == ["whole"]
    missing = [
        (row["site"], row["file_name"])
        for row in read_report_rows(output, "files")
        if row["status"] == "missing"
    ]
    assert missing == [("part", "Badges.xml")]

    convert_dumps(spark, source, str(output), layout="lines", on_missing="empty")
    assert [row[13] for row in csv.reader(read_exported_rows(output)["part"])] == [
        ""
    ] * 5


def test_nonexistent_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        convert_dumps(spark, str(tmp_path / "nowhere"), str(tmp_path / "csv"))


def test_manifest_batch_ends_at_stop_prefix_and_reports_missing_sites(spark, tmp_path):
    for site in ("alpha", "hobby", "beta"):
        write_site(tmp_path / "xml", site)
    entries = [
        "Download Links,Platform Name",
        ",alpha",
        ",Hat",
        ",alpha",
        ",hobby",
        ",beta",
    ]
    (tmp_path / "list.csv").write_text("".join(f"{entry}\r\n" for entry in entries))
    paths = (str(tmp_path / name) for name in ("list.csv", "xml", "csv"))

    report = convert_listed_dumps(spark, *paths, stop_prefix="h", layout="lines").files

    assert read_exported_rows(tmp_path / "csv") == {
        "alpha": sorted(small_dump_csv("alpha"))
    }
    assert to_multiset(report.select("site", "status")) == {
        ("alpha", "loaded"): 5,
        ("Hat", "missing"): 5,
    }


def test_line_order_and_numbers_are_preserved_across_splits(spark, tmp_path):
    texts = [
        f'<row Id="{number}" />' if number % 97 else f"damaged {number}"
        for number in range(1, 3_000)
    ]
    rows = [(number**3, "site", "Posts.xml", text) for number, text in enumerate(texts)]
    with tuned(
        spark,
        {
            **NO_COALESCE_CONF,
            "spark.sql.files.maxPartitionBytes": 5_000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        dump_folders.write_dump_folders(
            create_df(spark, "dump_lines", rows[::-1]), str(tmp_path)
        )
        files = dump_folders.list_dump_files(spark, str(tmp_path))
        assert dump_folders.read_lines(files).rdd.getNumPartitions() > 8
        malformed_df = dump_folders.read_delivery(
            files, layout="lines"
        ).malformed_lines()
    assert read_files(tmp_path) == {
        "site/Posts.xml": "".join(f"{text}\n" for text in texts).encode()
    }
    assert to_multiset(malformed_df.select("line_no", "raw_text")) == to_multiset(
        (n, f"damaged {n}") for n in range(97, 3_000, 97)
    )


def test_ordered_export_writes_one_file_per_site_in_source_order(spark, tmp_path):
    users_with_duplicate = SMALL_DUMP["Users.xml"].replace(
        "</users>", '<row Id="11" Reputation="0" />\n</users>'
    )
    lines = (
        make_dump_lines("a")
        + make_dump_lines("b", 1000, Users=users_with_duplicate)
        + make_dump_lines("c", 2000, Posts="<posts />")
    )
    lines += make_dump_lines("incomplete", 3000, Votes=None)
    with tuned(spark, NO_COALESCE_CONF):
        export_in_source_order(
            Delivery.from_lines(create_df(spark, "dump_lines", lines[::-1])),
            str(tmp_path),
        )

    rows_with_duplicate = small_dump_csv("b")
    rows_with_duplicate.insert(2, "2,2,t2,11,,,1,2,1,0,,,0,,,b")
    expected = {"a.csv": small_dump_csv("a"), "b.csv": rows_with_duplicate, "c.csv": []}
    contents = {
        name: "\n".join([CSV_HEADER, *rows, ""]).encode()
        for name, rows in expected.items()
    }
    assert read_files(tmp_path) == contents


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_manifest_ordered_export_matches_reference_implementation(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    names = [
        name or ""
        for _, _, name in sorted(
            read_stored_rows(data_dir, "site_manifest"), key=lambda entry: entry[0]
        )
    ]
    selected = set(itertools.takewhile(lambda name: not name.startswith("h"), names))
    files = read_stored_files(data_dir)
    expected = [
        (*row, row_no)
        for site in selected
        for row_no, row in enumerate(expected_feature_rows(site, files[site]), start=1)
    ]
    assert expected and to_multiset(
        manifest_ordered_export(spark, data_dir)
    ) == to_multiset(expected)


def test_special_characters_round_trip_through_spark_and_stdlib_csv(spark, tmp_path):
    characters = ["a", '"', ",", "\r", "\n", " ", "\\", "#", "\ufeff", "\0"]
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(4)
            for chars in itertools.product(characters, repeat=size)
        ),
    ]
    rows = [
        (text, None, None, None, text, number, *[None] * 9, text)
        for number, text in enumerate(texts)
    ]

    assert to_multiset(
        csv_files.write_features(
            create_df(spark, FEATURE_SCHEMA, rows), str(tmp_path / "all")
        )
    ) == to_multiset(rows)

    parsed_rows = []
    for part_file in (tmp_path / "all").glob("*.csv"):
        with part_file.open(newline="") as lines:
            parsed_rows += list(map(tuple, csv.reader(lines)))[1:]
    assert to_multiset(parsed_rows) == to_multiset(
        tuple("" if value is None else str(value) for value in row) for row in rows
    )


def test_typed_load_reports_cast_failures(spark, tmp_path):
    values = [
        ("2021-03-04T05:06:07.890", "12"),
        ("2021-02-30T05:06:07.890", "1.2k"),
        ("", "n/a"),
        (None, None),
    ]
    rows = [
        ("1", None, created, *[None] * 11, views, "007") for created, views in values
    ]
    csv_files.write_site_features(
        create_df(spark, FEATURE_SCHEMA, rows), str(tmp_path / "csv")
    )

    typed_df = load_typed_features(
        spark, str(tmp_path / "csv"), str(tmp_path / "table")
    )

    assert to_multiset(typed_df.select("ViewCount", "SourceId")) == {
        (12, "007"): 1,
        (None, "007"): 3,
    }
    failures = {
        row["column_name"]: row["unconverted"]
        for row in read_report_rows(tmp_path / "table", "conversion")
    }
    assert failures == {
        "CreationDate": 1,
        "ViewCount": 2,
        "UserDate": 0,
        "LastAccess": 0,
        "Reputation": 0,
    }


def test_reloading_site_overwrites_all_its_rows(spark, tmp_path):
    def load(lines):
        delivery = Delivery.from_lines(create_df(spark, "dump_lines", lines))
        load_tables(delivery, delivery.sites(), str(tmp_path))

    load(
        make_dump_lines("a=1", Comments="junk")
        + make_dump_lines("b", 1000, Comments="<comments>\njunk")
    )
    load(make_dump_lines("a=1", Votes="<votes />", Posts='<row Id="8" />'))

    dump = read_dump(spark, str(tmp_path))
    assert to_multiset(dump.votes.select("site")) == {("b",): 11}
    assert to_multiset(post_features(dump).select("SourceId")) == {
        ("a=1",): 1,
        ("b",): 5,
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "malformed_lines.parquet"))
    assert to_multiset(quarantine_df) == to_multiset([("Comments.xml", 2, "junk", "b")])


def load_sites(spark, *sites) -> Dump:
    lines = [
        line for i, site in enumerate(sites) for line in make_dump_lines(site, 1000 * i)
    ]
    return Delivery.from_lines(create_df(spark, "dump_lines", lines)).dump


def test_rerun_rewrites_partial_sites_and_skips_completed_sites(spark, tmp_path):
    dump = load_sites(spark, "a", "b").union(load_sites(spark, "c"))
    SiteExport(spark, str(tmp_path)).add_unfinished(
        dump, create_string_table(spark, site=["a", "a", "nowhere"])
    )
    completed_files = read_files(tmp_path / "site=a")
    (tmp_path / "site=b").mkdir()
    (tmp_path / "site=b" / "part-half.csv").write_text(f"{CSV_HEADER}\n1,1,t1")

    export = SiteExport(spark, str(tmp_path))
    export.add_unfinished(dump)

    assert read_files(tmp_path / "site=a") == completed_files
    assert read_exported_rows(tmp_path) == {
        site: sorted(small_dump_csv(site)) for site in "abc"
    }
    assert to_multiset(export.summary().drop("origin")) == to_multiset(
        [("a", 1, 5, 3), ("b", 2, 5, 3), ("c", 2, 5, 3)]
    )


def test_export_resumes_from_last_committed_step_after_failure(
    spark, tmp_path, monkeypatch
):
    dump = load_sites(spark, *"abcdef")
    export = SiteExport(spark, str(tmp_path))
    original_commit = export.ledger.commit

    def fail_on_second_commit(rows, version):
        if version:
            raise OSError("made-up storage failure")
        original_commit(rows, version)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(export.ledger, "commit", fail_on_second_commit)
        export.add_unfinished(dump, steps=2)
    export.add_unfinished(dump)

    assert read_exported_rows(tmp_path) == {
        site: sorted(small_dump_csv(site)) for site in "abcdef"
    }
    assert {row.run_no for row in export.ledger.read().collect()} == {1, 2}


def test_refresh_overwrites_only_complete_sites_and_is_idempotent(spark, tmp_path):
    export = SiteExport(spark, str(tmp_path))
    export.add_unfinished(
        load_sites(spark, "changed", "emptied", "incomplete", "absent")
    )
    unchanged_files = {
        site: read_files(tmp_path / f"site={site}") for site in ("incomplete", "absent")
    }
    lines = make_dump_lines("changed", Posts='<row Id="8" />') + make_dump_lines(
        "emptied", 1000, Posts="<posts />"
    )
    delivery = Delivery.from_lines(
        create_df(
            spark, "dump_lines", lines + make_dump_lines("incomplete", 2000, Users=None)
        )
    )

    for _ in ("refresh", "repeat"):
        export.refresh(delivery)
        rows = read_exported_rows(tmp_path)
        assert (rows["changed"], rows["emptied"]) == (["8" + "," * 15 + "changed"], [])
        assert {
            site: read_files(tmp_path / f"site={site}") for site in unchanged_files
        } == unchanged_files
