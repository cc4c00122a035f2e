"""End-to-end CLI tests, from a saved listing page and synthetic dumps to reports."""

from datetime import date

import pyarrow.parquet as pq

from tests.samples import CSV_HEADER, small_dump_csv, write_site
from tests.support import read_exported_rows, read_report_rows, to_tuples
from threadmill.catalog import QUERIES
from threadmill.cli import main
from threadmill.plans.history import UserHistory
from threadmill.streaming.votes import DailyVotes


def run(*args):
    main([str(arg) for arg in args])


def test_batch_uses_manifest_built_from_saved_page(spark, tmp_path, caplog):
    for site in ("alpha", "hobby"):
        write_site(tmp_path / "xml", site)
    anchors = [
        f'<a class="stealth download-pill" href="/d/{site}.com.7z">'
        for site in ("alpha", "hobby")
    ]
    (tmp_path / "page.html").write_text("".join(anchors))

    run(
        "manifest", tmp_path / "page.html", "https://example.org", tmp_path / "list.csv"
    )
    run(
        "batch",
        tmp_path / "list.csv",
        tmp_path / "xml",
        tmp_path / "csv",
        "--stop-prefix",
        "h",
    )

    assert read_exported_rows(tmp_path / "csv") == {
        "alpha": sorted(small_dump_csv("alpha"))
    }
    assert "2 download links" in caplog.text and "'malformed_lines': 0" in caplog.text


def test_convert_ordered_writes_single_file_for_selected_site(spark, tmp_path):
    for site in ("alpha", "beta"):
        write_site(tmp_path / "xml", site)
    run("convert-ordered", tmp_path / "xml", tmp_path / "csv", "--site", "beta")
    output_files = {
        path.name: path.read_text().splitlines()
        for path in (tmp_path / "csv").glob("*.csv")
    }
    assert output_files == {"beta.csv": [CSV_HEADER, *small_dump_csv("beta")]}


def test_ordered_batch_overwrites_only_its_own_files(spark, tmp_path):
    write_site(tmp_path / "xml", "a:b")
    write_site(tmp_path / "xml", "beta", Posts='<posts>\n<row Id="&" />')
    (tmp_path / "list.csv").write_text(
        "Download Links,Platform Name\n,a:b\n,beta\n,absent\n"
    )
    (tmp_path / "csv").mkdir()
    for site in ("a:b", "other"):
        (tmp_path / "csv" / f"{site}.csv").write_text("earlier")

    run("batch", tmp_path / "list.csv", tmp_path / "xml", tmp_path / "csv", "--ordered")

    output_files = {
        path.stem: path.read_text().splitlines()
        for path in (tmp_path / "csv").glob("*.csv")
    }
    assert output_files == {
        "a:b": [CSV_HEADER, *small_dump_csv("a:b")],
        "beta": [CSV_HEADER],
        "other": ["earlier"],
    }
    assert [
        (row["site"], row["line_no"])
        for row in read_report_rows(tmp_path / "csv", "skipped_lines")
    ] == [("beta", 2)]


def test_loads_xml_by_path_and_records_user_history(spark, tmp_path):
    write_site(tmp_path / "xml", "alpha", Users='<users><row Id="1" Age="7" /></users>')
    run("load-xml", tmp_path / "records", tmp_path / "xml" / "alpha" / "Users.xml")
    assert [row[1:] for row in to_tuples(pq.read_table(tmp_path / "records"))] == [
        (1, False, [("Id", "1"), ("Age", "7")])
    ]

    run("history", tmp_path / "history", tmp_path / "xml", "2024-06-30")
    history_df = UserHistory(spark, str(tmp_path / "history")).read()
    assert to_tuples(history_df) == [
        ("alpha", "1", None, None, None, date(2024, 6, 30), None)
    ]


def test_loaded_dumps_can_be_queried(spark, tmp_path):
    write_site(tmp_path / "xml", "007")
    run("load", tmp_path / "xml", tmp_path / "tables")
    run("query", "site_summary", tmp_path / "tables", "--output", tmp_path / "summary")
    assert to_tuples(pq.read_table(tmp_path / "summary")) == [
        ("007", 5, 2, 2, 4, 11, 4, 5, 1.0)
    ]

    run("stream", "stream_daily_votes", tmp_path / "tables", tmp_path / "daily")
    assert (
        DailyVotes(spark, str(tmp_path / "daily"))
        .quarantine.read()
        .filter("site = '007'")
        .count()
        == 11
    )


def test_loaded_dumps_are_exported_and_refreshed(spark, tmp_path):
    for site in ("alpha", "beta"):
        write_site(tmp_path / "xml", site)
    write_site(tmp_path / "newer", "beta", Posts="<posts />")
    (tmp_path / "list.csv").write_text("Download Links,Platform Name\n,alpha\n,beta\n")

    run("load", tmp_path / "xml", tmp_path / "tables", "--layout", "lines")
    run("export", tmp_path / "list.csv", tmp_path / "tables", tmp_path / "csv")
    run("refresh", tmp_path / "newer", tmp_path / "csv")

    assert read_exported_rows(tmp_path / "csv") == {
        "alpha": sorted(small_dump_csv("alpha")),
        "beta": [],
    }


def test_unpack_reports_invalid_archive_as_unreadable(spark, tmp_path):
    (tmp_path / "7z").mkdir()
    (tmp_path / "7z" / "alpha.7z").write_text("Not found")
    run("unpack", tmp_path / "7z", tmp_path / "xml")
    members = read_report_rows(tmp_path / "xml", "members")
    assert [(row["site"], row["status"]) for row in members] == [
        ("alpha", "unreadable")
    ]


def test_list_prints_every_query_with_one_line_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
