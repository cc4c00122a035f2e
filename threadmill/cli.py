"""Command-line interface: ``python -m threadmill <job> ...`` or ``spark-submit threadmill/__main__.py <job> ...``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from threadmill.catalog import QUERIES
from threadmill.model import FEATURE_INPUTS, USERS
from threadmill.operators.delivery import find_complete_sites
from threadmill.operators.manifest import listed_sites
from threadmill.plans import convert, load
from threadmill.plans.history import UserHistory
from threadmill.plans.reports import log, publish_file_report, publish_report
from threadmill.plans.site_export import SiteExport
from threadmill.session import build_session
from threadmill.sources import archives, csv_files, dump_folders
from threadmill.sources.pages import read_pages
from threadmill.sources.tables import read_dump, create_string_table
from threadmill.workspace import new_scratch_path


def _get_selected_sites(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return create_string_table(spark, site=options.site) if options.site else None


def _run_manifest(spark: SparkSession, options: Namespace) -> None:
    """Extract the download links from stored listing pages into a manifest file."""
    convert.publish_manifest(
        read_pages(spark, options.pages), options.base_url, options.output
    )


def _run_unpack(spark: SparkSession, options: Namespace) -> None:
    """Unpack each <site>.7z into its own directory."""
    members = archives.unpack_archives(
        archives.list_archives(spark, options.archives), options.output
    )
    publish_report(
        members,
        options.output,
        "members",
        {"set_aside": count_if(col("status") != "ok")},
    )


def _run_convert(spark: SparkSession, options: Namespace) -> None:
    """Convert unpacked dumps to one CSV dataset per site."""
    sites = _get_selected_sites(spark, options)
    convert.convert_dumps(
        spark, options.input, options.output, sites, options.layout, options.on_missing
    )


def _run_convert_ordered(spark: SparkSession, options: Namespace) -> None:
    """Convert unpacked dumps to a single <site>.csv file per site, preserving post order."""
    sites = _get_selected_sites(spark, options)
    convert.convert_dumps(
        spark, options.input, options.output, sites, options.layout, ordered=True
    )


def _run_batch(spark: SparkSession, options: Namespace) -> None:
    """Convert the unpacked dumps of the sites in a manifest file."""
    convert_args = (
        options.stop_prefix,
        options.layout,
        options.on_missing,
        options.ordered,
    )
    convert.convert_listed_dumps(
        spark, options.manifest, options.input, options.output, *convert_args
    )


def _run_from_archives(spark: SparkSession, options: Namespace) -> None:
    """Unpack and convert the archives of the sites in a manifest file."""
    manifest = csv_files.read_manifest(spark, options.manifest)
    root_paths = (
        options.archives,
        options.unpack_to or new_scratch_path(spark, "xml"),
        options.output,
    )
    convert.convert_archives(
        manifest, *root_paths, options.stop_prefix, options.ordered
    )


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Load unpacked dumps into Parquet tables in a data directory for querying."""
    files, sites = dump_folders.find_dumps(
        spark, options.input, _get_selected_sites(spark, options)
    )
    load.load_tables(
        dump_folders.read_delivery(files, layout=options.layout),
        sites,
        options.data_dir,
    )


def _run_load_xml(spark: SparkSession, options: Namespace) -> None:
    """Load records from arbitrary XML files into a new Parquet table, keeping all attributes."""
    load.load_xml_files(spark, options.files, options.output)


def _run_history(spark: SparkSession, options: Namespace) -> None:
    """Apply the user records from unpacked dumps to the user history as a dated snapshot."""
    delivery = dump_folders.read_delivery(
        dump_folders.list_dump_files(spark, options.input, [USERS.file_name])
    )
    UserHistory(spark, options.history).apply(
        delivery.dump.users, options.date, delivery.sites()
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export loaded sites as CSV, skipping those already completed in the output directory."""
    sites = listed_sites(
        csv_files.read_manifest(spark, options.manifest), options.stop_prefix
    )
    SiteExport(spark, options.output).add_unfinished(
        read_dump(spark, options.data_dir), sites, steps=options.steps
    )


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the sites in an existing export from newer unpacked dumps, skipping incomplete dumps."""
    files = dump_folders.list_dump_files(spark, options.input)
    delivery = dump_folders.read_delivery(
        files, find_complete_sites(files), options.layout, FEATURE_INPUTS
    )
    SiteExport(spark, options.output).refresh(delivery)
    publish_file_report(delivery.file_report(delivery.sites()), options.output)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a streaming query's tables with the files added since its last run."""
    QUERIES[options.stream](spark, options.data_dir, options.output)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query against a data directory."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


_ARGUMENTS = {
    "pages": {"help": "a Parquet table of pages, or an HTML file or a folder of them"},
    "base_url": {"help": "what to put in front of each link"},
    "manifest": {"help": "a CSV file with the header 'Download Links,Platform Name'"},
    "archives": {"help": "the folder that holds <site>.7z"},
    "input": {"help": "the folder that holds <site>/Posts.xml and so on"},
    "output": {"help": "where to write"},
    "data_dir": {"help": "the folder of the Parquet tables"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of those that 'list' shows",
    },
    "stream": {"choices": [name for name in QUERIES if name.startswith("stream_")]},
    "files": {"nargs": "+", "help": "the paths of XML files"},
    "history": {"help": "the folder of the history; it is started if there is none"},
    "date": {
        "type": date.fromisoformat,
        "help": "the date of the dump, such as 2024-06-30",
    },
    "--ordered": {
        "action": "store_true",
        "help": "write one file <site>.csv per site, in the order of its posts",
    },
    "--steps": {
        "type": int,
        "default": 1,
        "help": "finish the sites in this many steps",
    },
    "--site": {"action": "append", "help": "handle only this site; may be repeated"},
    "--layout": {
        "choices": dump_folders.LAYOUTS,
        "default": "auto",
        "help": "'lines' for one record per line",
    },
    "--on-missing": {
        "choices": convert.ON_MISSING_MODES,
        "default": "skip",
        "help": "what a missing file leads to",
    },
    "--stop-prefix": {"help": "end before the first name that starts with this"},
    "--unpack-to": {
        "help": "where to keep the XML files; by default in the shared folder"
    },
    "--output": {
        "help": "write the result as a new Parquet table instead of showing its first rows"
    },
}
_JOBS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {
    "manifest": (_run_manifest, ["pages", "base_url", "output"]),
    "unpack": (_run_unpack, ["archives", "output"]),
    "convert": (
        _run_convert,
        ["input", "output", "--site", "--layout", "--on-missing"],
    ),
    "convert-ordered": (
        _run_convert_ordered,
        ["input", "output", "--site", "--layout"],
    ),
    "batch": (
        _run_batch,
        [
            "manifest",
            "input",
            "output",
            "--stop-prefix",
            "--layout",
            "--on-missing",
            "--ordered",
        ],
    ),
    "from-archives": (
        _run_from_archives,
        ["manifest", "archives", "output", "--stop-prefix", "--unpack-to", "--ordered"],
    ),
    "load": (_run_load, ["input", "data_dir", "--site", "--layout"]),
    "load-xml": (_run_load_xml, ["output", "files"]),
    "history": (_run_history, ["history", "input", "date"]),
    "export": (
        _run_export,
        ["manifest", "data_dir", "output", "--stop-prefix", "--steps"],
    ),
    "refresh": (_run_refresh, ["input", "output", "--layout"]),
    "stream": (_run_stream, ["stream", "data_dir", "output"]),
    "query": (_run_query, ["name", "data_dir", "--output"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="threadmill",
        description="Spark jobs for the dumps of question-and-answer sites.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job, _ = _JOBS[options.command]
    job(SparkSession.getActiveSession() or build_session(), options)
