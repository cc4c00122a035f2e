"""Read and write extracted dumps laid out as ``<root>/<site>/Posts.xml`` and so on."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    element_at,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from threadmill.functions.layout import DOUBTFUL, PLAIN
from threadmill.functions.xml import ENVELOPE
from threadmill.model import ALL_INPUTS, DUMP_ATTRIBUTES, DUMP_FILES
from threadmill.operators.delivery import (
    Delivery,
    Inputs,
    line_counts,
    parse_dump_lines,
)
from threadmill.operators.joins import lookup_join, make_site_filter
from threadmill.operators.xml_layouts import (
    LAYOUT_FLAGS,
    detect_file_layouts,
    parse_documents,
    with_layout_flags,
)
from threadmill.operators.xml_lines import FILE_KEY
from threadmill.session import batched_file_listing
from threadmill.sources.filesystem import escape_glob, is_scannable
from threadmill.sources.java_functions import list_files
from threadmill.sources.named_files import write_binary_files, write_ordered_files
from threadmill.sources.tables import create_string_table
from threadmill.workspace import checkpoint, materialize

LAYOUTS = ("auto", "lines")

# monotonically_increasing_id() stores a task's row counter in its lower 33 bits. A task reads about one split's worth
# of bytes, so reserving this many IDs per byte keeps the ID ranges of a file's splits from overlapping.
_ROWS_PER_TASK = 1 << 33
_IDS_PER_BYTE = 1 << 16


def write_dump_folders(lines: DataFrame, root: str) -> None:
    """Write a DataFrame of lines back to XML files, one folder per site, ordered by ``line_id``."""
    output_df = lines.select(
        concat_ws("/", *FILE_KEY).alias("name"),
        "line_id",
        col("line_text").alias("text"),
    )
    write_ordered_files(output_df, ["line_id"], root)


def write_whole_files(files: DataFrame, root: str) -> None:
    """Write each row's ``file_bytes`` to a file, with one folder per site."""
    output_df = files.select(
        concat_ws("/", *FILE_KEY).alias("name"), col("file_bytes").alias("content")
    )
    write_binary_files(output_df, root)


def _build_file_table(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    site, file_name = (element_at(split("path", "/"), index) for index in (-2, -1))
    return create_string_table(spark, path=sorted(paths)).select(
        site.alias("site"), file_name.alias("file_name"), "path"
    )


def list_dump_files(
    spark: SparkSession, root: str, file_names: Sequence[str] = DUMP_FILES
) -> DataFrame:
    """Return the ``site``, ``file_name`` and ``path`` of the files in the site folders.

    Empty files are included. Files that Spark cannot open because of their site name are treated as missing.
    """
    return _build_file_table(
        spark,
        filter(
            is_scannable,
            list_files(spark, root, 2, "|".join(map(re.escape, file_names))),
        ),
    )


def find_dumps(
    spark: SparkSession, root: str, sites: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the dump files of ``sites`` and the distinct sites. Defaults to every site folder with an XML file."""
    paths = list_files(spark, root, 2, r".*\.xml")
    files = _build_file_table(spark, filter(is_scannable, paths))
    if sites is None:
        sites = _build_file_table(spark, paths).select("site").distinct()
    else:
        sites = checkpoint(sites.select("site").distinct())
        files = make_site_filter(sites)(files)
    return files.filter(col("file_name").isin(DUMP_FILES)), sites


def read_lines(files: DataFrame, whole_folder: bool = False) -> DataFrame:
    """Read the lines of ``files`` in a single scan that splits large files.

    ``site`` is the parent folder's name, or its full path if ``whole_folder`` is set. ``line_id`` combines the split
    offset with the task's row counter, so it orders the lines of a file without a shuffle.
    """
    # Spark's reader needs the paths as a list, which is no larger than the file index it builds on the driver.
    paths = [escape_glob(row.path) for row in files.select("path").collect()]
    path = col("_metadata.file_path")
    if whole_folder:
        folder = left(path, length(path) - length(substring_index(path, "/", -1)) - 1)
    else:
        folder = substring_index(substring_index(path, "/", -2), "/", 1)
    site, file_name = (
        when(
            name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
        ).otherwise(name)
        for name in (folder, col("_metadata.file_name"))
    )
    line_id = (
        col("_metadata.file_block_start") * _IDS_PER_BYTE
        + monotonically_increasing_id() % _ROWS_PER_TASK
    )
    with batched_file_listing(files.sparkSession):
        text_df = files.sparkSession.read.text(paths)
    return text_df.select(
        site.alias("site"),
        file_name.alias("file_name"),
        line_id.alias("line_id"),
        col("value").alias("line_text"),
    )


def reparse_nonstandard_layouts(
    parsed: DataFrame,
    files: DataFrame,
    extract: Callable[[dict], Iterable],
    columns: str,
    whole_folder: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """For well-formed files that are not one record per line, replace the parsed lines with the root's child elements.

    Returns the updated rows and the keys of all well-formed files. ``extract`` and ``columns`` are passed to
    ``parse_documents``.
    """
    layouts = checkpoint(detect_file_layouts(parsed))
    parsed = parsed.drop(*LAYOUT_FLAGS)
    plain_files, ambiguous_files = (
        layouts.filter(col("layout") == layout).select(FILE_KEY)
        for layout in (PLAIN, DOUBTFUL)
    )
    if ambiguous_files.isEmpty():
        return parsed, plain_files
    lines = read_lines(files.join(ambiguous_files, FILE_KEY), whole_folder)
    documents = materialize(parse_documents(lines, extract, columns), "documents")
    # Materializing gives the file list a known size, so a small one is broadcast before any lines are shuffled.
    reparsed_files = materialize(
        documents.filter(col("kind") == ENVELOPE).select(FILE_KEY), "well-formed"
    )
    reparsed_rows = lookup_join(documents, reparsed_files, FILE_KEY, "left_semi")
    unchanged_rows = lookup_join(parsed, reparsed_files, FILE_KEY, "left_anti")
    return unchanged_rows.unionByName(
        reparsed_rows, allowMissingColumns=True
    ), plain_files.union(reparsed_files)


def read_delivery(
    files: DataFrame,
    sites: DataFrame | None = None,
    layout: str = "auto",
    inputs: Inputs = ALL_INPUTS,
) -> Delivery:
    """Parse ``files``, optionally filtered to ``sites``.

    With layout ``auto``, a well-formed file yields the root's child elements and a malformed file yields its valid
    lines. With ``lines``, every file is parsed line by line and is never read twice.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    selected_files = files if sites is None else make_site_filter(sites)(files)
    lines = read_lines(selected_files)
    parsed = materialize(
        parse_dump_lines(
            with_layout_flags(lines) if layout == "auto" else lines, inputs
        ),
        "parsed",
    )
    if layout == "auto":
        columns = ", ".join(f"{attribute} string" for attribute in DUMP_ATTRIBUTES)
        parsed, _ = reparse_nonstandard_layouts(
            parsed,
            selected_files,
            lambda record: map(record.get, DUMP_ATTRIBUTES),
            columns,
        )
    counts = (
        selected_files.select(FILE_KEY)
        .join(line_counts(parsed), FILE_KEY, "left")
        .fillna(0)
    )
    return Delivery(
        parsed, checkpoint(files.select(FILE_KEY).join(counts, FILE_KEY, "left"))
    )
