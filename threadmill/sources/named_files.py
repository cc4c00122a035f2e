"""Sinks for outputs that must be single files with specific names, which Spark's built-in writers cannot produce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from threadmill.session import task_count
from threadmill.sources.filesystem import (
    glob,
    make_folder,
    parse_partition_value,
    qualify_path,
    staging_folder,
)
from threadmill.sources.java_functions import call_java
from threadmill.sources.tables import create_string_table
from threadmill.workspace import get_checkpoint_dir


def _assemble_files(
    files: DataFrame, root: str, prefix_bytes: Column, part_paths: Column
) -> None:
    spark, name = files.sparkSession, col("name")
    make_folder(spark, root)
    is_unsafe_path = name.rlike(r"(^|/)\.{0,2}(/|\z)")
    path_error = raise_error(
        concat(lit("Not the name of a file below the output folder: "), name)
    )
    target_path = when(is_unsafe_path, path_error).otherwise(
        concat(lit(qualify_path(spark, root) + "/"), name)
    )
    write_results = files.select(
        call_java(spark, "FileAssembler", target_path, prefix_bytes, part_paths)
    )
    write_results.write.format("noop").mode("append").save()


def write_binary_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to ``<root>/<name>``."""
    _assemble_files(files, root, col("content"), array().cast("array<string>"))


def copy_files(files: DataFrame, root: str) -> None:
    """Stream the file at each row's ``path`` to ``<root>/<name>``."""
    _assemble_files(
        files.repartition(task_count(files.sparkSession)), root, lit(b""), array("path")
    )


def write_ordered_files(
    lines: DataFrame,
    order_by: Sequence[str],
    root: str,
    header: str | None = None,
    file_names: DataFrame | None = None,
) -> None:
    """Write each row's ``text`` as a line of ``<root>/<name>``, sorted by ``order_by``.

    Lines are sorted and written in parallel as range partitions of roughly equal size, regardless of skew between
    files. One task per output file then concatenates the part files. Files listed in ``file_names`` are written even
    if they have no lines.
    """
    spark = lines.sparkSession
    with staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        sorted_lines = lines.repartitionByRange("name", *order_by).sortWithinPartitions(
            "name", *order_by
        )
        sorted_lines.select("name", "text").write.mode("append").partitionBy(
            "name"
        ).text(staging_dir, compression="none")

        paths = glob(spark, staging_dir, "name=*/part-*")
        part_files = create_string_table(
            spark,
            name=[parse_partition_value(path, "name") for path in paths],
            path=paths,
        )
        if file_names is not None:
            part_files = part_files.unionByName(
                file_names.select("name"), allowMissingColumns=True
            )
        partition_id = regexp_extract("path", r"/part-(\d+)-[^/]*$", 1).cast("bigint")
        part_file = when(col("path").isNotNull(), struct(partition_id, "path"))
        files = (
            part_files.repartition(task_count(spark), "name")
            .groupBy("name")
            .agg(sort_array(collect_list(part_file)).alias("pieces"))
        )
        _assemble_files(
            files,
            root,
            lit(b"" if header is None else f"{header}\n".encode()),
            col("pieces.path"),
        )
