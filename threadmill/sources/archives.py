"""Write, list and unpack 7z archives stored as ``<root>/<site>.7z``, using the decoder bundled with Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    inline,
    lit,
    regexp_extract,
    when,
)

from threadmill.functions.links import site_path
from threadmill.session import task_count
from threadmill.sources.filesystem import qualify_path
from threadmill.sources.java_functions import call_java, list_files
from threadmill.sources.named_files import write_binary_files
from threadmill.sources.tables import create_string_table
from threadmill.workspace import checkpoint


def write_archives(archives: DataFrame, root: str) -> None:
    """Write each row's ``archive_bytes`` to ``<root>/<site>.7z``."""
    files = archives.select(
        concat("site", lit(".7z")).alias("name"), col("archive_bytes").alias("content")
    )
    write_binary_files(files, root)


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Return ``site``, ``path`` and ``size_rank`` (0 is largest) for archives whose site is a valid directory name."""
    sizes = list_files(spark, root, 1, r".*\.7z")
    paths = create_string_table(
        spark,
        path=sorted(sizes, key=sizes.get, reverse=True),
        rank=list(map(str, range(len(sizes)))),
    )
    site = regexp_extract("path", r"([^/]*)\.7z\z", 1).alias("site")
    archives = paths.select(site, "path", col("rank").cast("int").alias("size_rank"))
    return archives.filter(~col("site").isin("", ".", "..", ".superseded"))


def unpack_archives(archives: DataFrame, root: str) -> DataFrame:
    """Unpack listed archives into ``<root>/<site>/`` and return their members with size, SHA-256 and ``path``.

    An archive that cannot be fully decoded yields one ``unreadable`` row, and one with a path traversal entry yields
    one ``unsafe`` row; nothing is written in either case. Members are streamed, so they can be any size. A 7z stream is
    not splittable, so the archive is the unit of parallelism. Archives are distributed round-robin in size order.

    A site's directory is replaced as a whole, so it never mixes files from two archives. Previous contents that differ
    are moved under ``<root>/.superseded/``, which all jobs ignore.
    """
    spark = archives.sparkSession
    site_dir = site_path(qualify_path(spark, root), col("site"))
    repartitioned = archives.repartitionById(task_count(spark), "size_rank")
    members = checkpoint(
        repartitioned.select(
            "site", inline(call_java(spark, "SevenZipUnpacker", col("path"), site_dir))
        )
    )
    return members.withColumn(
        "path", when(col("status") == "ok", concat_ws("/", site_dir, "member_path"))
    )
