"""SCD Type 2-style history of user records, which each new dump would otherwise overwrite."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from threadmill.model import USERS
from threadmill.operators.delivery import parse_table_records
from threadmill.operators.joins import make_site_filter
from threadmill.sources.versioned import KeyedTable, site_partition_id
from threadmill.workspace import checkpoint


class UserHistory:
    """A table with one row per user version: a distinct combination of site and record values, compared as exact text.

    ``valid_from`` is the date of the first dump that contains the version. ``valid_to`` is the date of the site's first
    later dump that omits it. It is null while the version is current, and is reset to null if the version reappears.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # The values are nullable, so their JSON serialization is used as the key.
        schema = f"{USERS.schema}, valid_from date, valid_to date, version_key string"
        self.table = KeyedTable(
            spark, path, schema, ["version_key"], part=site_partition_id()
        )

    def apply(
        self, users: DataFrame, dump_date: date, sites: DataFrame | None = None
    ) -> None:
        """Merge a user snapshot for ``sites`` (default: the sites in ``users``). Dumps must be applied in date order.

        Only these sites are read and only changed versions are written, so reapplying a dump is idempotent.
        """
        sites = checkpoint(
            (users if sites is None else sites).select("site").distinct()
        )
        user_struct = struct(*USERS.column_names)
        incoming = (
            users.filter(col("user_id").isNotNull())
            .select(USERS.column_names)
            .distinct()
        )
        incoming = incoming.select(
            to_json(user_struct).alias("version_key"), user_struct.alias("new")
        )
        stored = make_site_filter(sites)(
            self.table.read(parts=self.table.parts_of(sites))
        )
        existing = stored.select(
            "version_key", "valid_from", "valid_to", user_struct.alias("old")
        )
        joined = existing.join(incoming, "version_key", "full")

        is_current = col("old").isNotNull() & col("valid_to").isNull()
        is_in_dump = col("new").isNotNull()
        is_newer_dump = coalesce(
            coalesce("valid_to", "valid_from") < lit(dump_date), lit(True)
        )
        changes = joined.filter((is_current != is_in_dump) & is_newer_dump).select(
            "version_key",
            coalesce("new", "old").alias("user"),
            coalesce("valid_from", lit(dump_date)).alias("valid_from"),
            when(is_current, lit(dump_date)).alias("valid_to"),
        )
        self.table.commit(changes.select("*", "user.*"), self.table.next_version())

    def apply_lines(self, lines: DataFrame, dump_date: date) -> None:
        """Merge the user records parsed from XML lines. A user whose line is malformed is treated as deleted."""
        self.apply(
            parse_table_records(lines, USERS),
            dump_date,
            lines.filter(col("file_name") == USERS.file_name),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("version_key")
