"""A persistent per-site CSV export that can be resumed or refreshed across runs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from threadmill.model import Dump
from threadmill.operators.delivery import Delivery, find_complete_sites
from threadmill.operators.joins import filter_dump_by_sites
from threadmill.plans.convert import export_sites, find_sites_without_posts
from threadmill.sources.csv_files import read_features
from threadmill.sources.versioned import KeyedTable
from threadmill.workspace import checkpoint

_VERSIONS_PER_RUN = 1_000


class SiteExport:
    """An export directory with a ledger table that tracks the run and source dump of each completed site.

    A site is committed to the ledger only after its output is fully written, so partial output from an interrupted
    run is overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.ledger = KeyedTable(
            spark, f"{root}/_ledger", "site string, run_no int, origin string", ["site"]
        )

    def _next_run(self) -> int:
        return math.ceil(self.ledger.next_version() / _VERSIONS_PER_RUN) + 1

    def _finish(
        self, sites: DataFrame, origin: str, run_no: int, step: int = 0
    ) -> None:
        entries = sites.withColumns({"run_no": lit(run_no), "origin": lit(origin)})
        self.ledger.commit(entries, (run_no - 1) * _VERSIONS_PER_RUN + step)

    def add_unfinished(
        self,
        dump: Dump,
        sites: DataFrame | None = None,
        origin: str = "loaded",
        steps: int = 1,
    ) -> None:
        """Export the dump's sites that have posts and are not yet in the ledger, optionally limited to ``sites``.

        Sites are hash-partitioned into ``steps`` batches. One batch is fastest; with more, a failure loses only the
        batch in progress.
        """
        if not 1 <= steps <= _VERSIONS_PER_RUN:
            raise ValueError(f"steps must be between 1 and {_VERSIONS_PER_RUN}")
        pending_sites = (
            dump.posts.select("site")
            .distinct()
            .exceptAll(self.ledger.read().select("site"))
        )
        pending_sites = checkpoint(
            pending_sites
            if sites is None
            else pending_sites.join(sites.select("site").distinct(), "site")
        )
        run_no = self._next_run()
        for step in range(steps):
            batch_sites = pending_sites.filter(
                pmod(xxhash64("site"), lit(steps)) == step
            )
            export_sites(filter_dump_by_sites(dump, batch_sites), self.root)
            self._finish(batch_sites, origin, run_no, step)

    def refresh(self, delivery: Delivery, origin: str = "newer") -> None:
        """Overwrite the output of each complete site in a delivery, even if it is empty. Other sites are unchanged."""
        sites = find_complete_sites(delivery.files)
        export_sites(
            filter_dump_by_sites(delivery.dump, sites),
            self.root,
            find_sites_without_posts(delivery, sites),
        )
        self._finish(sites, origin, self._next_run())

    def summary(self) -> DataFrame:
        """Return the ledger with each site's row count and total upvotes, computed from the exported files."""
        site_stats = (
            read_features(self.spark, self.root)
            .groupBy(col("SourceId").alias("site"))
            .agg(count("*").alias("feature_rows"), F.sum("Upvotes").alias("upvotes"))
        )
        return (
            self.ledger.read()
            .join(site_stats, "site", "left")
            .fillna(0, ["feature_rows", "upvotes"])
        )
