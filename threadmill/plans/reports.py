"""Job run reports, written alongside the job output and summarized in the log."""

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from threadmill.sources.filesystem import escape_glob

log = logging.getLogger("threadmill")


def publish_report(
    report: DataFrame,
    output_root: str,
    name: str,
    error_metrics: Mapping[str, Column] | None = None,
    **metrics: Column,
) -> DataFrame:
    """Write a report as JSON Lines to a new directory under ``<output_root>/_reports`` and return it.

    The ``metrics`` and ``error_metrics`` aggregates are logged, at WARNING level if any error metric is nonzero.
    """
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{output_root}/_reports/{name}/{timestamp}-{uuid.uuid4().hex[:8]}"
    report.write.json(path, ignoreNullFields=False)
    stored_report = report.sparkSession.read.schema(report.schema).json(
        escape_glob(path)
    )

    error_metrics = error_metrics or {}
    summary = (
        stored_report.agg(
            *(
                metric.alias(label)
                for label, metric in {**metrics, **error_metrics}.items()
            )
        )
        .first()
        .asDict()
    )
    level = (
        logging.WARNING
        if any(summary[label] for label in error_metrics)
        else logging.INFO
    )
    log.log(level, "%s report: %s (%s)", name, summary, path)
    return stored_report


def publish_file_report(report: DataFrame, output_root: str) -> DataFrame:
    """Publish a delivery's file report and log the counts of records, missing files and malformed lines."""
    error_metrics = {
        "missing_files": count_if(col("status") == "missing"),
        "malformed_lines": F.sum("malformed_count"),
    }
    return publish_report(
        report, output_root, "files", error_metrics, records=F.sum("record_count")
    )
