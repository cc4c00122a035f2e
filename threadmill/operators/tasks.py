"""Helpers for DataFrames whose rows are expensive to process, such as pages, files or archives."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.session import task_count

_ROWS_PER_BATCH = 5_000


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use every core. Larger scans are not shuffled."""
    num_tasks = task_count(df.sparkSession)
    return df.repartition(num_tasks) if df.rdd.getNumPartitions() < num_tasks else df


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, using Arrow batches to avoid materializing it."""
    spark_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            transform(
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(transform_batches, spark_schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as positional arguments and flatten the results."""
    return map_rows(
        df,
        lambda partition: (result for row in partition for result in func(*row)),
        schema,
    )
