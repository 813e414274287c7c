"""Run NumPy code on size-limited Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_schema

import changeflow
from changeflow.llm.arrays import BATCH_BYTES, split_into_batches, run_bounds
from changeflow.llm.documents import column
from changeflow.session import apply_conf_defaults
from changeflow.sources import files
from changeflow.sources.scratch import create_session_folder

Columns = Sequence[pa.Array | np.ndarray | list]

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def add_columns(
    df: DataFrame,
    input_columns: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns that ``func`` computes from Arrow arrays of the ``input_columns``.

    Only the input columns leave the JVM. Existing columns named in ``schema`` are replaced.
    """
    _prepare_session(df.sparkSession)

    def process_arrays(*arrays: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        output_batches = [
            _to_record_batch(func(*batch.columns), schema)
            for batch in split_into_batches(input_batch)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in output_batches])

    result_struct = arrow_udf(process_arrays, from_arrow_schema(schema))(*input_columns)
    passthrough_columns = [
        column(name) for name in df.columns if name.lower() not in schema.names
    ]
    # The inline generator stops the optimizer from re-evaluating the UDF for each filter on its output.
    return df.select(*passthrough_columns, inline(array(result_struct)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty Arrow batches."""
    _prepare_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            if batch.num_rows
            for sub_batch in split_into_batches(batch)
        )
        return (_to_record_batch(columns, schema) for columns in func(sub_batches))

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Group ``df`` by the integer column ``key`` and apply ``func`` to batches of groups.

    ``func`` receives many complete groups at once, along with the row offsets that delimit them.
    This avoids per-group call overhead when there are millions of tiny groups. The caller must
    ensure that no group is large.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch, run_bounds(batch[key].to_numpy()))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def iter_groups(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Iterate over the individual groups in a batch from ``map_groups``."""
    return (batch.slice(start, end - start) for start, end in pairwise(bounds))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the executors once per SparkContext."""
    apply_conf_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )
    package_dir = Path(changeflow.__file__).parent
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{create_session_folder(spark).path}/{package_dir.name}.zip"
    files.create_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _initialized_contexts.add(spark.sparkContext)
