"""Run NumPy and Arrow code inside a Spark plan, on slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.workers import ship_library

# Intermediate arrays are many times larger than the input text. This keeps them small enough for the CPU caches.
SLICE_BYTES = 2**19
_BYTES_PER_ROW = 64

# A batch is copied off-heap several times during transfer to Python, and Spark's default limit is 64 MiB.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield sequences of columns matching ``schema_ddl``."""
    _configure_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def run(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # The Python worker is reused and would otherwise retain its peak memory during later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema_ddl)


def make_arrow_udf(
    func: Callable[..., Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that returns a struct with the fields in ``schema_ddl``.

    ``func`` takes one Arrow array per argument, sliced by the byte size of the first, and returns one column per field.
    """
    _configure_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in plan_slices(columns[0])
        )
        batches = [
            pa.RecordBatch.from_arrays(list(result), schema=arrow_schema)
            for result in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(run, return_type)


def plan_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row ranges of about ``slice_bytes`` each. A row is never split."""
    sizes = np.full(len(values), _BYTES_PER_ROW)
    if not pa.types.is_primitive(values.type):
        sizes += pc.binary_length(values).fill_null(0).to_numpy()
    slice_starts = run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    ]


def slice_batches(batches: Batches, column: str = "text") -> Batches:
    """Split batches into slices based on the byte size of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in plan_slices(batch[column])
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound group sizes."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def _configure_batch_size(spark: SparkSession) -> None:
    """Ship the library and set the Arrow batch size if unset. It is set session-wide because plans run lazily."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
