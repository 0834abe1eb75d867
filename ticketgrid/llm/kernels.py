"""Run NumPy and Arrow kernels over text columns in slices of bounded size."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.runtime import apply_conf_defaults

Kernel = Callable[[pa.Array], pa.Array]

# Kernels use tens of bytes of memory per byte of text, so this keeps a worker under 100 MB.
SLICE_BYTES = 2 * 2**20
# The JVM and the worker hold several copies of each batch. This size yields two slices per batch.
_BATCH_BYTES = 4_000_000


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def prepare_workers() -> None:
    """Set a small default Arrow batch size and add this package to the workers' PYTHONPATH.

    Workers import the package from the same path as the driver, which works for a checkout on one
    machine. On a cluster, install it or use ``--py-files``.
    """
    spark = SparkSession.active()
    apply_conf_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def iter_bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or list array, each totalling at most `limit` bytes or elements.

    A value larger than `limit` gets its own slice.
    """
    length_fn = pc.list_value_length if values.type.num_fields else pc.binary_length
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + limit, side="right")),
        )
        yield slice(start, stop)
        start = stop


def apply_kernel(
    values: Column,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a column slice by slice. Each task calls `kernel_factory` once."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for rows in iter_bounded_slices(batch, limit):
                yield kernel(batch[rows])
            pa.default_memory_pool().release_unused()

    prepare_workers()
    return F.arrow_udf(run, return_type)(values)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply `func` with `mapInArrow`, bounding the size of the `text` column in each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[rows]
            for batch in batches
            for rows in iter_bounded_slices(batch[text])
        )

    prepare_workers()
    return df.mapInArrow(run, schema)
