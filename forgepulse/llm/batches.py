"""Helpers for vectorized Arrow UDFs that process whole texts in batches of a few megabytes."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import get_unset_defaults

# Every task holds several off-heap copies of a batch, across the JVM and the Python worker.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
SLICE_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 64


def configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is configured, and make this package importable.

    In local mode, the package root is added to the workers' ``PYTHONPATH``. On a cluster, the
    package must be shipped with ``--py-files`` or installed on the workers.
    """
    for key, value in get_unset_defaults(spark, ARROW_DEFAULTS).items():
        spark.conf.set(key, value)
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and package_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])


def sanitize_text(col_name: str = "text") -> Column:
    """Prepare text for a Python UDF: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES``. An oversized text gets its own slice, unsplit."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    start, consumed_bytes = 0, 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(end_offsets, consumed_bytes + SLICE_BYTES, side="right")
            ),
        )
        yield texts[start:stop].cast(pa.string())
        start = stop
        consumed_bytes = end_offsets[stop - 1]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], schema: str, col_name: str = "text"
) -> Column:
    """Apply ``func`` to the text column ``col_name`` as an Arrow UDF returning ``schema``."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )
        pa.default_memory_pool().release_unused()
        return results

    configure_workers(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not duplicate the expensive call in filters.
    return F.arrow_udf(apply, schema).asNondeterministic()(sanitize_text(col_name))


def records(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert a bit-packed Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)


def get_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the text offsets into it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
