"""Utilities for processing text with NumPy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.expressions import sanitised_text

TEXT_BATCH_BYTES = 1 << 20

# By default, Spark's text batches reach 64 MB, and both the JVM and Python hold several off-heap copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch at text boundaries. Excluding its last text, each slice is smaller than `TEXT_BATCH_BYTES`."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // TEXT_BATCH_BYTES
    )
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to size-bounded batches of the `text` column as an Arrow UDF, producing one value per row."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[span].cast(pa.string())) for span in iter_batch_slices(texts)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic, or the optimiser may copy the call into filters and send each text to Python repeatedly.
    return text_udf.asNondeterministic()(sanitised_text())


def map_text_batches(
    docs: DataFrame,
    func: Callable[[pa.Array, pa.StringArray], Mapping[str, pa.Array | np.ndarray]],
    schema: str,
    max_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Map each batch of ids and texts to any number of rows. `func` returns the output columns keyed by name."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"])
        )
        for text_batch in coalesce_batches(chunks, max_bytes):
            output = pa.record_batch(
                func(text_batch["doc_id"], text_batch["text"].cast(pa.string()))
            )
            rows_per_batch = (
                len(output) * BATCH_BYTES // max(output.nbytes, BATCH_BYTES) + 1
            )
            yield from (
                output[start : start + rows_per_batch]
                for start in range(0, len(output), rows_per_batch)
            )
            del text_batch, output
        # The Python worker is reused, and its next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), sanitised_text().alias("text")
    ).mapInArrow(map_partition, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: float
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_bytes`. The last output batch may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= min_bytes:
            buffered = [pa.concat_batches(buffered)]
            yield buffered.pop()
    if buffered:
        yield pa.concat_batches(buffered)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by a sorted integer column, like `itertools.groupby`, without concatenating the batches."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
        return (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )

    return groupby(
        chain.from_iterable(map(split_by_key, batches)),
        lambda chunk: chunk[column][0].as_py(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def delta_encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Delta-encode non-empty lists of 64-bit integers, using one byte per value for small non-negative deltas.

    The first result holds each value's delta from the previous one. At the start of a list, or where the delta is
    negative or overflows int8, it holds the escape marker -1 and the absolute value is stored in the second result.
    """
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = -1
    escapes = np.flatnonzero((deltas < 0) | (deltas > np.iinfo(np.int8).max))
    deltas[escapes] = -1
    return to_list_array(deltas.astype(np.int8), offsets), to_list_array(
        values[escapes], np.searchsorted(escapes, offsets)
    )


def delta_decode(deltas: np.ndarray, escaped_values: np.ndarray) -> np.ndarray:
    """Invert `delta_encode`, given the flattened contents of any subset of its lists in any order."""
    values = np.cumsum(deltas, dtype=np.int64)
    escapes = np.flatnonzero(deltas < 0)
    values += np.repeat(
        escaped_values - values[escapes], np.diff(escapes, append=len(deltas))
    )
    return values


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured. Evaluation is lazy, so the setting must stay in place."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
