"""Arrow text batches as flat NumPy arrays, for operators that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from wardlight.session import ship_package

# Process batches in slices of roughly this many bytes to bound per-task memory.
SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables of the bytes that belong to a term (alphanumeric or non-ASCII), a word and a line.
TERM_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
WORD_BYTES = np.array([not bytes([byte]).isspace() for byte in range(256)])
LINE_BYTES = np.arange(256) != ord("\n")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for a batch of texts. The tokens of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    values: pa.Array


class TextBatch:
    """Texts as one array of UTF-8 bytes. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, array: pa.Array):
        array = pc.fill_null(array.cast(pa.large_string()), "")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, array.offset * 8
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.offsets = offsets - offsets[0]
        # Some Arrow string functions mishandle a cast slice, whose first offset is nonzero.
        self.array = to_string_array(self.data, self.offsets)

    def __len__(self) -> int:
        return len(self.array)

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]].tobytes()

    def lowered(self) -> TextBatch:
        """Return a new batch with ASCII letters lowercased."""
        return TextBatch(pc.ascii_lower(self.array))

    def tokens(self, token_bytes: np.ndarray) -> TokenBatch:
        """Tokenize each text into maximal runs of bytes set in the ``token_bytes`` lookup table."""
        is_token_byte = token_bytes.take(self.data)
        continues_token = np.zeros(len(is_token_byte) + 1, bool)
        continues_token[1:-1] = is_token_byte[1:] & is_token_byte[:-1]
        continues_token[self.offsets] = False
        starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
        ends = np.flatnonzero(is_token_byte & ~continues_token[1:]) + 1
        values = to_string_array(
            self.data[is_token_byte], lengths_to_offsets(ends - starts)
        )
        return TokenBatch(starts, ends, np.searchsorted(starts, self.offsets), values)

    def code_points(
        self, index: int | np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the text at ``index``."""

        def count_code_points_before(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(self._continuation_bytes, byte_offset)

        return count_code_points_before(byte_offsets) - count_code_points_before(
            self.offsets[index]
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)


def iter_text_batches(
    array: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield consecutive slices of whole texts, exceeding ``target_bytes`` by at most one text."""
    lengths = pc.fill_null(pc.binary_length(array), 0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(array)]):
        yield TextBatch(array.slice(start, end - start))
    # Workers are reused across tasks, and Arrow's memory pool would retain its peak allocation.
    pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package and cap Arrow batches at ``SLICE_BYTES`` unless a limit is already set.

    The default batch size is 64 MiB, and each task holds several off-heap copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[TextBatch], pa.Array],
    result_type: pa.DataType,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from ``batch_fn``, which maps a ``TextBatch`` to one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            batch_fn(batch).cast(result_type) for batch in iter_text_batches(texts)
        ]
        return pa.concat_arrays(results) if results else pa.array([], result_type)

    prepare_workers(spark)
    # The UDF is deterministic; marking it nondeterministic stops Spark duplicating it in filters.
    text_udf = arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()
    return lambda text: text_udf(
        (col(text) if isinstance(text, str) else text).cast("string")
    )
