"""Vectorized helpers for splitting text columns into words, in chunks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallywire.llm.arrays import sizes_to_offsets, offsets_to_group_ids

# Task memory is a small multiple of this or of the longest text, whichever is larger.
CHUNK_BYTES = 1 << 20

# Added to each row's text size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

_ALL_BYTES = bytes(range(256))

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = re.sub(rb"[0-9A-Za-z\x80-\xff]", b"", _ALL_BYTES)


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row that makes it reach or exceed ``max_bytes``."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.concat_batches(buffered)
    # Workers are reused across tasks, so return unused memory to the OS before going idle.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of a text column as an Arrow UDF. Other columns stay in the JVM.

    Invalid UTF-8 sequences are first replaced with the Unicode replacement character.
    """

    def apply(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(
            (pa.record_batch({"text": array}) for array in texts), max_bytes
        ):
            yield function(chunk["text"])

    apply.__name__ = getattr(function, "func", function).__name__
    # Declared nondeterministic only so that a filter on the result does not evaluate it a second time.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.make_valid_utf8(column)
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8 and return the bytes and offsets. Nulls are treated as empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b"\n".join([*parts, b""]), sizes_to_offsets(
        [len(part) + 1 for part in parts]
    )


def dictionary_encode_slices(
    data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split ``data`` at ``offsets`` and dictionary-encode the slices, returning the indices and the dictionary."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order, with ASCII letters lowercased."""

    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array
    bounds: np.ndarray  # word offsets: text i spans codes[bounds[i] : bounds[i + 1]]
    data: bytes  # the concatenated texts
    text_starts: np.ndarray  # byte offsets into data, as are starts and stops
    starts: np.ndarray
    stops: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on runs of ``separators``, which must be ASCII and include the newline."""
    data, text_starts = concat_texts(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in _ALL_BYTES)), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    stops = boundaries[1::2].copy()
    codes, vocabulary = dictionary_encode_slices(
        data.translate(_ALL_BYTES.lower(), separators), sizes_to_offsets(stops - starts)
    )
    return Words(
        codes,
        vocabulary,
        np.searchsorted(starts, text_starts),
        data,
        text_starts,
        starts,
        stops,
    )
