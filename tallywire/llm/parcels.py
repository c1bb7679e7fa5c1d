"""Serialize arrays as compressed binary payloads (parcels), which shuffle far more cheaply than one row per number.

Records are stored in an int64 matrix with one column per record and one row per field.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallywire.llm.arrays import run_starts

PARCEL_SCHEMA = "address long, kind long, parcel binary"

# Maximum number of parcels that one batch of records is split into.
FANOUT = 512

_RECORDS_PER_BATCH = 1 << 20


def pack(records: np.ndarray, n_sort_keys: int = 0) -> bytes:
    """Compress records into a parcel, grouping bytes by significance so that small values compress well.

    If the records are sorted by their first ``n_sort_keys`` fields, those fields are delta-encoded to save space.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    same_prefix = True
    widths, chunks = [], []
    for field_index, field in enumerate(np.ascontiguousarray(records, "<i8")):
        if field_index < n_sort_keys:
            prev_values = field[:-1] * same_prefix
            field = field.copy()
            field[1:] -= prev_values
            same_prefix &= field[1:] == 0
        widths.append(
            max((int(field.view("<u8").max(initial=0)).bit_length() + 7) // 8, 1)
        )
        for plane in np.ascontiguousarray(
            field.view(np.uint8).reshape(-1, 8).T[: widths[-1]]
        ):
            chunks += compressor.compress(plane), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join(
        [bytes([n_sort_keys, len(widths), *widths]), *chunks, compressor.flush()]
    )


def unpack(parcel: bytes) -> np.ndarray:
    """Decode a parcel produced by ``pack`` into its original records."""
    n_sort_keys, n_fields = parcel[:2]
    widths = parcel[2 : 2 + n_fields]
    data = (
        zstandard.ZstdDecompressor().decompressobj().decompress(parcel[2 + n_fields :])
    )
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), -1))
    record_bytes = np.zeros((n_fields, len(data) // sum(widths), 8), np.uint8)
    for field, width in zip(record_bytes, widths):
        for byte_index in range(width):
            field[:, byte_index] = next(planes)
    records = record_bytes.view("<i8")[:, :, 0]
    same_prefix = np.arange(records.shape[1]) > 0
    for field in records[:n_sort_keys]:
        starts = np.flatnonzero(~same_prefix)
        same_prefix &= field == 0
        # Subtract each run's total from the first value of the next run to reset the cumulative sum.
        field[starts[1:]] -= np.add.reduceat(field, starts)[:-1]
        field.cumsum(out=field)
    return records


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of Arrow batches as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def merge_parcels(rows: Iterable[dict]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Unpack consecutive parcels with the same address and kind into bounded (kind, n_sort_keys, records) batches."""
    for (_, kind, n_sort_keys), group in groupby(
        rows, key=lambda row: (row["address"], row["kind"], row["parcel"][0])
    ):
        buffer, count = [], 0
        for row in group:
            if count >= _RECORDS_PER_BATCH:
                yield kind, n_sort_keys, np.hstack(buffer)
                buffer, count = [], 0
            buffer.append(unpack(row["parcel"]))
            count += buffer[-1].shape[1]
        yield kind, n_sort_keys, np.hstack(buffer)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records by their first field, a destination id in the range ``[0, destinations)``.

    With many destinations, writing directly to each one would shrink parcels to single records. Instead, each
    batch is split into at most ``fanout`` parcels, and later stages repartition them, with one shuffle per
    factor of ``fanout``. Records posted together for the same destination stay together and in order.
    """

    destinations: int
    fanout: int = FANOUT

    def post(self, kind: int, n_sort_keys: int, records: np.ndarray) -> pa.RecordBatch:
        """Encode one or more records as ``PARCEL_SCHEMA`` rows. Records of one ``kind`` must have the same fields."""
        return self._cut(kind, n_sort_keys, records, self._strides()[0])

    def relayed(self, parcels: DataFrame) -> DataFrame:
        """Apply the intermediate shuffle stages so that each parcel's ``address`` is its final destination."""
        for stride in self._strides()[1:]:
            shuffled = parcels.hint("rebalance", "address").sortWithinPartitions(
                "address", "kind"
            )
            parcels = shuffled.mapInArrow(
                partial(self._relay, stride=stride), PARCEL_SCHEMA
            )
        return parcels

    def order(self, destinations: np.ndarray) -> np.ndarray:
        """Return the indices that stably sort records by destination."""
        return np.argsort(
            destinations.astype(np.min_scalar_type(self.destinations)), kind="stable"
        )

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fanout < self.destinations:
            strides.insert(0, strides[0] * self.fanout)
        return strides

    def _relay(
        self, batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._cut(*unpacked, stride)
            for unpacked in merge_parcels(iter_rows(batches))
        )

    def _cut(
        self, kind: int, n_sort_keys: int, records: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        order = self.order(records[0])
        addresses = records[0].take(order)
        addresses //= stride
        starts = np.flatnonzero(run_starts(addresses))
        parcels = [
            pack(records.take(indices, axis=1), n_sort_keys)
            for indices in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {
                "address": addresses[starts],
                "kind": [kind] * len(starts),
                "parcel": parcels,
            }
        )
