"""Decompress ZIP archives block by block on the executors.

Spark has no ZIP reader, so this is the only place where input passes through Python. Python handles
raw bytes only; lines are split and parsed in the JVM.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Serialize these helpers with the task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IS_ARCHIVE = "endswith(file_path, '.zip')"

# Members whose names contain this string are file system metadata.
IGNORED_MEMBERS = "MACOSX"

BLOCK_BYTES = 256 << 10

# Maximum bytes buffered while validating an archive. Larger archives need a second decompression pass.
HELD_BYTES = 64 << 20

_ENTRIES = "array<struct<entry_name string, byte_count bigint, content_sha256 string>>"
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_entries(archive: bytes) -> Iterator[tuple[str, IO[bytes]]]:
    with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
        for member in zip_file.infolist():
            if IGNORED_MEMBERS not in member.filename:
                with zip_file.open(member) as stream:
                    yield member.filename, (
                        gzip.open(stream) if member.filename.endswith(".gz") else stream
                    )


def _inspect_archive(archive: bytes) -> list[tuple[str, int, str]] | None:
    """Return the name, size and SHA-256 digest of each entry, or None if any part of the archive is corrupt."""
    entries = []
    try:
        for name, content in _open_entries(archive):
            size, digest = 0, hashlib.sha256()
            while block := content.read(BLOCK_BYTES):
                size += len(block)
                digest.update(block)
            entries.append((name, size, digest.hexdigest()))
    except _DAMAGE:
        return None
    return entries


def _inspect_archives(archives: pa.Array) -> pa.Array:
    entry_type = pa.struct(
        [
            ("entry_name", pa.string()),
            ("byte_count", pa.int64()),
            ("content_sha256", pa.string()),
        ]
    )
    return pa.array(
        [
            _inspect_archive(archive.as_py()) if archive.is_valid else None
            for archive in archives
        ],
        pa.list_(entry_type),
    )


def _read_line_blocks(content: IO[bytes]) -> Iterator[bytes]:
    while block := content.read(BLOCK_BYTES):
        yield block + content.readline()


def _unpack_archive(archive: bytes) -> tuple[int, Iterator[bytes]]:
    """Return the entry count and decompressed blocks. The archive is fully read first, so a corrupt one yields nothing."""
    buffered_blocks = []
    total_bytes = 0
    entry_count = 0
    try:
        for _, content in _open_entries(archive):
            entry_count += 1
            for block in _read_line_blocks(content):
                if (total_bytes := total_bytes + len(block)) <= HELD_BYTES:
                    buffered_blocks.append(block)
    except _DAMAGE:
        return 0, iter(())
    if total_bytes <= HELD_BYTES:
        return entry_count, iter(buffered_blocks)
    reread_blocks = (
        block
        for _, content in _open_entries(archive)
        for block in _read_line_blocks(content)
    )
    return entry_count, chain(
        buffered_blocks, islice(reread_blocks, len(buffered_blocks), None)
    )


def _inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_type, long_type = pa.string(), pa.int64()
    schema = pa.schema(
        {
            "file_path": string_type,
            "vendor": string_type,
            "entries": long_type,
            "block_no": long_type,
            "block": pa.binary(),
        }
    )
    for batch in batches:
        rows, buffered_bytes = [], 0
        for file_metadata, archive in zip(
            batch.drop_columns("content").to_pylist(), batch["content"], strict=True
        ):
            entry_count, blocks = _unpack_archive(archive.as_py())
            rows.append(file_metadata | {"entries": entry_count})
            for block_no, block in enumerate(blocks):
                rows.append(file_metadata | {"block_no": block_no, "block": block})
                buffered_bytes += len(block)
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def with_archive_entries(files_df: DataFrame) -> DataFrame:
    """Add each file's ``entries`` in archive order; null for unreadable archives and non-archive files."""
    inspect_udf = F.arrow_udf(_inspect_archives, _ENTRIES)
    return files_df.withColumn(
        "entries", inspect_udf(F.expr(f"IF({IS_ARCHIVE}, content, NULL)"))
    )


def decompress_archives(files_df: DataFrame) -> DataFrame:
    """Decompress each archive into one row with its ``entries`` count and one row per ``block`` of complete lines."""
    archives_df = files_df.where(IS_ARCHIVE).select("file_path", "vendor", "content")
    return archives_df.mapInArrow(
        _inflate,
        "file_path string, vendor string, entries long, block_no long, block binary",
    )


def extract_archive_lines(decompressed_df: DataFrame) -> DataFrame:
    """Split the output of :func:`decompress_archives` into one row per line, with ``file_path`` and ``payload``.

    Downstream processing costs far more than decompression, so blocks are repartitioned to avoid skew from large archives.
    """
    blocks_df = decompressed_df.where("block IS NOT NULL").repartition(
        "file_path", "block_no"
    )
    return blocks_df.selectExpr(
        "file_path", r"explode(split(CAST(block AS STRING), '\n')) AS payload"
    )
