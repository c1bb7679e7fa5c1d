"""Write JSON Lines to zip archives directly from the executors."""

from __future__ import annotations

import logging
import sys
import zipfile
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from tallywire.frames import aggregate, extend, project
from tallywire.functions.sql import literal
from tallywire.session import reused
from tallywire.storage import get_qualified_uri

log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_BUCKETS = 256


def _write_archives(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a temporary file and rename it once complete. Task retries use the same final name."""
    fs, root = FileSystem.from_uri(root_uri)
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (folder, archive, entry), archive_rows in groupby(rows, itemgetter(0, 1, 2)):
        temp_path = f"{root}/{folder}/.{archive}.{TaskContext.get().taskAttemptId()}"
        fs.create_dir(f"{root}/{folder}")
        with (
            fs.open_output_stream(temp_path, compression=None) as stream,
            zipfile.ZipFile(
                stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
            ) as zip_file,
            zip_file.open(entry, "w", force_zip64=True) as entry_file,
        ):
            entry_file.writelines(map(itemgetter(3), archive_rows))
        fs.move(temp_path, f"{root}/{folder}/{archive}")
        yield pa.record_batch({"path": [f"{folder}/{archive}"]})


def write_archives(
    lines_df: DataFrame, root: str, prefix: str, lines_per_archive: int
) -> None:
    """Write each ``line`` to the ``entry`` of an archive ``<prefix>-<number>.zip`` in its ``folder``.

    Each folder is split into archives of roughly ``lines_per_archive`` lines. Lines are assigned to
    archives by the hash in ``position``, so the assignment is deterministic. Lines are streamed through
    the compressor, so no archive is held in memory.
    """
    with reused(lines_df):
        archive_counts_df = aggregate(
            lines_df, ["folder"], archives=f"ceil(count(*) / {lines_per_archive:d})"
        )
        # Salt the join key with a bucket of the position hash to avoid skew on large folders.
        salted_counts_df = extend(
            archive_counts_df, share=f"explode(sequence(0, {_NUM_BUCKETS - 1}))"
        )
        assigned_df = project(
            extend(lines_df, share=f"pmod(position, {_NUM_BUCKETS})").join(
                salted_counts_df, ["folder", "share"]
            ),
            "folder",
            archive=f"concat({literal(prefix)}, '-', pmod(position, archives), '.zip')",
            entry="entry",
            line=r"CAST(concat(line, '\n') AS BINARY)",
        )
        sorted_df = assigned_df.repartition("folder", "archive").sortWithinPartitions(
            "folder", "archive"
        )
        paths_df = sorted_df.mapInArrow(
            partial(_write_archives, get_qualified_uri(lines_df.sparkSession, root)),
            "path string",
        )
        log.info("%s: wrote %d archives", prefix, paths_df.count())
