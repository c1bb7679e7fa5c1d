"""Plain partitioned Parquet or ORC tables, updated by overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallywire.frames import extend, project
from tallywire.functions.sql import all_of, literal, is_in
from tallywire.session import create_empty_df, materialize
from tallywire.storage import exists, create_marker

# An upsert that affects more partitions than this is split into multiple writes.
FOLDERS_PER_WRITE = 10_000

_ALL_PARTITIONS = ""
_RETAINED_ROW_COLUMN = "_kept_row"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SAFE_PARTITION_PATTERN = literal(r"^[A-Za-z0-9][A-Za-z0-9 _.-]*\z")


def _encode_partition_value(value: str) -> str:
    """Return SQL that hex-encodes values unsafe for partition paths: empty strings and those with special characters."""
    return f"IF({value} RLIKE {_SAFE_PARTITION_PATTERN}, {value}, concat('~', hex({value})))"


def _decode_partition_value(column: str) -> str:
    return f"IF(startswith({column}, '~'), CAST(unhex(substring({column}, 2)) AS STRING), {column})"


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table. ``folders`` maps each partition column to a SQL expression for its string value.

    Files are staged and partitions are replaced only after the whole write succeeds, so an
    executor failure leaves the table unchanged.

    If ``complete`` is set, writes take narrow rows, which that row-wise transform expands to the table
    schema. Only the narrow rows are shuffled and sorted, and files stay sorted by the ``order`` columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    folders: Mapping[str, str]
    file_format: str = "parquet"
    compression: str | None = None
    complete: Callable[[DataFrame], DataFrame] | None = None
    order: Sequence[str] = ()

    @classmethod
    def like(
        cls,
        df: DataFrame,
        path: str,
        folders: Mapping[str, str],
        file_format: str = "parquet",
    ) -> PartitionedTable:
        """Define a table with the same schema as ``df``."""
        return cls(df.sparkSession, path, df.schema, folders, file_format)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return exists(self.spark, self.path)

    def has_folder(self, partition: str) -> bool:
        """Return whether a partition such as ``day=20250101`` exists."""
        return exists(self.spark, f"{self.path}/{partition}")

    def read(self, partition_filter: str = "TRUE", **derived_columns: str) -> DataFrame:
        """Read the partitions matching the filter (all by default). The result is empty before the first write.

        ``derived_columns`` are computed from partition columns, so downstream filters on them also prune partitions.
        """
        return self.read_folders([_ALL_PARTITIONS], partition_filter, **derived_columns)

    def read_folders(
        self,
        folders: Sequence[str],
        partition_filter: str = "TRUE",
        **derived_columns: str,
    ) -> DataFrame:
        """Like :meth:`read`, but read only the given partitions, without listing the others."""
        paths = [
            f"{self.path}/{partition}"
            for partition in folders
            if self.has_folder(partition)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        partition_fields = [
            StructField(name, StringType())
            for name in self.folders
            if name not in self.schema.names
        ]
        df = self.spark.read.load(
            paths,
            self.file_format,
            StructType([*self.schema, *partition_fields]),
            basePath=self.path,
        )
        decoded_df = extend(
            df, **{name: _decode_partition_value(name) for name in self.folders}
        )
        return extend(decoded_df.where(partition_filter), **derived_columns).select(
            *self.schema.names
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths for the rows in ``df``."""
        partitions_df = project(df, **self.folders).distinct()
        return sorted(
            partition
            for (partition,) in partitions_df.selectExpr(
                self._folder_name(self.folders)
            ).collect()
        )

    def _folder_name(self, value_exprs: Iterable[str]) -> str:
        partition_spec = zip(
            self.folders, map(_encode_partition_value, value_exprs), strict=True
        )
        segments = (
            f"concat('{name}=', coalesce({value}, '{_NULL_PARTITION}'))"
            for name, value in partition_spec
        )
        return f"concat_ws('/', {', '.join(segments)})"

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. A new table uses append mode to skip the partition swap."""
        mode = "overwrite" if self.exists() else "append"
        self._writer(df).save(self.path, mode=mode, partitionOverwriteMode="dynamic")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Upsert rows by key and return the rewritten partitions.

        A key must always map to the same partition.
        """
        if not self.exists():
            self.replace_folders(df)
            return [_ALL_PARTITIONS]
        df = materialize(df)
        partitions = self.folders_of(df)
        for batch in batched(partitions, FOLDERS_PER_WRITE):
            batch_df = df.where(is_in(self._folder_name(self.folders.values()), batch))
            self.replace_folders(
                self._overlay(self.read_folders(batch), batch_df, keys)
            )
        return partitions

    def _overlay(
        self, existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Merge updates by key. For narrow updates, pack unchanged rows into a struct alongside the shared columns used for partitioning."""
        if self.complete is None:
            return upsert_rows(existing_df, updates_df, keys)
        shared_columns = [
            name for name in existing_df.columns if name in updates_df.columns
        ]
        unchanged_df = project(
            _get_unchanged_rows(existing_df, updates_df, keys),
            *shared_columns,
            **{_RETAINED_ROW_COLUMN: "struct(*)"},
        )
        return updates_df.unionByName(unchanged_df, allowMissingColumns=True)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partitioned_df = (
            self._placed(df) if self.complete is None else self._placed_drafts(df)
        )
        writer = partitioned_df.write.format(self.file_format).partitionBy(
            *self.folders
        )
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add partition columns and rebalance, so small partitions get one file and large ones are split across tasks."""
        partitioned_df = extend(df.select(*self.schema.names), **self.folders).hint(
            "rebalance", *self.folders
        )
        return extend(
            partitioned_df,
            **{name: _encode_partition_value(name) for name in self.folders},
        )

    def _placed_drafts(self, narrow_df: DataFrame) -> DataFrame:
        """Rebalance, sort and expand narrow rows. Partition keys must be non-nullable, or the writer sorts again."""
        partition_aliases = {name: f"_folder_{name}" for name in self.folders}
        partition_exprs = {
            partition_aliases[
                name
            ]: f"coalesce({_encode_partition_value(value)}, '{_NULL_PARTITION}')"
            for name, value in self.folders.items()
        }
        partitioned_df = extend(narrow_df, **partition_exprs).hint(
            "rebalance", *partition_exprs
        )
        expanded_df = self.complete(
            partitioned_df.sortWithinPartitions(*partition_exprs, *self.order)
        )
        column_exprs = {name: name for name in self.schema.names}
        if _RETAINED_ROW_COLUMN in narrow_df.columns:
            column_exprs = {
                name: f"IF({_RETAINED_ROW_COLUMN} IS NULL, {name}, {_RETAINED_ROW_COLUMN}.{name})"
                for name in column_exprs
            }
        return project(expanded_df, **column_exprs | partition_aliases)


def _get_unchanged_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    update_keys_df = project(updates_df, **{f"_changed_{key}": key for key in keys})
    join_condition = F.expr(all_of(f"{key} <=> _changed_{key}" for key in keys))
    return existing_df.join(update_keys_df, join_condition, "left_anti")


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``existing_df`` with ``updates_df`` upserted, matching keys with null-safe equality."""
    return _get_unchanged_rows(existing_df, updates_df, keys).unionByName(
        updates_df.select(*existing_df.columns)
    )


class CopyOnWriteTable:
    """An input table that jobs can update. The first update creates a copy, leaving the source unchanged."""

    def __init__(
        self, source_df: DataFrame, path: str, key: str, folders: Mapping[str, str]
    ) -> None:
        self._original = source_df
        self._key = key
        self._table = PartitionedTable.like(source_df, path, folders)
        self._marker = f"{path}/_COPIED"

    def read(self) -> DataFrame:
        """Read the table with all updates applied."""
        return (
            self._table.read()
            if exists(self._table.spark, self._marker)
            else self._original
        )

    def change(self, updates_df: DataFrame) -> None:
        """Upsert rows by key. They are read twice, so pass a materialized DataFrame."""
        if exists(self._table.spark, self._marker):
            self._table.upsert(updates_df, [self._key])
        else:
            self._table.replace_folders(
                upsert_rows(self._original, updates_df, [self._key])
            )
            create_marker(self._table.spark, self._marker)
