"""A partitioned Parquet table with a unique key, which a failed write cannot corrupt.

Spark overwrites a partition by deleting it first, so a job failing at that point would lose rows.
Here each partition has two slots, such as ``period_slot=202403a`` and ``period_slot=202403b``. A
write overwrites the inactive slots, then commits by listing the active slots in a manifest,
``_versions/<n>.json``. Until that file exists, readers and restarted jobs see the previous version.

The trade-off is that a rewritten partition is stored twice, and that the folder must be read
through ``KeyedTable.read``.
"""

import datetime as dt
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratewright import sizing
from ratewright.filesystem import Location
from ratewright.operators.frames import (
    join_null_safe,
    create_local_df,
    apply_join_hint,
    union_all,
)
from ratewright.operators.latest import is_latest_per_key
from ratewright.schemas import DATE, LONG, TEXT, schema
from ratewright.sinks.claims import WriteLock
from ratewright.sinks.periods import DatePartitioner
from ratewright.sinks.versions import VersionLog
from ratewright.sinks.views import refresh_views

_SLOT_COLUMN = "period_slot"
# Minimum rows that justify a separate task, and hence a separate output file.
_LEAST_TASK_ROWS = 50_000


class ConstraintError(ValueError):
    """A batch violates the table's not-null or unique key constraint. The table is unchanged."""


@dataclass(frozen=True)
class Snapshot:
    """The metadata of one table version.

    ``parts`` maps each partition to its active slot and the version that wrote it. ``shrunk_at`` is
    the last version that may have deleted keys, and ``note`` is custom metadata for later writers.
    """

    version: int = 0
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)
    shrunk_at: int = 0
    note: dict[str, Any] = field(default_factory=dict)

    def periods(self, written_after: int = 0) -> set[int]:
        return {
            _parse_partition_period(partition)
            for partition, (_, version) in self.parts.items()
            if version > written_after
        }

    def slots(self, periods: Collection[int]) -> list[str]:
        return [
            slot
            for partition, (slot, _) in self.parts.items()
            if _parse_partition_period(partition) in periods
        ]

    def on_side(self, suffix: str) -> list[str]:
        return [
            partition
            for partition, (slot, _) in self.parts.items()
            if slot.endswith(suffix)
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A table with a unique ``key``, compared null-safely. It reads as empty until first written.

    Put the most selective column of ``key`` first, since merging sorts by it. The key must include
    the date column of ``partitions``, as well as ``split_by``, a low-cardinality column that
    subpartitions each period. ``audit`` columns are stored with the rows but are not part of the
    table's schema; they are null where a write omits them.

    A table with ``required`` columns validates every batch, rejecting nulls in those columns and
    duplicate keys; other tables skip validation. It also clusters rows that differ only in the
    key's low-cardinality ``few_valued`` columns, for better compression. Concurrent writes are
    rejected.

    Methods evaluate an input batch more than once, so materialize an expensive one first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partitions: DatePartitioner
    audit: StructType = field(default_factory=StructType)
    split_by: str | None = None
    required: Sequence[str] = ()
    few_valued: Sequence[str] = ()

    @property
    def claim(self) -> WriteLock:
        return WriteLock(Location(self.spark, self.path))

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._versions.count()

    def snapshot(self) -> Snapshot:
        if not (version := self.version()):
            return Snapshot()
        manifest = self._versions.read(version)
        if (layout := manifest.pop("layout")) != self._layout:
            raise ValueError(f"{self.path} is partitioned by {layout}")
        return Snapshot(**manifest)

    def read(self, since: dt.date | None = None, audit: bool = False) -> DataFrame:
        """Read the rows dated on or after ``since``, pruning earlier partitions.

        The result is a snapshot, which stays readable until the second write after it.
        """
        snapshot = self.snapshot()
        min_period = 0 if since is None else self.partitions.period_of(since)
        df = self._scan(
            snapshot.slots(
                {period for period in snapshot.periods() if period >= min_period}
            )
        )
        if since is not None:
            df = df.filter(~self.partitions.is_before(since))
        return df if audit else df.select(*self.schema.names)

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        """Read all rows of the given months or days."""
        return self._scan(self.snapshot().slots(periods)).select(*self.schema.names)

    def read_matching(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing rows whose key is in ``batch_df``, scanning only its partitions."""
        partitions = self.snapshot().parts
        touched = (
            [stats for stats in self._parts(batch_df) if stats.part in partitions]
            if partitions
            else []
        )
        existing_df = self._scan(partitions[stats.part][0] for stats in touched)
        return self._join_keys(existing_df, batch_df, touched, "left_semi").select(
            *self.schema.names
        )

    def latest_day(self) -> dt.date | None:
        """Return the latest date, scanning only the last period, or ``None`` for an empty table."""
        if not (periods := self.snapshot().periods()):
            return None
        max_date = self.partitions.as_date(F.max(self.partitions.column))
        return self.read_periods([max(periods)]).agg(max_date).first()[0]

    def replace(self, rows: DataFrame, note: dict[str, Any] | None = None) -> None:
        """Atomically overwrite the whole table with ``rows``, which must have unique keys."""
        with self._writing() as snapshot:
            if self.required:
                rows = self._conform(rows)
                batch_stats = self._checked_parts(
                    rows, unique=True, presumed_unique=True
                )
                written_slots = self._rewrite(snapshot, rows, batch_stats, touched=[])
            else:
                written_slots = self._write(rows, snapshot.on_side("a"))
            empty_snapshot = Snapshot(snapshot.version, shrunk_at=snapshot.version + 1)
            self._commit(empty_snapshot, written_slots, note)

    def upsert(
        self,
        batch_df: DataFrame,
        *order_by: Column,
        delete: DataFrame | None = None,
        note: dict[str, Any] | None = None,
        presumed_unique: bool = False,
    ) -> None:
        """Atomically insert or update rows, rewriting only the affected partitions.

        ``batch_df`` must have one row per key. With ``order_by`` it may have a few, and the row
        that sorts last is kept, whether existing or new. Existing rows with a key in ``delete`` are
        removed first.

        With ``presumed_unique``, duplicate keys are detected during the merge, which saves a
        shuffle. They still cause the batch to be rejected, but only after inactive slots are written.
        """
        with self._writing() as snapshot:
            conformed_df = self._conform(batch_df)
            batch_stats = self._checked_parts(
                conformed_df, not order_by, presumed_unique
            )
            if delete is not None:
                batch_stats += self._parts(delete)
            touched = [stats for stats in batch_stats if stats.part in snapshot.parts]
            rewritten_partitions = {stats.part for stats in touched}
            written_slots = self._rewrite(
                snapshot, conformed_df, batch_stats, touched, order_by, delete
            )
            unchanged_partitions = {
                partition: entry
                for partition, entry in snapshot.parts.items()
                if partition not in rewritten_partitions
            }
            last_delete_version = (
                snapshot.shrunk_at if delete is None else snapshot.version + 1
            )
            self._commit(
                Snapshot(
                    snapshot.version,
                    unchanged_partitions,
                    last_delete_version,
                    snapshot.note,
                ),
                written_slots,
                note,
            )

    def insert(self, batch_df: DataFrame) -> None:
        """Append rows with new keys, without rewriting any partition.

        Not atomic: a failure may leave some rows added, so recompute the new keys before retrying.
        """
        with self._writing() as snapshot:
            self._checked_parts(batch_df, unique=True)
            if self.required and not self.read_matching(batch_df).isEmpty():
                raise ConstraintError(
                    f"{self.path} refuses an insert of keys that it holds"
                )
            partition_exists = self._part().isin(list(snapshot.parts))
            new_slots = self._write(batch_df.filter(~partition_exists), [])
            appended_slots = self._write(
                batch_df.filter(partition_exists), snapshot.on_side("b"), "append"
            )
            self._commit(snapshot, new_slots + appended_slots, None)

    @contextmanager
    def _writing(self) -> Iterator[Snapshot]:
        with self.claim.held():
            yield self.snapshot()

    def _rewrite(
        self,
        snapshot: Snapshot,
        batch_df: DataFrame,
        batch_stats: list[Row],
        touched: list[Row],
        order_by: Sequence[Column] = (),
        delete: DataFrame | None = None,
    ) -> list[str]:
        """Merge a batch with the ``touched`` partitions, write the result and return its slots."""
        existing_df = self._scan({snapshot.parts[stats.part][0] for stats in touched})
        duplicate_metrics = Observation()
        merged_df = self._merge(
            existing_df,
            batch_df,
            delete,
            batch_stats,
            touched,
            order_by,
            duplicate_metrics,
        )
        if not batch_stats:
            return []
        row_count = sum(stats.row_count for stats in batch_stats) + (
            existing_df.count() if touched else 0
        )
        with sizing.sized_tasks(self.spark, row_count, scans=True):
            written_slots = self._write(
                merged_df, snapshot.on_side("a"), dealt=bool(self.required)
            )
        if self.required and not order_by and duplicate_metrics.get["rows"]:
            self._checked_parts(batch_df, unique=True)
        return written_slots

    def _merge(
        self,
        existing_df: DataFrame,
        batch_df: DataFrame,
        delete: DataFrame | None,
        batch_stats: list[Row],
        touched: list[Row],
        order_by: Sequence[Column],
        duplicate_metrics: Observation,
    ) -> DataFrame:
        """Return the merged partition contents. Rows older than the batch bypass the join."""
        min_dates = [stats.first_day for stats in touched]
        is_older = (
            self.partitions.is_before(min(min_dates))
            if min_dates and all(min_dates)
            else lit(False)
        )
        recent_df = existing_df.filter(~is_older)
        anti_join_dfs = [] if order_by or self.required else [batch_df]
        anti_join_dfs += [] if delete is None else [delete]
        partition_stats = batch_stats + (
            self._parts(recent_df) if touched and self.required else []
        )
        if touched and anti_join_dfs:
            keys_df = union_all(df.select(*self.key) for df in anti_join_dfs)
            recent_df = self._join_keys(recent_df, keys_df, touched, "left_anti")
        if self.required:
            combined_df = union_all([recent_df, batch_df.withColumn("_new", lit(True))])
            merged_df = self._settle_by_partition(
                combined_df, partition_stats, order_by, duplicate_metrics
            )
        else:
            merged_df = self._settle(union_all([recent_df, batch_df]), order_by)
        return (
            existing_df.filter(is_older).unionByName(merged_df)
            if touched
            else merged_df
        )

    def _settle_by_partition(
        self,
        rows: DataFrame,
        partition_stats: list[Row],
        order_by: Sequence[Column],
        duplicate_metrics: Observation,
    ) -> DataFrame:
        """Deduplicate by key, count duplicates and distribute rows to output files in one shuffle.

        Partitions get consecutive offset ranges, sized by ``partition_stats``, and the total range
        is split evenly into tasks. A key's hash gives its offset within its partition's range. Rows
        that differ only by day within a month are colocated for better compression.
        """
        row_counts = Counter()
        for stats in sorted(partition_stats, key=lambda stats: stats.part):
            row_counts[stats.part] += stats.row_count
        ranges = zip(
            row_counts, accumulate(row_counts.values(), initial=0), row_counts.values()
        )
        ranges = create_local_df(
            self.spark, ranges, schema(_part=TEXT, _start=LONG, _length=LONG)
        )
        total_rows = max(row_counts.total(), 1)
        num_tasks = min(
            sizing.task_count(self.spark, total_rows),
            total_rows // _LEAST_TASK_ROWS + 1,
        )

        date_column = self.partitions.column
        colocate_days = (
            self.partitions.grain == "month"
            and self.schema[date_column].dataType == DATE
        )
        hash_columns = [
            name for name in self.key if name != date_column or not colocate_days
        ]
        sort_hash = xxhash64("_start", *hash_columns)
        distribution_hash = xxhash64(
            "_start", *(name for name in hash_columns if name not in self.few_valued)
        )
        offset = col("_start") + pmod(distribution_hash, "_length")
        assigned_df = rows.join(broadcast(ranges), self._part() == col("_part"), "left")
        assigned_df = assigned_df.withColumn(
            "_task", (offset * num_tasks / total_rows).cast("int")
        )
        repartitioned_df = assigned_df.drop("_part", "_length").repartitionById(
            num_tasks, "_task"
        )
        # Sort on a numeric prefix first, so that full keys are compared only on ties.
        sort_prefix = shiftleft(sort_hash, 32) + shiftrightunsigned(
            xxhash64(date_column), 32
        )
        is_latest = is_latest_per_key(
            ["_lead", "_task", *self.key], *(order_by or [col("_new")])
        )
        flagged_df = repartitioned_df.withColumn("_lead", sort_prefix).withColumn(
            "_wins", is_latest
        )
        if not order_by:
            flagged_df = flagged_df.observe(
                duplicate_metrics, expr("count_if(_new AND NOT _wins) AS rows")
            )
        return flagged_df.filter("_wins").select(*rows.drop("_new").columns)

    def _join_keys(
        self, existing_df: DataFrame, batch_df: DataFrame, touched: list[Row], how: str
    ) -> DataFrame:
        keys_df = batch_df.filter(
            self._part().isin([stats.part for stats in touched])
        ).select(*self.key)
        size_estimates = (
            sum(stats[name] for stats in touched) for name in ("row_count", "key_bytes")
        )
        return join_null_safe(
            existing_df, apply_join_hint(keys_df, *size_estimates), self.key, how
        )

    def _settle(self, rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        if not order_by:
            return rows
        flagged_df = rows.withColumn("_wins", is_latest_per_key(self.key, *order_by))
        return flagged_df.filter("_wins").drop("_wins")

    def _part(self) -> Column:
        """Return a row's partition ID. ``split_by`` may hold any text, so paths use its checksum."""
        period = self.partitions.period().cast(TEXT)
        return concat_ws("-", period, crc32(self.split_by)) if self.split_by else period

    def _parts(self, batch_df: DataFrame, *extra_aggs: Column) -> list[Row]:
        """Collect a batch's statistics per partition: earliest date, size and ``extra_aggs``."""
        string_key_columns = [
            name for name in self.key if self.schema[name].dataType == TEXT
        ]
        stats_df = batch_df.groupBy(self._part().alias("part")).agg(
            self.partitions.as_date(F.min(self.partitions.column)).alias("first_day"),
            F.count("*").alias("row_count"),
            F.sum(octet_length(concat_ws("", *string_key_columns))).alias("key_bytes"),
            *extra_aggs,
        )
        return stats_df.collect()

    def _checked_parts(
        self, batch_df: DataFrame, unique: bool, presumed_unique: bool = False
    ) -> list[Row]:
        """Collect partition statistics while validating the batch against the table's constraints."""
        if not self.required:
            return self._parts(batch_df)
        has_null = expr(" OR ".join(f"{name} IS NULL" for name in self.required))
        keys_df = batch_df.select(
            *self.key, has_null.alias("has_null"), lit(1).alias("count")
        )
        violation_aggs = (
            expr("sum(if(has_null, count, 0)) AS null_rows"),
            expr("count_if(count > 1 AND NOT has_null) AS repeated_keys"),
        )
        skip_duplicate_check = presumed_unique or not unique
        batch_stats = (
            self._parts(keys_df, *violation_aggs) if skip_duplicate_check else []
        )
        if unique and (
            not skip_duplicate_check or any(stats.null_rows for stats in batch_stats)
        ):
            keys_df = sizing.partitioned(keys_df, self.key, batch_df.count())
            batch_stats = self._parts(
                keys_df.groupBy(*self.key, "has_null").count(), *violation_aggs
            )
        labels = {"null_rows": "rows with a null", "repeated_keys": "repeated keys"}
        counts = {
            label: sum(stats[name] for stats in batch_stats)
            for name, label in labels.items()
        }
        if violations := [
            f"{label}: {count}" for label, count in counts.items() if count
        ]:
            raise ConstraintError(
                f"{self.path} refuses the batch ({'; '.join(violations)})"
            )
        return batch_stats

    def _conform(self, rows: DataFrame) -> DataFrame:
        audit_fields = (column for column in self.audit if column.name in rows.columns)
        target_schema = StructType([*self.schema, *audit_fields])
        return rows.select(*target_schema.names).to(target_schema)

    def _write(
        self,
        rows: DataFrame,
        slot_b_partitions: list[str],
        mode: str = "overwrite",
        dealt: bool = False,
    ) -> list[str]:
        """Write each row to a slot of its partition, and return the slots written."""
        slot_suffix = when(col(_SLOT_COLUMN).isin(slot_b_partitions), "b").otherwise(
            "a"
        )
        output_df = self._conform(rows).withColumn(_SLOT_COLUMN, self._part())
        output_df = output_df.withColumn(
            _SLOT_COLUMN, concat(_SLOT_COLUMN, slot_suffix)
        )
        if not dealt and (self.partitions.grain == "day" or self.split_by):
            # Rebalance so that tasks do not each write a small file to every partition.
            output_df = output_df.hint("rebalance", _SLOT_COLUMN)
        write_metrics = Observation()
        writer = output_df.observe(
            write_metrics, collect_set(_SLOT_COLUMN).alias("slots")
        ).write.mode(mode)
        writer.options(partitionOverwriteMode="dynamic", compression="zstd")
        writer.partitionBy(_SLOT_COLUMN).parquet(self.path)
        return list(write_metrics.get["slots"])

    def _scan(self, slots: Iterable[str]) -> DataFrame:
        read_schema = StructType([*self.schema, *self.audit])
        if paths := [f"{self.path}/{_SLOT_COLUMN}={slot}" for slot in slots]:
            return self.spark.read.schema(read_schema).parquet(*paths)
        return create_local_df(self.spark, [], read_schema)

    @property
    def _layout(self) -> str:
        return " and ".join(filter(None, [self.partitions.grain, self.split_by]))

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(Location(self.spark, f"{self.path}/_versions"))

    def _commit(
        self,
        base_snapshot: Snapshot,
        written_slots: list[str],
        note: dict[str, Any] | None,
    ) -> None:
        """Commit a version with the partitions retained in ``base_snapshot`` and ``written_slots``."""
        version = base_snapshot.version + 1
        partitions = base_snapshot.parts | {
            slot[:-1]: (slot, version) for slot in written_slots
        }
        new_snapshot = Snapshot(
            version,
            partitions,
            base_snapshot.shrunk_at,
            base_snapshot.note if note is None else note,
        )
        self._versions.add(
            {"layout": self._layout, **vars(new_snapshot)}, after=base_snapshot.version
        )
        refresh_views(self.spark, self.path)


def _parse_partition_period(partition: str) -> int:
    return int(partition.partition("-")[0])
