"""Keyed merge-on-read Parquet tables. Each load is applied exactly once, at a cost that scales with its size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.runtime import create_small_df
from gatelens.sources import files
from gatelens.sources.warehouse import Warehouse

# Aggregation templates for merging a key's values across loads.
SUM = "sum({})"
LARGEST = "max({})"
LATEST = "max_by({}, segment)"

_MAX_PUSHDOWN_VALUES = 1000


@dataclass(frozen=True)
class MergedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each load is written to its own folder as a *segment*. Reads aggregate the segments using ``combine``, with
    per-column overrides in ``exceptions``. Compaction is tiered: every ``fan_in``-th load is merged with the
    preceding segments of its tier, cascading upwards as tiers fill. After n loads there are about
    ``fan_in * log n`` segments to read, and each row has been rewritten about ``log n`` times (log base ``fan_in``).

    A load is committed once it is recorded in the journal. A load that fails before then leaves a folder that
    readers ignore and the next load overwrites.
    """

    warehouse: Warehouse
    name: str
    schema: str
    keys: Sequence[str]
    combine: str = SUM
    exceptions: Mapping[str, str] = field(default_factory=dict)
    fan_in: int = 16

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._combined(self._rows(self._segments(self._load_count())))

    def read_touched(self, changes_df: DataFrame) -> DataFrame:
        """Return at least the rows matching ``changes_df`` on the first key, using pushdown to skip row groups."""
        changed_keys = [
            value
            for (value,) in changes_df.select(self.keys[0])
            .distinct()
            .take(_MAX_PUSHDOWN_VALUES + 1)
        ]
        return (
            self.read()
            if len(changed_keys) > _MAX_PUSHDOWN_VALUES
            else self.read().filter(F.col(self.keys[0]).isin(changed_keys))
        )

    def has_load(self, load_id: object) -> bool:
        """Return whether a load has been committed."""
        return files.exists(self.warehouse.spark, f"{self._journal()}/{load_id}")

    def merge(self, load_id: object, changes_df: DataFrame) -> bool:
        """Upsert the changes, aggregating values for existing keys. Return False if the load was already committed."""
        if self.has_load(load_id):
            return False
        load_index = self._load_count()
        segment = self._segments(load_index + 1)[-1]
        if to_compact := [
            existing
            for existing in self._segments(load_index)
            if existing.start >= segment.start
        ]:
            compacted_df = self._combined(
                self._rows(to_compact).unionByName(
                    changes_df.withColumn("segment", F.lit(load_index))
                )
            )
            changes_df = compacted_df.repartitionByRange(*self.keys)
        changes_df.sortWithinPartitions(self.keys[0]).write.parquet(
            self._folder(segment), mode="overwrite"
        )
        files.write_text(self.warehouse.spark, f"{self._journal()}/{load_id}")
        return True

    def live_folders(self) -> list[str]:
        """Return the active segment folders. Superseded folders are no longer read and may be expired."""
        return [self._folder(segment) for segment in self._segments(self._load_count())]

    def _segments(self, load_count: int) -> list[range]:
        segments, size = [], 1
        while load_count:
            if load_count % (size * self.fan_in):
                segments.insert(0, range(load_count - size, load_count))
                load_count -= size
            else:
                size *= self.fan_in
        return segments

    def _rows(self, segments: Sequence[range]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(self.schema)
        dfs = [
            reader.parquet(self._folder(segment)).withColumn(
                "segment", F.lit(segment.start)
            )
            for segment in segments
        ]
        return reduce(
            DataFrame.union,
            dfs
            or [
                create_small_df(self.warehouse.spark, [], f"{self.schema}, segment int")
            ],
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        columns = df.drop("segment").columns
        agg_templates = {
            name: self.exceptions.get(name, self.combine)
            for name in columns
            if name not in self.keys
        }
        agg_exprs = [
            F.expr(template.format(name)).alias(name)
            for name, template in agg_templates.items()
        ]
        return (
            df.groupBy(*self.keys).agg(*agg_exprs).select(columns)
            if agg_exprs
            else df.select(columns).distinct()
        )

    def _load_count(self) -> int:
        return files.count_folder_entries(self.warehouse.spark, self._journal())

    def _folder(self, segment: range) -> str:
        return f"{self.warehouse.path(self.name)}/loads-{segment.start}-{segment[-1]}"

    def _journal(self) -> str:
        return self.warehouse.path(f"{self.name}.journal")
