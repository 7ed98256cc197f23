"""A keyed merge-on-read Parquet table. Updates are stored as deltas, so write cost scales with update size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tepalkit.sources.files import read_document, write_document


@dataclass(frozen=True)
class ChangeLog:
    """A log of deltas numbered from 0. ``resolve`` must return one row per key regardless of order or duplicates.

    Compaction is tiered: every ``fan_in`` deltas are merged into one part, every ``fan_in`` of those parts are merged
    into one at the next level, and so on. Both the rewrites per row and the parts opened per read are therefore
    logarithmic in the delta count, which alone determines the active parts. A directory is reused only long after it
    was compacted, so storage stays bounded without cleanup.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def committed(self) -> tuple[int, dict]:
        """Return the number of committed deltas and the latest commit's metadata (``notes``)."""
        markers = [read_document(self.spark, self._marker(slot)) for slot in (0, 1)]
        latest = max(
            filter(None, markers),
            key=lambda marker: marker["deltas"],
            default={"deltas": 0, "notes": {}},
        )
        return latest["deltas"], latest["notes"]

    def unresolved(self, deltas: int) -> DataFrame:
        """Return the stored rows of the first ``deltas`` deltas so callers can filter before applying ``resolve``."""
        return self._read(self._parts(deltas))

    def read(self) -> DataFrame:
        return self.resolve(self.unresolved(self.committed()[0]))

    def append(self, rows: DataFrame, number: int, **notes: object) -> None:
        """Commit delta ``number``. Active parts are not modified, so an interrupted or replayed write loses no data."""
        parts_before = self._parts(number)
        parts_after = self._parts(number + 1)
        (new_part_path,) = parts_after - parts_before
        self.resolve(
            self._read(parts_before - parts_after).unionByName(rows)
        ).write.mode("overwrite").parquet(new_part_path)
        write_document(
            self.spark, self._marker(number % 2), {"deltas": number + 1, "notes": notes}
        )

    def _parts(self, deltas: int) -> set[str]:
        part_paths, level = set(), 0
        while deltas:
            part_numbers = range(deltas - deltas % self.fan_in, deltas)
            part_paths.update(
                f"{self.path}/level-{level}/part-{number % (2 * self.fan_in)}"
                for number in part_numbers
            )
            deltas, level = deltas // self.fan_in, level + 1
        return part_paths

    def _read(self, part_paths: set[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*sorted(part_paths))

    def _marker(self, slot: int) -> str:
        return f"{self.path}/_committed-{slot}.json"
