"""A versioned Parquet table whose readers always see a complete snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tepalkit.sources.files import read_document, write_document

SLOTS = 3
MARKER = "_published.json"


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    notes: dict


@dataclass(frozen=True)
class PublishedTable:
    """A table whose versions rotate through three subdirectories of ``path``.

    A version becomes visible once its commit marker, written after the data, is complete. A write never modifies
    the previous two versions, so an interrupted write loses no data and storage stays bounded without cleanup.
    """

    spark: SparkSession
    path: str
    schema: str

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version, optionally limited to version numbers below ``before``."""
        versions = []
        for slot in range(SLOTS):
            slot_dir = self._folder(slot)
            marker = read_document(self.spark, f"{slot_dir}/{MARKER}")
            if marker and (before is None or marker["number"] < before):
                versions.append(Version(marker["number"], slot_dir, marker["notes"]))
        return max(versions, key=lambda version: version.number, default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the version given by ``latest(before)``, or return an empty DataFrame if there is none."""
        version = self.latest(before)
        return self.spark.read.schema(self.schema).parquet(
            *([version.folder] if version else [])
        )

    def publish(self, df: DataFrame, version_number: int, **notes: object) -> None:
        """Commit ``df`` as ``version_number``. Republishing a version overwrites it, so replays are idempotent."""
        slot_dir = self._folder(version_number % SLOTS)
        df.write.mode("overwrite").parquet(slot_dir)
        write_document(
            self.spark,
            f"{slot_dir}/{MARKER}",
            {"number": version_number, "notes": notes},
        )

    def _folder(self, slot: int) -> str:
        return f"{self.path}/slot-{slot}"
