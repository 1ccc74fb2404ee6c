"""Upserts into plain Parquet, for use in ``foreachBatch``."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.workspace import exists, list_folder, delete_owned_folder


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that resolves each key to the row with the highest ``version``; null sorts lowest.

    An upsert appends only the changed rows, so its cost is independent of table size, and it is safe to replay a fully
    or partially applied batch. Reads merge the changes with the latest snapshot, and ``compact`` writes the result as a
    new snapshot. Each snapshot has its own ``generation=N`` folder. An instance retains the last two snapshots it wrote
    for in-flight readers; snapshots from earlier runs are left for the table's owner to remove. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str]
    version: str
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` unless it already has a committed snapshot."""
        if not self._generation():
            self._write_snapshot(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and replace existing rows that have a lower version."""
        df.write.mode("append").parquet(self._path(self._generation(), "changes"))

    def read(self) -> DataFrame:
        """Return the current rows. Only snapshot rows whose keys appear in the changes need deduplication."""
        generation = self._generation()
        snapshot_df, changes_df = (
            self._read_part(generation, subfolder)
            for subfolder in ("snapshot", "changes")
        )
        if changes_df is None:
            return (
                self.spark.createDataFrame([], self.schema)
                if snapshot_df is None
                else snapshot_df
            )
        if snapshot_df is None:
            return self.latest(changes_df)
        changed_keys_df = changes_df.select(*self.keys).distinct()
        candidates_df = snapshot_df.join(
            changed_keys_df, list(self.keys), "left_semi"
        ).unionByName(changes_df)
        unchanged_df = snapshot_df.join(changed_keys_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(self.latest(candidates_df)).select(
            *snapshot_df.columns
        )

    def compact(self) -> None:
        """Merge the changes into a new snapshot. Readers use the previous generation until it is committed."""
        self._write_snapshot(self.read())

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest version."""
        latest_row = F.max_by(F.struct(*df.columns), F.struct(self.version))
        return (
            df.groupBy(*self.keys).agg(latest_row.alias("_winner")).select("_winner.*")
        )

    def _write_snapshot(self, df: DataFrame) -> None:
        snapshot_path = self._path(max(self._attempts(), default=0) + 1, "snapshot")
        df.write.parquet(snapshot_path)
        self._written.append(snapshot_path)
        if len(self._written) > 2:
            delete_owned_folder(self.spark, self._written.pop(0))

    def _attempts(self) -> list[int]:
        names = list_folder(self.spark, self.folder)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith("generation=")
        )

    def _generation(self) -> int:
        """Return the latest generation with a committed snapshot, or 0 if there is none."""
        generations_desc = reversed(self._attempts())
        return next(
            (
                n
                for n in generations_desc
                if exists(self.spark, f"{self._path(n, 'snapshot')}/_SUCCESS")
            ),
            0,
        )

    def _read_part(self, generation: int, subfolder: str) -> DataFrame | None:
        path = self._path(generation, subfolder)
        return (
            self.spark.read.schema(self.schema).parquet(path)
            if exists(self.spark, path)
            else None
        )

    def _path(self, generation: int, subfolder: str) -> str:
        return f"{self.folder}/generation={generation}/{subfolder}"
