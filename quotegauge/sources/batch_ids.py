"""Allocate batch IDs across a store's concurrent writers without scanning its data."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotegauge.sources import filesystem


@dataclass(frozen=True)
class BatchIdRegistry:
    """Tracks allocated batch IDs as empty marker files created atomically in ``folder``."""

    spark: SparkSession
    folder: str

    def _taken(self) -> list[int]:
        return sorted(map(int, filesystem.list_dir(self.spark, self.folder)))

    def _create(self, batch_id: int) -> bool:
        return filesystem.create_file_if_absent(self.spark, f"{self.folder}/{batch_id}")

    def _tidy(self) -> int:
        """Return the highest ID after deleting this process's markers for lower IDs."""
        *older_ids, max_id = self._taken()
        for batch_id in older_ids:
            filesystem.remove_own(self.spark, f"{self.folder}/{batch_id}")
        return max_id

    def greatest(self) -> int | None:
        return max(self._taken(), default=None)

    def note(self, batch_id: int) -> None:
        """Register a caller-assigned ID so that IDs allocated later are higher."""
        self._create(batch_id)
        self._tidy()

    def claim_after(self, max_id: int) -> int:
        """Allocate an ID above all existing IDs. ``max_id`` is the highest one seen so far."""
        while True:
            candidate_id = max_id + 1
            created = self._create(candidate_id)
            max_id = self._tidy()
            # A deleted marker can be recreated, but its ID is then no longer the highest.
            if created and candidate_id == max_id:
                return candidate_id
