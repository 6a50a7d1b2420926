"""Persist a state table between micro-batches.

Spark's per-key stateful operators send all of a key's rows in a batch to one task, so a hot symbol
would bottleneck the whole job. DataFrame operations on the batch and a state table are
distributed across the cluster like any other query.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotegauge.sources import filesystem
from quotegauge.sources.generations import Generations
from quotegauge.sources.tables import create_empty_df


@dataclass(frozen=True)
class BatchStateStore:
    """Per-batch state snapshots, stored under the stream's checkpoint directory ``progress``.

    Each batch starts from the previous batch's snapshot, so a replay after a failure produces the
    same output whether or not the first attempt saved its state.
    """

    progress: str
    columns: str

    def _after(self, spark: SparkSession, batch_id: int) -> Generations:
        return Generations(spark, f"{self.progress}/carried/{batch_id}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_empty_df(spark, self.columns)
        return spark.read.schema(self.columns).parquet(
            self._after(spark, batch_id - 1).current()
        )

    def save(self, state: DataFrame, batch_id: int) -> None:
        """Save a batch's state snapshot.

        No replay needs the snapshot from two batches earlier, so it is deleted if this run
        wrote it.
        """
        spark = state.sparkSession
        snapshot = self._after(spark, batch_id)
        filesystem.ensure_dir(spark, snapshot.root)
        snapshot.publish(state.hint("rebalance").write.parquet)
        filesystem.remove_own(spark, self._after(spark, batch_id - 2).root)
