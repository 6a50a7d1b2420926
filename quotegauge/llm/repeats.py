"""Salt heavily duplicated rows (same id and text) to spread them over several tasks.

Such rows are indistinguishable, so any hash of their values sends them all to one task. The usual
case is a crawled error page stored without an id. The salt is derived from the input partition id
instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from quotegauge.llm.frames import document_key, n_salts, unique_column_name
from quotegauge.session import MIN_SLICE_ROWS, truncate_lineage


@dataclass(frozen=True)
class Repeats:
    """A table's hot document keys (``crowded``), each with the number of salts it needs."""

    crowded: DataFrame | None

    @classmethod
    def of(cls, docs: DataFrame) -> "Repeats":
        """Find hot document keys, reading the texts only if some id has too many rows.

        At most a few keys per task are kept, which bounds the broadcast size. An omitted key has
        no more rows than any kept key, so it is a small part of one task's load.
        """
        spark = docs.sparkSession

        def find_hot_keys(key: Column) -> DataFrame:
            salt_count = ceil(count("*") / MIN_SLICE_ROWS.of(spark)).alias("n_shares")
            return (
                docs.groupBy(key.alias("key"))
                .agg(salt_count)
                .filter(col("n_shares") > 1)
            )

        if find_hot_keys(col("doc_id")).isEmpty():
            return cls(None)
        top_keys = (
            find_hot_keys(document_key())
            .orderBy(desc("n_shares"), "key")
            .limit(n_salts(spark))
        )
        return cls(truncate_lineage(top_keys))

    def dealt(self, df: DataFrame, key_col: str, salt_col: str) -> DataFrame:
        """Add ``salt_col``, which splits the rows of hot keys and is zero for other keys."""
        if self.crowded is None:
            return df.withColumn(salt_col, lit(0).cast("long"))
        salt = pmod(spark_partition_id(), col(salt_col))
        return self._with_n_shares(df, key_col, salt_col).withColumn(salt_col, salt)

    def join(self, df: DataFrame, results: DataFrame, key_col: str) -> DataFrame:
        """Left-join ``df`` to ``results``, which must be unique on ``key_col``, salting hot keys."""
        if self.crowded is None:
            return df.join(results, key_col, "left")
        salt_col = unique_column_name(df, "share")
        all_salts = explode(sequence(lit(0), col(salt_col) - 1))
        replicated = self._with_n_shares(results, key_col, salt_col).withColumn(
            salt_col, all_salts
        )
        joined = self.dealt(df, key_col, salt_col).join(
            replicated, [key_col, salt_col], "left"
        )
        return joined.drop(salt_col)

    def _with_n_shares(self, df: DataFrame, key_col: str, count_col: str) -> DataFrame:
        joined = df.join(
            broadcast(self.crowded.toDF(key_col, count_col)), key_col, "left"
        )
        return joined.withColumn(count_col, coalesce(count_col, lit(1)))
