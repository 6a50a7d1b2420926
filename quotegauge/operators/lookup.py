"""Join many rows to a lookup table without piling a busy key on one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from quotegauge.session import MAX_BROADCAST_BYTES, get_shuffle_partitions

_SALT_COL = "_salt"
# Salts are hashed to tasks, so it takes several per task to load the tasks evenly.
_SALTS_PER_TASK = 8
_MAX_SALTS = 1_024


def can_broadcast(table: DataFrame) -> bool:
    """Whether the table, measured now by its size as text, is small enough to broadcast."""
    size = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size or 0) <= MAX_BROADCAST_BYTES.of(table.sparkSession)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner", *, salt_by: str
) -> DataFrame:
    """An inner or left join of ``rows``, which may be a stream, to the static ``table``.

    A table that fits is broadcast. A larger one is repeated under several salts, over which each
    key's rows are spread; streams get no adaptive skew handling that would do this for them.
    ``salt_by`` names a column that varies within a key and is the same in a retried task.
    """
    if can_broadcast(table):
        return rows.join(broadcast(table), key, how)
    salts = min(_SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    salted_rows = rows.withColumn(_SALT_COL, pmod(F.hash(salt_by), lit(salts)))
    salted_table = table.withColumn(
        _SALT_COL, explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_rows.join(salted_table, [key, _SALT_COL], how).drop(_SALT_COL)
