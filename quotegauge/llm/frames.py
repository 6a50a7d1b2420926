"""DataFrame helpers for avoiding column name collisions and mitigating key skew."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, pmod, struct, xxhash64

from quotegauge.session import get_shuffle_partitions

_SALTS_PER_TASK = 4
_HASH_BUCKETS = 2**52


def document_key(version: Column | None = None) -> Column:
    """Build a document key from the id and a 64-bit text hash that disambiguates duplicate ids.

    Keys sort by id, nulls last, and are equal for duplicate rows. If the text column is no
    longer available, pass its hash as ``version``.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
        (xxhash64("text") if version is None else version).alias("version"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df``, excluding the given lower-case names."""
    excluded = set(names)
    selected = [name for name in df.columns if name.lower() not in excluded]
    return [col("`" + name.replace("`", "``") + "`") for name in selected]


def n_salts(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to balance tasks under hash partitioning."""
    return _SALTS_PER_TASK * get_shuffle_partitions(spark)


def salt_column(df: DataFrame, by: Column | str) -> Column:
    """Return a salt that spreads rows over all tasks and is deterministic across task retries."""
    return pmod(xxhash64(by), lit(n_salts(df.sparkSession)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, *, salt_by: Column | str
) -> DataFrame:
    """Left-join ``df`` to a large ``lookup_df`` with one row per key, salting to mitigate skew.

    Each lookup row is replicated only for the salts that occur with its key in ``df``, so rare
    keys add no overhead. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("_salt", salt_column(df, salt_by))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_per_label(
    df: DataFrame, by: str, size: int, max_labels: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of distinct (label, ``by``) rows and the fraction per label.

    Each label contributes up to about ``size`` rows. The sample depends only on the values,
    not on row order or partitioning.
    """
    labeled = df.filter(col("label").isNotNull()).select("label", by)
    counts = (
        labeled.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_labels + 1)
        .collect()
    )
    if len(counts) > max_labels:
        raise ValueError(f"the examples have more than {max_labels} different labels")
    fractions = {label: min(1.0, size / n_rows) for label, n_rows in counts}
    if not fractions:
        return labeled, fractions
    fraction_map = create_map(
        *[lit(value) for pair in fractions.items() for value in pair]
    )
    sample = labeled.filter(
        col(by).isNotNull() & (uniform_hash(by) < fraction_map[col("label")])
    )
    return sample.distinct(), fractions
