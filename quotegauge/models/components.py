"""Find connected components by iterative graph contraction.

Each node merges into the lowest-ranked of itself and its neighbours. With random ranks the graph
shrinks by a constant fraction per iteration, even for a path graph (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from quotegauge.session import truncate_lineage


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        # Alternate between name order, which collapses star graphs in one pass, and random order.
        priority = xxhash64(endpoint, lit(iteration)) if iteration % 2 else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("name"))

    return (
        edges.withColumn("first", least(sort_key("a"), sort_key("b")))
        .withColumn("member", explode(array("a", "b")))
        .groupBy("member")
        .agg(F.min("first")["name"].alias("leader"))
    )


def _follow(df: DataFrame, representatives: DataFrame, column: str) -> DataFrame:
    joined = df.join(
        representatives.withColumnRenamed("member", column), column, "left"
    )
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def connected_components(
    nodes: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add a ``component`` id that ``nodes`` share if and only if ``edges`` (a, b) connect them."""
    labelled = nodes.withColumn("component", col(id_column))
    for iteration in count():
        edges = truncate_lineage(edges.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            return labelled
        representatives = _select_representatives(edges, iteration)
        labelled = _follow(labelled, representatives, "component")
        edges = _follow(_follow(edges, representatives, "a"), representatives, "b")
