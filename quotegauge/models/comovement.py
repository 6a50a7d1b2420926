"""Find symbols whose spreads move together, using exact all-pairs correlation."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from quotegauge.functions.numbers import round_half_even
from quotegauge.models.components import connected_components
from quotegauge.models.correlation_tiles import Tile, reduce_tiles
from quotegauge.models.levels import minute_levels
from quotegauge.session import truncate_lineage

MIN_SHARED_MINUTES = 15

# Compare correlations at this precision so that floating-point noise doesn't break ties.
_DECIMALS = 6


def _top_peers_in_tile(tile: Tile, top: int) -> pd.DataFrame:
    name_order = np.argsort(tile.peers)
    correlations = np.round(tile.correlation[:, name_order], _DECIMALS)
    top_indices = name_order[np.argsort(-correlations, axis=1, kind="stable")[:, :top]]
    rows = np.indices(top_indices.shape)[0].ravel()
    columns = top_indices.ravel()
    candidates = {
        "symbol": tile.symbols[rows],
        "peer": tile.peers[columns],
        "n_minutes": tile.n_minutes[rows, columns],
        "correlation": tile.correlation[rows, columns],
    }
    return pd.DataFrame(candidates).dropna(subset="correlation")


def top_correlated_peers(
    quotes: DataFrame, top: int = 3, min_minutes: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Return each symbol's ``top`` peers, ranked by correlation of per-minute spread levels."""
    candidates = reduce_tiles(
        minute_levels(quotes),
        partial(_top_peers_in_tile, top=top),
        "symbol string, peer string, n_minutes bigint, correlation double",
        min_minutes,
    )
    window = Window.partitionBy("symbol").orderBy(
        round_half_even("correlation", _DECIMALS).desc(), "peer"
    )
    rank = row_number().over(window).alias("peer_rank")
    ranked = candidates.select("symbol", rank, "peer", "n_minutes", "correlation")
    return ranked.where(col("peer_rank") <= top)


def _anchors(tile: Tile, threshold: float) -> pd.DataFrame:
    """Return each symbol's degree and anchor (smallest reachable symbol) within the tile.

    A single edge to the anchor preserves the same connectivity as all of the symbol's edges.
    """
    adjacency = np.round(tile.correlation, _DECIMALS) >= threshold
    names, ranks = np.unique(
        np.concatenate([tile.symbols, tile.peers]), return_inverse=True
    )
    labels, peer_labels = np.split(ranks, [len(tile.symbols)])
    while True:
        peer_labels = np.minimum(
            peer_labels, np.where(adjacency, labels[:, None], len(names)).min(axis=0)
        )
        new_labels = np.minimum(
            labels, np.where(adjacency, peer_labels, len(names)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return pd.DataFrame(
        {"symbol": tile.symbols, "anchor": names[labels], "n": adjacency.sum(axis=1)}
    )


def comovement_groups(
    quotes: DataFrame,
    min_correlation: float = 0.6,
    min_minutes: int = MIN_SHARED_MINUTES,
) -> DataFrame:
    """Find connected components of strongly correlated symbols, named by their smallest symbol."""
    anchors = truncate_lineage(
        reduce_tiles(
            minute_levels(quotes),
            partial(_anchors, threshold=min_correlation),
            "symbol string, anchor string, n bigint",
            min_minutes,
        )
    )
    symbols = anchors.groupBy("symbol").agg(F.sum("n").alias("n_links"))
    edges = anchors.select(col("symbol").alias("a"), col("anchor").alias("b"))
    labelled = truncate_lineage(connected_components(symbols, edges, "symbol"))
    groups = labelled.groupBy("component").agg(
        F.min("symbol").alias("group_name"), count("*").alias("group_size")
    )
    joined = labelled.join(groups, "component")
    return joined.select("symbol", "group_name", "group_size", "n_links")
