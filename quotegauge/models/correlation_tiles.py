"""Compute pairwise correlations of symbols' levels without materializing a row per pair.

Symbols are hashed into blocks, and each pair of blocks forms one tile of the correlation matrix. A
task reads its tile's levels day by day, aggregates each day with matrix products, and keeps only
the running moments. Memory usage depends only on the block size. Each completed tile is reduced
within the task to a few rows per symbol.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from quotegauge.functions.clock import DAY, MINUTE
from quotegauge.functions.numbers import floor_div
from quotegauge.session import truncate_lineage, get_shuffle_partitions

_MINUTES_PER_DAY = DAY // MINUTE
_MAX_BLOCK_SYMBOLS = 512
_MIN_BLOCK_SYMBOLS = 8
# A standard deviation up to this is rounding noise, so the correlation is undefined.
_ZERO_VARIANCE_TOLERANCE = 1e-9
# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


class Tile(NamedTuple):
    """A correlation submatrix of ``symbols`` (rows) by ``peers`` (columns), NaN where undefined."""

    symbols: np.ndarray
    peers: np.ndarray
    n_minutes: np.ndarray
    correlation: np.ndarray


class _Moments(NamedTuple):
    """The count, means and centred sums of products over each pair's shared minutes."""

    n: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray


def _day_matrix(rows: Iterable, symbol_index: dict[str, int]) -> np.ndarray:
    """Pivot a day's levels by symbol and minute (NaN if missing), extending ``symbol_index``."""
    indexed_rows = [
        (symbol_index.setdefault(row.symbol, len(symbol_index)), row) for row in rows
    ]
    matrix = np.full((len(symbol_index), _MINUTES_PER_DAY), np.nan)
    for i, row in indexed_rows:
        matrix[i, row.minutes] = row.levels
    return matrix


def _day_moments(x: np.ndarray, y: np.ndarray) -> _Moments:
    def demean(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        present = np.isfinite(levels).astype(float)
        mean = np.nansum(levels, axis=1) / np.maximum(present.sum(axis=1), 1)
        return present, mean, np.nan_to_num(levels - mean[:, None])

    (has_x, mean_x, dx), (has_y, mean_y, dy) = demean(x), demean(y)
    n = has_x @ has_y.T
    shift_x = dx @ has_y.T / np.maximum(n, 1)
    shift_y = has_x @ dy.T / np.maximum(n, 1)
    raw_xx = (dx * dx) @ has_y.T
    raw_yy = has_x @ (dy * dy).T
    xx = raw_xx - n * shift_x**2
    yy = raw_yy - n * shift_y**2
    xy = dx @ dy.T - n * shift_x * shift_y

    # A symbol may be constant over a pair's shared minutes. Recompute those with per-pair means.
    unstable = (n > 1) & (
        (xx < _CANCELLATION_TOLERANCE * raw_xx)
        | (yy < _CANCELLATION_TOLERANCE * raw_yy)
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        columns = np.flatnonzero(unstable[row])
        shared = np.isfinite(x[row]) & np.isfinite(y[columns])
        pair_dx = demean(np.where(shared, x[row], np.nan))[2]
        pair_dy = demean(np.where(shared, y[columns], np.nan))[2]
        for sums, products in (
            (xx, pair_dx * pair_dx),
            (yy, pair_dy * pair_dy),
            (xy, pair_dx * pair_dy),
        ):
            sums[row, columns] = products.sum(axis=1)
    return _Moments(n, mean_x[:, None] + shift_x, mean_y + shift_y, xx, yy, xy)


def _merge_moments(running: _Moments, day: _Moments) -> _Moments:
    """Merge two sets of moments (Chan, Golub and LeVeque, 1979). ``day`` may add new symbols."""
    padding = [(0, new - old) for old, new in zip(running.n.shape, day.n.shape)]
    running = _Moments(*[np.pad(matrix, padding) for matrix in running])
    n = running.n + day.n
    day_fraction = day.n / np.maximum(n, 1)
    delta_x = day.mean_x - running.mean_x
    delta_y = day.mean_y - running.mean_y
    weight = running.n * day_fraction
    return _Moments(
        n,
        running.mean_x + day_fraction * delta_x,
        running.mean_y + day_fraction * delta_y,
        running.xx + day.xx + weight * delta_x * delta_x,
        running.yy + day.yy + weight * delta_y * delta_y,
        running.xy + day.xy + weight * delta_x * delta_y,
    )


def _compute_tile(
    rows: Iterable, low_block: int, high_block: int, min_minutes: int
) -> Tile:
    symbol_index, peer_index = {}, {}
    moments = _Moments(*np.zeros((len(_Moments._fields), 0, 0)))
    for _, day_rows in groupby(rows, attrgetter("day")):
        day = list(day_rows)
        x = _day_matrix((row for row in day if row.block == low_block), symbol_index)
        y = _day_matrix((row for row in day if row.block == high_block), peer_index)
        moments = _merge_moments(moments, _day_moments(x, y))
    symbols = np.array(list(symbol_index), dtype=object)
    peers = np.array(list(peer_index), dtype=object)
    has_variance = (
        np.minimum(moments.xx, moments.yy) > moments.n * _ZERO_VARIANCE_TOLERANCE**2
    )
    is_valid = (moments.n >= min_minutes) & has_variance & (symbols[:, None] != peers)
    correlation = moments.xy / np.sqrt(
        np.where(is_valid, moments.xx * moments.yy, np.nan)
    )
    return Tile(symbols, peers, moments.n.astype(np.int64), correlation)


def _block_count(daily_levels: DataFrame) -> int:
    """Choose enough blocks to bound tile size and use every task. Each replicates the levels."""
    n_symbols = daily_levels.select("symbol").distinct().count()
    blocks_for_tasks = math.ceil(
        math.sqrt(2 * get_shuffle_partitions(daily_levels.sparkSession))
    )
    blocks_for_memory = math.ceil(n_symbols / _MAX_BLOCK_SYMBOLS)
    return max(
        1, blocks_for_memory, min(blocks_for_tasks, n_symbols // _MIN_BLOCK_SYMBOLS)
    )


def reduce_tiles(
    levels: DataFrame,
    reducer: Callable[[Tile], pd.DataFrame],
    schema: str,
    min_minutes: int,
) -> DataFrame:
    """Apply ``reducer`` to each tile and return its rows. Each ordered pair is in exactly one tile.

    A pair has a correlation if its symbols differ, share ``min_minutes`` and both vary over them.
    """
    cell = struct(
        pmod("minute", lit(_MINUTES_PER_DAY)).cast("short").alias("at"), "level"
    )
    daily_levels = truncate_lineage(
        levels.groupBy("symbol", floor_div("minute", _MINUTES_PER_DAY).alias("day"))
        .agg(collect_list(cell).alias("cells"))
        .withColumns({"minutes": col("cells.at"), "levels": col("cells.level")})
        .drop("cells")
    )
    n_blocks = _block_count(daily_levels)
    n_partitions = min(
        n_blocks * (n_blocks + 1), get_shuffle_partitions(daily_levels.sparkSession)
    )

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for (low_block, high_block), tile_rows in groupby(
            rows, attrgetter("low", "high")
        ):
            tile = _compute_tile(tile_rows, low_block, high_block, min_minutes)
            if tile.correlation.size:
                yield reducer(tile)
            if tile.correlation.size and low_block != high_block:
                yield reducer(
                    Tile(tile.peers, tile.symbols, tile.n_minutes.T, tile.correlation.T)
                )

    return (
        daily_levels.withColumn("block", pmod(F.hash("symbol"), lit(n_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(n_partitions, "low", "high")
        .sortWithinPartitions("low", "high", "day")
        .mapInPandas(reduce_partition, schema)
    )
