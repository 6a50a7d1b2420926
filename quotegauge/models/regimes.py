"""Detect calm and stressed spread regimes with a two-state hidden Markov model.

Each observation is a point's log mean spread, centered on the series mean so that all series can
share one model. A series is a single Markov chain, but is stored and processed as hourly sequences.
Each sequence reduces to a 2 x 2 transfer matrix, and a scan over a series' matrices yields each
hour's forward and backward messages. The result is therefore independent of the hour boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
)

from quotegauge.functions.clock import HOUR, timestamp_to_period
from quotegauge.functions.numbers import finite_or_null
from quotegauge.operators.lookup import lookup_join
from quotegauge.session import truncate_lineage

REGIMES = ("calm", "stressed")

# Observations are clipped to this bound to limit the influence of placeholder prices.
_MAX_LOG_RATIO = 2.5
_MIN_DEVIATION = 0.05
_RUN_KEY = ["measurement", "hour"]

# Expected sufficient statistics for one EM step, keyed by name. Additive across sequences.
_Sums = dict[str, np.ndarray]


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters, indexed like ``REGIMES``. ``transitions[i, j]`` is P(next=j | current=i)."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    deviation: float


_INITIAL_MODEL = RegimeModel(
    np.array([0.7, 0.3]),
    np.array([[0.97, 0.03], [0.07, 0.93]]),
    np.array([-0.25, 0.55]),
    0.35,
)


def _positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its sequence."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _cumulative_products(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute scaled prefix products per sequence of 2 x 2 matrices stacked along the last axis.

    A doubling scan replaces the per-point loop with a logarithmic number of array operations.
    """
    products = steps.copy()
    position = _positions_in_runs(lengths)
    stride = 1
    while stride < lengths.max():
        combined = np.einsum(
            "ijt,jkt->ikt", products[..., :-stride], products[..., stride:]
        )
        same_sequence = position[stride:] >= stride
        np.divide(
            combined,
            combined.sum(axis=(0, 1)),
            out=products[..., stride:],
            where=same_sequence,
        )
        stride *= 2
    return products


def _propagate_messages(
    steps: np.ndarray, lengths: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return each step's normalized incoming message, given each sequence's initial message."""
    repeated = np.repeat(initial, lengths, axis=1)
    outgoing = np.einsum("it,ijt->jt", repeated, _cumulative_products(steps, lengths))
    incoming = np.where(
        _positions_in_runs(lengths) == 0, repeated, np.roll(outgoing, 1, axis=1)
    )
    return incoming / incoming.sum(axis=0)


def _forward_backward(
    steps: np.ndarray, lengths: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-step forward and backward messages from each sequence's boundary messages.

    ``alpha`` holds the relative probability of each regime at the previous point, given the points
    up to it. ``beta`` holds the likelihood of later points, given each regime at the last point.
    """
    backward = _propagate_messages(
        steps.transpose(1, 0, 2)[..., ::-1], lengths[::-1], beta[:, ::-1]
    )
    return _propagate_messages(steps, lengths, alpha), backward[:, ::-1]


class _HourlyMatrices:
    """A batch of hourly sequences as one matrix per point: transition times emission likelihood."""

    def __init__(self, model: RegimeModel, batch: pa.RecordBatch):
        self.batch = batch
        self.lengths = batch["levels"].value_lengths().to_numpy()
        levels = batch["levels"].flatten().to_numpy(zero_copy_only=False)
        self.seen = np.isfinite(levels)
        self.levels = np.nan_to_num(levels.clip(-_MAX_LOG_RATIO, _MAX_LOG_RATIO))
        is_first = np.repeat(
            batch["is_first"].to_numpy(zero_copy_only=False), self.lengths
        )
        self.begins = is_first & (_positions_in_runs(self.lengths) == 0)

        z = (self.levels - model.means[:, None]) / model.deviation
        log_density = np.where(self.seen, -z * z / 2 - np.log(model.deviation), 0)
        self.scale = log_density.max(axis=0)
        transitions = np.where(
            self.begins, model.start[None, :, None], model.transitions[..., None]
        )
        self.steps = transitions * np.exp(log_density - self.scale)

    def transfers(self) -> np.ndarray:
        """Return each hour's transfer matrix (the product of its steps) as a row of four values."""
        last_indices = np.cumsum(self.lengths) - 1
        return (
            _cumulative_products(self.steps, self.lengths)[..., last_indices]
            .reshape(4, -1)
            .T
        )

    def expectations(self) -> tuple[np.ndarray, _Sums]:
        """Compute per-point posteriors and sufficient statistics from hourly messages (E-step)."""
        flat_messages = (
            self.batch[name].flatten().to_numpy() for name in ("before", "after")
        )
        boundary_messages = [values.reshape(-1, 2).T for values in flat_messages]
        alpha, beta = _forward_backward(self.steps, self.lengths, *boundary_messages)
        forward_joint = alpha[:, None] * self.steps
        pair_posteriors = forward_joint * beta
        pair_posteriors /= pair_posteriors.sum(axis=(0, 1))
        posteriors = pair_posteriors.sum(axis=0)
        return posteriors, {
            "log_likelihood": (
                np.log(forward_joint.sum(axis=(0, 1))) + self.scale
            ).sum(),
            "points": posteriors @ self.seen,
            "levels": posteriors @ self.levels,
            "squares": posteriors @ self.levels**2,
            "starts": posteriors @ self.begins,
            "switches": pair_posteriors @ ~self.begins,
        }


def _with_messages(model: RegimeModel, sequences: DataFrame) -> DataFrame:
    """Add each hour's forward (``before``) and backward (``after``) message.

    Grouping by series collects only a four-value transfer matrix per hour.
    """

    def compute_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transfers = pa.array(list(_HourlyMatrices(model, batch).transfers()))
            yield batch.select(_RUN_KEY).append_column("transfer", transfers)

    def scan_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = batch["hours"]
            hours = batch["hours"].flatten()
            steps = (
                hours.field("transfer")
                .flatten()
                .to_numpy()
                .reshape(-1, 4)
                .T.reshape(2, 2, -1)
            )
            uniform = np.ones((2, len(batch)))
            alpha, beta = _forward_backward(
                steps, series.value_lengths().to_numpy(), uniform, uniform
            )
            yield pa.record_batch(
                {
                    "measurement": batch["measurement"].take(
                        series.value_parent_indices()
                    ),
                    "hour": hours.field("hour"),
                    "before": list(alpha.T),
                    "after": list(beta.T),
                }
            )

    key_schema = "measurement string, hour bigint"
    messages = (
        sequences.drop("points")
        .mapInArrow(compute_transfers, f"{key_schema}, transfer array<double>")
        .groupBy("measurement")
        .agg(sort_array(collect_list(struct("hour", "transfer"))).alias("hours"))
        .mapInArrow(
            scan_series, f"{key_schema}, before array<double>, after array<double>"
        )
    )
    return sequences.join(messages, _RUN_KEY)


def _aggregate_sufficient_stats(model: RegimeModel, sequences: DataFrame) -> _Sums:
    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, stats = _HourlyMatrices(model, batch).expectations()
            yield pa.record_batch(
                {"name": list(stats), "sums": list(map(np.ravel, stats.values()))}
            )

    with_messages = _with_messages(model, sequences).drop("points")
    partials = with_messages.mapInArrow(
        compute_partial_stats, "name string, sums array<double>"
    )
    element_sums = (
        partials.select("name", posexplode("sums")).groupBy("name", "pos").sum("col")
    )
    totals = defaultdict(list)
    for name, _, total in sorted(element_sums.collect()):
        totals[name].append(total)
    return {name: np.array(values) for name, values in totals.items()}


def _estimate_parameters(stats: _Sums) -> RegimeModel:
    # Add one pseudo-observation and pseudo-transition per regime so unobserved ones stay defined.
    means = (stats["levels"] + _INITIAL_MODEL.means) / (stats["points"] + 1)
    transition_counts = stats["switches"].reshape(2, 2) + _INITIAL_MODEL.transitions
    start_counts = stats["starts"] + _INITIAL_MODEL.start
    squared_errors = (
        stats["squares"] - 2 * means * stats["levels"] + means**2 * stats["points"]
    )
    variance = squared_errors.sum() / stats["points"].sum()
    order = np.argsort(means)
    return RegimeModel(
        (start_counts / start_counts.sum())[order],
        (transition_counts / transition_counts.sum(axis=1, keepdims=True))[
            np.ix_(order, order)
        ],
        means[order],
        float(np.sqrt(max(variance, _MIN_DEVIATION**2))),
    )


def build_hourly_sequences(points: DataFrame) -> DataFrame:
    """Return one row per series and hour, with time-ordered ``points`` and centered ``levels``.

    A mean spread that isn't positive and finite is treated as a missing observation, so its regime
    is inferred from neighboring points.
    """
    log_spread = log(finite_or_null("avg_spread"))
    point = struct("point_time", "avg_spread", log_spread.alias("log_spread"))
    hours = points.groupBy(
        "measurement", timestamp_to_period("point_time", HOUR).alias("hour")
    ).agg(sort_array(collect_list(point)).alias("points"))
    series_stats = points.groupBy("measurement").agg(
        avg(log_spread).alias("usual"),
        timestamp_to_period(F.min("point_time"), HOUR).alias("first_hour"),
    )
    joined = lookup_join(
        hours, truncate_lineage(series_stats), "measurement", salt_by="hour"
    )
    levels = transform("points", lambda x: x["log_spread"] - col("usual")).alias(
        "levels"
    )
    is_first = (col("hour") == col("first_hour")).alias("is_first")
    return truncate_lineage(joined.select(*_RUN_KEY, is_first, "points", levels))


def fit_regimes(
    sequences: DataFrame, tolerance: float = 1e-4, max_steps: int = 500
) -> RegimeModel:
    """Fit the HMM to the output of :func:`build_hourly_sequences` with Baum-Welch (EM).

    Stops when the log-likelihood per point improves by less than ``tolerance``. Raises
    ``RuntimeError`` if it does not converge within ``max_steps`` iterations.
    """
    model = _INITIAL_MODEL
    prev_log_likelihood = -np.inf
    for _ in range(max_steps):
        stats = _aggregate_sufficient_stats(model, sequences)
        n_points = np.sum(stats.get("points", 0))
        if n_points == 0:
            return model
        model = _estimate_parameters(stats)
        log_likelihood = stats["log_likelihood"].item() / n_points
        if log_likelihood - prev_log_likelihood < tolerance:
            return model
        prev_log_likelihood = log_likelihood
    raise RuntimeError(f"the regimes did not converge in {max_steps} steps")


def label_regimes(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each point with its most likely regime and that regime's one-step exit probability."""

    def compute_posteriors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["points"].flatten()
            row_indices = batch["points"].value_parent_indices()
            yield pa.record_batch(
                {
                    "measurement": batch["measurement"].take(row_indices),
                    "point_time": points.field("point_time"),
                    "avg_spread": points.field("avg_spread"),
                    "stressed_probability": _HourlyMatrices(model, batch)
                    .expectations()[0][1]
                    .clip(0, 1),
                }
            )

    point_schema = "measurement string, point_time timestamp, avg_spread double"
    with_messages = _with_messages(model, sequences)
    scored = with_messages.mapInArrow(
        compute_posteriors, f"{point_schema}, stressed_probability double"
    )
    state = (col("stressed_probability") > 0.5).cast("int")
    switch_probs = (1 - model.transitions.diagonal()).tolist()
    return scored.withColumns(
        {
            "regime": lit(list(REGIMES))[state],
            "switch_probability": lit(switch_probs)[state],
        }
    )
