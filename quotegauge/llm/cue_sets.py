"""Sums over any number of texts, of which only the set of cues that each one meets matters."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from quotegauge.session import MAX_TASK_GROUP_ROWS, truncate_lineage


class CueSets:
    """Texts counted by ``held``, the sorted positions of their cues.

    Sums are taken on the cluster. Only if the distinct sets have at most ``TASK_GROUP_ROWS``
    entries in all are they fetched, which gives the same sums without a job for each.
    """

    def __init__(self, texts: DataFrame):
        self._sets = truncate_lineage(texts.groupBy("held").count())
        n_entries = self._sets.agg(F.sum(size("held"))).first()[0] or 0
        is_small = n_entries <= MAX_TASK_GROUP_ROWS.of(texts.sparkSession)
        self._fetched = self._sets.toArrow().to_batches() if is_small else None

    def totals(
        self, values: np.ndarray, weigh: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, float]:
        """The weight of the texts that meet each cue, and that of all texts.

        ``weigh`` gives a text's weight from the sum of the ``values`` of its cues.
        """

        def add_up(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            totals = np.zeros(len(values) + 1)
            for batch in batches:
                held = batch["held"]
                sets = held.value_parent_indices().to_numpy()
                cues = held.flatten().to_numpy()
                sums = np.bincount(sets, values[cues], len(held))
                weights = batch["count"].to_numpy() * weigh(sums)
                totals += np.append(
                    np.bincount(cues, weights[sets], len(values)), weights.sum()
                )
            return totals

        def in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = add_up(batches)
            at = np.flatnonzero(totals)
            yield pa.record_batch({"at": at, "total": totals[at]})

        if self._fetched is None:
            partial = self._sets.mapInArrow(in_task, "at long, total double")
            found = partial.groupBy("at").agg(F.sum("total").alias("total")).toArrow()
            totals = np.bincount(
                found["at"].to_numpy(), found["total"].to_numpy(), len(values) + 1
            )
        else:
            totals = add_up(self._fetched)
        return totals[:-1], float(totals[-1])
