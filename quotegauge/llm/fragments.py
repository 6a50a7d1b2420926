"""Split texts into anchored fragments so duplicate windows can be grouped without a global sort.

A window is a fixed-length substring that is checked for duplicates. Its anchor is a substring
chosen only by the window's content (the mod-minimizer of Groot Koerkamp and Pibiri, WABI 2024), so
identical windows have the same anchor at the same offset. A fragment is a run of consecutive
windows that share an anchor, and is much smaller than those windows stored individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotegauge.llm.arrays import change_mask, chunk_slices, concat_ranges, find_runs
from quotegauge.llm.suffix_sort import sort_suffixes

_NGRAM_BYTES = 7
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Together these limits keep block offsets and fragment column indices below 2 ** 16.
_BLOCK_WINDOWS = 60_000
_MAX_WINDOW_BYTES = 1_000
_SORT_BATCH_SIZE = 32_768

SPAN = np.dtype(
    [("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    words = np.zeros((len(rows), -(-rows.shape[1] // 8)), np.uint64)
    words.view(np.uint8)[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for word in words.T:
        hashes = (hashes ^ word) * np.uint64(_HASH_MULTIPLIER)
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


@dataclass(frozen=True)
class Fragmenter:
    """Builds and compares fragments for windows of ``length`` bytes.

    A fragment's ``text`` has its anchor at a fixed column and is zero-padded outside its windows.
    Its ``n_windows`` windows begin at column ``first``, which is byte offset ``start`` in the
    document. In periodic text, one record represents several consecutive ``copies``.
    """

    length: int

    def __post_init__(self):
        if not _NGRAM_BYTES + 2 <= self.length <= _MAX_WINDOW_BYTES:
            raise ValueError(
                f"the length must be from {_NGRAM_BYTES + 2} to {_MAX_WINDOW_BYTES}"
            )

    @property
    def max_windows(self) -> int:
        return (self.length - _NGRAM_BYTES) // 2 + 1

    @property
    def width(self) -> int:
        return self.length + self.max_windows - 1

    @property
    def record(self) -> np.dtype:
        source_fields = [
            ("doc_id", "<i8"),
            ("version", "<i8"),
            ("start", "<i4"),
            ("copies", "<u2"),
        ]
        window_fields = [
            ("first", "<u2"),
            ("n_windows", "<u2"),
            ("text", "u1", self.width),
        ]
        return np.dtype(source_fields + window_fields)

    def cut(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        versions: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield fragments of concatenated texts block by block. Each window is in one fragment."""
        margin = self.max_windows - 1
        padded = np.pad(data, (margin, self.width))
        anchor_contexts = sliding_window_view(padded, self.width)
        suffix_masks = np.triu(np.full((self.width + 1, self.width), 255, np.uint8))
        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries = np.union1d(offsets, start_limits)
        for low in range(0, len(data), _BLOCK_WINDOWS):
            high = min(low + _BLOCK_WINDOWS, len(data))
            anchors = self._anchors(padded[margin + low : margin + high + self.length])
            is_start = change_mask(anchors)
            is_start[
                boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
            ] = True
            starts, n_windows = find_runs(is_start)
            doc_idx = np.searchsorted(offsets, starts + low, side="right") - 1
            in_bounds = starts + low < start_limits[doc_idx]
            starts = starts[in_bounds]
            n_windows = n_windows[in_bounds]
            doc_idx = doc_idx[in_bounds]
            anchors = anchors[starts].astype(np.int64)
            first = margin - (anchors - starts)
            end = first + n_windows + self.length - 1

            fragments = np.empty(len(starts), self.record)
            fragments["doc_id"], fragments["version"] = (
                doc_ids[doc_idx],
                versions[doc_idx],
            )
            fragments["start"], fragments["copies"] = starts + low - offsets[doc_idx], 1
            fragments["first"], fragments["n_windows"] = first, n_windows
            byte_mask = suffix_masks.take(first, axis=0) ^ suffix_masks.take(
                end, axis=0
            )
            fragments["text"] = anchor_contexts[anchors + low] & byte_mask
            yield _merge_duplicate_fragments(
                fragments, change_mask(doc_idx, first, n_windows)
            )

    def anchor_keys(self, fragments: np.ndarray) -> np.ndarray:
        return _hash_rows(fragments["text"][:, self.max_windows - 1 : self.length])

    def single_windows(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode fragments into one record per window, keyed by a hash of the full window."""
        period = fragments["n_windows"].astype(np.int64)
        counts = period * fragments["copies"]
        exploded = np.repeat(fragments, counts)
        offsets = concat_ranges(0, counts)
        exploded["start"] += offsets
        exploded["first"] += (offsets % np.repeat(period, counts)).astype(np.uint16)
        exploded["n_windows"] = exploded["copies"] = 1
        windows = sliding_window_view(exploded["text"], self.length, axis=1)
        return exploded, _hash_rows(
            windows[np.arange(len(exploded)), exploded["first"]]
        )

    def sift(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans that duplicate text from a lower ``doc_id``, and the fragments to keep.

        A fragment whose windows are all duplicates can't contain a first occurrence and is dropped.
        Any subset of a corpus can therefore be filtered on its own, and the remaining fragments
        filtered again together with other subsets.
        """
        keys = self.anchor_keys(fragments)
        order = np.argsort(keys)
        starts, sizes = find_runs(change_mask(keys[order]))
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        spans = [np.zeros(0, SPAN)]
        keep_mask = np.ones(len(fragments), bool)
        for batch in chunk_slices(sizes, _SORT_BATCH_SIZE):
            rows = order[concat_ranges(starts[batch], sizes[batch])]
            candidates = fragments.take(rows)
            is_duplicate = self._repeated_windows(candidates, sizes[batch])
            keep_mask[rows] = is_duplicate.sum(axis=1) < candidates["n_windows"]
            spans.append(self._spans(candidates, is_duplicate))
        return np.concatenate(spans), fragments.compress(keep_mask)

    def _anchors(self, block: np.ndarray) -> np.ndarray:
        """Return the start offset of the anchor for each window in the block."""
        n_windows = len(block) - self.length
        n_ngrams = self.length - _NGRAM_BYTES + 1
        ngrams = np.ndarray(n_windows + n_ngrams - 1, "<u8", block, strides=(1,))
        # The multiplier's low byte is zero, which discards the eighth byte of each read.
        hashes = (
            ngrams * np.uint64((_HASH_MULTIPLIER << 8) % 2**64) >> np.uint64(48)
        ).astype(np.uint32)
        rolling_min = hashes << np.uint32(16) | np.arange(len(hashes), dtype=np.uint32)
        covered = 1
        while step := min(covered, n_ngrams - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered += step
        position = rolling_min.astype(np.uint16)
        period = np.uint16(self.max_windows)
        return (
            position
            - (position - np.arange(n_windows, dtype=np.uint16) >= period) * period
        )

    def _repeated_windows(
        self, fragments: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a (fragment, start column) mask of windows that also occur in a lower ``doc_id``.

        Two windows are equal if the longest common prefix (LCP) is long enough both for the
        suffixes at their anchors and for the reversed text before them. Each condition holds over
        a contiguous run of a suffix array.
        """
        margin = self.max_windows - 1
        text = fragments["text"]
        right_order, right_lcp = sort_suffixes(text[:, margin:], group_sizes)
        left_order, left_lcp = sort_suffixes(text[:, margin - 1 :: -1], group_sizes)
        right_rank = np.argsort(right_order)
        left_rank = np.argsort(left_order)
        doc_ids = fragments["doc_id"].copy()
        first = fragments["first"].copy()
        stop = first + fragments["n_windows"]
        is_duplicate = np.zeros((len(fragments), self.max_windows), bool)
        for column in range(self.max_windows):
            rows = np.flatnonzero((first <= column) & (column < stop))
            left_length = margin - column
            right_run = np.cumsum(right_lcp < self.length - left_length)[
                right_rank[rows]
            ]
            left_run = np.cumsum(left_lcp < left_length)[left_rank[rows]]
            window_keys = right_run << 32 | left_run
            order = np.argsort(window_keys, kind="stable")
            starts, sizes = find_runs(change_mask(window_keys[order]))
            ids = doc_ids[rows := rows[order]]
            is_duplicate[rows, column] = ids > np.repeat(
                np.minimum.reduceat(ids, starts), sizes
            )
        return is_duplicate

    def _spans(self, fragments: np.ndarray, is_duplicate: np.ndarray) -> np.ndarray:
        """Return the byte span covered by each run of duplicate windows."""
        rows, columns = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        rows = rows[::2]
        run_starts = columns[::2]
        run_lengths = columns[1::2] - columns[::2]
        period = fragments["n_windows"][rows].astype(np.int64)
        copies = fragments["copies"][rows].astype(np.int64)
        start = fragments["start"][rows] + run_starts - fragments["first"][rows]
        covers_fragment = run_lengths == period
        run_lengths[covers_fragment] *= copies[covers_fragment]
        copies[covers_fragment] = 1
        run_idx = np.repeat(np.arange(len(rows)), copies)
        spans = np.empty(len(run_idx), SPAN)
        for name in ("doc_id", "version"):
            spans[name] = fragments[name][rows[run_idx]]
        spans["start"] = start[run_idx] + concat_ranges(0, copies) * period[run_idx]
        spans["end"] = spans["start"] + run_lengths[run_idx] + self.length - 1
        return spans


def _merge_duplicate_fragments(
    fragments: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Merge consecutive fragments with identical text; ``is_start`` flags known run starts."""
    rows = np.flatnonzero(~is_start)
    is_start[rows] = (fragments["text"][rows] != fragments["text"][rows - 1]).any(
        axis=1
    )
    starts, copies = find_runs(is_start)
    merged = fragments.take(starts)
    merged["copies"] = copies
    return merged


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort each document's spans and merge those that overlap or are adjacent."""
    spans = spans.take(np.lexsort((spans["start"], spans["version"], spans["doc_id"])))
    doc_offset = np.cumsum(change_mask(spans["doc_id"], spans["version"])) << 32
    max_end = np.maximum.accumulate(doc_offset + spans["end"])
    run_starts, run_lengths = find_runs(
        doc_offset + spans["start"] > np.append(-1, max_end)[:-1]
    )
    merged = spans.take(run_starts)
    merged["end"] = (max_end - doc_offset)[run_starts + run_lengths - 1]
    return merged
