"""Approximate matching of many short patterns in a text, using q-gram filtering and banded alignment.

By the q-gram lemma, a pattern of length ``m`` that occurs with ``k`` edits retains at least ``m + 1 - q * (k + 1)``
of its q-grams, and these lie on ``k + 1`` adjacent diagonals of the alignment matrix. Only such bands are
aligned (Rasmussen, Stoye and Myers, RECOMB 2005). Texts and patterns are arrays of nonzero code points.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tillhouse.llm.batches import concat_ranges

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 21
_BANDS_AT_ONCE = 1 << 12


class PatternIndex:
    """Inverted q-gram index that matches each pattern with up to ``error_rate`` times its length in edits.

    For short patterns, the edit budget is capped so that the q-gram lemma still guarantees one shared q-gram.
    """

    def __init__(self, patterns: Sequence[np.ndarray], q: int, error_rate: float):
        self.q = q
        self.lengths = np.array([len(pattern) for pattern in patterns])
        self.budgets = np.minimum(
            (self.lengths * error_rate + 1e-9).astype(int), self.lengths // q - 1
        )
        self.needed = self.lengths + 1 - q * (self.budgets + 1)
        self.longest, self.max_edits = int(self.lengths.max()), int(self.budgets.max())
        self.patterns = np.zeros((len(patterns), self.longest), np.uint32)
        self.patterns[np.arange(self.longest) < self.lengths[:, None]] = np.concatenate(
            patterns
        )

        pattern_ids, offsets = np.nonzero(
            np.arange(self.longest) <= self.lengths[:, None] - q
        )
        self.slot_bits = min(22, len(pattern_ids).bit_length() + 4)
        slots = self._slots(self.patterns.ravel())[pattern_ids * self.longest + offsets]
        self.slot_starts = np.append(
            0, np.bincount(slots, minlength=1 << self.slot_bits).cumsum()
        ).astype(np.int32)
        self.slot_used = np.diff(self.slot_starts) > 0
        # Adding a text position to a posting gives the pattern id in the high 32 bits and the diagonal in the low 32.
        self.postings = ((pattern_ids << 32) + self.longest - offsets)[
            np.argsort(slots)
        ]

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash slot of each q-gram. Collisions only add false positives, so the filter stays lossless."""
        n_qgrams = max(0, len(code_points) - self.q + 1)
        hashes = np.zeros(n_qgrams, np.uint32)
        for shift in range(self.q):
            hashes += code_points[shift : shift + n_qgrams]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (32 - self.slot_bits)).astype(np.intp)

    def _bands(self, text: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield candidate bands as (pattern id, lowest diagonal) rows for matches starting in ``start`` to ``end``."""
        slots = self._slots(text[start : end + self.longest + self.max_edits])
        positions = np.flatnonzero(self.slot_used.take(slots))
        slots = slots.take(positions)
        posting_starts = self.slot_starts.take(slots)
        counts = self.slot_starts.take(slots + 1) - posting_starts
        if counts.sum() > _HITS_AT_ONCE and end - start > self.longest:
            yield from self._bands(text, start, (start + end) // 2)
            yield from self._bands(text, (start + end) // 2, end)
            return
        hits = self.postings.take(concat_ranges(posting_starts, counts)) + np.repeat(
            positions, counts
        )
        hits.sort()

        # Each hit starts a candidate band. Prefilter with the loosest threshold, then apply per-pattern thresholds.
        lookahead_hits = hits[self.needed.min() - 1 :]
        candidates = np.flatnonzero(
            lookahead_hits - hits[: len(lookahead_hits)] <= self.max_edits
        )
        pattern_ids = hits[candidates] >> 32
        shared_counts = (
            np.searchsorted(hits, hits[candidates] + self.budgets[pattern_ids], "right")
            - candidates
        )
        filtered_hits = hits[candidates[shared_counts >= self.needed[pattern_ids]]]
        bands = np.unique(
            filtered_hits - (filtered_hits & 0xFFFFFFFF) % (self.max_edits + 1)
        )
        yield np.stack(
            [bands >> 32, (bands & 0xFFFFFFFF) + start - self.longest - self.max_edits],
            axis=1,
        )

    def _align(
        self, text: np.ndarray, pattern_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute edit distances row by row, vectorized over bands. A match may start and end anywhere in its band."""
        width = 3 * self.max_edits + 1
        positions = diagonals + np.arange(self.longest + width)[:, None]
        region = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            0,
        )
        pattern_chars = self.patterns[pattern_ids].T
        lengths = self.lengths[pattern_ids]
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(pattern_ids)), np.int32)
        final_costs = costs.copy()
        for row in range(self.longest):
            prev_costs = costs
            costs = prev_costs + (region[row : row + width] != pattern_chars[row])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            costs = np.minimum.accumulate(costs - band_offsets, axis=0) + band_offsets
            np.copyto(final_costs, costs, where=lengths == row + 1)
        edits = final_costs.min(axis=0)
        end = diagonals + lengths + final_costs.argmin(axis=0)
        return np.stack([pattern_ids, end, edits], axis=1)[
            edits <= self.budgets[pattern_ids]
        ]

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (pattern id, end position, edit distance) rows for each band's best match within the edit budget."""
        pending_bands = np.empty((0, 2), np.int64)
        for start in range(0, len(text), _TEXT_AT_ONCE):
            for bands in self._bands(
                text, start, min(start + _TEXT_AT_ONCE, len(text))
            ):
                pending_bands = np.concatenate([pending_bands, bands])
                while len(pending_bands) >= _BANDS_AT_ONCE:
                    yield self._align(text, *pending_bands[:_BANDS_AT_ONCE].T)
                    pending_bands = pending_bands[_BANDS_AT_ONCE:]
        if len(pending_bands):
            yield self._align(text, *pending_bands.T)
