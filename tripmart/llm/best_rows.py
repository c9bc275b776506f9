"""The best few rows found so far for each of many queries, kept by a task while it reads its rows."""

from __future__ import annotations

import numpy as np

#: No score: below all others, and so is its negative above them.
NONE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max


class BestRows:
    """For each query the ``k`` highest integer scores with their ids; of equal scores the smaller id comes first."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), NO_ID)

    def take(self, queries: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take over candidates of some queries: ``scores`` and ``fits`` by query and row, ``ids`` ascending by row."""
        some = fits.any(1)
        scores, fits, queries, rows = scores[some], fits[some], queries[some], len(ids)
        ranked = np.where(fits, scores * rows + np.arange(rows - 1, -1, -1), NONE)
        if rows > self.k:
            ranked = -np.partition(-ranked, self.k - 1, axis=1)[:, : self.k]
        found = ranked != NONE
        scores = np.concatenate([self.scores[queries], np.where(found, ranked // rows, NONE)], 1)
        ids = np.concatenate([self.ids[queries], np.where(found, ids[rows - 1 - ranked % rows], NO_ID)], 1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, best, 1)
        self.ids[queries] = np.take_along_axis(ids, best, 1)

    def least(self, queries: np.ndarray) -> np.ndarray:
        """The score that a further row must at least have; ``NONE`` while fewer than ``k`` rows are known."""
        return self.scores[queries, -1]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All rows kept, as positions of their queries, ids and scores."""
        query, place = np.nonzero(self.scores != NONE)
        return query, self.ids[query, place], self.scores[query, place]
