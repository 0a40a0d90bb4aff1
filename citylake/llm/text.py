"""Arrow helpers shared by the document operators: bounded slices of a batch and fast word splitting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000
WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the six ASCII white-space characters."""


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer document.

    Worker processes live on after a task, so at the end the memory its slices took is given back.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """The words of several texts: a code into ``distinct`` per word, and the number of words per text."""

    codes: np.ndarray
    counts: np.ndarray
    distinct: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text, in order; null texts have none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        words = codes != empty
        sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[words], minlength=len(sizes))
        codes = codes[words]
    return Words(codes, sizes, encoded.dictionary)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - firsts, lengths)
