"""Stretches of a text that repeat themselves: every maximal run of words with a short period, found by a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citylake.llm.text import Words, split_words, text_slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
GRAM = 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of every state, and the state of each prefix; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    lengths, links, prefixes = [0], [-1], []
    last = 0
    for word in words:
        new = len(lengths)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            target = steps[state][word]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(lengths)
                steps.append(steps[target].copy())
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = links[new] = copy
                while state >= 0 and steps[state].get(word) == target:
                    steps[state][word] = copy
                    state = links[state]
        prefixes.append(new)
        last = new
    return lengths, links, prefixes


def path_heads(lengths: list[int], links: list[int]) -> list[int]:
    """The topmost state of the heavy path that each state of the suffix-link tree lies on."""
    order = np.argsort(lengths, kind="stable").tolist()
    sizes = [1] * len(lengths)
    heavy = [0] * len(lengths)
    for state in reversed(order[1:]):
        parent = links[state]
        sizes[parent] += sizes[state]
        if not heavy[parent] or sizes[state] > sizes[heavy[parent]]:
            heavy[parent] = state
    heads = list(range(len(lengths)))
    for state in order:
        if heavy[state]:
            heads[heavy[state]] = heads[state]
    return heads


def repeated_runs(words: list[int], least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run of ``repeats`` periods or more, and of ``least`` words or more.

    Every appended word makes the path from its prefix to the root the latest
    occurrence, as the access of a link-cut tree does. The path's states carry the
    place where they occurred last, in segments of one place each. A segment of
    strings up to length L that ended d words earlier means that the last L + d
    words repeat with period d; with L >= d they hold a square, and its run grows
    while further words continue it. Segments are kept as stacks along the heavy
    paths of the finished tree, so nothing has to be rotated.
    """
    lengths, links, prefixes = suffix_automaton(words)
    heads = path_heads(lengths, links)
    segments: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        deeper = -1
        while state > 0:
            head, upto = heads[state], lengths[state]
            stack = segments.setdefault(head, [])
            top = stack[-1][1] if stack else deeper
            bottom = 0
            while stack and bottom < upto:
                bottom, seen = stack[-1]
                period, common = place - seen, min(bottom, upto)
                if seen != deeper and common >= (repeats - 1) * period and common + period >= least:
                    ends[seen - common + 1, period] = place
                if bottom <= upto:
                    stack.pop()
            stack.append((upto, place))
            deeper, state = top, links[head]
    return [(start, end - start + 1, period) for (start, period), end in ends.items()]


def candidate_stretches(words: Words, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[tuple[int, int]]:
    """Stretches of word numbers that contain every run whole, with the words beside it; most texts have none.

    In a run of period q, each group of three words after the first period occurred at
    most q words before. So a run shows as a long enough stretch of near repeats, looked
    for in bands of periods.
    """
    codes, owners = words.codes.astype(np.int64), words.owners
    ends = np.cumsum(words.counts)
    firsts = ends - words.counts
    if len(codes) < least:
        return []
    base = len(words.distinct) + 1
    grams = (codes[:-2] * base + codes[1:-1]) * base + codes[2:]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    at, before = order[1:][same] + GRAM - 1, order[:-1][same]
    inside = (owners[at] == owners[before]) & (at - GRAM + 1 >= firsts[owners[at]])
    at, gaps = at[inside], (at - GRAM + 1 - before)[inside]
    near = np.argsort(at)
    at, gaps = at[near], gaps[near]
    found, shortest = [], 1
    while len(at) and shortest * repeats <= words.counts.max():
        longest = shortest * 4 // 3 + 1
        close = at[gaps <= longest]
        breaks = np.flatnonzero(np.diff(close, prepend=-2) != 1)
        sizes = np.diff(breaks, append=len(close))
        long = sizes >= max(1, max(least, repeats * shortest) - shortest - GRAM + 1)
        for start, size in zip(close[breaks[long]].tolist(), sizes[long].tolist()):
            owner = owners[start]
            found.append((max(int(firsts[owner]), start - longest - GRAM), min(int(ends[owner]), start + size + 1)))
        shortest = longest + 1
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1] and owners[start] == owners[merged[-1][0]]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def text_runs(words: Words, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and then period; starts count words from 0."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words.counts]
    firsts = np.cumsum(words.counts) - words.counts
    for start, end in candidate_stretches(words, least, repeats):
        owner = int(np.searchsorted(firsts, start, side="right")) - 1
        while words.counts[owner] == 0:
            owner -= 1
        shift = start - int(firsts[owner])
        runs[owner] += [(shift + s, n, p) for s, n, p in repeated_runs(words.codes[start:end].tolist(), least, repeats)]
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def first_periods(words: Words, runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    """Each text's words joined by single spaces, without those that lie behind the first period of a run."""
    firsts = np.cumsum(words.counts) - words.counts
    changes = np.zeros(len(words.codes) + 1, np.int64)
    for first, found in zip(firsts.tolist(), runs):
        for start, length, period in found:
            changes[first + start + period] += 1
            changes[first + start + length] -= 1
    kept = np.cumsum(changes[:-1]) == 0
    sizes = np.bincount(words.owners[kept], minlength=len(words.counts))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words.distinct.take(pa.array(words.codes[kept]))), " ")


def find_word_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Add ``runs`` (start, length, period in words) of each whole ``text``, and ``collapsed``, the text with one period of each.

    A run is a stretch of words that repeats with a period, at least ``repeats`` times
    and over at least ``least`` words, and that no neighbouring word continues. Null and
    empty texts have none and collapse to an empty text. Columns of these two names are
    replaced; all others are kept, repeated rows included.
    """
    docs = docs.drop("runs", "collapsed")
    names = [*docs.columns, "runs", "collapsed"]
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch["text"])
            runs = text_runs(words, least, repeats)
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
            yield pa.record_batch([*batch.columns, pa.array(rows, kind), first_periods(words, runs)], names=names)

    return docs.mapInArrow(search, ", ".join([*[f"`{c}` {t}" for c, t in docs.dtypes], f"runs {RUNS}", "collapsed string"]))
