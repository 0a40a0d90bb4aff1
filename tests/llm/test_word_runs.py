"""Runs of repeated words against a search of all periods and starts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citylake.llm.text import split_words
from citylake.llm.word_runs import find_word_runs, first_periods, repeated_runs, text_runs


def all_runs(words, least=6, repeats=4):
    """Every maximal stretch with a period, by trying each period; only the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(max_examples=300, deadline=None)
def test_automaton_finds_all_runs(words):
    assert sorted(repeated_runs(words)) == all_runs(words)
    assert sorted(repeated_runs(words, least=2, repeats=2)) == all_runs(words, 2, 2)


def made_up_texts(seed: int) -> list[str]:
    """Random words with repeated stretches of many periods, some next to each other or inside one another."""
    rng = random.Random(seed)
    texts = ["", None, "one", " \n "]
    for _ in range(25):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += [f"w{rng.randrange(rng.choice([3, 40]))}" for _ in range(rng.randrange(30))]
            unit = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 40))]
            words += (unit * 9)[: int(len(unit) * rng.uniform(1, 9))]
        texts.append("  ".join(words))
    return texts


@pytest.mark.parametrize("seed", range(8))
def test_runs_of_many_texts(seed):
    texts = made_up_texts(seed)
    words = split_words(pa.array(texts, pa.string()))
    runs = text_runs(words)
    collapsed = first_periods(words, runs).to_pylist()
    for text, found, rest in zip(texts, runs, collapsed):
        own = (text or "").split()
        assert found == sorted(all_runs(own), key=lambda r: (r[0], r[2]))
        dropped = {i for s, n, p in found for i in range(s + p, s + n)}
        assert rest == " ".join(w for i, w in enumerate(own) if i not in dropped)


def test_one_long_run():
    words = split_words(pa.array(["start " + "a b c " * 40_000]))
    assert text_runs(words) == [[(1, 120_000, 3)]]


def test_table_keeps_rows_and_columns(docs, no_docs):
    found = find_word_runs(docs)
    assert found.columns == [*docs.columns, "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in rows if r["runs"]} == {10: [(0, 300, 1)]}
    assert {r["collapsed"] for r in rows if r["doc_id"] in (4, 5, 6)} == {""}
    assert find_word_runs(no_docs).count() == 0
