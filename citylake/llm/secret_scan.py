"""Secrets in documents: all rules run as one automaton over the bytes, exact spans where it finds something."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citylake.llm.automaton import Automaton, compile_patterns, search_segments
from citylake.llm.text import text_slices


class Rule(NamedTuple):
    """A secret is ``lead`` followed by a run of at least ``least`` characters of ``body``."""

    kind: str
    lead: str
    body: str
    least: int

    @property
    def search(self) -> str:
        """What the automaton looks for: a lead is telling enough, so only a rule without one counts its run there.

        Counting runs behind every lead, which may itself stand in a run, would multiply the states.
        """
        return f"{self.lead}{self.body}" if self.lead else f"{self.body}{{{self.least}}}"

    @property
    def exact(self) -> re.Pattern[bytes]:
        return re.compile(f"{self.lead}({self.body}+)".encode())


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=\\-]", 12),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
    Rule("github", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("google", "AIza", "[A-Za-z0-9_\\-]", 35),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9\\-]", 10),
)
"""Assigned passwords and keys, cloud access keys, long hexadecimal runs, and token forms that services publish."""

SPANS = "array<struct<kind:string,start:int,end:int>>"
MASK = "[secret]"


@cache
def compiled(rules: tuple[Rule, ...]) -> Automaton:
    return compile_patterns([r.search for r in rules])


def find_spans(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, str, int]]]:
    """(start, kind, end) of every secret of each text, in code points, ordered by start and then by rule.

    The bytes that lead the automaton back to its start from anywhere cannot be
    part of a secret. They cut the texts into segments that are scanned side by
    side. The automaton tells the rule and the place of each find; the rule's
    expression then measures the secret there, and runs that are too short are dropped.
    """
    automaton = compiled(rules)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    stop = int(np.flatnonzero(automaton.resets)[0])
    raw = pc.fill_null(texts, "").cast(pa.binary())
    data = np.frombuffer(bytes([stop]).join(raw.to_pylist()), np.uint8)
    sizes = pc.binary_length(raw).to_numpy() + 1
    doc_starts = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(automaton.resets[data])
    starts = np.concatenate([[0], cuts + 1])
    lengths = np.concatenate([cuts, [len(data)]]) - starts
    long = lengths >= min(r.least for r in rules)
    starts, lengths = starts[long], lengths[long]
    segments, places, named = search_segments(automaton, data, starts, lengths)
    if not len(segments):
        return found
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owners = np.searchsorted(doc_starts, starts, side="right") - 1
    for number, rule in enumerate(rules):
        own = np.flatnonzero(named >> number & 1)
        current, upto = -1, 0
        for segment, place in zip(segments[own].tolist(), places[own].tolist()):
            start = int(starts[segment])
            if segment != current:
                current, upto, text = segment, 0, data[start : start + int(lengths[segment])].tobytes()
            if place <= upto:
                continue  # inside the last secret
            match = rule.exact.search(text, upto)
            while match and match.end() < place:  # too short for the rule
                match = rule.exact.search(text, match.end())
            if match is None:
                continue
            upto = match.end()
            if len(match[1]) >= rule.least:
                owner = int(owners[segment])
                base = characters[doc_starts[owner]]
                a, b = (int(characters[start + x] - base) for x in match.span())
                found[owner].append((a, number, b))
    return [[(a, rules[k].kind, b) for a, k, b in sorted(spans)] for spans in found]


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, the spans (kind, start, end in code points, end exclusive) found in each whole ``text``.

    Null and empty texts have none. A column named ``secrets`` is replaced; all others are kept.
    """
    docs = docs.drop("secrets")
    names = [*docs.columns, "secrets"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [[{"kind": k, "start": a, "end": b} for a, k, b in s] for s in find_spans(batch["text"], rules)]
            yield pa.record_batch([*batch.columns, pa.array(spans, kind)], names=names)

    return docs.mapInArrow(scan, ", ".join([*[f"`{c}` {t}" for c, t in docs.dtypes], f"secrets {SPANS}"]))


def masked(text: str, spans: list[tuple[int, str, int]]) -> str:
    """``text`` with a mark for each secret; overlapping ones share it."""
    parts, upto = [], 0
    for start, _, end in spans:
        if start >= upto:
            parts += [text[upto:start], MASK]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same documents with every secret in ``text`` replaced by a mark. All columns are kept, and null texts stay null."""

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, found = batch["text"], find_spans(batch["text"], rules)
            held = [i for i, spans in enumerate(found) if spans]
            new = [masked(text, found[i]) for i, text in zip(held, texts.take(pa.array(held, pa.int64())).to_pylist())]
            here = np.zeros(len(found), bool)
            here[held] = True
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pc.replace_with_mask(texts, pa.array(here), pa.array(new, texts.type)))

    return docs.mapInArrow(hide, docs.schema)
