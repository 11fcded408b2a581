"""Secret scans: all rules run as one automaton in a single pass over the bytes.

The automaton tells where a match of some rule ends.  Only the stretch around
such a place, between two bytes that no match can contain, is then read by the
rule itself for the exact span."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.automaton import Automaton
from loomkit.llm.frames import slices
from loomkit.session import ship_package


class Rule(NamedTuple):
    """A kind of secret: its pattern, whether letters match in either case, and
    the least length of a group (0: the whole match).  Shorter matches are dropped."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 0


#: Credentials assigned to a name, access key ids and long hex keys.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         any_case=True, group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)
#: Tokens with a published prefix, and private key headers.
MORE_RULES = (
    Rule("github", r"gh[opsru]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)


class Scanner:
    """Finds the leftmost, non-overlapping matches of every rule."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.automaton = Automaton([(r.pattern, r.any_case) for r in rules])
        self.exact = [re.compile(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Per text its (start, rule number, end) in order, counted in code points."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        raw = [t.encode() for t in texts]
        joined = b"\n".join(raw)
        data = np.frombuffer(joined, np.uint8)
        hits = self.automaton.scan(data)
        ends = np.flatnonzero(hits)
        if not len(ends):
            return found
        heads = np.cumsum([0, *(len(r) + 1 for r in raw)])
        walls = np.flatnonzero(self.automaton.resets[data])
        wall = np.searchsorted(walls, ends)
        for w in np.unique(wall):
            low = int(walls[w - 1]) + 1 if w else 0
            high = int(walls[w]) if w < len(walls) else len(data)
            kinds = int(np.bitwise_or.reduce(hits[low:high]))
            doc = int(np.searchsorted(heads, low, "right")) - 1
            for k, rule in enumerate(self.rules):
                if kinds >> k & 1:
                    found[doc] += [(m.start(), k, m.end()) for m in self.exact[k].finditer(joined, low, high)
                                   if m.end(rule.group) - m.start(rule.group) >= rule.least]
        for doc, spans in enumerate(found):
            if spans:
                points = np.concatenate([[0], np.cumsum((data[heads[doc]:heads[doc] + len(raw[doc])] & 0xC0) != 0x80)])
                found[doc] = sorted((int(points[s - heads[doc]]), k, int(points[e - heads[doc]])) for s, k, e in spans)
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) by start and then
    in the rules' order, for every row of ``docs``; ends are exclusive and
    positions are code points.  Null and empty texts have no spans."""
    spark = docs.sparkSession
    ship_package(spark)
    if b"\n"[0] not in np.flatnonzero(Scanner(rules).automaton.resets):
        raise ValueError("a rule matches across lines")
    names = [r.kind for r in rules]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(rules)
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in slices(texts):
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[start:end].array,
                    "spans": [[{"kind": names[k], "start": s, "end": e} for s, k, e in spans]
                              for spans in scanner.find(texts[start:end])]})

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInPandas(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
