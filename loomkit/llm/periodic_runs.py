"""Runs of words that repeat with a period, found in compressed texts.

Re-Pair compresses the texts of a batch together: each round replaces frequent
pairs of neighbouring symbols by a new symbol, until every text is one symbol.
What a symbol stands for is the same wherever it occurs, so the runs across the
boundary of its two halves are computed once and then translated to all of its
places.  Every run crosses the boundary of the smallest symbol that holds it
whole, so the longest of the overlapping finds are exactly the runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.llm.hashing import mix
from loomkit.llm.word_stream import Words, powers, read_words
from loomkit.session import ship_package

#: A run repeats its period at least so often, and has so many words.
REPEATS = 4
FEWEST = 6
#: Bytes of text compressed together; a longer text stands alone.
SLICE_BYTES = 6_000_000
#: Possible periods tried at once.
TRIED = 2_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``n_words``, ``runs`` and
    ``collapsed``.

    Words are runs without ASCII white space, numbered from 0.  A run is a stretch of
    at least 6 words and four times its smallest period that no neighbouring word
    extends; runs are listed by start, then period.  ``collapsed`` is the text without
    the repetitions (words of a run after its first period), joined by single spaces.
    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Rows that repeat an id are handled alone.  An empty table gives an empty result."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    run = T.ArrayType(T.StructType([T.StructField(x.name, T.LongType()) for x in _RUN]))
    return rows.mapInArrow(_search, T.StructType([
        rows.schema["doc_id"], T.StructField("n_words", T.LongType()),
        T.StructField("runs", run), T.StructField("collapsed", T.StringType())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        first = 0
        while first < len(batch):
            last = max(first + 1, first + int(np.searchsorted(np.cumsum(sizes[first:]), SLICE_BYTES, side="right")))
            part = batch.slice(first, last - first)
            words = read_words(part.column("text"))
            start, length, period = runs_of(words.hashes, words.bounds)
            owner = np.searchsorted(words.bounds, start, side="right") - 1
            places = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (
                start - words.bounds[owner], length, period)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(places), runs),
                 without(words, start + period, start + length)], names=["doc_id", "n_words", "runs", "collapsed"])
            first = last


def runs_of(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts whose words are
    ``words[bounds[i]:bounds[i + 1]]``, by start, then period."""
    places, stretch = _recurring(words, bounds)
    if not len(places):
        none = np.empty(0, np.int64)
        return none, none, none
    text = np.unique(words[places], return_inverse=True)[1].astype(np.int64)
    grammar = _Grammar(text, stretch)
    symbol, offset, length, period = grammar.crossing_runs()

    first = np.searchsorted(grammar.used, symbol)
    times = np.searchsorted(grammar.used, symbol, side="right") - first
    which = np.repeat(np.arange(len(symbol)), times)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
    start = grammar.used_at[first[which] + nth] + offset[which]
    length, period = length[which], period[which]

    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    ends = np.unique(period, return_inverse=True)[1] * (len(text) + 1) + start + length
    whole = np.ones(len(ends), bool)
    whole[1:] = ends[1:] > np.maximum.accumulate(ends)[:-1]
    start, length, period = places[start[whole]], length[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def without(words: Words, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts without the words in ``first[i]:end[i]``, joined by single spaces."""
    cuts = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cuts, first, 1)
    np.add.at(cuts, end, -1)
    kept = np.flatnonzero(np.cumsum(cuts[:-1]) == 0)
    owner = np.searchsorted(words.bounds, kept, side="right") - 1
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    joints = words.ends[kept[:-1][owner[:-1] == owner[1:]]]
    data = words.data.copy()
    taken[joints], data[joints] = True, 0x20
    sizes = np.concatenate([[0], np.cumsum(taken)])[words.text_bounds]
    return pa.LargeStringArray.from_buffers(len(sizes) - 1, pa.py_buffer(sizes.astype(np.int64)),
                                            pa.py_buffer(data[taken])).cast(pa.string())


def _recurring(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in stretches where every pair of neighbours recurs, and their stretch's
    number.  In a run each pair occurs three times or more, so that no run crosses a
    rarer pair; Re-Pair would leave such a pair alone and the text apart there."""
    rarest = REPEATS - 1
    inside = np.ones(max(0, len(words) - 1), bool)
    inside[bounds[(bounds > 0) & (bounds < len(words))] - 1] = False
    pairs = np.flatnonzero(inside)
    group = np.searchsorted(bounds, pairs, side="right")
    before = None
    while len(pairs) and (before is None or len(pairs) < 0.95 * before):
        before = len(pairs)
        keys = mix(words[pairs] * np.uint64(3) + words[pairs + 1] + group.astype(np.uint64) * np.uint64(_ODD))
        bits = max(10, len(pairs).bit_length() + 2)
        slot = (keys >> np.uint64(64 - bits)).astype(np.int64)
        pairs = pairs[np.bincount(slot)[slot] >= rarest]
        group = np.cumsum(np.diff(pairs, prepend=-2) != 1)
        long = np.bincount(group)[group] >= FEWEST - 1
        pairs, group = pairs[long], group[long]
    last = np.diff(group, append=-1) != 0
    places, stretch = np.concatenate([pairs, pairs[last] + 1]), np.concatenate([group, group[last]])
    order = np.lexsort((places, stretch))
    return places[order], stretch[order]


_ODD = 0x9E3779B97F4A7C15


class _Grammar:
    """Re-Pair over all stretches at once.  Symbols below ``first`` are words; others
    have a left half, a size in words and one place where they occur.  ``used`` and
    ``used_at`` list every occurrence, sorted by symbol."""

    def __init__(self, text: np.ndarray, stretch: np.ndarray):
        self.text, self.first = text, int(text.max()) + 1
        symbols, at, size = text, np.arange(len(text)), np.ones(len(text), np.int64)
        count, used, used_at, cut, whole = self.first, [], [], [], []
        while True:
            joined = stretch[:-1] == stretch[1:]
            if not joined.any():
                break
            chosen, kind = _frequent_pairs(symbols, joined, count)
            used.append(count + kind)
            used_at.append(at[chosen])
            one = np.unique(kind, return_index=True)[1]
            cut.append(size[chosen[one]])
            symbols, size = symbols.copy(), size.copy()
            symbols[chosen] = count + kind
            size[chosen] += size[chosen + 1]
            whole.append(size[chosen[one]])
            count += len(one)
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            symbols, at, size, stretch = symbols[stay], at[stay], size[stay], stretch[stay]
        used, used_at = np.concatenate(used), np.concatenate(used_at)
        order = np.argsort(used, kind="stable")
        self.used, self.used_at = used[order], used_at[order]
        self.cut, self.size = np.concatenate(cut), np.concatenate(whole)
        self.place = self.used_at[np.searchsorted(self.used, np.arange(self.first, count))]

    def crossing_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbol, start within it, length and period of the runs that cross the
        boundary of a symbol's halves, as far as they lie within the symbol."""
        found: list[tuple[int, int, int, int]] = []
        reach: dict[tuple[int, bool], tuple[int, int]] = {}
        for rule, right, period in self._squares():
            low, middle = int(self.place[rule]), int(self.place[rule] + self.cut[rule])
            high = low + int(self.size[rule])
            begin = middle if right else middle - 2 * period
            start, end = reach.get((rule, right), (0, 0))
            if start <= begin and begin + 2 * period <= end:
                continue  # a multiple of the shorter period found before
            differ = np.flatnonzero(self.text[low:high - period] != self.text[low + period:high]) + low
            k = int(np.searchsorted(differ, begin))
            start = int(differ[k - 1]) + 1 if k else low
            end = int(differ[k]) + period if k < len(differ) else high
            if end - start < 2 * period:
                continue  # two stretches with the same hash
            reach[rule, right] = start, end
            if end - start >= max(FEWEST, REPEATS * period):
                found.append((rule + self.first, start - low, end - start, period))
        return tuple(np.array(found, np.int64).reshape(-1, 4).T)

    def _squares(self) -> Iterator[tuple[int, bool, int]]:
        """Symbol, side and period wherever a stretch and its repetition meet the
        boundary; a run of four periods has one on its longer side.  Periods rise."""
        text, up = self.text, powers(_ODD, len(self.text) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * up[:-1])])
        rules = np.flatnonzero(self.size >= FEWEST)
        middle = self.place[rules] + self.cut[rules]
        for right in (True, False):
            side = self.size[rules] - self.cut[rules] if right else self.cut[rules]
            most = np.minimum(side // 2, self.size[rules] // REPEATS)
            done = np.concatenate([[0], np.cumsum(most)])
            first = 0
            while first < len(rules):
                last = max(first + 1, int(np.searchsorted(done, done[first] + TRIED, side="right")) - 1)
                which = np.repeat(np.arange(first, last), most[first:last])
                period = np.arange(len(which)) - (done[which] - done[first]) + 1
                b = middle[which]
                same = text[b] == text[b + period] if right else text[b - 1] == text[b - 1 - period]
                which, period, b = which[same], period[same], b[same]
                a = b if right else b - 2 * period
                one, two = sums[a + period] - sums[a], sums[a + 2 * period] - sums[a + period]
                equal = one * up[period] == two
                yield from zip(rules[which[equal]].tolist(), [right] * int(equal.sum()), period[equal].tolist())
                first = last


def _frequent_pairs(symbols: np.ndarray, joined: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace, and each one's kind, numbered from 0: pairs that
    are more frequent (to a power of two) than the pairs they overlap."""
    keys = np.where(joined, symbols[:-1] * count + symbols[1:], -1)
    distinct, pair, times = np.unique(keys, return_inverse=True, return_counts=True)
    level = np.floor(np.log2(times))
    level[distinct < 0] = -1
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((mix(distinct.astype(np.uint64)), level))] = np.arange(len(distinct))
    rank = rank[pair]
    # Equal pairs in a row (one word over and over) count as a block; every second is taken.
    heads = np.flatnonzero(np.diff(rank, prepend=-1))
    sizes = np.diff(heads, append=len(rank))
    tops = np.concatenate([[-1], rank[heads], [-1]])
    best = (tops[1:-1] > tops[:-2]) & (tops[1:-1] > tops[2:]) & joined[heads]
    places = np.flatnonzero(np.repeat(best, sizes))
    places = places[(places - np.repeat(heads, sizes)[places]) % 2 == 0]
    return places, np.unique(pair[places], return_inverse=True)[1]
