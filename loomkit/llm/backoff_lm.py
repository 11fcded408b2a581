"""Language-model scores by a weighted backoff automaton.

The model smooths every n-gram with its shorter ending:
p(w | h) = (c(h w) + PULL * p(w | h')) / (c(h) + PULL), where h' is h without its
first word; single tokens get ``ADDED`` extra.  As an automaton each context h is a
state, each n-gram seen in training an arc with its probability, and a failure arc
leads from h to h' at the cost PULL / (c(h) + PULL).  One walk from left to right
carries the state along and adds up the log-probabilities.

The counts of a large corpus fit no single machine.  So documents are dealt to
shelves.  Each shelf asks for the corpus counts of its own distinct n-grams, which
are added up by ranges of keys, and builds the part of the automaton that its texts
can reach.  Nothing is pruned: the scores are those of the whole model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.llm.hashing import mix
from loomkit.llm.word_stream import read_words
from loomkit.session import ship_package

#: Added to every token's count, and to that of one unknown token.
ADDED = 0.1
#: Observations that a context's shorter ending counts for.
PULL = 4.0
#: Bytes of text on a shelf.
SHELF_BYTES = 6_000_000
#: Walks that a shelf's texts are cut into, so that a step handles many at once.
LANES = 8192
#: Stands for the end of a text.
END = np.uint64(0xA0761D6478BD642F)
_TURN = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Model:
    """What every shelf must know: n-gram length, training tokens, distinct ones."""

    order: int
    tokens: int
    distinct: int


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``trains``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``
    (log10 probabilities of the text under single tokens and under ``order``-grams).

    Tokens are words (runs without ASCII white space, A-Z lower-cased) and one end.
    The model learns from all rows for which ``trains`` is true (null: false).  Null,
    empty and blank texts consist of their end.  Repeated rows count each time.
    Without rows to learn from, every token is unknown.  An empty table gives an empty
    result."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trains"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    shelves = 1 + int(size) // SHELF_BYTES
    model = _vocabulary(texts, shelves, order)

    dealt = texts.withColumn("shelf", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shelves)).cast("int")
                             ).repartition(shelves, "shelf")
    asked = dealt.groupBy("shelf").applyInArrow(
        _asker(order, shelves), "range int, shelf int, keys binary, counts binary")
    told = asked.groupBy("range").applyInArrow(_add_up, "shelf int, range int, counts binary")
    result = T.StructType([texts.schema["doc_id"], T.StructField("trains", T.BooleanType()),
                           *[T.StructField(x, T.LongType()) for x in ("n_tokens", "n_known", "train_tokens")],
                           *[T.StructField(x, T.DoubleType()) for x in ("base_score", "score")]])
    return dealt.groupBy("shelf").cogroup(told.groupBy("shelf")).applyInArrow(_scorer(model), result)


class Grams:
    """All n-grams of some texts: ``keys[k]`` has one 64-bit key for each token, that of
    the k + 1 tokens up to it, and ``whole[k]`` tells where the text has so many."""

    def __init__(self, texts: pa.ChunkedArray, order: int):
        words = read_words(texts, lower=True)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.tokens = np.insert(words.hashes, words.bounds[1:], END)
        nth = np.arange(len(self.tokens)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.keys, self.whole = [mix(self.tokens)], [nth >= 0]
        for k in range(1, order):
            before = np.concatenate([np.zeros(1, np.uint64), self.keys[-1][:-1]])
            self.keys.append(mix(before * _TURN + self.tokens))
            self.whole.append(nth >= k)


def pack(values: np.ndarray) -> bytes:
    """64-bit integers byte by byte, all lowest bytes first, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _packets(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int]]:
    """Range, start and end of the sorted ``keys`` that fall into each range."""
    which = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    heads = np.flatnonzero(np.diff(which, prepend=-1))
    yield from zip(which[heads].tolist(), heads.tolist(), np.append(heads[1:], len(keys)).tolist())


def _vocabulary(texts: DataFrame, ranges: int, order: int) -> Model:
    """Counts the training tokens and the distinct ones."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = Grams(batch.column("text"), 1)
            keys = np.unique(grams.keys[0])
            parts = list(_packets(keys, ranges))
            steps = [pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts]
            counts = [len(grams.tokens)] + [0] * (len(parts) - 1)
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array([r for r, _, _ in parts], pa.int32()), pa.array(steps, pa.binary()),
                                                  pa.array(counts, pa.int64())], names=["range", "keys", "tokens"])

    def distinct(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in table.column("keys").to_pylist()]
        return pa.table({"tokens": pa.array([sum(table.column("tokens").to_pylist())], pa.int64()),
                         "words": pa.array([len(np.unique(np.concatenate(keys)))], pa.int64())})

    found = (texts.where("trains").select("text").mapInArrow(tokens, "range int, keys binary, tokens long")
             .groupBy("range").applyInArrow(distinct, "tokens long, words long")
             .agg(F.sum("tokens"), F.sum("words")).first())
    return Model(order, found[0] or 0, found[1] or 0)


def _asker(order: int, ranges: int):
    def ask(shelf: tuple, table: pa.Table) -> pa.Table:
        """The shelf's distinct n-grams with their number in its training texts."""
        grams = Grams(table.column("text"), order)
        trains = np.repeat(table.column("trains").to_numpy(), np.diff(grams.bounds))
        seen, times = np.unique(np.concatenate([k[w & trains] for k, w in zip(grams.keys, grams.whole)]),
                                return_counts=True)
        others = np.concatenate([k[w & ~trains] for k, w in zip(grams.keys, grams.whole)])
        keys = np.union1d(seen, others)
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, seen)] = times
        parts = list(_packets(keys, ranges))
        return pa.table({
            "range": pa.array([r for r, _, _ in parts], pa.int32()),
            "shelf": pa.array([shelf[0].as_py()] * len(parts), pa.int32()),
            "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for _, a, b in parts], pa.binary())})
    return ask


def _add_up(table: pa.Table) -> pa.Table:
    """The corpus count of every n-gram of the range, told to each shelf that asked."""
    keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in table.column("keys").to_pylist()]
    counts = np.concatenate([unpack(x) for x in table.column("counts").to_pylist()]).astype(np.int64)
    every = np.concatenate(keys)
    order = np.argsort(every)
    fresh = np.diff(every[order], prepend=~every[order[:1]]) != 0
    which = np.cumsum(fresh) - 1
    totals = np.add.reduceat(counts[order], np.flatnonzero(fresh))
    counts[order] = totals[which]
    ends = np.cumsum([len(x) for x in keys])
    return pa.table({"shelf": table.column("shelf"), "range": table.column("range"),
                     "counts": pa.array([pack(x) for x in np.split(counts, ends[:-1])], pa.binary())})


class Automaton:
    """The states and arcs that the texts behind ``grams`` can reach.  A state is the
    number of its context among the distinct n-grams; ``root`` has no context."""

    def __init__(self, grams: Grams, counts: np.ndarray, model: Model):
        places = [np.flatnonzero(w) for w in grams.whole]
        keys, first = np.unique(np.concatenate([k[p] for k, p in zip(grams.keys, places)]), return_index=True)
        length = np.searchsorted(np.cumsum([len(p) for p in places]), first, side="right")
        place = np.concatenate(places)[first]
        ends_text = grams.tokens[place] == END

        self.root = len(keys)
        words = np.flatnonzero(length == 0)
        self.words = np.searchsorted(keys[words], grams.keys[0])
        self.counts = counts[words]
        chance = np.zeros(len(keys))
        chance[words] = (self.counts + ADDED) / (model.tokens + ADDED * (model.distinct + 1))
        self.fail = np.full(len(keys) + 1, self.root)
        self.cost = np.append(np.log10(PULL / (counts + PULL)), 0.0)
        onward = np.where((counts > 0) & ~ends_text & (model.order > 1), np.arange(len(keys)), self.root)
        arcs = []
        for k in range(1, model.order):
            some = np.flatnonzero((length == k) & (counts > 0))
            context = np.searchsorted(keys, grams.keys[k - 1][place[some] - 1])
            ending = np.searchsorted(keys, grams.keys[k - 1][place[some]])
            chance[some] = (counts[some] + PULL * chance[ending]) / (counts[context] + PULL)
            self.fail[some] = np.where(ends_text[some], self.root, ending)
            if k == model.order - 1:
                onward[some] = self.fail[some]
            arcs.append((context * len(words) + self.words[place[some]], some))
        name = np.concatenate([np.empty(0, np.int64), *[a for a, _ in arcs]])
        gram = np.concatenate([np.empty(0, np.int64), *[g for _, g in arcs]])
        order = np.argsort(name)
        self.arcs = np.append(name[order], -1)
        self.weight, self.next = np.log10(chance[gram[order]]), onward[gram[order]]
        self.word_weight, self.word_next = np.log10(chance[words]), onward[words]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next state and log-probability of ``word`` in each ``state``."""
        gained = np.zeros(len(state))
        after = self.word_next[word]
        left = np.flatnonzero(state != self.root)
        state = state.copy()
        while len(left):
            name = state[left] * len(self.word_next) + word[left]
            arc = np.searchsorted(self.arcs[:-1], name)
            hit = self.arcs[arc] == name
            some, arc = left[hit], arc[hit]
            gained[some] += self.weight[arc]
            after[some] = self.next[arc]
            state[some] = -1
            left = left[~hit]
            gained[left] += self.cost[state[left]]
            state[left] = self.fail[state[left]]
            left = left[state[left] != self.root]
        free = state == self.root
        gained[free] += self.word_weight[word[free]]
        return after, gained

    def walk(self, order: int, lanes: int = LANES) -> np.ndarray:
        """Log-probability of every token.  The texts follow each other, the end of one
        leading to the root, and are cut into lanes that are walked side by side.  A lane
        starts ``order - 1`` tokens early, after which its state is that of one long walk."""
        n, early = len(self.words), order - 1
        steps = -(-n // min(lanes, n))
        lanes = -(-n // steps)
        out = np.empty((steps, lanes))
        at = np.arange(lanes) * steps - early
        state = np.full(lanes, self.root)
        for i in range(steps + early):
            here = at + i
            after, gained = self.step(state, self.words[np.clip(here, 0, n - 1)])
            state = np.where(here < 0, self.root, after)
            if i >= early:
                out[i - early] = gained
        return out.T.ravel()[:n]


def _scorer(model: Model):
    def score(docs: pa.Table, told: pa.Table) -> pa.Table:
        grams = Grams(docs.column("text"), model.order)
        parts = sorted(zip(told.column("range").to_pylist(), told.column("counts").to_pylist()))
        counts = np.concatenate([unpack(x) for _, x in parts]).astype(np.int64)
        automaton = Automaton(grams, counts, model)
        heads = grams.bounds[:-1]
        seen = automaton.counts[automaton.words]
        return pa.table({
            "doc_id": docs.column("doc_id"), "trains": docs.column("trains"), "n_tokens": np.diff(grams.bounds),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), heads),
            "train_tokens": np.full(len(heads), model.tokens),
            "base_score": np.add.reduceat(automaton.word_weight[automaton.words], heads),
            "score": np.add.reduceat(automaton.walk(model.order), heads)})
    return score
