"""Compression of vectors to short codes by Ball k-means.

Vectors become integers and are cut into parts; each part position has a
codebook, and a vector's code lists the nearest entry for each of its parts.
After the first search every part has a home entry, and the later rounds use
its ball: only entries closer to the home than twice the ball's radius are
neighbours, parts within half the way to the nearest neighbour are a stable core
that stays, and a part further out is compared with the neighbours that its ring
can reach and no others.  All of it is integer arithmetic, so the pruned search
gives exactly what a full one would."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.llm.frames import saved
from loomkit.session import ship_package

#: A component x counts as floor(SCALE * x), held within +-LARGEST so that squared
#: distances fit 64 bits.
SCALE = 256
LARGEST = 2 ** 28
#: Up to this size, floating point holds every squared distance exactly.
EXACT_FLOAT = 2 ** 21
#: Components that a task works on at once.
SLICE_VALUES = 4_000_000
#: Steps into which a ball's rings are gathered; members of a step share one comparison.
RING_STEPS = 4


@dataclass
class VectorCodes:
    """``codes``: ``id``, ``label``, ``code`` (entry numbers in part order, a byte
    each) and ``error`` (squared distances summed over parts).  ``codebooks``: for
    each part position its entries, one integer row each."""

    codes: DataFrame
    codebooks: list[np.ndarray]


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label", parts: int = 16, entries: int = 64,
             rounds: int = 2) -> VectorCodes:
    """Codes of all vectors under codebooks fitted to all of them.

    The vectors with the ``entries`` smallest ids are the first codebooks (null ids
    come last, equal ids in the order of their vectors).  A round assigns every part
    to the nearest entry, the lower one of equals, and moves each entry to the floor
    of its parts' mean; an entry without parts stays.  Vectors that are null, hold
    null, NaN or infinite components, have no components, or differ in length from the
    first one are left out.  Repeated rows each get a code.  ``parts`` that don't divide the length differ
    by one component.  At most 256 ``entries``, so that a code is a byte a part.
    An empty table gives no codes and no codebooks."""
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(_finite(F.col("vector")))
    ordered = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector")
    first = ordered.limit(entries).collect()
    length = len(first[0][0]) if first else 0
    if any(len(v) != length for (v,) in first):
        first = ordered.where(F.size("vector") == length).limit(entries).collect()
    seeds = _integers(np.array([v for (v,) in first]).reshape(len(first), length))
    cuts = [i * length // parts for i in range(parts + 1)]
    books = [seeds[:, a:b] for a, b in zip(cuts, cuts[1:])] if first else []

    kinds = [rows.schema["id"], rows.schema["label"]]
    placed = T.StructType([*kinds, T.StructField("vector", T.ArrayType(T.IntegerType())),
                           T.StructField("code", T.BinaryType())])
    scored = T.StructType([*kinds, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    state = rows.where(F.size("vector") == length)
    if not first:
        return VectorCodes(state.mapInArrow(lambda batches: iter(()), scored), [])
    for _ in range(rounds):
        state = saved(state.mapInArrow(_assigner(books, cuts), placed))
        books = _moved(state, books, cuts)
    return VectorCodes(state.mapInArrow(_assigner(books, cuts, errors=True), scored), books)


def nearest(points: np.ndarray, book: np.ndarray, home: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest row of ``book``, the lower one of equals, and the squared
    distance.  ``home``: entries to start from, whose balls then spare comparisons."""
    kind = np.float64 if max(_size(points), _size(book)) <= EXACT_FLOAT and book.shape[1] <= 256 else np.int64
    points, book = points.astype(kind), book.astype(kind)
    if home is None:
        squares = _squares(points, book)
        best = squares.argmin(1)
        return best, squares[np.arange(len(points)), best].astype(np.int64)
    best = home.astype(np.int64)
    own = ((points - book[best]) ** 2).sum(1)
    between = _squares(book, book)
    order = np.argsort(best, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(best[order])) + 1):
        if not len(members):
            continue
        at = best[members[0]]
        reach = 4 * own[members]
        near = np.flatnonzero(between[at] <= reach.max())
        near = near[near != at]
        near = near[np.argsort(between[at][near], kind="stable")]
        ring = np.searchsorted(between[at][near], reach, side="right")
        outside = ring > 0  # the others are the stable core
        steps = np.unique(np.quantile(ring[outside], np.linspace(0, 1, RING_STEPS + 1)[1:], method="higher")
                          ) if outside.any() else []
        done = 0
        for step in map(int, steps):
            some = members[(ring > done) & (ring <= step)]
            rivals = np.sort(np.append(near[:step], at))
            squares = _squares(points[some], book[rivals])
            found = squares.argmin(1)
            best[some], own[some] = rivals[found], squares[np.arange(len(some)), found]
            done = step
    return best, own.astype(np.int64)


def _finite(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _integers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _size(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * (points @ book.T) + (book ** 2).sum(1)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches in tables of about ``SLICE_VALUES`` components."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("vector").flatten())
        if size >= SLICE_VALUES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _matrix(table: pa.Table, length: int) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), length)


def _codes(table: pa.Table, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(table), parts)


def _assigner(books: list[np.ndarray], cuts: list[int], errors: bool = False):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            if not len(table):
                continue
            values = _matrix(table, cuts[-1])
            homes = _codes(table, len(books)) if "code" in table.column_names else None
            points = values.astype(np.int64) if homes is not None else _integers(values)
            codes, total = np.empty((len(table), len(books)), np.uint8), np.zeros(len(table), np.int64)
            for p, book in enumerate(books):
                codes[:, p], squares = nearest(points[:, cuts[p]:cuts[p + 1]], book,
                                               None if homes is None else homes[:, p])
                total += squares
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            columns = {"id": table.column("id"), "label": table.column("label")}
            if errors:
                columns |= {"code": code, "error": pa.array(total)}
            else:
                starts = pa.array(np.arange(len(table) + 1, dtype=np.int32) * cuts[-1])
                whole = pa.ListArray.from_arrays(starts, pa.array(points.astype(np.int32).ravel()))
                columns |= {"vector": whole, "code": code}
            yield from pa.table(columns).to_batches()
    return assign


def _moved(state: DataFrame, books: list[np.ndarray], cuts: list[int]) -> list[np.ndarray]:
    """Codebooks with every used entry at the floor of its parts' mean.  Tasks add up
    their own parts first; one row for each entry and component reaches the driver."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1]), np.int64) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for table in _gathered(batches):
            points, codes = _matrix(table, cuts[-1]), _codes(table, len(books))
            for p in range(len(books)):
                counts[p] += np.bincount(codes[:, p], minlength=len(counts[p]))
                np.add.at(sums[p], codes[:, p], points[:, cuts[p]:cuts[p + 1]])
        rows = [(p, int(e), i, int(sums[p][e, i]), int(counts[p][e]))
                for p in range(len(books)) for e in np.flatnonzero(counts[p]) for i in range(sums[p].shape[1])]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(
                zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                names=["part", "entry", "place", "total", "members"])

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "members")]
    found = state.mapInArrow(add_up, "part int, entry int, place int, total long, members long"
                             ).groupBy("part", "entry", "place").agg(*exact)
    books = [book.copy() for book in books]
    for part, entry, place, total, members in found.collect():
        books[part][entry, place] = int(total) // int(members)
    return books
