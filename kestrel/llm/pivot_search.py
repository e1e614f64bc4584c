"""Exact search for the vectors with the highest inner products, by distance to pivots.

Inner products become distances: a stored vector gets one more component that gives all the same
length, a query gets a zero there, and then the highest product is the least distance. Every vector is
keyed by its nearest pivot and its distance to it. In the order of these keys, vectors are cut into
annuli: blocks around one pivot, between two distances. By the triangle inequality, an annulus holds
nothing nearer to a query than the gap between the query's own distance to that pivot and the annulus.

Queries go in blocks as well, in the same order. A block's annuli are sorted by their gap and searched
outwards; those that can no longer hold one of the best are passed over. The first bound of each query
comes from the pivots' sample, so that annuli out of reach are never sent to it. Pivots are placed by
``SAMPLE`` vectors; the index holds all vectors, and results are exact.

Nulls and odd rows: see ``vectors``. Equal scores are ordered by id. With fewer than ``k`` other
vectors, all are returned. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import small_batches, written
from kestrel.llm.vectors import SCALE, Space, measure, whole_vectors

SAMPLE = 4096
#: Vectors in an annulus and queries in a block, at most.
ANNULUS = 16_384
QUERIES = 4_096
#: Annuli that one task searches for a block of queries.
ANNULI_PER_TASK = 64


def _evened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that gives each the length of the longest."""
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def place_pivots(sample: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """``count`` points among which the sample's vectors are shared out by k-means."""
    pivots = sample[:: max(1, len(sample) // count)][:count].copy()
    for _ in range(passes):
        own = _distances(sample, pivots).argmin(axis=1)
        size = np.bincount(own, minlength=len(pivots))
        sums = np.zeros_like(pivots)
        np.add.at(sums, own, sample)
        pivots[size > 0] = sums[size > 0] / size[size > 0, None]
    return pivots


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each row, by score and then id, as (scores, ids); scores of -inf are nothing."""
    if scores.shape[1] > 4 * k:  # first all that may be among them, ties included
        bound = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        row, col = np.nonzero(scores >= bound[:, None])
        order = np.lexsort((ids[row, col], -scores[row, col], row))
        row, col = row[order], col[order]
        first = np.searchsorted(row, np.arange(len(scores)))
        pick = first[:, None] + np.arange(k)
        return scores[row[pick], col[pick]], ids[row[pick], col[pick]]
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class _Block:
    """A block of queries on its way outwards, with the best found so far."""

    def __init__(self, space: Space, pivots: np.ndarray, k: int, ids: bytes, vectors: bytes, bounds: bytes):
        self.space, self.k, self.ids = space, k, np.frombuffer(ids, np.int64)
        self.vectors = space.unpacked(vectors)
        exact = self.vectors.astype(np.float64)
        self.squares = (exact**2).sum(axis=1)
        self.away = _distances(np.column_stack([exact, np.zeros(len(exact))]), pivots)
        self.bounds = np.frombuffer(bounds, np.float64)
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def search(self, pivot: int, low: float, high: float, ids: bytes, vectors: bytes) -> None:
        gap = np.maximum(np.maximum(self.away[:, pivot] - high, low - self.away[:, pivot]), 0)
        reach = (self.squares + self.space.longest - gap**2) / 2
        open_ = np.flatnonzero(reach + slack(self.space) >= np.maximum(self.scores[:, -1], self.bounds))
        if not len(open_):
            return
        ids = np.frombuffer(ids, np.int64)
        scores = (self.vectors[open_] @ self.space.unpacked(vectors).T).astype(np.float64)
        scores[self.ids[open_][:, None] == ids[None, :]] = -np.inf
        scores, ids = _best(scores, np.broadcast_to(ids, scores.shape), min(self.k, len(ids)))
        self.scores[open_], self.found[open_] = _best(
            np.hstack([self.scores[open_], scores]), np.hstack([self.found[open_], ids]), self.k)

    def result(self) -> pa.RecordBatch:
        row, col = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[row]), pa.array(self.found[row, col]), pa.array(self.scores[row, col].astype(np.int64))],
            names=["query_id", "id", "score"])


def slack(space: Space) -> float:
    """More than distances in double precision can be off, as a score."""
    return 1 + 1e-9 * space.longest


def nearest_vectors(
    rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` other vectors with the highest inner product with each query."""
    spark = rows.sparkSession
    small_batches(spark)
    rows = written(
        rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
        .dropDuplicates(["id"]),
        "search-vectors")
    space = measure(rows, "vector", scale)
    sample = rows.orderBy(F.xxhash64("id"), "id").select("id", "vector").limit(SAMPLE).toArrow().combine_chunks()
    usable, near = whole_vectors(sample.column("vector").combine_chunks(), space.width, scale) if sample.num_rows else ([], np.zeros((0, space.width)))
    if not len(near):
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    near_ids = sample.column("id").to_numpy()[usable]
    # As many annuli around a pivot as there are pivots, if all were full.
    pivots = place_pivots(_evened(near, space.longest), min(len(near), max(1, round((space.rows / ANNULUS) ** 0.5))))
    shared = spark.sparkContext.broadcast((near_ids, near.astype(space.exact), pivots))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nearest pivot and distance of each vector, as a stored one and as a query."""
        _, _, pivots = shared.value
        for batch in batches:
            usable, vectors = whole_vectors(batch.column(1), space.width, scale)
            away = _distances(_evened(vectors, space.longest), pivots)
            own = away.argmin(axis=1)
            part = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(own.astype(np.int32)), pa.array(away[np.arange(len(own)), own]), part.column(2),
                 pa.array([space.packed(v) for v in vectors], pa.binary())],
                names=["id", "pivot", "distance", "query", "vector"])

    index = written(rows.mapInArrow(keyed, "id long, pivot int, distance double, query boolean, vector binary"), "search-index")

    def cut(rows: DataFrame, most: int, by_pivot: bool) -> DataFrame:
        """Rows in the order of their keys, cut into blocks; with ``by_pivot`` a block has one pivot."""

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []

            def block(part: pa.Table) -> pa.RecordBatch:
                distance = part.column("distance").to_numpy()
                return pa.RecordBatch.from_arrays(
                    [pa.array([part.column("pivot")[0].as_py()], pa.int32()), pa.array([distance.min()]), pa.array([distance.max()]),
                     pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                     pa.array([b"".join(part.column("vector").to_pylist())], pa.binary())],
                    names=["pivot", "low", "high", "ids", "vectors"])

            def full(last: bool) -> Iterator[pa.RecordBatch]:
                table = pa.Table.from_batches(held)
                own = table.column("pivot").to_numpy()
                at = 0
                while at < len(own):
                    end = int(np.searchsorted(own, own[at], side="right")) if by_pivot else len(own)
                    if end == len(own) and end - at < most and not last:
                        break
                    end = min(end, at + most)
                    yield block(table.slice(at, end - at))
                    at = end
                held[:] = table.slice(at).to_batches() if at < len(own) else []

            for batch in batches:
                if batch.num_rows:
                    held.append(batch)
                    if sum(b.num_rows for b in held) >= most:
                        yield from full(False)
            if held:
                yield from full(True)

        ordered = rows.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
        return ordered.select("id", "pivot", "distance", "vector").mapInArrow(
            blocks, "pivot int, low double, high double, ids binary, vectors binary").withColumn("block", F.monotonically_increasing_id())

    annuli = written(cut(index, ANNULUS, True), "search-annuli")

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pivot: how far a block's queries are from it, and how near an annulus must come."""
        near_ids, near, pivots = shared.value
        for batch in batches:
            for block, ids, vectors in zip(*(batch.column(c).to_pylist() for c in ("block", "ids", "vectors"))):
                found = _Block(space, pivots, k, ids, vectors, np.full(len(ids) // 8, -np.inf).tobytes())
                found.search(0, 0, np.inf, near_ids.tobytes(), space.packed(near))
                bounds = found.scores[:, -1]
                reach = np.sqrt(np.maximum(found.squares + space.longest - 2 * (bounds - slack(space)), 0))[:, None]
                n = len(pivots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * n), pa.array(np.arange(n, dtype=np.int32)), pa.array((found.away - reach).min(axis=0)),
                     pa.array((found.away + reach).max(axis=0)), pa.array(found.away.min(axis=0)), pa.array(found.away.max(axis=0)),
                     pa.array([bounds.tobytes()] * n, pa.binary())],
                    names=["of", "pivot", "from_", "to_", "nearest", "farthest", "bounds"])

    queries = written(cut(index.where("query"), QUERIES, False), "search-queries")
    reach = written(
        queries.select("block", "ids", "vectors").mapInArrow(
            bounded, "of long, pivot int, from_ double, to_ double, nearest double, farthest double, bounds binary"),
        "search-reach")
    slots = F.lit(-(-max(1, annuli.count()) // ANNULI_PER_TASK))
    pairs = annuli.select("block", "pivot", "low", "high").join(reach.drop("bounds"), "pivot").where("high >= from_ AND low <= to_").select(
        "block", "of", F.pmod(F.xxhash64("block"), slots).alias("slot"),
        F.greatest(F.col("nearest") - F.col("high"), F.col("low") - F.col("farthest"), F.lit(0.0)).alias("gap"))
    pairs = written(pairs, "search-pairs")
    none = F.lit(None)
    outward = pairs.join(annuli, "block").select("of", "slot", "gap", "pivot", "low", "high", "ids", "vectors", none.cast("binary").alias("bounds"))
    begun = pairs.select("of", "slot").distinct().join(queries, F.col("of") == F.col("block")).join(
        reach.where("pivot = 0").select("of", "bounds"), "of").select(
        "of", "slot", F.lit(-1.0).alias("gap"), "pivot", "low", "high", "ids", "vectors", "bounds")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block of queries comes first, then its annuli from the nearest on."""
        pivots, own = shared.value[2], None
        for batch in batches:
            for row in range(batch.num_rows):
                pivot, low, high, ids, vectors, bounds = (batch.column(c)[row].as_py() for c in range(3, 9))
                if bounds is not None:
                    if own:
                        yield own.result()
                    own = _Block(space, pivots, k, ids, vectors, bounds)
                else:
                    own.search(pivot, low, high, ids, vectors)
        if own:
            yield own.result()

    found = outward.unionByName(begun).repartition("of", "slot").sortWithinPartitions("of", "slot", "gap").mapInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
