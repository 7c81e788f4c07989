"""Find the nearest vectors by cosine in a neighbour graph.

NN-descent builds the graph: a neighbour of a neighbour is likely to be a
neighbour.  Vectors first meet in small groups on one side of the same random
planes.  Then, round by round, each vector's neighbours are joined to it and
compared with each other, and every vector keeps the best it has seen.

A query walks the graph greedily from its entry points: the neighbours of the
best vectors found so far are scored next, until the best stop changing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.tables import join_small, stored

DEGREE = 32
ROUNDS = 3
# Sets of random planes, and vectors that one first group holds on average.
TABLES = 8
GROUP_ROWS = 1500
# Best vectors per query whose neighbours are scored next, and the most steps.
BEAM = 120
STEPS = 8
# Most edges that one meeting adds to a vector.
MET = 12
# Queries walked together; their vectors go to every executor.
QUERY_BLOCK = 20_000

_EDGES = "a long, b long, near float"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def prepared(vectors: DataFrame) -> DataFrame:
    """The usable vectors, stored for repeated reading."""
    return stored(vectors.where(usable(F.col("vector"))), "vectors")


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _decoded(codes: pd.Series) -> np.ndarray:
    """Rows of length 1 from vectors stored with one byte per component."""
    rows = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _best(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` nearest ``b`` of each ``a``.

    Ranked first within 16 parts of each ``a``, so that no task sorts all edges
    of a vector that very many others point to.
    """
    order = [F.desc("near"), "b"]
    part = Window.partitionBy("a", F.pmod("b", F.lit(16))).orderBy(*order)
    top = edges.where("a != b").withColumn("r", F.row_number().over(part)).where(F.col("r") <= degree)
    return (
        top.drop("r")
        .distinct()
        .withColumn("r", F.row_number().over(Window.partitionBy("a").orderBy(*order)))
        .where(F.col("r") <= degree)
        .drop("r")
    )


def _back(graph: DataFrame, degree: int) -> DataFrame:
    """The nearest ``degree`` vectors that point to each one, as its own edges."""
    return _best(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "near"), degree)


def _compared(ids: np.ndarray, rows: np.ndarray, keep: int, floor: np.ndarray | float = -2) -> tuple:
    """For each of the given vectors the ``keep`` nearest others among them, if as near as ``floor``.

    ``ids`` ascend; of equally near ones the smaller id is preferred.
    """
    near = np.round(rows @ rows.T, 4)
    np.fill_diagonal(near, -3)
    keep = min(keep, len(ids) - 1)
    if keep < 1:
        return ids[:0], ids[:0], near[0, :0]
    late = np.linspace(0, 9e-5, len(ids), dtype=np.float32)
    top = np.argpartition(late - near, keep - 1, axis=1)[:, :keep]
    best = np.take_along_axis(near, top, axis=1)
    row, place = np.nonzero(best >= np.reshape(floor, (-1, 1)))
    return ids[row], ids[top[row, place]], best[row, place]


def _edge_rows(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("a", "b", "near"), map(np.concatenate, zip(*found)))))


def first_edges(vectors: DataFrame, degree: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Edges among vectors that lie on the same side of a few random planes.

    Also returns the vectors as ``id, code`` with one byte per component, which
    is enough to tell neighbours and small enough to move often.
    """
    count = vectors.count()
    if not count:
        spark = vectors.sparkSession
        return spark.createDataFrame([], _EDGES), spark.createDataFrame([], "id long, code binary")
    planes = max(0, int(np.ceil(np.log2(max(count, 1) / GROUP_ROWS))))
    size = len(vectors.first()["vector"])
    normals = np.random.default_rng(seed).normal(size=(TABLES, planes, size)).astype(np.float32)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch["vector"])
            codes = np.round(rows * (127 / np.abs(rows).max(axis=1, keepdims=True))).astype(np.int8)
            cells = np.empty((len(rows), TABLES), np.int64)
            for table in range(TABLES):
                cells[:, table] = ((rows @ normals[table].T > 0) @ (1 << np.arange(planes))) * TABLES + table
            yield pd.DataFrame({"id": batch["id"], "code": [c.tobytes() for c in codes], "cells": list(cells)})

    coded = stored(vectors.mapInPandas(place, "id long, code binary, cells array<long>"), "codes")
    placed = coded.select("id", "code", F.explode("cells").alias("cell"))
    # A cell that holds very many similar vectors is dealt into groups, differently for each set of planes.
    groups = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * GROUP_ROWS)).alias("groups"))
    dealt = placed.join(groups, "cell").withColumn("part", F.pmod(F.xxhash64("id", "cell"), "groups"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return _edge_rows([_compared(rows["id"].to_numpy(), _decoded(rows["code"]), degree)])

    # Small rows but long work: a fixed number of tasks keeps them from being merged by size.
    spread = dealt.repartition(_tasks(vectors), "cell", "part")
    return spread.groupBy("cell", "part").applyInPandas(compare, _EDGES), coded.select("id", "code")


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the vectors around each ``a``; rows come sorted by ``a`` and ``id``."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        # The last group may go on in the next batch.
        whole = int(np.searchsorted(rows["a"].to_numpy(), rows["a"].iloc[-1])) if len(rows) else 0
        held = rows.iloc[whole:]
        yield from _met(rows.iloc[:whole])
    if held is not None:
        yield from _met(held)


def _met(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if len(rows):
        ids, floor, sides = rows["id"].to_numpy(), rows["floor"].to_numpy(), _decoded(rows["code"])
        starts = np.flatnonzero(np.diff(rows["a"].to_numpy(), prepend=rows["a"].iloc[0] - 1))
        ends = np.append(starts[1:], len(rows))
        yield _edge_rows([_compared(ids[i:j], sides[i:j], MET, floor[i:j]) for i, j in zip(starts, ends)])


def neighbour_graph(vectors: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS, seed: int = 0) -> DataFrame:
    """Edges from each vector to its (nearly) nearest ones: ``a, b, near``.

    ``vectors``: ``id`` and ``vector`` (array<float>).
    """
    edges, codes = first_edges(vectors, degree, seed)
    graph = stored(_best(edges, degree), "graph")
    for _ in range(rounds):
        # Each vector meets the neighbours it points to and the nearest that point to it.
        around = graph.union(_back(graph, degree)).select("a", F.col("b").alias("id")).distinct()
        # Only an edge as near as a vector's farthest neighbour can improve its list.
        full = F.when(F.count("*") >= degree, F.min("near")).otherwise(F.lit(-2.0))
        floors = graph.groupBy(F.col("a").alias("id")).agg(full.cast("float").alias("floor"))
        met = (
            around.join(codes.join(floors, "id"), "id")
            .select("a", "id", "code", "floor")
            .repartition(_tasks(vectors), "a")
            .sortWithinPartitions("a", "id")
            .mapInPandas(_meet, _EDGES)
        )
        graph = stored(_best(graph.union(met), degree), "graph")
    return graph


def search(
    vectors: DataFrame, graph: DataFrame, queries: DataFrame, k: int, beam: int = BEAM, steps: int = STEPS
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, never the query's own row.

    ``queries``: ``id`` and ``vector``, rows of ``vectors``; the walk starts at
    their own place in the graph.  Returns ``query_id, rank, id, score``, ties by
    smaller id; ``score`` is the cosine in double precision.
    """
    both = stored(graph.union(_back(graph, 2 * DEGREE)).select("a", "b").distinct(), "links")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if len(rows):
            found.append(_walk(vectors, both, rows, k, beam, steps))
    out = vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    for more in found:
        out = out.union(more)
    return out


def _walk(vectors: DataFrame, links: DataFrame, queries: pd.DataFrame, k: int, beam: int, steps: int) -> DataFrame:
    spark = vectors.sparkSession
    exact = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    exact /= np.abs(exact).max(axis=1, keepdims=True)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    shared = spark.sparkContext.broadcast((queries["id"].to_numpy(), exact))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, sides = shared.value
        order = np.argsort(ids)
        for batch in batches:
            held, size = [], 0
            for node, vector, asked in zip(batch["id"], batch["vector"], batch["asked"]):
                row = np.asarray(vector, dtype=np.float64)
                row = row / np.abs(row).max()
                at = order[np.searchsorted(ids, asked, sorter=order)]
                held.append((asked, np.full(len(asked), node), sides[at] @ (row / np.linalg.norm(row))))
                size += len(asked)
                if size > 100_000:
                    yield pd.DataFrame(dict(zip(("q", "id", "score"), map(np.concatenate, zip(*held)))))
                    held, size = [], 0
            if held:
                yield pd.DataFrame(dict(zip(("q", "id", "score"), map(np.concatenate, zip(*held)))))

    own = spark.createDataFrame([(int(i),) for i in queries["id"]], "q long")
    ahead = own.select("q", F.col("q").alias("id"))
    seen = None
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    before = None
    for _ in range(steps):
        reached = join_small(links.withColumnRenamed("a", "id"), stored(ahead, "ahead"), "id").select(
            "q", F.col("b").alias("id")
        ).where("q != id").distinct()
        if seen is not None:
            reached = reached.join(seen.select("q", "id"), ["q", "id"], "left_anti")
        asked = reached.groupBy("id").agg(F.collect_list("q").alias("asked"))
        new = vectors.join(asked, "id").mapInPandas(score, "q long, id long, score double")
        new = new.withColumn("fresh", F.lit(True))
        seen = stored(new if seen is None else seen.withColumn("fresh", F.lit(False)).union(new), "seen")
        best = stored(seen.withColumn("r", F.row_number().over(order)).where(F.col("r") <= beam), "best")
        ahead = best.where("fresh").select("q", "id")
        now = best.where(F.col("r") <= k).agg(F.bit_xor(F.xxhash64("q", "id"))).first()[0]
        if now == before or ahead.isEmpty():
            break
        before = now
    return best.where(F.col("r") <= k).select(
        F.col("q").alias("query_id"), F.col("r").alias("rank"), "id", "score"
    )
