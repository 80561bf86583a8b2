"""Near-duplicate embeddings by an exact range join in angular distance.

Every vector belongs to the cell of its nearest pivot. Two vectors within the
range of each other either share a cell, or one lies so close to the other's
cell that the triangle inequality can't rule a link out: its angle to the
pivot is at most the cell's radius plus the range. Such vectors visit the
cell as well. Cells are then compared independently and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.graph import connected_components
from lakeforge.session import checkpointed

#: Vectors that a task holds while the others of their cell pass by.
TILE_ROWS = 2_000
#: Pivots at most; every task holds them all.
MOST_PIVOTS = 1_024
#: Added to angles so that rounding never rules out a link.
SLACK = 1e-6


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long number lists, scaled to length 1 in double precision."""
    found = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


class Tile:
    """The resident vectors of a part of a cell, and what links to them."""

    def __init__(self, least: float):
        self.least = least
        self.ids, self.weights, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.vectors: np.ndarray | None = None
        self.group = np.zeros(0, np.int64)

    def compare(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """How many vectors each passing one links to here, and links that connect it to all of those."""
        if self.vectors is None:
            return np.zeros(len(ids), np.int64), []
        linked = self.vectors @ vectors.T >= self.least
        self.links += linked @ weights
        return self.weights @ linked, self._connect(ids, linked)

    def _connect(self, ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
        pairs = []
        for n in np.nonzero(linked.any(axis=0))[0]:
            near = np.nonzero(linked[:, n])[0]
            groups, first = np.unique(self.group[near], return_index=True)
            pairs += [(int(ids[n]), int(self.ids[near[i]])) for i in first]
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]
        return pairs

    def settle(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> list[tuple[int, int]]:
        """Make vectors residents, linked with the earlier ones and with each other."""
        counts, pairs = self.compare(ids, weights, vectors)
        among = vectors @ vectors.T >= self.least
        np.fill_diagonal(among, False)
        old = len(self.ids)
        self.ids, self.weights = np.append(self.ids, ids), np.append(self.weights, weights)
        self.links = np.append(self.links, counts + among @ weights)
        self.vectors = vectors if self.vectors is None else np.vstack([self.vectors, vectors])
        self.group = np.append(self.group, np.arange(old, len(self.ids)))
        waiting = np.ones(len(ids), bool)
        for start in np.nonzero(among.any(axis=0))[0]:
            frontier = [start] if waiting[start] else []
            waiting[start] = False
            while frontier:
                node = frontier.pop()
                reached = np.nonzero(among[node] & waiting)[0]
                waiting[reached] = False
                pairs += [(int(ids[node]), int(ids[r])) for r in reached]
                self.group[old + reached] = self.group[old + start]
                frontier += reached.tolist()
        return pairs


def _links(distinct: DataFrame, least: float) -> DataFrame:
    """Rows (src, dst, n): link counts of each vector in parts (dst NULL), and links that connect all groups."""
    total = distinct.count()
    most = min(MOST_PIVOTS, -(-total // TILE_ROWS))
    chosen = distinct.orderBy(F.xxhash64("id"), "id").limit(most).select("vector").toArrow()
    pivots = unit_vectors(chosen["vector"].combine_chunks())
    reach = float(np.arccos(least)) + SLACK

    @F.arrow_udf("struct<cell:int,angle:double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        angles = _angles(unit_vectors(vectors), pivots)
        return pa.StructArray.from_arrays([pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1))], ["cell", "angle"])

    cells = distinct.select(nearest("vector").alias("_n")).groupBy("_n.cell").agg(F.count("*").alias("n"), F.max("_n.angle").alias("radius"))
    parts, radius = np.zeros(len(pivots), np.int64), np.full(len(pivots), -np.inf)
    for row in cells.collect():  # one row per pivot
        parts[row["cell"]], radius[row["cell"]] = -(-row["n"] // TILE_ROWS), row["radius"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                rows = batch.slice(start, TILE_ROWS)
                angles = _angles(unit_vectors(rows["vector"]), pivots)
                home = angles.argmin(axis=1)
                # Of two cells, the members of the later one visit the earlier: each pair meets once.
                visits = (angles <= radius + reach) & (np.arange(len(pivots)) < home[:, None])
                ids = rows["id"].to_numpy()
                own = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts[home]
                row, cell = np.nonzero(visits)
                sent = [(np.arange(len(ids)), home, own, np.ones(len(ids), bool))]
                for part in range(int(parts.max())):
                    there, passing = parts[cell] > part, own > part
                    sent.append((row[there], cell[there], np.full(there.sum(), part), np.zeros(there.sum(), bool)))
                    at = np.nonzero(passing)[0]
                    sent.append((at, home[at], np.full(len(at), part), np.zeros(len(at), bool)))
                take, to, part, resident = (np.concatenate(x) for x in zip(*sent))
                for i in range(0, len(take), 10_000):
                    copied = rows.take(pa.array(take[i : i + 10_000]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x[i : i + 10_000]) for x in (to, part, ~resident)] + [copied[c] for c in ("id", "weight", "vector")],
                        ["cell", "part", "passing", "id", "weight", "vector"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, current = Tile(least), None

        def rows(ids: np.ndarray, counts: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
            src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
            some = counts > 0
            nothing = pa.nulls(int(some.sum()), pa.int64())
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(ids[some], src)),
                    pa.concat_arrays([nothing, pa.array(dst)]),
                    pa.array(np.append(counts[some], np.zeros(len(src), np.int64))),
                ],
                ["src", "dst", "n"],
            )

        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "passing")])
            cuts = np.nonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))[0] + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                for a in range(a, b, TILE_ROWS):
                    part = batch.slice(a, min(TILE_ROWS, b - a))
                    key = tuple(keys[:2, a])
                    if key != current:
                        yield rows(tile.ids, tile.links, [])
                        tile, current = Tile(least), key
                    ids, weights, vectors = part["id"].to_numpy(), part["weight"].to_numpy(), unit_vectors(part["vector"])
                    if keys[2, a]:
                        yield rows(ids, *tile.compare(ids, weights, vectors))
                    else:
                        yield rows(ids[:0], weights[:0], tile.settle(ids, weights, vectors))
        yield rows(tile.ids, tile.links, [])

    kind = distinct.schema["vector"].dataType.simpleString()
    sent = distinct.mapInArrow(send, f"cell long, part long, passing boolean, id long, weight long, vector {kind}")
    tiles = sent.repartition("cell", "part").sortWithinPartitions("cell", "part", "passing")
    return tiles.mapInArrow(compare, "src long, dst long, n long")


def linked_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """One row (id, n_links, component_id, kept) per row of ``vectors``.

    Vectors link when their cosine is at least ``least``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable and
    ``kept`` marks the row with that id. Equal vectors are compared once for all.
    Vectors that are NULL, zero or empty, or hold NULL, infinite or undefined
    numbers, link with nothing, nor do rows with a NULL id. Vectors link with
    those of their own length only; the join runs once for each length, of which
    a table has few. Ids are integers.
    """
    v = F.col("vector")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    named = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).withColumn(
        "vector", F.when(F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull(), v)
    )
    lengths = [r["size"] for r in named.filter("vector IS NOT NULL").select(F.size("vector").alias("size")).distinct().collect()]
    alone = named.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if lengths:
        distinct = checkpointed(
            named.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        )
        links = checkpointed(reduce(DataFrame.unionByName, [_links(distinct.filter(F.size("vector") == n), least) for n in sorted(lengths)]))
        counts = links.filter("dst IS NULL").groupBy(F.col("src").alias("_src")).agg(F.sum("n").alias("_n"))
        groups = connected_components(links.filter("dst IS NOT NULL").select("src", "dst"))
        described = (
            distinct.join(counts, F.col("id") == F.col("_src"), "left")
            .join(groups, F.col("id") == F.col("node"), "left")
            .select(
                F.col("vector").alias("_vector"), (F.coalesce("_n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("label", "id").alias("component_id"),
            )
        )
        alone = named.join(described, v == F.col("_vector"), "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
        )
    return alone.select(F.col("id").alias(id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
