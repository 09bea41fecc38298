"""Exact search for the largest inner products with M-trees.

Vectors are dealt to trees of bounded size. A tree's nodes are the rows of a table:
each has a pivot, a radius that covers everything below it and its distance from the
pivot above; leaves are pages of vectors with their distances from the pivot. An
additional component gives all vectors the same length, which makes the largest inner
product the smallest distance.

A query goes through the nodes of a tree from the smallest possible distance on and stops
when no node can hold anything nearer than what it has. Stored distances and the triangle
inequality rule out nodes and vectors before their distance is computed. Every tree
gives its best for every block of queries, and the best of all trees are the result.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_release.llm.tables import read_table, stored
from cohort_release.llm.vectors import as_lists, as_matrix, usable_vectors
from cohort_release.runtime import materialize, scratch_space

NODE = "width int, tree int, node int, parent int, leaf boolean, radius double, above double, pivot array<double>, ids array<long>, rows array<long>, vectors array<double>, from_pivot array<double>"
SLACK = 1e-6  # relative allowance for rounding in distances, so that nothing is ruled out wrongly


def build_tree(vectors: np.ndarray, page: int, fan: int, seed: int = 1) -> list[dict]:
    """Nodes of one tree: parent, pivot, radius, distance of the pivot from the parent's, and the
    members of leaves with their distances."""
    chance, nodes = np.random.default_rng(seed), []
    waiting = [(np.arange(len(vectors)), -1, vectors[0])]
    while waiting:
        members, parent, pivot = waiting.pop()
        distance = np.sqrt(((vectors[members] - pivot) ** 2).sum(1))
        above = 0.0 if parent < 0 else float(np.sqrt(((nodes[parent]["pivot"] - pivot) ** 2).sum()))
        number = len(nodes)
        nodes.append({"parent": parent, "pivot": pivot, "radius": float(distance.max()), "above": above, "members": None, "distance": None})
        if len(members) <= page:
            nodes[number] |= {"members": members, "distance": distance}
            continue
        pivots = vectors[chance.choice(members, min(fan, -(-len(members) // page) + 1), replace=False)]
        near = ((pivots**2).sum(1) - 2 * vectors[members] @ pivots.T).argmin(1)
        groups = [members[near == k] for k in range(len(pivots))]
        if max(map(len, groups)) == len(members):  # equal vectors: any pages will do
            groups = np.array_split(members, len(pivots))
        waiting += [(own, number, pivots[k]) for k, own in enumerate(groups) if len(own)]
    return nodes


class TreeSearch:
    """Best-first search in the nodes of one tree."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self.pivots = as_matrix(nodes["pivot"])
        self.radius, self.above = nodes["radius"].to_numpy(), nodes["above"].to_numpy()
        self.leaf = nodes["leaf"].to_pylist()
        parent = nodes["parent"].to_numpy()
        self.below = {int(k): np.flatnonzero(parent == k) for k in np.unique(parent) if k >= 0}
        lists = lambda name: [x.values.to_numpy() for x in nodes[name]]
        self.ids, self.rows, self.from_pivot = lists("ids"), lists("rows"), lists("from_pivot")
        self.vectors = [x.reshape(len(ids), self.pivots.shape[1]) for x, ids in zip(lists("vectors"), self.ids)]

    def nearest(self, query: np.ndarray, row: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` best but the query's own row; ties to smaller ids."""
        level = self.pivots[0] @ self.pivots[0] + query @ query  # all vectors have the same length
        slack = SLACK * np.sqrt(level) + 1e-9
        ids, scores, reach = np.empty(0, np.int64), np.empty(0), np.inf
        root = float(np.sqrt(((self.pivots[0] - query) ** 2).sum()))
        queue = [(max(0.0, root - self.radius[0]), 0, root)]
        while queue:
            least, node, distance = heappop(queue)
            if least > reach:
                break
            if not self.leaf[node]:
                below = self.below[node]
                below = below[np.abs(distance - self.above[below]) - self.radius[below] <= reach]
                away = np.sqrt(((self.pivots[below] - query) ** 2).sum(1))
                for bound, child, own in zip(np.maximum(away - self.radius[below], 0).tolist(), below.tolist(), away.tolist()):
                    if bound <= reach:
                        heappush(queue, (bound, child, own))
                continue
            near = (np.abs(distance - self.from_pivot[node]) <= reach) & (self.rows[node] != row)
            if not near.any():
                continue
            found = self.vectors[node][near] @ query
            if len(ids) == count:
                better = found >= scores[-1]
                if not better.any():
                    continue
                ids, scores = np.append(ids, self.ids[node][near][better]), np.append(scores, found[better])
            else:
                ids, scores = np.append(ids, self.ids[node][near]), np.append(scores, found)
            order = np.lexsort((ids, -scores))[:count]
            ids, scores = ids[order], scores[order]
            if len(ids) == count:
                reach = np.sqrt(max(level - 2 * scores[-1], 0)) + slack
        return ids, scores


def build_trees(vectors: DataFrame, tree_rows: int = 20_000, page: int = 128, fan: int = 64) -> DataFrame:
    """The nodes of all trees over rows of ``usable_vectors``, about ``tree_rows`` vectors to a tree."""
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    trees = max(1, -(-rows // tree_rows))

    def build(table: pa.Table) -> pa.Table:
        own, ids, numbers = as_matrix(table["vector"]), table["vec_id"].to_numpy(), table["row"].to_numpy()
        own = np.column_stack([own, np.sqrt(np.maximum(longest - (own**2).sum(1), 0))])
        nodes = build_tree(own, page, fan)
        none = np.empty(0, np.int64)
        lists = lambda values, kind: pa.array([x if x is None else np.asarray(x).ravel() for x in values], pa.list_(kind))
        member = [none if n["members"] is None else n["members"] for n in nodes]
        size = len(nodes)
        return pa.table({
            "width": pa.array(np.full(size, table["width"][0].as_py(), np.int32)), "tree": pa.array(np.full(size, table["tree"][0].as_py(), np.int32)),
            "node": pa.array(np.arange(size, dtype=np.int32)), "parent": pa.array([n["parent"] for n in nodes], pa.int32()),
            "leaf": pa.array([n["members"] is not None for n in nodes]), "radius": pa.array([n["radius"] for n in nodes]), "above": pa.array([n["above"] for n in nodes]),
            "pivot": as_lists(np.stack([n["pivot"] for n in nodes])), "ids": lists([ids[m] for m in member], pa.int64()), "rows": lists([numbers[m] for m in member], pa.int64()),
            "vectors": lists([own[m] for m in member], pa.float64()), "from_pivot": lists([np.empty(0) if n["distance"] is None else n["distance"] for n in nodes], pa.float64()),
        })

    dealt = vectors.withColumn("tree", F.pmod(F.xxhash64("row"), F.lit(trees)).cast("int"))
    return dealt.groupBy("width", "tree").applyInArrow(build, NODE)


def largest_products(vectors: DataFrame, is_query: Column, count: int, query_block: int = 20_000, **tree: int) -> DataFrame:
    """The ``count`` rows with the largest inner products for each query row, all other rows if there are fewer.

    ``vectors`` comes from ``usable_vectors``; a query only meets vectors with as many
    components. Sums are exact for integer components while they stay below 2**53.
    Returns query_id, rank (from 1), vec_id and score.
    """
    nodes = materialize(build_trees(vectors, **tree))
    queries = vectors.where(is_query).select("row", "vec_id", "vector", "width")
    blocks = max(1, -(-queries.count() // query_block))
    trees = nodes.select("width", "tree").distinct()
    asked = materialize(queries.join(trees, "width").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")))
    shown = nodes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(own) and len(queries):
            tree = TreeSearch(own)
            matrix = as_matrix(queries["vector"])
            for query, row, name in zip(np.column_stack([matrix, np.zeros(len(matrix))]), queries["row"].to_pylist(), queries["vec_id"].to_pylist()):
                out += [(row, name, int(i), float(s)) for i, s in zip(*tree.nearest(query, row, count))]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["row", "query_id", "vec_id", "score"])

    keys = ["width", "tree", "block"]
    best = shown.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """The 5 largest inner products of every 50th embedding with all others, over components rounded to 256ths."""
    with scratch_space(spark, "metric-tree"):
        rows = read_table(spark, folder, "embeddings").withColumn(
            "embedding", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double")))
        )
        found = largest_products(usable_vectors(rows, "vec_id", "embedding"), F.col("vec_id") % 50 == 0, count)
        return stored(found.withColumn("score", F.col("score").cast("long")), "metric-tree-result")
