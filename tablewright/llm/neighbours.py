"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt by hash to shards of bounded size.  Each shard becomes a graph: greedy
searches from a central vector propose neighbours for every vector, and relaxed distance
pruning drops a proposal that lies much closer to a kept neighbour than to the vector
itself, so the edges point in different directions.  A query runs a beam search in each
shard; the best answers of all shards are merged.  The index is a stored table with one
row per shard, so building and searching recover independently.

The build and the search advance many vectors at a time in numpy.

Defined results
---------------
* Vectors that are null, empty or all zero, or hold null or non-finite components, take no
  part, neither as queries nor as candidates.
* Only vectors of the same length are compared.
* Equal vectors are one node of a graph.  A node answers with its smallest ids, as many as a
  query can use, so copies never crowd out the graph and ties go to the smaller id.
* Rows that share an id and a vector count once.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.sources.scan import read_table

SHARD_VECTORS = 8_192
DEGREE = 32
BEAM = 64
RELAX = 1.2
BATCH = 256
QUERY_BLOCK = 1_024


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between ``a[i]`` and each row of ``b[i]``."""
    gap = b - a[:, None]
    return np.einsum("ijk,ijk->ij", gap, gap)


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a greedy search finds for each query, nearest first.

    ``edges[i]`` are the neighbours of node ``i``, padded with -1.  Returns node numbers
    (-1 where fewer were found) and squared distances.
    """
    count, rows = len(queries), np.arange(len(queries))
    found = np.full((count, beam), -1)
    apart = np.full((count, beam), np.inf, np.float32)
    opened = np.ones((count, beam), bool)
    found[:, 0], opened[:, 0] = start, False
    apart[:, 0] = _distances(queries, vectors[[start]][None].repeat(count, 0))[:, 0]
    seen = np.zeros((count, len(vectors)), bool)
    seen[:, start] = True
    active = rows
    while len(active):
        place = (~opened[active]).argmax(1)
        going = ~opened[active, place]
        active, place = active[going], place[going]
        if not len(active):
            break
        opened[active, place] = True
        near = edges[found[active, place]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(near >= 0, near, start)] = True
        gap = np.where(fresh, _distances(queries[active], vectors[near]), np.inf)
        all_nodes = np.hstack([found[active], np.where(fresh, near, -1)])
        all_apart = np.hstack([apart[active], gap])
        all_opened = np.hstack([opened[active], ~fresh])
        best = np.argsort(all_apart, 1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(all_nodes, best, 1)
        apart[active] = np.take_along_axis(all_apart, best, 1)
        opened[active] = np.take_along_axis(all_opened, best, 1)
    return found, apart


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, pool: np.ndarray, degree: int, relax: float
) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours of each node from its ``pool`` (-1: none)."""
    pool = np.sort(pool, 1)
    twice = np.zeros(pool.shape, bool)
    twice[:, 1:] = pool[:, 1:] == pool[:, :-1]
    usable = (pool >= 0) & (pool != nodes[:, None]) & ~twice
    kept = np.full((len(nodes), degree), -1)
    for at in range(0, len(nodes), BATCH):
        part = slice(at, at + BATCH)
        points = vectors[pool[part]]
        apart = np.where(usable[part], _distances(vectors[nodes[part]], points), np.inf)
        square = np.einsum("ijk,ijk->ij", points, points)
        inner = np.matmul(points, points.transpose(0, 2, 1))
        between = square[:, :, None] + square[:, None] - 2 * inner
        rows = np.arange(len(points))
        for i in range(degree):
            nearest = apart.argmin(1)
            some = np.isfinite(apart[rows, nearest])
            if not some.any():
                break
            kept[at + rows[some], i] = pool[part][rows, nearest][some]
            apart[relax * relax * between[rows, nearest] <= apart] = np.inf
            apart[rows, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Neighbours of each vector (padded with -1) and the node where searches start."""
    count = len(vectors)
    rng = np.random.default_rng(count)
    edges = np.full((count, degree), -1)
    edges[:, : degree // 4] = rng.integers(0, count, (count, degree // 4))
    start = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    order = rng.permutation(count)
    for at in range(0, count, BATCH):
        nodes = order[at : at + BATCH]
        found, _ = beam_search(vectors, edges, start, vectors[nodes], beam)
        edges[nodes] = robust_prune(vectors, nodes, np.hstack([found, edges[nodes]]), degree, RELAX)
        _link_back(vectors, edges, nodes)
    return edges, start


def _link_back(vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray) -> None:
    """Offer each node to its neighbours; those without room for it prune again."""
    degree = edges.shape[1]
    targets, sources = edges[nodes].ravel(), np.repeat(nodes, degree)
    # An edge that is already there must not be added again: searches would find its node twice.
    real = (targets >= 0) & ~(edges[targets] == sources[:, None]).any(1)
    order = np.argsort(targets[real], kind="stable")
    targets, sources = targets[real][order], sources[real][order]
    unique, first, many = np.unique(targets, return_index=True, return_counts=True)
    for turn in range(0, int(many.max(initial=0)), degree // 4):
        some = many > turn
        place = turn + np.arange(degree // 4)
        offered = np.full((some.sum(), degree // 4), -1)
        cells = place < many[some, None]
        offered[cells] = sources[(first[some, None] + place)[cells]]
        to = unique[some]
        room = (edges[to, -(degree // 4) :] < 0).all(1)
        used = (edges[to[room]] >= 0).sum(1)
        edges[to[room, None], used[:, None] + np.arange(degree // 4)] = offered[room]
        full = to[~room]
        pool = np.hstack([edges[full], offered[~room]])
        edges[full] = robust_prune(vectors, full, pool, degree, RELAX)


def usable_vector(name: str) -> Column:
    """Whether a vector has only finite components and one other than zero."""
    size = F.col(name).cast("array<double>")
    finite = F.forall(size, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(size, lambda x: x != 0), F.lit(False))


def build_index(
    vectors: DataFrame, answers: int = 10, shard_vectors: int = SHARD_VECTORS,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Store the graphs of all usable vectors, one row per shard.

    ``answers`` is the largest number of neighbours that searches will ask for.
    """
    usable = vectors.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        # Adding zero turns -0.0 into 0.0.
        F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double") + F.lit(0.0)).alias("vector"),
    ).where(usable_vector("vector") & F.col("id").isNotNull())
    same = Window.partitionBy("vector").orderBy("id")
    # The rank filter keeps a few rows of each vector per task before anything is shuffled.
    ranked = usable.withColumn("__rank", F.dense_rank().over(same)).where(F.col("__rank") <= answers + 1)
    nodes = stored(
        ranked.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "vector-nodes"
    )
    shards = max(1, -(-nodes.count() // shard_vectors))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by([("first_id", "ascending")])
        wide = np.stack(group["vector"].to_numpy())
        edges, start = build_graph(wide.astype(np.float32))
        ids = group["ids"].to_pylist()
        row = {
            "shard": [group["shard"][0].as_py()],
            "dims": [wide.shape[1]],
            "start": [start],
            "vectors": [wide.tobytes()],
            "edges": [edges.astype(np.int32).tobytes()],
            "ids": [[i for own in ids for i in own]],
            "ids_of": [[len(own) for own in ids]],
        }
        return pa.table(row, schema=_INDEX)

    keyed = dealt.select("shard", F.size("vector").alias("dims"), F.col("ids")[0].alias("first_id"), "vector", "ids")
    schema = (
        "shard bigint, dims int, start int, vectors binary, edges binary, "
        "ids array<bigint>, ids_of array<int>"
    )
    return stored(keyed.groupBy("shard", "dims").applyInArrow(build, schema), "graph-index")


_INDEX = pa.schema(
    [
        ("shard", pa.int64()), ("dims", pa.int32()), ("start", pa.int32()), ("vectors", pa.binary()),
        ("edges", pa.binary()), ("ids", pa.list_(pa.int64())), ("ids_of", pa.list_(pa.int32())),
    ]
)


def search(
    index: DataFrame, queries: DataFrame, answers: int = 10, beam: int = BEAM,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The nearest vectors found for each query, its own id left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance
    in double precision.  ``answers`` must not exceed that of :func:`build_index`.
    """
    usable = queries.select(
        F.col(f"`{id_col}`").cast("bigint").alias("query_id"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("query"),
    ).where(usable_vector("query") & F.col("query_id").isNotNull())
    usable = usable.dropDuplicates(["query_id"])
    count = max(1, -(-usable.count() // QUERY_BLOCK))
    # Queries travel in blocks of bounded size, one row each, to every shard of their length.
    blocks = usable.groupBy(
        F.size("query").alias("dims"), F.pmod(F.xxhash64("query_id"), F.lit(count)).alias("block")
    ).agg(F.collect_list(F.struct("query_id", "query")).alias("queries"))
    last = index.agg(F.max("shard")).first()[0]
    sent = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last or 0)))).select(
        "dims", "shard", "block", F.col("queries.query_id").alias("query_ids"),
        F.flatten("queries.query").alias("queries"),
    )

    def run(group: pa.Table) -> pa.Table:
        row = {name: group[name][0] for name in group.column_names}
        return pa.Table.from_batches([_search_shard(row, answers, beam)])

    # One shard and one block of queries are in a task's memory at a time.
    found = (
        index.join(sent, ["dims", "shard"])
        .groupBy("dims", "shard", "block")
        .applyInArrow(run, "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= answers)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(row: dict[str, pa.Scalar], answers: int, beam: int) -> pa.RecordBatch:
    dims = row["dims"].as_py()
    vectors = np.frombuffer(row["vectors"].as_py(), np.float64).reshape(-1, dims)
    edges = np.frombuffer(row["edges"].as_py(), np.int32).reshape(len(vectors), -1)
    ids, ids_of = (row[name].values.to_numpy() for name in ("ids", "ids_of"))
    first = np.cumsum(ids_of) - ids_of
    query_ids = row["query_ids"].values.to_numpy()
    queries = row["queries"].values.to_numpy().reshape(-1, dims)
    narrow, start = vectors.astype(np.float32), row["start"].as_py()
    out = []
    for at in range(0, len(queries), BATCH):
        part = queries[at : at + BATCH]
        found, _ = beam_search(narrow, edges, start, part.astype(np.float32), beam)
        query, place = np.nonzero(found >= 0)
        node = found[query, place]
        score = np.sqrt(((vectors[node] - part[query]) ** 2).sum(1))
        each = ids_of[node]
        member = np.repeat(first[node], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        rows = np.repeat(np.arange(len(node)), each)
        own, other, score = query_ids[at + query[rows]], ids[member], score[rows]
        order = np.lexsort((other, score, own))
        order = order[own[order] != other[order]]
        own = own[order]
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        order = order[rank < answers]
        out.append((query_ids[at + query[rows[order]]], other[order], score[order]))
    columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
    return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest of all ``embeddings`` for those whose id is divisible by 100."""
    vectors = read_table(spark, base_dir, "embeddings")
    return search(build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0))
