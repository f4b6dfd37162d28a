"""Near duplicates among vectors of one label: links by cosine, and the groups that they form.

Equal vectors count as one node. The nodes of a label are dealt into shards of bounded size, and each shard gets a
navigable small-world graph, written once to the shared checkpoint folder. Every shard is then searched with the
vectors of every shard of its label. Part of the queries are also compared with the whole shard: as long as the search
misses more than a few of their links, it is repeated with a wider beam. Cosines of what was found are computed anew in
double precision.

A task returns, for each node, only the number of its links and one node of its group, so that large groups cost no more
rows than small ones; the groups of all tasks are then united.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.components import connected_components
from tablesync.llm.small_world import BEAM, SmallWorld
from tablesync.session import shared_work_root

SHARD = 4_000
#: Queries that are checked in each search, and the share of their links that it has to find.
AUDITED, RECALL = 64, 0.99
#: Single precision of the graph's vectors: what comes this close to the limit is looked at in full.
ROUNDING = 1e-5


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _build(key: tuple, rows: pa.Table) -> pa.Table:
    order = np.argsort(rows["node"].to_numpy())
    rows = rows.take(order[np.random.default_rng(0).permutation(len(order))])
    x = _matrix(rows["vector"])
    label, size, shard, shards = (k.as_py() for k in key)
    return pa.table({"label": pa.array([label], pa.int64()), "size": pa.array([size], pa.int32()), "shard": [shard],
                     "shards": [shards], "nodes": [rows["node"].to_pylist()], "copies": [rows["copies"].to_pylist()],
                     "vectors": [x.tobytes()], "graph": [SmallWorld.build(_units(x)).to_bytes()]})


def _search(queries: np.ndarray, world: SmallWorld, least: float, same: bool) -> np.ndarray:
    """Pairs that may reach the limit, from the narrowest beam that passes the audit."""
    narrow, beam = queries.astype(np.float32), BEAM
    while True:
        found = world.within(narrow, least, beam)
        if same:
            found |= found.T
        linked = np.flatnonzero(found.sum(1) > same)
        audited = np.unique(np.concatenate([np.linspace(0, len(queries) - 1, AUDITED // 2).astype(int),
                                            linked[:: max(1, 2 * len(linked) // AUDITED)]]))
        wanted = narrow[audited] @ world.units.T >= least
        if (found[audited] & wanted).sum() >= RECALL * wanted.sum():
            return found
        beam *= 2


def _compare(least: float):
    def run(pair: pa.Table) -> pa.Table:
        """Search the second shard with the vectors of the first; a single one is searched with its own."""
        pair = pair.sort_by("shard")
        nodes, copies = ([np.array(v) for v in pair[c].to_pylist()] for c in ("nodes", "copies"))
        size = pair["size"][0].as_py()
        units = [_units(np.frombuffer(v, np.float64).reshape(-1, size)) for v in pair["vectors"].to_pylist()]
        same = len(pair) == 1
        found = _search(units[0], SmallWorld.from_bytes(pair["graph"][-1].as_py()), least - ROUNDING, same)
        if same:
            np.fill_diagonal(found, False)
        links = [np.zeros(len(n), np.int64) for n in nodes]
        ids = nodes[0] if same else np.concatenate(nodes)
        group, shift = np.arange(len(ids)), 0 if same else len(nodes[0])
        for start in range(0, len(found), 256):
            a, b = np.nonzero(found[start:start + 256])
            a += start
            for part in np.array_split(np.arange(len(a)), -(-len(a) // 100_000) or 1):
                sure = part[(units[0][a[part]] * units[-1][b[part]]).sum(1) >= least]
                np.add.at(links[0], a[sure], copies[-1][b[sure]])
                if not same:
                    np.add.at(links[1], b[sure], copies[0][a[sure]])
                _unite(group, a[sure], b[sure] + shift)
        links = np.concatenate(links)
        some = links > 0
        return pa.table({"node": ids[some], "other": ids[group[some]], "links": links[some]})
    return run


def _unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places, and all in their groups, the group of the smallest."""
    while len(a):
        one, other = group[a], group[b]
        apart = one != other
        a, b, low, high = a[apart], b[apart], np.minimum(one, other)[apart], np.maximum(one, other)[apart]
        np.minimum.at(group, high, low)
        while (group[group] != group).any():
            group[:] = group[group]


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Links and groups of near duplicates: vec_id, n_links, component_id and kept, a row for each row.

    Takes vec_id, label (a whole number) and embedding; other columns are ignored. Vectors of one label and length are
    linked if their cosine reaches ``least_cosine``. ``n_links`` counts the rows that a row is linked to, ``component_id`` is
    the smallest vec_id that links lead to, itself included, and ``kept`` marks the row that stands for its group. Rows
    without label, and vectors that are null, empty, zero or hold null or non-finite components, are linked to nothing.
    Rows without vec_id are left out; repeated ones count as copies.
    """
    shared_work_root(vectors.sparkSession)
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where("label IS NOT NULL AND exists(vector, x -> x <> 0)"
                        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    alike = ["label", "vector"]
    nodes = usable.groupBy(*alike).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    large = nodes.withColumn("size", F.size("vector")).groupBy("label", "size").count().where(f"count > {SHARD}") \
        .selectExpr("label", "size", f"CAST(ceil(count / {SHARD}) AS BIGINT) AS shards")  # few: each has over SHARD nodes
    dealt = nodes.withColumn("size", F.size("vector")).join(F.broadcast(large), ["label", "size"], "left") \
        .withColumn("shards", F.coalesce("shards", F.lit(1).cast("long"))) \
        .withColumn("shard", F.expr("pmod(xxhash64(node), shards)"))
    graphs = dealt.groupBy("label", "size", "shard", "shards").applyInArrow(
        _build, "label long, size int, shard long, shards long, nodes array<long>, copies array<long>, vectors binary, "
                "graph binary").checkpoint()
    pairs = graphs.withColumn("with", F.explode(F.expr("sequence(0L, shards - 1)"))) \
        .withColumns({"one": F.least("shard", "with"), "other": F.greatest("shard", "with")})
    found = pairs.groupBy("label", "size", "one", "other").applyInArrow(
        _compare(least_cosine), "node long, other long, links long").checkpoint()
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    of_nodes = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        *alike, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = usable.join(of_nodes, alike).select("vec_id", "n_links", "component_id")
    alone = rows.join(usable.select("vec_id").distinct(), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
