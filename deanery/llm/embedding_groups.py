"""Near-duplicate embeddings by iterative quantisation, multi-index Hamming tables and exact reranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import settled
from deanery.llm.components import connected_components, spanning_links
from deanery.llm.tiles import tile_pairs

MIN_COSINE = 0.98
FIT_ROWS = 20_000
ROTATION_ROUNDS = 30
KEY_BITS = 8, 24
MISSED = 0.001
TILE_ROWS = 2048


def learn_rotation(x: np.ndarray, bits: int, rounds: int = ROTATION_ROUNDS, seed: int = 1) -> np.ndarray:
    """The matrix whose signs of ``x @ matrix`` are balanced binary codes of ``bits`` bits.

    Principal axes are rotated so that the rotated values lie close to their signs, by turns fitting
    the signs to the rotation and the rotation to the signs. Vectors of fewer dimensions than bits get
    several rotations side by side.
    """
    random, blocks = np.random.default_rng(seed), []
    axes = np.linalg.eigh(x.T @ x / max(len(x), 1))[1][:, ::-1]
    while sum(b.shape[1] for b in blocks) < bits:
        projected = x @ axes[:, :bits]
        turn = np.linalg.qr(random.standard_normal((projected.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, vt = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
            turn = (u @ vt).T
        blocks.append(axes[:, :bits] @ turn)
    return np.hstack(blocks)[:, :bits]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    return x / np.abs(x).max(axis=1, keepdims=True) / np.linalg.norm(
        x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True)


def table_keys(rows: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """(bits of a key, number of tables) for an index of ``rows`` vectors.

    Keys grow by a bit whenever the rows double, within the bounds ``KEY_BITS``, so buckets keep their
    size. A longer key survives a changed sign less often, so there are as many tables as it takes for a
    pair at ``min_cosine`` to share no key with a probability of ``MISSED`` at most.
    """
    bits = int(np.clip(np.ceil(np.log2(max(1, rows) / TILE_ROWS * 2)), *KEY_BITS))
    same = (1 - np.arccos(min(min_cosine, 0.9999)) / np.pi) ** bits
    return bits, int(np.ceil(np.log(MISSED) / np.log(1 - same)))


def binary_codes(classes: DataFrame, rotation: dict[int, np.ndarray], tables: int) -> DataFrame:
    """``classes`` with ``code``: the signs of the rotated vector, cut into one integer key per table."""

    @F.pandas_udf("array<int>")
    def code(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        for size, at in vectors.groupby(vectors.map(len)).groups.items():
            signs = (_unit(vectors[at]) @ rotation[size] >= 0).reshape(len(at), tables, -1)
            out[vectors.index.get_indexer(at)] = list((signs @ (1 << np.arange(signs.shape[2]))).astype(np.int32))
        return pd.Series(out)

    return classes.withColumn("code", code("embedding"))


def reranked(min_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the vectors of two tiles that one table's buckets hold, by code and then by exact cosine.

    Returns rows (a, b, links): how many other vectors ``a`` links with here, with b null; and links
    that connect a with b, reduced per tile pair. A pair that several tables retrieve counts in the
    first of them only.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        table, alone = int(rows["slice"].iat[0]), rows["tile_a"].iat[0] == rows["tile_b"].iat[0]
        links, ends = [], []
        for _, same in rows.groupby(["label", "size"]):
            first, second = (same, same) if alone else (same[same["in_a"]], same[~same["in_a"]])
            if not len(first) or not len(second):
                continue
            codes = [np.stack(t["code"].to_list()) for t in (first, second)]
            met = codes[0][:, None, table] == codes[1][None, :, table]
            for earlier in range(table):
                met &= codes[0][:, None, earlier] != codes[1][None, :, earlier]
            near = met & (_unit(first["embedding"]) @ _unit(second["embedding"]).T >= min_cosine)
            if alone:
                np.fill_diagonal(near, False)
            a, b = first["node"].to_numpy(), second["node"].to_numpy()
            links.append((a, near @ second["copies"].to_numpy()))
            if not alone:
                links.append((b, first["copies"].to_numpy() @ near))
            x, y = np.nonzero(near)
            ends.append(spanning_links(a[x], b[y]))
        node, count = (np.concatenate([p[k] for p in links] or [np.empty(0, np.int64)]) for k in (0, 1))
        a, b = (np.concatenate([p[k] for p in ends] or [np.empty(0, np.int64)]) for k in (0, 1))
        found = count > 0
        return pd.concat([pd.DataFrame({"a": node[found], "b": None, "links": count[found]}),
                          pd.DataFrame({"a": a, "b": b, "links": 0})]).astype({"b": "Int64", "links": "int64"})

    return compare


def embedding_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels link at a cosine of ``min_cosine`` or more. Equal vectors are compared as
    one class. Different vectors that share a vec_id are told apart; each has its own links. A row links with nothing, and is its own component, if its label or vec_id is missing,
    or its vector is missing, empty, zero, or has missing or non-finite components. The rotation is
    fitted on up to ``FIT_ROWS`` vectors per number of dimensions, taken by hash order; every vector is
    indexed.
    """
    usable = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
        AND exists(embedding, x -> x != 0)""")
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = settled(rows.where("usable").groupBy("label", "embedding")
                      .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("embedding")))
    width, tables = table_keys(classes.count(), min_cosine)
    rotation = {}
    for size in [r[0] for r in classes.select("size").distinct().collect()]:
        sample = classes.where(F.col("size") == size).orderBy(F.xxhash64("embedding", "first")).limit(FIT_ROWS)
        rotation[size] = learn_rotation(_unit(sample.select("embedding").toPandas()["embedding"]), width * tables)
    coded = binary_codes(classes, rotation, tables)
    groups = max(1, classes.count() // (TILE_ROWS // 2))
    buckets = F.array(*(F.struct(F.lit(k).alias("slice"), F.pmod(
        F.xxhash64("label", F.col("code")[k]), F.lit(groups)).alias("part")) for k in range(tables)))
    group = ["slice", "part"]
    met = settled(tile_pairs(coded.select("*", F.inline(buckets)), "node", group, TILE_ROWS)
                  .groupBy(*group, "tile_a", "tile_b").applyInPandas(reranked(min_cosine), "a long, b long, links long"))
    counts = met.where("b IS NULL").groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(met.where("b IS NOT NULL").select("a", "b")).join(classes.select("node", "first"), "node")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    components = groups.join(smallest, "component").select("node", "component_id")
    classes = classes.join(counts, "node", "left").join(components, "node", "left").selectExpr(
        "label", "embedding", "copies - 1 + coalesce(links, 0) AS n_links", "coalesce(component_id, first) AS component_id")
    return (rows.where("usable").join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
            .unionByName(rows.where("NOT usable").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id"))
            .selectExpr("*", "vec_id <=> component_id AS kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies, its group, and whether it is the one to keep."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
