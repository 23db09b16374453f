"""A Merkle manifest of a dataset: one root for all documents, and a witness that proves each one."""

from __future__ import annotations

import hashlib
import string
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deanery.llm.common import settled
from deanery.operators.ordering import ordered_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
#: A task appends blocks of FANOUT ** BLOCK_HEIGHT nodes.
BLOCK_HEIGHT = 4
BLOCK = FANOUT ** BLOCK_HEIGHT
#: Up to this many witnesses (of about 2 kB) are sent to every task; more are joined by shuffling.
WITNESSES_TO_BROADCAST = 10_000
WITNESS = "array<struct<before:binary,after:binary>>"


def leaf(*fields: Column) -> Column:
    """The digest of a document: each field is ``-`` if missing, else its UTF-8 byte count, ``:`` and its value."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


class Frontier:
    """A tree that grows by appending digests, and keeps a witness for each.

    ``open[level]`` is the unfinished run of siblings at a level. A node in it stands for the leaves under
    it, which share one partial witness up to there. When the last sibling of a run arrives, the witness of
    every leaf below gains the siblings to its node's left and right, and the run's digest is appended one
    level higher.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[str, int, int]]] = [[]]
        self.witnesses: list[list[dict]] = []

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self.open[0].append((digest, at, at + 1))
        level = 0
        while len(self.open[level]) == FANOUT:
            self.close(level)
            level += 1

    def close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, *_ in run]
        for i, (_, first, end) in enumerate(run):
            siblings = {"before": bytes.fromhex("".join(digests[:i])), "after": bytes.fromhex("".join(digests[i + 1:]))}
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        if len(self.open) == level + 1:
            self.open.append([])
        self.open[level + 1].append((hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def finish(self, height: int) -> str:
        """Close the open runs below ``height``, also those of one node, and return the digest of all leaves."""
        for level in range(height):
            if self.open[level]:
                self.close(level)
        return self.open[height][0][0]


def append_block(nodes: pa.Table) -> pa.Table:
    """One block of consecutive nodes (at, digest, other columns) with their witnesses in it and its own digest, ``top``.

    A first block that is not full is a whole tree, and as high as it needs to be. Any other is part of a
    larger tree, and as high as a full one.
    """
    nodes, tree = nodes.take(pc.sort_indices(nodes["at"])), Frontier()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    alone = nodes["at"][0].as_py() == 0
    height = next(h for h in count() if FANOUT ** h >= len(nodes)) if alone else BLOCK_HEIGHT
    kind = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    top = tree.finish(height)
    return (nodes.append_column("witness", pa.array(tree.witnesses, kind))
            .append_column("top", pa.array([top] * len(nodes), pa.string())))


def extended(nodes: DataFrame, above: DataFrame, tree: Column, at: Column) -> DataFrame:
    """``nodes`` with the witness and top of the node of ``above`` (tree, at, witness, top) that each belongs to."""
    above = settled(above.select(F.struct("tree", "at").alias("node"), F.col("witness").alias("more"), F.col("top").alias("root")))
    if above.count() <= WITNESSES_TO_BROADCAST:
        above = F.broadcast(above)
    return nodes.join(above, F.struct(tree.alias("tree"), at.alias("at")) == F.col("node")).drop("node")


def proven(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, digest and any other columns) with ``witness`` and ``top``, the root of their tree.

    ``at`` counts a tree's nodes from 0. Blocks of nodes are appended in different tasks. The digests of the
    blocks are then appended to the tree above them in the same way, which extends the witnesses below.
    """
    schema = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(f"witness {WITNESS}, top string").fields])
    block = F.floor(F.col("at") / BLOCK).cast("long")
    low = settled(nodes.groupBy("tree", block).applyInArrow(append_block, schema))
    blocks = settled(low.groupBy("tree", block.alias("at")).agg(F.first("top").alias("digest")))
    if blocks.where("at > 0").isEmpty():
        return low
    return extended(low, proven(blocks), F.col("tree"), block).select(
        *nodes.columns, F.concat("witness", "more").alias("witness"), F.col("root").alias("top"))


def siblings(level: Column) -> Column:
    return F.lower(F.concat(F.hex(level["before"]), F.hex(level["after"])))


def proof_digest(witness: Column) -> Column:
    """The digest of all siblings in a witness, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(witness, siblings), ""), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that ``digest`` leads to with the siblings of ``witness``."""
    return F.aggregate(witness, digest, lambda below, level: F.sha2(F.concat(
        F.lower(F.hex(level["before"])), below, F.lower(F.hex(level["after"]))), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf and any other columns) with ``witness``, ``subroot`` and ``root``.

    Every language has a tree of its leaves by doc_id, and the root is that of the tree of their roots by
    language, a missing one first. Rows that share a doc_id are ordered by their leaf.
    """
    placed = ordered_positions(leaves.select(F.struct("*").alias("row"), "lang", "doc_id", "leaf"),
                               ["doc_id", "leaf"], ["lang"], out="at", start=-1)
    per_lang = proven(placed.select("row", F.col("lang").alias("tree"), "at", F.col("leaf").alias("digest")))
    subroots = per_lang.groupBy("tree").agg(F.first("top").alias("digest"))
    top = proven(ordered_positions(subroots.withColumnRenamed("tree", "lang"), ["lang"], out="at", start=-1)
                 .select(F.lit(0).alias("tree"), "at", "digest", "lang"))
    return extended(per_lang, top.select(F.col("lang").alias("tree"), F.lit(0).alias("at"), "witness", "top"), F.col("tree"), F.lit(0)).select(
        "row.*", F.concat("witness", "more").alias("witness"), F.col("top").alias("subroot"), "root")


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof digest, and whether a copy of it still leads to the root.

    In the copies of a third of the documents, chosen by their doc_id, the text is in lower case, which its
    witness must reveal unless it had no capitals.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = [F.col(c) for c in FIELDS]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(*fields).alias("leaf"), F.when(
        tampered & (lowered != F.col("text")), leaf(*fields[:-1], lowered)).alias("copy"))
    root = folded(F.coalesce("copy", "leaf"), F.col("witness"))
    return manifest(leaves).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")).alias("proof_sha256"),
                                   root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
