"""Packs documents into fixed-length training sequences by conflict-constrained best fit."""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.byte_bpe import PATTERN, TextEncoder, vocabulary
from deanery.llm.simhash import near_duplicate_groups
from deanery.llm.word_ids import WordIds

CAPACITY = 2048
LOT_ROWS = 4096
LOT_BYTES = 32 << 20
SOURCE_SLOTS = 4
#: White space beyond this length overflows the stack of the encoding library.
LONG_GAP = 100_000


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[tuple[int, int]]:
    """(bin, start) of each piece (length, source bitmap, cluster bitmap), taken in the given order.

    A source bitmap has a bit for each piece of the source that a bin may hold; a bin's own bitmap has as
    many of them set as it holds. Open bins stand in the order of their free space. A piece goes to the
    tightest bin that is large enough, has a bit of its source left and shares no cluster bit with it: the
    search starts at the first bin with enough space and goes on to its successors until one is compatible.
    If none is, the piece opens a new bin.
    """
    free: list[tuple[int, int]] = []
    sources, clusters, placed = [], [], []
    for length, source, cluster in pieces:
        at = bisect_left(free, (length, -1))
        while at < len(free) and (source and sources[free[at][1]] & source == source or clusters[free[at][1]] & cluster):
            at += 1
        if at < len(free):
            space, number = free.pop(at)
        else:
            space, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        left = source & ~sources[number]
        sources[number] |= left & -left
        clusters[number] |= cluster
        placed.append((number, capacity - space))
        if space > length:
            insort(free, (space - length, number))
    return placed


class Encoder:
    """Token ids of texts by the ``tiktoken`` library; no text is taken for a special token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.long_gap = re.compile(rf"\s{{{LONG_GAP}}}")

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= LONG_GAP and self.long_gap.search(text):
            return TextEncoder(self.ranks).ids(text)
        return np.array(self.library.encode_ordinary(text), np.int32)


def word_ids(ranks: dict[bytes, int]) -> WordIds:
    """Ids by the vocabulary ``ranks``."""
    return WordIds(Encoder(ranks).ids, {i: token.startswith(b" ") for token, i in ranks.items()})


def codes(column: pa.ChunkedArray) -> list[int | None]:
    """A small number for each distinct value of ``column``; none for a missing one."""
    return column.combine_chunks().dictionary_encode().indices.to_pylist()


def lots_for(docs: DataFrame) -> int:
    """How many lots of about ``LOT_ROWS`` documents or ``LOT_BYTES`` of text ``docs`` makes."""
    n, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(1, -(-n // LOT_ROWS), -(-size // LOT_BYTES))


PIECES = "doc_id long, piece int, sequence_id long, start int, ids array<int>"


def pack(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, clusters: DataFrame | None = None) -> DataFrame:
    """The token ids of every document of ``docs`` (doc_id, source, cluster, text) with their place: one row per piece.

    Lengths are tokens of the vocabulary ``ranks``. The pieces of a sequence_id, put together in the order
    of ``start``, are the sequence; those of a document, in the order of ``piece``, are its text. A document
    longer than ``capacity`` fills whole sequences of its own, and only its rest is packed with others. A
    sequence holds at most one document of a duplicate cluster and at most ``SOURCE_SLOTS`` of a source; a
    missing source or cluster conflicts with nothing. Documents are dealt by hash, whatever their source,
    to ``lots_for`` them lots, and each lot is packed by itself, longest documents first. Empty documents get
    a place of length zero.

    With ``clusters`` (key, cluster), ``cluster`` of ``docs`` is a key of few documents into that table, which
    meets the texts in their lots, so that they are shuffled once.
    """
    def dealt(rows: DataFrame, *by: str) -> DataFrame:
        return rows.withColumn("lot", F.pmod(F.xxhash64(*by), F.lit(lots)))

    lots = lots_for(docs)
    rows = dealt(docs.select("doc_id", "source", "cluster", "text"), *(["doc_id", "cluster", "source"] if clusters is None else ["cluster"]))
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def pack_lot(lot: pa.Table) -> pa.Table:
        own = shared.value
        if "words" not in own:
            own["words"] = word_ids(own["ranks"])
        ids = [found for texts in lot["text"].chunks for found in own["words"](texts)]
        rest = pa.array([len(i) % capacity for i in ids], pa.int64())
        order = pc.sort_indices(lot.append_column("rest", rest), [
            ("rest", "descending"), *((c, "ascending") for c in ("doc_id", "source", "cluster", "text"))])
        lot, rest, ids = lot.drop("text").take(order), rest.take(order).to_pylist(), [ids[i] for i in order.to_pylist()]
        slots = (1 << SOURCE_SLOTS) - 1
        bits = [(length, 0 if source is None else slots << source * SOURCE_SLOTS, 0 if cluster is None else 1 << cluster)
                for length, source, cluster in zip(rest, codes(lot["source"]), codes(lot["cluster"]))]
        first, out, full = lot["lot"][0].as_py() << 32, [], 0
        for row, (number, start) in enumerate(best_fit(bits, capacity)):
            whole = len(ids[row]) // capacity
            out += [(row, i, first + (1 << 31) + full + i, 0, capacity) for i in range(whole)]
            full += whole
            if rest[row] or not whole:
                out.append((row, whole, first + number, start, rest[row]))
        row, piece, sequence, start, length = zip(*out)
        ends = np.cumsum([0, *length], dtype=np.int32)
        return pa.table({
            "doc_id": lot["doc_id"].take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
            "sequence_id": pa.array(sequence, pa.int64()), "start": pa.array(start, pa.int32()),
            "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))})

    def pack_clustered(lot: pa.Table, found: pa.Table) -> pa.Table:
        cluster = dict(zip(found["key"].to_pylist(), found["cluster"].to_pylist()))
        known = pa.array([cluster.get(key) for key in lot["cluster"].to_pylist()], pa.int64())
        return pack_lot(lot.set_column(lot.column_names.index("cluster"), "cluster", known))

    if clusters is None:
        return rows.groupBy("lot").applyInArrow(pack_lot, PIECES)
    return rows.groupBy("lot").cogroup(dealt(clusters.select("key", "cluster"), "key").groupBy("lot")).applyInArrow(pack_clustered, PIECES)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with the published vocabulary, for documents without near copies; exact copies form a duplicate cluster."""
    return pack(docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text"), vocabulary(tokenizer_dir))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every piece of every document, with its training sequence and the place in it.

    No two near copies share a sequence. A document without a doc_id goes by the hash of its text, so that
    its near copies are found too.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("cluster"))
    groups = near_duplicate_groups(docs.select(F.col("cluster").alias("doc_id"), "text"))
    return pack(docs, vocabulary(tokenizer_dir), clusters=groups.selectExpr("doc_id AS key", "component_id AS cluster").distinct())
