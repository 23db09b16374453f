"""Token ids of a corpus in files that give any token without decoding those before it."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deanery.llm.common import documents
from deanery.llm.word_ids import WordIds
from deanery.session import shared_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: A segment, one row of a file, ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 20
RANK_BITS = 512

Level = dict[str, bytes]
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL))])
SEGMENT_DDL = ("part int, before long, n_ids long, doc_ids array<long>, ends array<long>, "
               "levels array<struct<chunks:binary,more:binary,ranks:binary>>")


def addressable(ids: np.ndarray) -> list[Level]:
    """``ids`` (unsigned integers) as levels of 8-bit chunks.

    The first level holds the lowest chunk of every id. The bitmap ``more`` marks those that go on in the
    next level, and ``ranks`` counts the marks before each run of ``RANK_BITS``, so that an id's place in
    the next level follows from one look and a few bit counts.
    """
    levels = []
    while True:
        goes_on = ids > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        bits = np.pad(bits, (0, RANK_BITS // 8 - len(bits) % (RANK_BITS // 8)))
        ranks = np.cumsum(np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype="<u4"), dtype="<u4")
        levels.append({"chunks": (ids & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": np.concatenate([np.zeros(1, "<u4"), ranks]).astype("<u4").tobytes()})
        if not goes_on.any():
            return levels
        ids = ids[goes_on] >> 8


def rank(level: Level, at: int) -> int:
    """How many of the first ``at`` ids of a level go on in the next."""
    run, rest = divmod(at, RANK_BITS)
    first = run * RANK_BITS // 8
    inside = int.from_bytes(level["more"][first:first + -(-rest // 8)], "little") & ((1 << rest) - 1)
    return int.from_bytes(level["ranks"][4 * run:4 * run + 4], "little") + inside.bit_count()


def id_at(levels: list[Level], at: int) -> int:
    """The id at one place."""
    value = 0
    for number, level in enumerate(levels):
        value |= level["chunks"][at] << 8 * number
        if not level["more"][at // 8] >> at % 8 & 1:
            break
        at = rank(level, at)
    return value


def ids_between(levels: list[Level], first: int, end: int) -> np.ndarray:
    """The ids from place ``first`` up to ``end``."""
    level, *higher = levels
    ids = np.frombuffer(level["chunks"], np.uint8, end - first, first).astype("<u4")
    if higher and first < end:
        byte = first // 8
        bits = np.unpackbits(np.frombuffer(level["more"], np.uint8, -(-end // 8) - byte, byte), bitorder="little")
        ids[bits[first % 8:first % 8 + end - first].view(bool)] |= ids_between(higher, rank(level, first), rank(level, end)) << 8
    return ids


def word_ids(tokenizer: str) -> WordIds:
    """Ids by a tokenizer file of the ``tokenizers`` library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        return np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    # The library writes the space byte as this letter.
    return WordIds(encode, {i: token.startswith("Ġ") for token, i in library.get_vocab(with_added_tokens=True).items()})


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each followed by ``END_ID``, to a new folder ``path``.

    The files hold the documents in ascending order of doc_id; rows that share one are ordered by a hash of
    their text. A missing text has no ids but the last. No text is taken for a special token.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"tokenizer": file.read()})
    order = ["doc_id", F.xxhash64("text")]
    parts = max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if "words" not in own:
            own["words"] = word_ids(own["tokenizer"])
        end, before = np.array([END_ID], "<u4"), 0
        doc_ids, ends, held = [], [0], []

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "n_ids": ends[-1], "doc_ids": doc_ids, "ends": ends[1:],
                "levels": addressable(np.concatenate(held))}], SEGMENT)

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else None
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), own["words"](batch["text"])):
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(ids) + 1)
                held += (ids, end)
                if ends[-1] >= SEGMENT_IDS:
                    yield segment()
                    before += ends[-1]
                    doc_ids, ends, held = [], [0], []
        if doc_ids:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"), "text")
     .mapInArrow(segments, SEGMENT_DDL).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the ids of all documents before it) and ids (little-endian 32-bit integers) of every document."""
    files = spark.read.schema(SEGMENT_DDL).parquet(path)
    # One row per part, of which each is as much as a task writes.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                starts = [0, *segment["ends"]]
                raw = ids_between(segment["levels"], 0, starts[-1]).tobytes()
                ids = [raw[4 * a:4 * b] for a, b in zip(starts, segment["ends"])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment["doc_ids"], pa.int64()), pa.array([segment["start"] + a for a in starts[:-1]], pa.int64()),
                    pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return (files.join(F.broadcast(parts), "part").select((F.col("earlier") + F.col("before")).alias("start"), "doc_ids", "ends", "levels")
            .mapInArrow(rows, "doc_id long, start long, ids binary"))


def ids_of(spark: SparkSession, path: str, doc_id: int, first: int = 0, end: int | None = None) -> list[int]:
    """The ids from place ``first`` up to ``end`` of one document, taken from the segment that holds it."""
    held = spark.read.schema(SEGMENT_DDL).parquet(path).where(F.array_contains("doc_ids", doc_id)).first()
    if held is None:
        raise KeyError(doc_id)
    at = held["doc_ids"].index(doc_id)
    start, stop = held["ends"][at - 1] if at else 0, held["ends"][at]
    levels = [level.asDict() for level in held["levels"]]
    return ids_between(levels, start + first, stop if end is None else min(stop, start + end)).tolist()


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all documents and reads them back: each document's place, token count and checksum."""
    path = f"{shared_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    write_tokens(documents(spark, folder), path, tokenizer_dir)
    return read_tokens(spark, path).select("doc_id", "start", F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))
