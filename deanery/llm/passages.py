"""Removes passages that documents repeat: every word inside a long window that also occurs elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from deanery.llm.common import documents, settled

WINDOW = 35
ANCHOR = 6
FACTORS = np.random.default_rng(35).integers(1 << 62, size=ANCHOR, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, unchanged; a missing text has none."""
    return (text or "").encode("utf-8", "replace").split()


def _hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def anchored_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The windows of a text as runs (run, anchor, content) with a common anchor.

    run is start * ``WINDOW`` + the number of windows, which is below ``WINDOW``: one number is cheaper to shuffle.
    The anchor of a window is the leftmost of its ``ANCHOR``-word shingles with the smallest hash, so equal
    windows have equal anchors at equal places. content is a hash of all words the run covers.
    """
    windows = len(words) - WINDOW + 1
    if windows < 1:
        return []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = sum(hashes[i:len(words) - ANCHOR + 1 + i] * FACTORS[i] for i in range(ANCHOR))
    shingles ^= shingles >> np.uint64(29)
    shingles *= FACTORS[0]
    anchors = np.arange(windows) + np.lib.stride_tricks.sliding_window_view(shingles, WINDOW - ANCHOR + 1).argmin(axis=1)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    lengths = np.diff(starts, append=windows)
    return [(s * WINDOW + n, a, _hash(words[s:s + n + WINDOW - 1]))
            for s, n, a in zip(starts.tolist(), lengths.tolist(), shingles[anchors[starts]].view(np.int64).tolist())]


def run_table(texts: DataFrame) -> DataFrame:
    """(id, run, anchor, content) for every run of every row of ``texts`` (id, text)."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in (batch[i:i + 1000] for i in range(0, len(batch), 1000)):
                rows = [(i, *run) for i, text in zip(some["id"], some["text"]) for run in anchored_runs(text_words(text))]
                yield pd.DataFrame(rows, columns=["id", "run", "anchor", "content"])

    return texts.mapInPandas(runs, "id long, run long, anchor long, content long")


def window_table(rows: DataFrame) -> DataFrame:
    """(id, run, anchor, content) for every single window in ``runs`` (run, anchor) of each row of ``rows`` (id, doc, runs)."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in (batch[i:i + 1000] for i in range(0, len(batch), 1000)):
                rows = []
                for i, doc, runs in zip(some["id"], some["doc"], some["runs"]):
                    words = text_words(doc["text"])
                    for run in runs:
                        start, windows = divmod(run["run"], WINDOW)
                        rows += [(i, at * WINDOW + 1, run["anchor"], _hash(words[at:at + WINDOW]))
                                 for at in range(start, start + windows)]
                yield pd.DataFrame(rows, columns=["id", "run", "anchor", "content"])

    return rows.select("id", "doc", "runs").mapInPandas(windows, "id long, run long, anchor long, content long")


@F.pandas_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                          StructField("text", StringType())]))
def remaining(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    """Each text without the windows of the runs ``repeated``: its words joined by one space."""
    out = []
    for text, runs in zip(texts, repeated):
        words = text_words(text)
        keep = np.ones(len(words), bool)
        for run in runs if runs is not None else ():
            start, windows = divmod(run, WINDOW)
            keep[start:start + windows + WINDOW - 1] = False
        left = b" ".join(words[i] for i in np.flatnonzero(keep)) if len(words) > keep.sum() else b" ".join(words)
        out.append((len(words), len(words) - int(keep.sum()), left.decode()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])


def repeated_windows(rows: DataFrame) -> DataFrame:
    """(id, repeated: array of runs) for ``rows`` (id, doc with text) with a window that occurs again.

    Equal windows share an anchor, so a run whose anchor occurs once is unique. Runs of equal content
    are repeated as a whole. What is left are runs that share only their anchor, as at the edges of a
    common passage: one run of each content is cut into windows, which are counted. Words are told apart
    by anchor and content together, two independent 64-bit hashes. Counts are summed
    before each shuffle, so a passage that very many documents share is no burden for one task.
    Whole rows are joined with their runs, so that a caller who joins them again shares that shuffle.
    """
    runs = run_table(rows.select("id", "doc.text"))
    contents = runs.groupBy("anchor", "content").agg((F.count("*") > 1).alias("again"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 OR again")
    words = ["anchor", "content"]
    contents = settled(contents.join(anchors.select("anchor", F.expr("n > 1").alias("unlike")), "anchor"))
    found = settled(runs.join(contents, words))
    unlike = found.where("unlike").groupBy(*words).agg(F.min(F.struct("id", "run")).alias("one"))
    cut = window_table(rows.join(unlike.groupBy("one.id").agg(
        F.collect_set(F.struct("one.run", "anchor")).alias("runs")), "id").dropDuplicates(["id"]))
    again = cut.groupBy(*words).agg(F.count("*").alias("n")).where("n > 1")
    single = cut.join(again, words, "left_semi").select("id", "run")
    return found.where("again").select("id", "run").unionByName(single).groupBy("id").agg(F.collect_set("run").alias("repeated"))


def without_passages(docs: DataFrame) -> DataFrame:
    """``doc``, a row of ``docs`` (doc_id, text and any other columns) as it is, and ``left`` (n_words, n_removed, text).

    A word goes if any ``WINDOW`` consecutive words around it also start anywhere else, in the same
    document or another one, judged on the texts as given. Shorter texts keep all words.
    """
    rows = docs.select(F.xxhash64("text", "doc_id").alias("id"), F.struct("*").alias("doc"))
    found = repeated_windows(rows)
    return rows.join(found, "id", "left").select("doc", remaining("doc.text", "repeated").alias("left"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words, how many of them repeated passages cover, and a digest of the rest."""
    return without_passages(documents(spark, folder)).select(
        "doc.doc_id", "left.n_words", "left.n_removed", F.sha2("left.text", 256).alias("kept_sha256"))
