"""Turns texts into fill-in-the-middle examples: prefix, middle and suffix, cut where a word ends."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percent of texts that are rearranged, and percent of these that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
EXAMPLE = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:binary>"

BYTES = np.uint64(0x0101010101010101)
LOW, HIGH = BYTES * np.uint64(0x7F), BYTES * np.uint64(0x80)
EIGHT, TOP = np.uint64(8), np.uint64(56)


def space_marks(words: np.ndarray) -> np.ndarray:
    """Eight bytes at a time: the top bit of every byte that is ASCII white space.

    Adding to seven-bit values never carries into the next byte, so the top bit of a sum tells whether a
    byte reaches a limit.
    """
    low = words & LOW
    other = (low ^ BYTES * np.uint64(0x20)) + LOW
    control = (low + BYTES * np.uint64(0x80 - 0x09)) & ~(low + BYTES * np.uint64(0x80 - 0x0E))
    return (~other | control) & ~words & HIGH


def unit_marks(raw: bytes) -> np.ndarray:
    """``raw`` as 64-bit words, with the top bit of every byte that ends a unit.

    A unit is a word with the white space before it. White space at the end of the text is one more.
    """
    if not raw:
        return np.empty(0, np.uint64)
    space = space_marks(np.frombuffer(raw + b" " * (8 - len(raw) % 8), "<u8"))
    followed = space >> EIGHT
    followed[:-1] |= space[1:] << TOP
    marks = ~space & followed & HIGH
    last = len(raw) - 1
    marks[last // 8] |= np.uint64(0x80 << last % 8 * 8)
    return marks


def unit_ends(raw: bytes) -> tuple[int, Callable[[int], int]]:
    """The number of units of ``raw``, and a function from k to the byte after the first k of them."""
    marks = unit_marks(raw)
    seen = np.cumsum(np.bitwise_count(marks), dtype=np.int64)

    def after(k: int) -> int:
        if k == 0:
            return 0
        word = int(np.searchsorted(seen, k))
        mark = int(marks[word])
        for _ in range(k - 1 - (int(seen[word - 1]) if word else 0)):
            mark &= mark - 1
        return 8 * word + (mark & -mark).bit_length() // 8

    return (int(seen[-1]) if raw else 0), after


def example(doc_id: int | None, raw: bytes, seed: int = SEED) -> dict:
    """One text as an example: the draws depend on ``seed`` and ``doc_id`` only.

    A text that is empty or holds one of the markers stays plain.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, kind, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))
    n, after = unit_ends(raw)
    if kind % 100 >= REARRANGED or not raw or any(marker in raw for marker in (p, s, m)):
        return {"n": n, "form": "plain", "output": raw}
    a, b = (after(k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = raw[:a], raw[a:b], raw[b:]
    form, output = ("spm", s + suffix + p + prefix) if order % 100 < SUFFIX_FIRST else ("psm", p + prefix + s + suffix)
    return {"n": n, "form": form, "output": output + m + middle,
            "prefix_chars": len(prefix.decode("utf-8", "replace")), "middle_chars": len(middle.decode("utf-8", "replace"))}


def infilled(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with ``example``: n, form, prefix_chars, middle_chars and output.

    ``n`` is the number of units. A missing text is an empty one. Rows that share a doc_id are cut by the
    same draws.
    """
    @F.arrow_udf(EXAMPLE)
    def examples(ids: pa.Array, texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                          ("output", pa.binary())])
        return pa.array([example(i, t or b"", seed) for i, t in zip(ids.to_pylist(), texts.to_pylist())], kind)

    found = docs.withColumn("example", examples(F.col("doc_id").cast("long"), F.col("text").cast("binary")))
    return found.withColumn("example", F.col("example").withField("output", F.col("example.output").cast("string")))


def restored(form: Column, output: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's units, form and cuts, with digests of its example and of the text restored from it."""
    made = infilled(documents(spark, folder)).select("doc_id", "example.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
