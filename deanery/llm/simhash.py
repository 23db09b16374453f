"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import documents, settled
from deanery.llm.components import connected_components, spanning_links
from deanery.llm.tiles import tile_pairs

SHINGLE_WORDS = 3
MAX_BITS = 3
TILE_ROWS = 2048
BLOCK_ROWS = 256


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle is one shingle; a missing text or one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(size))))),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column expression."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def linked_in_tiles(max_bits: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares two tiles of fingerprints (or one with itself) exactly and returns the links, reduced per tile pair.

    Both tiles are sorted by their number of set bits and cut into blocks. Two fingerprints whose
    counts differ by more than ``max_bits`` cannot link, so block pairs whose counts are that far
    apart are skipped; the others are compared by exclusive-or and bit count.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        alone = rows["tile_a"].iat[0] == rows["tile_b"].iat[0]
        rows = rows.assign(bits=np.bitwise_count(rows["fp"].to_numpy().view(np.uint64))).sort_values("bits")
        first, second = (rows, rows) if alone else (rows[rows["in_a"]], rows[~rows["in_a"]])
        found = []
        for i in range(0, len(first), BLOCK_ROWS):
            a = first.iloc[i:i + BLOCK_ROWS]
            for j in range(i if alone else 0, len(second), BLOCK_ROWS):
                b = second.iloc[j:j + BLOCK_ROWS]
                if b["bits"].iat[0] > int(a["bits"].iat[-1]) + max_bits:
                    break
                if a["bits"].iat[0] > int(b["bits"].iat[-1]) + max_bits:
                    continue
                apart = np.bitwise_count(a["fp"].to_numpy()[:, None].view(np.uint64) ^ b["fp"].to_numpy().view(np.uint64))
                x, y = np.nonzero(apart <= max_bits)
                x, y = a["node"].to_numpy()[x], b["node"].to_numpy()[y]
                found.append(spanning_links(x[x != y], y[x != y]))
        a, b = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1))
        return pd.DataFrame(dict(zip("ab", spanning_links(a, b), strict=True)))

    return compare


def slice_masks(groups: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks of which at least one leaves any two fingerprints up to ``max_bits`` bits apart equal.

    The 64 bits are cut into slices, and a mask keeps all but ``max_bits`` of them. More slices give longer
    and more masks; the fewest are taken whose masks have at least ``groups`` values.
    """
    for slices in range(max_bits + 1, 64):
        edges = [64 * i // slices for i in range(slices + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        masks = [sum(kept) for kept in combinations(parts, slices - max_bits)]
        if 1 << min(m.bit_count() for m in masks) >= groups:
            break
    return [m - (m >> 63 << 64) for m in masks]


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all ``classes`` (node, fp: distinct) at most ``max_bits`` bits apart.

    Each fingerprint joins one comparison group per mask of ``slice_masks``, chosen by the bits that the
    mask keeps. The number of groups follows the number of fingerprints, and masks grow with it, which
    keeps a group near one tile; a group that is larger because many near copies share these bits is
    compared tile by tile in different tasks.
    """
    groups = max(1, -(-classes.count() * 4 // (3 * tile_rows)))
    slices = F.array(*(F.struct(
        F.lit(k).alias("slice"), F.pmod(F.xxhash64(F.col("fp").bitwiseAND(F.lit(mask))), F.lit(groups)).alias("part"))
        for k, mask in enumerate(slice_masks(groups, max_bits))))
    rows = classes.select("node", "fp", F.inline(slices))
    group = ["slice", "part"]
    return (tile_pairs(rows, "fp", group, tile_rows).groupBy(*group, "tile_a", "tile_b")
            .applyInPandas(linked_in_tiles(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable through fingerprints at most ``max_bits`` bits apart.
    Equal fingerprints are compared once. Rows that share a doc_id count as one document; a row
    without a doc_id links with nothing and has no component_id.
    """
    prints = settled(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    classes = settled(prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")))
    same_id = prints.join(classes, "fp").selectExpr("doc_id AS a", "node AS b").where("a != b")
    links = fingerprint_links(classes, max_bits)
    repeated = prints.groupBy("doc_id").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high")
    bridges = same_id.join(repeated.selectExpr("doc_id AS a"), "a", "left_semi")
    components = connected_components(links.unionByName(bridges))
    placed = classes.join(components, "node", "left").selectExpr("fp", "coalesce(component, node) AS component_id")
    return prints.join(placed, "fp", "left").selectExpr(
        "doc_id", "fp", "CASE WHEN doc_id IS NOT NULL THEN component_id END AS component_id")


def first_of_groups(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` (doc_id, text and any other columns) per group of near copies: that of the smallest doc_id.

    Of rows that share this doc_id, one stays. Rows without a doc_id all stay.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).unionByName(docs.where("doc_id IS NULL"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the group of near copies it belongs to."""
    found = near_duplicate_groups(documents(spark, folder))
    return found.selectExpr("doc_id", "lower(lpad(hex(fp), 16, '0')) AS fingerprint", "component_id")
