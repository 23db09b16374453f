"""Positions of pattern matches in texts, as Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK, OTHER = "\x01", "\x02"
FOUND = "array<struct<start:int,end:int,found:string,before:string>>"
#: Positions are added up in blocks of this many parts (an even number), so that the work stays in proportion to a text.
BLOCK = 256
STRETCH = 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Every leftmost, non-overlapping match of a Java pattern: code points start to end (exclusive), and its text.

    ``before`` holds up to ``context`` characters before the match. The pattern must match at least one
    character and none of the control characters 1 and 2.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(OTHER)), pattern, f"{MARK}$0{MARK}")

    def located(parts: Column, block: Column, offset: Column, number: Column) -> Column:
        def step(so_far: Column, i: Column) -> Column:
            start = so_far["at"] + F.length(F.get(block, i - 1))
            end = start + F.length(F.get(block, i))
            first = F.greatest(number * BLOCK + i - context, F.lit(0))
            before = F.right(F.array_join(F.slice(parts, first + 1, number * BLOCK + i - first), ""), F.lit(context))
            one = F.struct(start.alias("start"), end.alias("end"), F.get(block, i).alias("found"),
                           (before if context else F.lit("")).alias("before"))
            return F.struct(end.alias("at"), F.concat(so_far["all"], F.array(one)).alias("all"))

        none = F.array().cast(FOUND)
        return F.when(F.size(block) > 1, F.aggregate(
            F.sequence(F.lit(1), F.size(block) - 1 - F.size(block) % 2, F.lit(2)),
            F.struct(offset.alias("at"), none.alias("all")), step, lambda end: end["all"])).otherwise(none)

    def placed(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda first: F.slice(parts, first, BLOCK))

        def in_blocks(blocks: Column) -> Column:
            sizes = F.transform(blocks, lambda block: F.length(F.array_join(block, "")))
            offsets = F.aggregate(sizes, F.array(F.lit(0)), lambda ends, size: F.concat(ends, F.array(F.element_at(ends, -1) + size)))
            return let(offsets, lambda at: F.flatten(F.transform(
                blocks, lambda block, number: located(parts, block, F.get(at, number), number))))

        return F.when(F.size(parts) > 1, let(blocks, in_blocks)).otherwise(F.array().cast(FOUND))

    return let(F.split(marked, MARK, -1), placed)


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, which are looked up by the stretch of text that they lie in."""
    def free(groups: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(
            F.slice(groups, cell(s["start"]) + 1, cell(s["end"] - 1) - cell(s["start"]) + 1),
            lambda group: F.exists(group, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))))

    def cell(at: Column) -> Column:
        return F.floor(at / STRETCH).cast("int")

    end = F.array_max(F.concat(spans["end"], others["end"]))
    groups = F.transform(F.sequence(F.lit(0), cell(end)), lambda c: F.filter(
        others, lambda o: (o["start"] < (c + 1) * STRETCH) & (o["end"] > c * STRETCH)))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(groups, free))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span (with fields of these names), comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each span replaced by ``mask``; spans are sorted by start, and overlapping ones share a mask."""

    def step(so_far: Column, s: Column) -> Column:
        apart = s["start"] >= so_far["at"]
        gap = F.concat(F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(mask))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"),
                        F.concat(so_far["out"], F.when(apart, gap).otherwise("")).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))).otherwise(text)
