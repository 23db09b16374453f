"""First come, first served under several unique keys at once.

A table that takes rows one at a time accepts a row when no accepted row
holds any of its unique keys. A rejected row holds nothing, so its keys stay
free for later rows. A grouped minimum per key cannot tell this: the first
holder of one key may itself lose another.

Most rows share no key with any other and are accepted at once. The others
are settled in rounds: a row that comes first for each of its keys among the
open rows is accepted, and the open rows that share a key with it are out.
When few rows are left open, one task ends the matter with a plain loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deanery.operators.ordering import ordered_positions
from deanery.session import shared_dir

#: Up to this many open rows are settled by one task; each costs it about 200 bytes.
ROWS_FOR_ONE_TASK = 200_000
#: Up to this many shared keys are sent to every task; more are joined by shuffling.
KEYS_TO_BROADCAST = 200_000


def _in_turn(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A plain loop over rows (position, then ``width`` keys) in order: the accepted ones."""
    def accept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken: list[set[str]] = [set() for _ in range(width)]
        for batch in batches:
            kept = []
            for row in batch.itertuples(index=False, name=None):
                if not any(key in held for key, held in zip(row[1:], taken)):
                    kept.append(row)
                    for key, held in zip(row[1:], taken):
                        held.add(key)
            yield pd.DataFrame(kept, columns=batch.columns)
    return accept


def _settled(rows: DataFrame, keys: list[str], in_one_task: int) -> DataFrame:
    """The accepted ones of ``rows`` (``_at``, unique, then ``keys``)."""
    accepted = []
    while rows.count() > in_one_task:
        first = rows
        for key in keys:
            lead = rows.groupBy(key).agg(F.min("_at").alias("_lead"))
            first = first.join(lead, key).where("_at = _lead").drop("_lead")
        first = first.select("_at", *keys).checkpoint()
        for key in keys:
            rows = rows.join(first.select(key), key, "left_anti")
        rows = rows.select("_at", *keys).checkpoint()
        accepted.append(first)
    last = rows.coalesce(1).sortWithinPartitions("_at").mapInPandas(_in_turn(len(keys)), rows.schema)
    return reduce(DataFrame.unionByName, accepted, last).checkpoint()


def first_come(rows: DataFrame, order_by: Sequence[str], unique: dict[str, Sequence[str | Column]], among: Column,
               out: str = "lost", in_one_task: int = ROWS_FOR_ONE_TASK) -> DataFrame:
    """``rows`` with ``out``: the first key of ``unique`` that an earlier accepted row holds; NULL when accepted.

    Rows are taken in the order of ``order_by``, whose values must be unique. ``unique`` names each
    key and its columns; NULLs in a key equal each other. Rows for which ``among`` does not hold take no
    part and have NULL in ``out``. ``rows`` is computed once and kept in the shared checkpoint folder.
    """
    shared_dir(rows.sparkSession)
    keys = [f"_key{i}" for i in range(len(unique))]
    part = F.coalesce(among, F.lit(False))
    base = rows.select("*", *[
        F.when(part, F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"c{i}") for i, c in enumerate(columns)])).alias(key)
        for key, columns in zip(keys, unique.values())]).checkpoint()
    tagged, shared = base, F.lit(False)
    for key in keys:
        held = (base.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select(key, F.lit(True).alias(f"{key}_shared")).checkpoint())
        tagged = tagged.join(F.broadcast(held) if held.count() <= KEYS_TO_BROADCAST else held, key, "left")
        shared = shared | F.col(f"{key}_shared").isNotNull()
    alone = tagged.where(~shared).select(*rows.columns, F.lit(None).cast("string").alias(out))
    contested = tagged.where(shared).select(*rows.columns, *[F.to_json(key).alias(key) for key in keys]).checkpoint()
    if contested.isEmpty():
        return alone
    numbered = ordered_positions(contested, order_by, out="_at").checkpoint()
    accepted = _settled(numbered.select("_at", *keys), keys, in_one_task)
    for i, key in enumerate(keys):
        numbered = numbered.join(accepted.select(key, F.col("_at").alias(f"_holder{i}")), key, "left")
    lost = F.coalesce(*[F.when(F.col(f"_holder{i}") < F.col("_at"), F.lit(name)) for i, name in enumerate(unique)])
    return alone.unionByName(numbered.select(*rows.columns, lost.alias(out)))
