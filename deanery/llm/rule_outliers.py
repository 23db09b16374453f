"""Rejects documents whose rule statistics are anomalous, by an isolation forest calibrated on labelled rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from deanery.llm.common import documents, settled
from deanery.operators.ordering import dense_ids

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
PRIOR_WORDS, PRIOR_CAPITALS = 50, 0.015
FEATURES = 3
TREES, LEVELS = 100, 8
MAX_GOOD_REJECTED = 0.001


def repeated_words(words: list[bytes]) -> int:
    """The number of words inside ``WINDOW``-word windows that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = np.fromiter((counts[w] > 1 for w in windows), np.int64, len(windows))
    return int((np.convolve(repeated, np.ones(WINDOW, np.int64)) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS``; words are runs without ASCII white space, a missing text has none."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    characters = b"".join(words).decode("utf-8")
    return (len(words), len(characters), len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), sum(map(str.isupper, characters)))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics(texts: pd.Series) -> pd.DataFrame:
    rows = [text_statistics(t) for t in texts]
    return pd.DataFrame(rows, columns=STATISTICS)


def rates(rows: pd.DataFrame) -> np.ndarray:
    """The forest's features: word length, symbols and capitals as rates, whatever the text's length.

    Every text is judged as if ``PRIOR_WORDS`` ordinary words of five characters stood beside it, so that the
    chance variation of very short texts does not look anomalous.
    """
    words = rows["n_words"].to_numpy(float) + PRIOR_WORDS
    characters = rows["word_chars"].to_numpy(float) + 5 * PRIOR_WORDS
    capitals = rows["n_upper"].to_numpy(float) + PRIOR_CAPITALS * 5 * PRIOR_WORDS
    return np.stack([characters / words, np.log1p(100 * rows["n_symbols"].to_numpy() / words),
                     np.log1p(100 * capitals / characters)], axis=1)


@dataclass
class IsolationForest:
    """Trees of random splits as arrays over (tree, node); ``depth`` is the expected path length at a leaf."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    rows: int = 0

    def node(self, tree: int, x: np.ndarray) -> np.ndarray:
        """The node of a tree that each row of ``x`` ends in."""
        feature, split = self.feature[tree], self.split[tree]
        node = np.zeros(len(x), np.int64)
        for _ in range(LEVELS):
            right = x[np.arange(len(x)), feature[node]] >= split[node]
            node = np.where(np.isnan(split[node]), node, 2 * node + 1 + right)
        return node

    def score(self, x: np.ndarray) -> np.ndarray:
        """2 ** (-mean path length / the mean of a random tree): near 1 for rows that few splits isolate."""
        total = np.zeros(len(x))
        for tree, depth in enumerate(self.depth):
            total += depth[self.node(tree, x)]
        return 2.0 ** (-total / len(self.depth) / max(_path(self.rows), 1.0))


def _path(n: int) -> float:
    """The average path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def _level(stats: DataFrame, forest: IsolationForest, level: int) -> pd.DataFrame:
    """tree, node, n and each feature's lowest (l0, ...) and highest value (h0, ...) for the nodes of a level."""
    first, width = 2 ** level - 1, 2 ** level
    ends = [f"{end}{i}" for end in "lh" for i in range(FEATURES)]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((TREES, width), np.int64)
        low, high = np.full((TREES, width, FEATURES), np.inf), np.full((TREES, width, FEATURES), -np.inf)
        for batch in batches:
            x = rates(batch)
            for tree in range(TREES):
                node = forest.node(tree, x) - first
                order = np.argsort(node, kind="stable")[np.count_nonzero(node < 0):]
                if len(order):
                    at, start, count = np.unique(node[order], return_index=True, return_counts=True)
                    n[tree, at] += count
                    low[tree, at] = np.minimum(low[tree, at], np.minimum.reduceat(x[order], start))
                    high[tree, at] = np.maximum(high[tree, at], np.maximum.reduceat(x[order], start))
        tree, at = np.nonzero(n)
        yield pd.DataFrame({"tree": tree, "node": at + first, "n": n[tree, at]}).join(
            pd.DataFrame(np.hstack([low[tree, at], high[tree, at]]), columns=ends))

    parts = stats.select(*STATISTICS).mapInPandas(summed, "tree long, node long, n long, " + ", ".join(f"{e} double" for e in ends))
    return (parts.groupBy("tree", "node").agg(F.sum("n").alias("n"), *[(F.min if e[0] == "l" else F.max)(e).alias(e) for e in ends])
            .orderBy("tree", "node").toPandas())


def grow_forest(stats: DataFrame, seed: int = 1) -> IsolationForest:
    """A forest over all rows of ``stats``, grown level by level.

    Each level takes one pass, which brings back the size and the value ranges of at most
    ``TREES`` * 2 ** ``LEVELS`` nodes. A node is split at a random place within the range of one feature.
    """
    random, shape = np.random.default_rng(seed), (TREES, 2 ** (LEVELS + 1) - 1)
    forest = IsolationForest(np.zeros(shape, np.int64), np.full(shape, np.nan), np.zeros(shape))
    for level in range(LEVELS + 1):
        nodes = _level(stats, forest, level)
        if level == 0:
            forest.rows = int(nodes["n"].max()) if len(nodes) else 0
        for tree, node, n, *ends in nodes.itertuples(index=False, name=None):
            low, high = np.array(ends[:FEATURES]), np.array(ends[FEATURES:])
            varied = np.flatnonzero(low < high)
            if level == LEVELS or not len(varied):
                forest.depth[tree, node] = level + _path(n)
                continue
            f = forest.feature[tree, node] = random.choice(varied)
            forest.split[tree, node] = random.uniform(np.nextafter(low[f], high[f]), high[f])
    return forest


@dataclass
class RuleModel:
    forest: IsolationForest
    threshold: float


def fit_rules(stats: DataFrame, labels: DataFrame) -> RuleModel:
    """The forest over all rows of ``stats``, and the lowest threshold that spares labelled good rows.

    At most ``MAX_GOOD_REJECTED`` of all rows labelled good may score above the threshold. Without
    labelled good rows nothing is rejected as an outlier.
    """
    model = RuleModel(grow_forest(stats), np.inf)
    good = stats.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    scores = settled(good.select(outlier_score(model, F.struct(*STATISTICS)).alias("score")))
    rows = scores.count()
    if rows:
        place = int(np.ceil((rows - 1) * (1 - MAX_GOOD_REJECTED))) + 1
        model.threshold = dense_ids(scores, ["score"], "place").where(F.col("place") == place).first()["score"]
    return model


def base_failed(stats: str = "") -> Column:
    """The fixed rules: fewer than ten words, or over a fifth of the words in repeated windows."""
    return F.expr(f"{stats}n_words < 10 OR 100 * {stats}n_repeat_words > 20 * {stats}n_words")


def outlier_score(model: RuleModel, stats: Column) -> Column:
    """The isolation score of a statistics struct."""
    forest = model.forest

    @F.pandas_udf("double")
    def of(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(rates(rows)))

    return of(stats)


def kept_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) that pass the fixed rules and are no outliers."""
    model = fit_rules(settled(docs.select("doc_id", statistics("text").alias("s")).select("doc_id", "s.*")), labels)
    judged = docs.select(F.struct("*").alias("doc"), statistics("text").alias("s"))
    return (judged.where(~base_failed("s.")).where(outlier_score(model, F.col("s")) <= model.threshold)
            .select("doc.*"))


def rule_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every document.

    kept is false if a fixed rule fails, else if the isolation score is above the calibrated threshold.
    """
    stats = settled(documents(spark, folder).select("doc_id", statistics("text").alias("s")).select("doc_id", "s.*"))
    model = fit_rules(stats, spark.read.parquet(f"{folder}/labels.parquet"))
    return (stats.withColumn("base_failed", base_failed())
            .withColumn("outlier_score", outlier_score(model, F.struct(*STATISTICS)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("outlier_score") <= model.threshold)))
