"""Scores the quality of whole texts with a small byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import documents

WIDTH, FILTERS, HIDDEN = 6, 16, 16
CHUNK = 512
FIT_ROWS, EPOCHS, BATCH = 3000, 8, 32
THRESHOLD = 0.3


@dataclass
class Network:
    """``filters`` (byte position, byte, filter) feed a hidden layer that scores how bad each chunk is."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.out_bias]


def text_bytes(text: str | None) -> np.ndarray:
    raw = (text or "").encode("utf-8", "replace")
    return np.frombuffer(raw.ljust(WIDTH, b"\0"), np.uint8)


def pair_tables(filters: np.ndarray) -> np.ndarray:
    """The filters' sums for every pair of neighbouring bytes, which halves the lookups."""
    return (filters[0::2, :, None] + filters[1::2, None]).reshape(WIDTH // 2, 1 << 16, FILTERS)


def chunk_maxima(raw: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Each filter's highest response in each chunk; a chunk reads on into the next, so no position is missed."""
    pairs = raw[:-1].astype(np.int32) << 8 | raw[1:]
    places, out = len(raw) - WIDTH + 1, []
    for start in range(0, places, 64 * CHUNK):
        n = min(64 * CHUNK, places - start)
        response = tables[0][pairs[start:start + n]]
        for j in range(1, WIDTH // 2):
            response += tables[j][pairs[start + 2 * j:start + 2 * j + n]]
        out.append(np.maximum.reduceat(response, np.arange(0, n, CHUNK)))
    return np.concatenate(out)


def badness(maxima: np.ndarray, net: Network) -> np.ndarray:
    return np.maximum(maxima @ net.hidden + net.hidden_bias, 0) @ net.out + net.out_bias[0]


def quality(text: str | None, net: Network, tables: np.ndarray) -> float:
    """The probability of good quality: that of the worst chunk. An empty text is scored as padding."""
    return float(1 / (1 + np.exp(np.clip(badness(chunk_maxima(text_bytes(text), tables), net).max(), -30, 30))))


def train(texts: list[str], good: np.ndarray, seed: int = 1) -> Network:
    """Fits a network by gradient descent; the gradient of a text goes through its worst chunk."""
    random = np.random.default_rng(seed)
    net = Network(*(random.normal(0, scale, shape).astype(np.float32) for scale, shape in (
        (0.3, (WIDTH, 256, FILTERS)), (0.3, (FILTERS, HIDDEN)), (0, HIDDEN), (0.3, HIDDEN), (0, 1))))
    raws, moments = [text_bytes(t) for t in texts], [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights()]
    weight = np.where(good == 1, 1.0, max(1.0, (good == 1).sum() / max((good != 1).sum(), 1)) ** 0.5)
    steps = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(raws))
        for batch in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            tables, slopes = pair_tables(net.filters), [np.zeros_like(w) for w in net.weights()]
            for i in batch:
                maxima = chunk_maxima(raws[i], tables)
                worst = int(badness(maxima, net).argmax())
                inner = np.maximum(maxima[worst] @ net.hidden + net.hidden_bias, 0)
                error = weight[i] * (1 / (1 + np.exp(-np.clip(inner @ net.out + net.out_bias[0], -30, 30))) - (good[i] != 1))
                back = error * net.out * (inner > 0)
                slopes[1] += np.outer(maxima[worst], back)
                slopes[2] += back
                slopes[3] += error * inner
                slopes[4] += error
                part = raws[i][worst * CHUNK:(worst + 1) * CHUNK + WIDTH - 1]
                n = len(part) - WIDTH + 1
                peak = sum(net.filters[j][part[j:j + n]] for j in range(WIDTH)).argmax(axis=0)
                for j in range(WIDTH):
                    slopes[0][j, part[peak + j], np.arange(FILTERS)] += net.hidden @ back
            steps += 1
            for w, slope, (mean, square) in zip(net.weights(), slopes, moments):
                mean += 0.1 * (slope / len(batch) - mean)
                square += 0.001 * ((slope / len(batch)) ** 2 - square)
                w -= 0.01 * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
    return net


def scored(text: Column, net: Network) -> Column:
    """The network's probability of good quality for a whole text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        tables = pair_tables(net.filters)
        return pd.Series([quality(t, net, tables) for t in texts], dtype=float)

    return score(text)


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """A network trained on up to ``FIT_ROWS`` labelled documents, taken by hash order of their ids.

    Without labelled rows the network is untrained and its scores mean nothing.
    """
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return train(rows["text"].tolist(), rows["quality"].to_numpy())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and class; documents whose id's CRC-32 is divisible by five are never learned from."""
    docs, held_out = documents(spark, folder), F.expr("coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)")
    net = fit(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), net).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
