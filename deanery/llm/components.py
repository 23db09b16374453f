"""Connected components of a link table, without gathering any group in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.llm.common import settled


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (left[i], right[i]) reduced to one link from each node to the smallest node it reaches.

    Keeps what is connected while a block of near copies costs one link per node, not one per pair.
    """
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[:len(left)], index[len(left):]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); component is the smallest reachable node.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour. A round costs joins and minimum aggregates only, and the number of rounds grows with
    the logarithm of the longest chain. Links with a missing end and self links are ignored.
    """
    links = settled(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = None
    while True:
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        links = both.where("b > a").join(smallest, "a").selectExpr("b AS a", "m AS b").distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = settled(
            links.join(smallest, "a").selectExpr("b AS a", "m AS b").where("a != b")
            .unionByName(smallest.selectExpr("a", "m AS b")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return links.selectExpr("a AS node", "b AS component").unionByName(
        links.selectExpr("b AS node", "b AS component").distinct())
