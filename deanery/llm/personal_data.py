"""Finds personal data in texts: fixed patterns, and looser candidates that several weak labelers vote on."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import documents, settled
from deanery.llm.spans import apart, count_of, listed, matches

KINDS = ("email", "ip", "card", "phone")
#: Leftmost matches of these are the base spans, if ``valid`` holds for them.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms: numbers written right beside other numbers, phones without a plus, spelled-out addresses.
CANDIDATES = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]{1,63}+)++",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?+(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: First digits of payment cards, calling codes, and top-level domains that the gazetteer labeler knows.
GAZETTEER = {
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])[^0-9]",
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
}
CONTEXT = r"(?i)(?:mail|contact|phone|tel|call|fax|mobile|card|visa|pay|@|[0-9]{3}[^0-9]{0,12}$)"
CONTEXT_CHARACTERS = 40
VOTES = ("by_rule", "by_gazetteer", "by_context")
ROUNDS = 50


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits of ``number`` satisfy the Luhn checksum."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    """The condition that a base match of ``kind`` must meet."""
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return F.rlike(found, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return F.length(digits(found)).between(16, 19) & passes_luhn(digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(8, 15)
    return F.lit(True)


def valid_matches(text: Column, kind: str) -> Column:
    """The base spans of one kind; matches that fail its condition are dropped, not retried."""
    return F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["found"]))


def tagged(spans: Column, kind: str, vote: bool = False) -> Column:
    """Spans with their kind, and if asked with the vote of each labeler."""

    def one(m: Column) -> Column:
        fields = [F.lit(KINDS.index(kind)).alias("rank"), m["start"].alias("start"), m["end"].alias("end"),
                  F.lit(kind).alias("kind")]
        if vote:
            by_rule = m["found"].startswith("+") if kind == "phone" else valid(kind, m["found"])
            fields += [voted.cast("int").alias(name) for name, voted in zip(VOTES, (
                by_rule, F.rlike(m["found"], F.lit(GAZETTEER[kind])), F.rlike(m["before"], F.lit(CONTEXT))))]
        return F.struct(*fields)

    return F.transform(spans, one)


def estimate_reliabilities(votes: list[tuple[tuple[int, ...], int]]) -> Callable[[tuple[int, ...]], float]:
    """By expectation-maximisation, how likely a span with given votes is personal data.

    ``votes`` counts each combination. Labelers err independently given the truth; their rates of voting
    for true and for false spans start as those of labelers that are mostly right.
    """
    size = len(VOTES)
    prior, true, false = 0.5, [0.8] * size, [0.2] * size

    def posterior(vote: tuple[int, ...]) -> float:
        yes, no = prior, 1 - prior
        for v, t, f in zip(vote, true, false):
            yes, no = yes * (t if v else 1 - t), no * (f if v else 1 - f)
        return yes / (yes + no)

    for _ in range(ROUNDS):
        shares = [(vote, n * posterior(vote), n * (1 - posterior(vote))) for vote, n in votes]
        yes, no = sum(s[1] for s in shares), sum(s[2] for s in shares)
        prior = (yes + 1) / (yes + no + 2)
        true = [(sum(y for vote, y, _ in shares if vote[i]) + 4) / (yes + 5) for i in range(size)]
        false = [(sum(n for vote, _, n in shares if vote[i]) + 1) / (no + 5) for i in range(size)]
    return posterior


def train_classifier(counts: list[tuple[str, tuple[int, ...], int]]) -> dict[str, float]:
    """Weights of a logistic span classifier over kind and votes, fitted to the estimated probabilities.

    Spans without any vote, of which the texts may hold none, are added as a twentieth of all spans, so that
    the classifier learns to refuse them.
    """
    counts = counts + [(kind, (0,) * len(VOTES), 1 + sum(n for *_, n in counts) // 20) for kind in CANDIDATES]
    posterior = estimate_reliabilities([(vote, n) for _, vote, n in counts])
    names = [*CANDIDATES, *VOTES]
    weights, total = dict.fromkeys(names, 0.0), sum(n for *_, n in counts)
    for _ in range(500):
        slope = dict.fromkeys(names, 0.0)
        for kind, vote, n in counts:
            on = [kind, *(name for name, v in zip(VOTES, vote) if v)]
            error = posterior(vote) - 1 / (1 + math.exp(-sum(weights[name] for name in on)))
            for name in on:
                slope[name] += error * n / total
        weights = {name: w + 2 * slope[name] for name, w in weights.items()}
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the spans (rank, start, end, kind) of personal data in every row of ``docs`` (doc_id, text).

    Base spans always stay. A candidate is added if the classifier gives it a probability of at least one
    half and it overlaps no base span. A missing text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(tagged(valid_matches(text, k), k) for k in KINDS))
    loose = F.concat(*(tagged(matches(text, pattern, CONTEXT_CHARACTERS), k, vote=True) for k, pattern in CANDIDATES.items()))
    rows = settled(docs.select("doc_id", base.alias("base"), loose.alias("loose")).select(
        "doc_id", "base", apart(F.col("loose"), F.col("base")).alias("loose")))
    counts = rows.select(F.inline("loose")).groupBy("kind", *VOTES).count().collect()
    weights = train_classifier([(r["kind"], tuple(r[v] for v in VOTES), r["count"]) for r in counts])

    def accepted(c: Column) -> Column:
        kind = F.create_map(*(F.lit(x) for k in CANDIDATES for x in (k, weights[k])))[c["kind"]]
        return sum((c[v] * weights[v] for v in VOTES), kind) >= 0

    plain = F.transform(F.filter("loose", accepted), lambda c: F.struct(*(c[f].alias(f) for f in ("rank", "start", "end", "kind"))))
    return rows.select("doc_id", F.array_sort("base").alias("base"), F.array_sort(F.concat("base", plain)).alias("spans"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_personal_data(documents(spark, folder))
    return found.select("doc_id", *(count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
