"""Finds secrets in texts: a trigram index picks the candidates of each rule, whose pattern then verifies them."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import documents
from deanery.llm.spans import count_of, listed, masked, matches

GAP = "\0"
MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its group ``group`` has at least ``least`` characters.

    Where a match takes a whole run of characters, the pattern itself asks for the length, so that the
    many short runs of ordinary text are never matches.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("git_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+"),
)


def literal_forms(tree: object) -> set[str]:
    """What texts matching a parsed pattern contain in this order; ``GAP`` stands for anything."""
    forms = {""}
    for operator, value in tree:
        name = str(operator)
        if name == "LITERAL":
            found = {chr(value).lower()}
        elif name == "SUBPATTERN":
            found = literal_forms(value[-1])
        elif name == "BRANCH":
            found = set().union(*map(literal_forms, value[1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = value
            found = ({""} | literal_forms(body)) if most == 1 else {f + GAP for f in literal_forms(body)} if least else {GAP}
        else:
            found = {GAP}
        forms = {re.sub(f"{GAP}+", GAP, a + b) for a in forms for b in found}
    return forms


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """The trigrams of which a lower-cased match holds all of at least one set; an empty set allows every text."""
    choices = {frozenset(f[i:i + 3] for i in range(len(f) - 2) if GAP not in f[i:i + 3])
               for f in literal_forms(re._parser.parse(pattern))}
    return {c for c in choices if not any(other < c for other in choices)}


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): by the trigram index, the rules that may match a document.

    The index holds the postings of the trigrams that the rules' queries name. A rule's choice of trigrams
    is met by the documents that the postings of all its trigrams have in common.
    """
    choices = [(rule.kind, number, t, len(c)) for rule in rules
               for number, c in enumerate(sorted(trigram_query(rule.pattern), key=sorted)) for t in c]
    wanted = docs.sparkSession.createDataFrame(choices, "kind string, choice int, trigram string, needed int")
    held = F.array(*(F.when(F.contains(F.col("low"), F.lit(t)), F.lit(t)) for t in sorted({c[2] for c in choices})))
    postings = (docs.select("doc_id", F.lower("text").alias("low"))
                .select("doc_id", F.explode(F.array_compact(held)).alias("trigram")))
    return (postings.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "choice")
            .agg(F.count_distinct("trigram").alias("met"), F.first("needed").alias("needed")).where("met = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def found_by(rule: Rule, number: int, text: Column) -> Column:
    """The spans of one rule; matches that are too short are dropped, not retried."""
    long_enough = F.filter(matches(text, rule.pattern), lambda m: F.length(
        F.regexp_extract(m["found"], rule.pattern, rule.group) if rule.group else m["found"]) >= rule.least)
    return F.transform(long_enough, lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("rule"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc``, a row of ``docs`` (doc_id, text and any other columns) as it is, and its ``spans`` by start, then rule.

    Rules without a mandatory trigram scan every text. Missing texts have no spans. Rows that share a
    doc_id, or have none, share their candidate rules, which each row's own text then verifies.
    """
    kinds = candidates(docs.select("doc_id", "text"), rules).withColumnRenamed("doc_id", "id")
    rows = docs.select(F.struct("*").alias("doc")).join(kinds, F.expr("doc.doc_id <=> id"), "left")
    text = F.coalesce("doc.text", F.lit(""))
    spans = []
    for number, rule in enumerate(rules):
        found = found_by(rule, number, text)
        if frozenset() not in trigram_query(rule.pattern):
            found = F.when(F.array_contains("kinds", rule.kind), found).otherwise(F.array())
        spans.append(found)
    return rows.select("doc", F.array_sort(F.concat(*spans)).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; all rows and columns stay."""
    found = find_secrets(docs)
    text = masked(F.col("doc.text"), F.col("spans"), MASK)
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, folder))
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    return found.select(
        "doc.doc_id", *(count_of(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
