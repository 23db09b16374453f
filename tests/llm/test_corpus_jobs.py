"""Each corpus job against a brute-force version, an exact round trip or held-out accuracy, odd rows included.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deanery.llm import (byte_bpe, embedding_groups, packing, passages, personal_data, quality_network, rule_outliers,
                         secret_scan, simhash, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string"
WORDS = "the of and river stone market green over under seven light paper winter cloud engine garden".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) * (pick.random() < 0.5) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, copies, a shared passage, and odd rows; ``kept`` and ``id`` are extra columns with clashing names."""
    shared = prose(99, 60)
    texts = [prose(i, 80) for i in range(20)] + [prose(1, 80), prose(2, 80) + " end"]
    texts += [f"{prose(30, 20)} {shared} {prose(31, 20)}", f"{prose(32, 9)} {shared}", "a b " * 50, "", " \n\t", "one", None,
              prose(40, 30000), "MIXED Case mixed case", "x" * 5000, "é中😀 é中😀 é中😀"]
    rows = [(i, t, "en", f"s{i % 3}", None, "k", "i") for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose(5, 50), None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    if not words:
        return 0
    import xxhash

    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_simhash_groups_equal_all_pairs(docs, empty):
    found = simhash.near_duplicate_groups(docs.select("doc_id", "text")).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    label = reachable([i for i in texts if i is not None], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(found) == docs.count()
    for row in found:
        if row["doc_id"] is None:
            assert row["component_id"] is None
        else:
            assert (row["fp"] % (1 << 64), row["component_id"]) == (prints[row["doc_id"]], label[row["doc_id"]])
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(label.values()))
    assert simhash.first_of_groups(empty).count() == 0


def test_fingerprint_tiles_find_links_in_hot_groups(spark):
    """Many fingerprints that share most bits fill several tiles of one group."""
    pick = random.Random(4)
    prints = list({pick.getrandbits(6) | 0xABC << 20 for _ in range(60)} | {pick.getrandbits(63) for _ in range(40)})
    classes = spark.createDataFrame(list(enumerate(prints)), "node long, fp long")
    links = simhash.fingerprint_links(classes, tile_rows=16).collect()
    ids = range(len(prints))
    label = reachable(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    pairs = {(r["a"], r["b"]) for r in links}
    assert reachable(ids, lambda a, b: (a, b) in pairs or (b, a) in pairs) == label


def test_passages_equal_counted_windows(docs, empty):
    found = passages.without_passages(docs).collect()
    texts = [passages.text_words(r["text"]) for r in docs.collect()]
    counts = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = {}
    for row, words in zip(docs.collect(), texts):
        gone = {k for i in range(len(words) - 34) if counts[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected[row["doc_id"], row["text"]] = len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    assert len(found) == docs.count() and sum(n for n, _ in expected.values()) > 300
    for row in found:
        assert (row["left"]["n_removed"], row["left"]["text"]) == expected[row["doc"]["doc_id"], row["doc"]["text"]]
    assert passages.without_passages(empty).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((12, 64))
    vectors = [(i, [float(x) for x in centres[i % 12] + random_.standard_normal(64) * 0.09], i % 2) for i in range(150)]
    vectors += [(200, vectors[0][1], 0), (201, vectors[0][1], None), (202, None, 0), (203, [0.0] * 64, 0),
                (204, [float("nan")] * 64, 0), (205, [], 0), (None, vectors[0][1], 0), (206, [1.0, None], 0)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in embedding_groups.embedding_links(rows).collect()}
    good = {i: (np.float32(v).astype(float), label) for i, v, label in vectors if i is not None and (i < 150 or i == 200)}

    def linked(a, b):
        (x, p), (y, q) = good[a], good[b]
        return p == q and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    label = reachable(list(good), linked)
    for i in good:
        assert found[i]["n_links"] == sum(linked(i, j) for j in good if j != i)
        assert (found[i]["component_id"], found[i]["kept"]) == (label[i], label[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in (201, 202, 203, 204, 205, 206, None))
    assert embedding_groups.embedding_links(rows.limit(0)).count() == 0


def test_vectors_that_share_an_id_have_links_of_their_own(spark):
    base, other = np.random.default_rng(5).standard_normal((2, 64))
    vectors = [(7, base), (7, other), (9, base * 1.001 + 0.001), (3, other + 0.001), (5, other - 0.001), (7, base)]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors], "vec_id long, embedding array<double>, label string")
    found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in embedding_groups.embedding_links(rows).collect())
    assert found == [(3, 2, 3), (5, 2, 3), (7, 2, 3), (7, 2, 7), (7, 2, 7), (9, 2, 7)]


@pytest.mark.parametrize("rows", [1, 10**6, 10**8, 10**10])
def test_longer_keys_find_vectors_at_the_threshold(rows):
    bits, tables = embedding_groups.table_keys(rows)
    random_ = np.random.default_rng(1)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in random_.standard_normal((2, 1500, 64)))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    near = 0.98 * x + np.sqrt(1 - 0.98**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    rotation = embedding_groups.learn_rotation(x, bits * tables)
    keys = [(v @ rotation >= 0).reshape(len(v), tables, bits) for v in (x, near)]
    assert (keys[0] == keys[1]).all(axis=2).any(axis=1).mean() > 0.97
    assert rows / 2**bits <= 2048


@pytest.mark.parametrize("groups", [1, 10**5, 10**8])
def test_masks_find_every_fingerprint_three_bits_apart(groups):
    masks, pick = simhash.slice_masks(groups), random.Random(groups)
    assert min((m % (1 << 64)).bit_count() for m in masks) >= np.log2(groups)
    for _ in range(2000):
        apart = sum(1 << b for b in pick.sample(range(64), 3))
        assert any(not m & apart for m in masks)


def test_rules_reject_planted_outliers(spark, docs, empty):
    good = [(i, prose(i, 150 + i).replace("the", "The"), 1) for i in range(300)]
    bad = [(1000 + i, " ".join(w.upper() + "*" * (3 + 4 * i) for w in prose(i, 120).split()), 0) for i in range(5)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    kept = {r["doc_id"] for r in rule_outliers.kept_by_rules(rows, rows.select("doc_id", "quality")).collect()}
    assert len(kept & set(range(300))) >= 299 and not kept & set(range(1000, 1005))
    labels = rows.select("doc_id", "quality")
    assert rule_outliers.kept_by_rules(docs, labels).columns == docs.columns
    assert rule_outliers.kept_by_rules(empty, labels.limit(0)).count() == 0


def test_outlier_model_counts_every_row(spark):
    rows = 60_000
    stats = spark.range(rows).selectExpr("id AS doc_id", "100 + id % 97 AS n_words", "500 + id % 1009 AS word_chars",
                                         "id % 13 AS n_symbols", "0L AS n_dup_lines", "0L AS n_repeat_words", "id % 31 AS n_upper")
    model = rule_outliers.fit_rules(stats, stats.selectExpr("doc_id", "1 AS quality"))
    scores = model.forest.score(rule_outliers.rates(stats.toPandas()))
    assert model.forest.rows == rows
    assert model.threshold == np.quantile(scores, 1 - rule_outliers.MAX_GOOD_REJECTED, method="higher")


def test_rule_statistics():
    assert rule_outliers.text_statistics("a b c d e f a b c d e\na#\n\na#") == (13, 15, 2, 1, 10, 0)
    assert rule_outliers.text_statistics(None) == (0, 0, 0, 0, 0, 0)


SECRETS = ["password=abc123 x", "Secret : 'tok' token:\"abcdefgh\"", "AKIA" + "Q" * 16, "AKIAQ", "f" * 24 + "g" + "a" * 23,
           "secret=token:abcdefghi", "api_key=" + "b" * 30 + " ApiKey = qwertyu", "é😀 passwd=hunter22", "\x01 token=abcdef", "", None]


def test_secret_spans_equal_plain_search(spark, empty):
    rows = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(SECRETS)] + [(None, SECRETS[0], "x")],
                                 "doc_id long, text string, kinds string")
    patterns = [(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
                (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    for row in secret_scan.find_secrets(rows).collect():
        expected = sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(patterns)
                          for m in re.finditer(p, row["doc"]["text"] or "") if len(m[g]) >= least)
        assert [(s["start"], s["rule"], s["end"]) for s in row["spans"] if s["rule"] < 3] == expected
    clean = secret_scan.without_secrets(rows)
    assert clean.columns == rows.columns and clean.count() == rows.count()
    assert clean.where("text LIKE '%hunter22%' OR text LIKE '%AKIAQQ%'").count() == 0
    assert secret_scan.without_secrets(empty).count() == 0


def test_trigram_queries():
    assert secret_scan.trigram_query("ab(?:cd|xy)z?[0-9]+") == {frozenset(["abc", "bcd"]), frozenset(["abx", "bxy"])}
    assert secret_scan.trigram_query("[0-9]+x") == {frozenset()}


def test_personal_spans(spark, empty):
    texts = ["mail a.b@c-d.example.org.", "1.2.3.4.5 300.1.1.1", "card 4111 1111 1111 1111 and 4111111111111112", "+1 (212) 555-0100",
             "call +1 (212) 555-0100 4111111111111111", "version 2.0 of 1234", "", None, "é😀 x@y.zz"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(rows).collect()}
    base = {i: [(s["kind"], s["start"], s["end"]) for s in r["base"]] for i, r in found.items()}
    assert base == {0: [("email", 5, 24)], 1: [("ip", 0, 7)], 2: [("card", 5, 24)], 3: [("phone", 0, 17)],
                    4: [], 5: [], 6: [], 7: [], 8: [("email", 3, 9)]}
    assert {s["kind"] for s in found[4]["spans"]} == {"card", "phone"}
    assert found[5]["spans"] == []
    assert personal_data.find_personal_data(empty.select("doc_id", "text")).count() == 0


def test_texts_with_very_many_matches(spark):
    """Counts that follow from how the texts are made; each is a single row."""
    texts = ["12 34 " * 500_000, " ".join(f"+1 (212) 555-{i % 10000:04}" for i in range(20_000)),
             "x a@b.org 1.2.3.4 " * 30_000, "secret=abcdef, " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["base"] for r in personal_data.find_personal_data(rows).collect()}
    assert [len(found[i]) for i in range(4)] == [0, 20_000, 60_000, 0]
    assert [(s["start"], s["end"]) for s in found[2] if s["kind"] == "ip"] == [(18 * i + 10, 18 * i + 17) for i in range(30_000)]
    secrets = {r["doc"]["doc_id"]: r["spans"] for r in secret_scan.find_secrets(rows).collect()}
    assert [(s["start"], s["end"]) for s in secrets[3]] == [(15 * i, 15 * i + 13) for i in range(20_000)]


def test_long_and_repetitive_hosts(spark):
    hosts = ["1" * 10_000, "ad1" * 3000, "bet." * 2500 + "x", "a-" * 5000, "9" * 300 + "casino"]
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert [r[0] for r in rows.select(url_rules.has_blocked_word(rows.host)).collect()] == [False, False, True, False, True]


def test_a_host_list_too_long_for_filters_is_joined(spark, monkeypatch):
    pages = spark.createDataFrame([("a.b", ""), ("c.d", "/"), ("x.net", "/"), ("", "")], "host string, path string")
    listed = spark.createDataFrame([("a.b",), ("a.b",), ("x.net",), ("other",)], "key string")
    want = sorted(url_rules.judge(pages, ("y/",), ("net/",), listed).collect())
    monkeypatch.setattr(url_rules, "MAX_BITS", 100)
    monkeypatch.setattr(url_rules.BloomCascade, "bits_for", lambda self, n: 64 if n < 2 else 128)
    assert sorted(url_rules.judge(pages, ("y/",), ("net/",), listed).collect()) == want


def test_url_verdicts_equal_plain_rules(spark):
    urls = ["http://A.net/x", "https://b.example.net/en/1?q", "https://example.net/en", "http://example.com/de/", "ftp://x.org/fr/a/b",
            "http://notexample.com/de/", "no scheme", None, "http://x.net", "http://", "http://free-bets.example.org/en/", "http://net/a"]
    host, path = url_rules.url_parts(F.col("url"))
    pages = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("host"), path.alias("path"))
    listed = pages.where("host LIKE '%bets%'").select(F.col("host").alias("key"))
    found = {r["url"]: (r["rule"], r["verdict"]) for r in
             url_rules.judge(pages, url_rules.BLOCK_RULES, url_rules.ALLOW_RULES, listed).collect()}
    assert found == {
        urls[0]: ("net/", "block"), urls[1]: ("example.net/en/", "allow"), urls[2]: ("net/", "block"),
        urls[3]: ("example.com/de/", "block"), urls[4]: ("org/fr/", "allow"), urls[5]: (None, "allow"), urls[6]: (None, "allow"),
        None: (None, "allow"), urls[8]: (None, "allow"), urls[9]: (None, "allow"), urls[10]: (None, "block"), urls[11]: ("net/", "block")}


def test_hosts_are_blocked_by_category(spark, tmp_path):
    """The host names are made up for the test."""
    bad = ["onlinecasino.com", "www.best-meds.org", "buycheappills24.com", "spam.mail.org", "m.freebets.com", "popads.listed.com"]
    good = ["uploads.com", "alphabets.org", "spills.com", "middlesex.org", "specialist.com", "soundtrack.org", "cheap-online.com", ""]
    spark.createDataFrame([(i, f"https://{h}/x") for i, h in enumerate(bad + good)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    table = spark.createDataFrame([("popads.listed.com",), ("absent.com",)], "key string")
    found = url_rules.url_verdicts(spark, str(tmp_path), table).where("verdict = 'block'").collect()
    assert {r["host"] for r in found} == set(bad)


def test_cascade_is_exact(spark):
    universe = spark.range(5000).selectExpr("CAST(id AS string) AS key")
    cascade = url_rules.BloomCascade(universe.where("key LIKE '%7'"), universe)
    assert universe.where(cascade.holds(F.col("key")) != F.expr("key LIKE '%7'")).count() == 0


def test_quality_network_on_held_out_texts():
    texts = [prose(i, 120) for i in range(200)] + [prose(i, 60) + " " + " ".join(w + "###" for w in prose(i, 60).split()) for i in range(80)]
    good = np.array([1] * 200 + [0] * 80)
    learn = np.arange(280) % 4 > 0
    net = quality_network.train([t for t, use in zip(texts, learn) if use], good[learn])
    tables = quality_network.pair_tables(net.filters)
    right = [(quality_network.quality(t, net, tables) >= 0.5) == bool(g) for t, g, use in zip(texts, good, learn) if not use]
    assert np.mean(right) > 0.95
    assert all(0 <= quality_network.quality(t, net, tables) <= 1 for t in (None, "", "a", "x" * 100000))


def test_bpe_equals_merging_by_rank(spark, docs):
    """A small vocabulary made of frequent pairs, so that tokens overlap in many ways."""
    pick, tokens = random.Random(1), [bytes([b]) for b in range(256)]
    while len(tokens) < 700:
        pair = pick.choice(tokens[97:123] + tokens[256:]) + pick.choice(tokens[97:110] + tokens[256:])
        if pair not in tokens and len(pair) < 12:
            tokens.append(pair)
    ranks = {t: i for i, t in enumerate(tokens)}
    encoder, own = byte_bpe.TextEncoder(ranks), {t.decode("latin-1"): i for t, i in ranks.items()}
    for seed in range(300):
        text = "".join(random.Random(seed).choice("abcdefg  \n.é") for _ in range(60))
        plain = [i for p in encoder.split(text) for i in (
            [ranks[p.encode()]] if p.encode() in ranks else
            [own[t] for t in byte_bpe.merged(p.encode().decode("latin-1"), own)])]
        assert encoder.ids(text).tolist() == plain
    ids = docs.select("text", byte_bpe.encoded(spark, ranks)("text").alias("ids"))
    back = ids.select("text", byte_bpe.decoded(ranks)("ids").alias("raw")).collect()
    assert all(bytes(r["raw"]).decode() == (r["text"] or "") for r in back)
    together = byte_bpe.encoded_and_decoded(docs, ranks).collect()
    assert len(together) == len(back)
    assert Counter((tuple(r["ids"]), bytes(r["raw"])) for r in together) == Counter(
        (tuple(r["ids"]), (r["text"] or "").encode()) for r in ids.collect())


def test_rank_file(tmp_path):
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([b"a", b"b", b"ab"])))
    assert byte_bpe.read_ranks(str(tmp_path / "ranks")) == {b"a": 0, b"b": 1, b"ab": 2}


def test_best_fit_prefers_the_tightest_compatible_bin():
    placed = packing.best_fit([(6, 1, 1), (5, 2, 2), (4, 1, 4), (4, 4, 8), (1, 8, 2)], 10)
    assert placed == [(0, 0), (1, 0), (1, 5), (0, 6), (1, 9) if placed[4][0] == 1 else (2, 0)]
    assert placed[4] == (2, 0)


def test_a_bin_takes_as_many_pieces_of_a_source_as_it_has_slots():
    # The source has three slots, so its fourth piece opens a new bin although there is space.
    assert packing.best_fit([(1, 7, 1 << i) for i in range(4)] + [(1, 0, 1 << 9)], 10) == [(0, 0), (0, 1), (0, 2), (1, 0), (0, 3)]


BYTES = {bytes([b]): b for b in range(256)}


def test_packing_places_every_token_once(spark, docs, empty):
    rows = spark.range(9000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'hot', CAST(id % 50 AS string)) AS source",
                                        "id DIV 2 AS cluster", "repeat('x', CAST(id * 37 % 900 AS int)) AS text")
    placed = packing.pack(rows, BYTES, 400).withColumn("n_tokens", F.size("ids")).join(
        rows.select("doc_id", "source", "cluster"), "doc_id").toPandas()
    assert placed.groupby("doc_id")["n_tokens"].sum().to_dict() == {i: i * 37 % 900 for i in range(9000)}
    for _, bin_ in placed.groupby("sequence_id"):
        ends = bin_.sort_values(["start", "n_tokens"])
        assert (ends["start"] + ends["n_tokens"]).max() <= 400 and (ends["start"].iloc[1:].to_numpy() >= (ends["start"] + ends["n_tokens"]).iloc[:-1]).all()
        assert bin_["cluster"].is_unique and bin_["source"].value_counts().max() <= packing.SOURCE_SLOTS
    assert packing.packed(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packing.packed(empty).count() == 0


def test_packing_splits_long_text_without_spaces(spark):
    rows = spark.createDataFrame([(1, "s", 1, "中" * 500), (2, "s", 2, "a b")], "doc_id long, source string, cluster long, text string")
    placed = packing.pack(rows, BYTES, 400).where("doc_id = 1").orderBy("piece").collect()
    assert [len(r["ids"]) for r in placed] == [400, 400, 400, 300]


def test_packing_texts_of_white_space():
    encoder, own = packing.Encoder(BYTES), byte_bpe.TextEncoder(BYTES)
    for text in (" " * 1_000_000, "a" + "\n " * 200_000 + "b", " " * 2000, "a b", ""):
        assert encoder.ids(text).tolist() == own.ids(text).tolist()


def test_packing_encodes_each_distinct_word_once():
    words = packing.word_ids(BYTES)
    plain, seen = words.encode, []
    words.encode = lambda text: seen.append(text) or plain(text)
    texts = [f"Row {i % 9} of the same old words" for i in range(300)] + ["two  spaces", "中" * 99, "a\n b", None]
    assert [bytes(ids.tolist()).decode() for ids in words(pa.array(texts))] == [text or "" for text in texts]
    assert [" ".join(seen).count(part) for part in ("old", "spaces", "中")] == [1, 1, 99]


def test_packed_pieces_hold_the_texts(spark, docs):
    rows = docs.where("doc_id != 3").selectExpr("doc_id", "source", "doc_id AS cluster", "text")
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    found = dict.fromkeys(texts, b"")
    for r in packing.pack(rows, BYTES, 400).orderBy("doc_id", "piece").collect():
        found[r["doc_id"]] += bytes(r["ids"])
    assert found == {i: t.encode() for i, t in texts.items()}


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rows = [(i if i < 6 else None, f"s{i}", prose(7, 300) + " end" * (i % 2) + "\n" * (i % 3)) for i in range(8)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = packing.packed_sequences(spark, str(tmp_path)).collect()
    assert len(placed) == 8 == len({r["sequence_id"] for r in placed})


def test_digest_of_kept_text(docs):
    whole = passages.without_passages(docs.where("doc_id = 7")).select(F.sha2("left.text", 256)).first()[0]
    assert whole == hashlib.sha256(prose(7, 80).encode()).hexdigest()
