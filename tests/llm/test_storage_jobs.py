"""Manifest, token files and fill-in-the-middle examples against plain versions, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from deanery.llm import infilling, manifest, token_files, word_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars long, root string, row string, tree string"
WORDS = ["the", "of", "River", "stone,", "é", "中文", "😀", "x1", "don't", "'s", "\t", "A\nB", " ", "\x1f", "1,234.5", ""]
TEXTS = [None, "", " ", "one", " two\n", "a  b\t\t c", "<P> marked", "ÀÉ <S", "x" * 3000, "word " * 9000, "\n\n", "é" * 9, "tail \r\n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts and prose, with extra columns whose names clash with those of the jobs."""
    pick = random.Random(3)
    texts = TEXTS + [" ".join(pick.choice(WORDS) for _ in range(pick.randrange(60))) for _ in range(300)]
    rows = [(i * 7 % 1009, t, pick.choice(["en", "en", "en", "de", None, "é", "z"]), pick.choice(["web", None]), i, "r", "w", "t")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """The root over ``leaves``, and for each the (place, run) pairs on its way there."""
    paths, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append((place, [d for d, _ in run]))
        level = [(digest(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], paths


def expected_manifest(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {lang: sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs}
    trees = {lang: tree_of([leaf_of(r, r["text"]) for r in group]) for lang, group in groups.items()}
    root, tops = tree_of([trees[lang][0] for lang in langs])
    out = {}
    for lang, top in zip(langs, tops):
        for row, path in zip(groups[lang], trees[lang][1]):
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            folded = leaf_of(row, text)
            for place, run in path + top:
                folded = digest(*run[:place], folded, *run[place + 1:])
            proof = digest(*(d for place, run in path + top for i, d in enumerate(run) if i != place))
            out[row["doc_id"]] = (leaf_of(row, row["text"]), trees[lang][0], root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("height", [1, 2, 4])
def test_manifest_equals_a_whole_tree(spark, docs, tmp_path, monkeypatch, height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** height)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r[0]: tuple(r)[1:] for r in manifest.verified_manifest(spark, str(tmp_path)).collect()}
    want = expected_manifest(docs.collect())
    assert found == want
    assert 0 < sum(not verified for *_, verified in want.values()) < len(want) / 2


@pytest.mark.parametrize("n", [1, 7, 8, 9, 64, 65])
def test_manifest_of_few_documents(spark, tmp_path, n):
    rows = [(i, f"Text {i}", "en", None, i, None, None, None) for i in range(n)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r[0]: tuple(r)[1:] for r in manifest.verified_manifest(spark, str(tmp_path)).collect()}
    assert found == expected_manifest(spark.read.parquet(str(tmp_path / "documents.parquet")).collect())


def test_manifest_with_repeated_and_missing_ids(spark):
    leaves = spark.createDataFrame([(None, None, "aa"), (None, None, "bb"), (1, "en", "cc"), (1, "en", "cc"), (1, "en", "dd")],
                                   "doc_id long, lang string, leaf string")
    found = manifest.manifest(leaves)
    assert found.columns == ["doc_id", "lang", "leaf", "witness", "subroot", "root"]
    rows = found.select("leaf", "root", manifest.folded(found.leaf, found.witness).alias("again")).collect()
    assert sorted(r["leaf"] for r in rows) == ["aa", "bb", "cc", "cc", "dd"] and all(r["again"] == r["root"] for r in rows)
    assert manifest.manifest(leaves.limit(0)).count() == 0


def test_any_id_is_found_in_its_levels():
    pick = np.random.default_rng(1)
    for size in (0, 1, 511, 512, 513, 3000):
        ids = (pick.integers(0, 1 << 32, size, np.uint64) >> pick.integers(0, 32, size, np.uint64)).astype("<u4")
        levels = token_files.addressable(ids)
        assert [token_files.id_at(levels, i) for i in range(size)] == ids.tolist()
        for first, end in ((0, size), (size // 3, size // 2), (size // 2, size), (5, 5)):
            if end <= size:
                assert token_files.ids_between(levels, first, end).tolist() == ids[first:end].tolist()


def test_token_files_give_back_every_id(spark, docs, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT_IDS", 2000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.stored_tokens(spark, str(tmp_path)).collect()}
    start, want = 0, {}
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        want[row["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == want
    path = str(tmp_path / "ids")
    token_files.write_tokens(docs, path)
    long = next(r for r in docs.collect() if (r["text"] or "").startswith("word "))
    ids = tokenizer.encode(long["text"], add_special_tokens=False).ids
    assert token_files.ids_of(spark, path, long["doc_id"], 4000, 4010) == ids[4000:4010]
    assert token_files.ids_of(spark, path, long["doc_id"]) == [*ids, 2]
    with pytest.raises(KeyError):
        token_files.ids_of(spark, path, -1)


@pytest.mark.parametrize("size", [1, 900, 1 << 20])
def test_token_files_encode_each_distinct_word_once(monkeypatch, size):
    monkeypatch.setattr(word_ids, "BYTES_AT_ONCE", size)
    monkeypatch.setattr(word_ids, "WORDS_AT_ONCE", 7)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        words = token_files.word_ids(file.read())
    plain, seen = words.encode, []
    words.encode = lambda text: seen.append(text) or plain(text)
    pick = random.Random(8)
    texts = TEXTS + [" ".join(pick.choice(WORDS) for _ in range(pick.randrange(9))) for _ in range(500)]
    assert [ids.tolist() for ids in words(pa.array(["cut off", *texts])[1:])] == [plain(text or "").tolist() for text in texts]
    seen.clear()
    assert len(list(words(pa.array([f"Row {i % 9} of the same old words" for i in range(300)])))) == 300
    if size == 1 << 20:
        assert " ".join(seen).split().count("old") == 1
    assert list(words(pa.array([], pa.string()))) == []


def test_token_files_with_repeated_ids_or_no_rows(spark, tmp_path):
    rows = [(None, "a"), (None, None), (5, "b c"), (5, "b c"), (5, "d")]
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "some"))
    found = token_files.read_tokens(spark, str(tmp_path / "some")).collect()
    ends = sorted((r["start"], r["start"] + len(r["ids"]) // 4, r["doc_id"]) for r in found)
    assert [e[0] for e in ends] == [0, *(e[1] for e in ends[:-1])] and [e[2] for e in ends] == [None, None, 5, 5, 5]
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def expected_example(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_unit_ends_equal_the_pattern():
    pick = random.Random(2)
    texts = [t for t in TEXTS if t] + ["".join(pick.choice("a b\t\n\x0b\x0c\r\x08\x0e\x1f!é中😀\x7f\xa0") for _ in range(size)) for size in range(1, 90)]
    for text in texts:
        raw, n, after = text.encode(), *infilling.unit_ends(text.encode())
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        assert n == len(units)
        assert [raw[:after(k)].decode() for k in range(n + 1)] == ["".join(units[:k]) for k in range(n + 1)]


def test_examples_equal_the_plain_version(spark, docs, tmp_path):
    made = infilling.infilled(docs)
    assert made.columns == [*docs.columns, "example"]
    want = {r["doc_id"]: expected_example(r["doc_id"], r["text"] or "") for r in docs.collect()}
    assert {r["doc_id"]: tuple(r["example"]) for r in made.collect()} == want
    assert {form for _, form, *_ in want.values()} == {"plain", "spm", "psm"}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in infilling.infilling_examples(spark, str(tmp_path)).collect():
        *start, output = want[row["doc_id"]]
        assert tuple(row) == (row["doc_id"], *start, digest(output), digest(texts[row["doc_id"]]))
    assert infilling.infilled(docs.limit(0)).count() == 0
    assert infilling.infilled(spark.createDataFrame([(None, None)], "doc_id long, text string")).first()["example"]["form"] == "plain"
