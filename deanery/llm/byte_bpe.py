"""Byte-level BPE encoding by longest matches and backtracking, and decoding."""

from __future__ import annotations

import base64
import gc
import os
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import documents

#: How the published vocabulary splits a text into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How many words, and how many pieces of words, a Python worker remembers, at about 200 bytes each.
REMEMBERED_WORDS, REMEMBERED = 500_000, 150_000
AT_ONCE = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id (the merge rank) from a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The published vocabulary, from the rank file in ``tokenizer_dir``; by default the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def merged(raw: str, ranks: dict[str, int], least: int = 1) -> list[str]:
    """``raw`` by the definition of BPE: join the adjacent pair of lowest rank, leftmost first, while one exists.

    Stops early when ``least`` parts are left.
    """
    parts = list(raw)
    while len(parts) > least:
        rank, at = min((ranks.get(a + b, len(ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank > len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Encoder(dict):
    """Piece to ids (packed 32-bit integers), computed on first use; remembers up to ``REMEMBERED`` pieces at a time.

    Bytes are mapped to the characters of the same number, so that an automaton over text finds the
    longest token at a position. The encoding is the sequence of longest tokens in which every two
    neighbours would also stand after merging just the two. A token that does not stand is shortened to
    the next token it begins with; when none is left, the position is given up for good and the token
    before it is shortened. So each position is left at most once, and long pieces take linear time.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.widest = max(map(len, self.ranks))
        self.halves: dict[str, tuple[str, str]] = {}
        self.starts: dict[str, str] = {"": ""}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.tokens = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            parts = merged(token, self.ranks, 2)
            if len(parts) == 2:
                self.halves[token] = parts[0], parts[1]
            if len(parts) < 3:
                self.tokens.add_word(token)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        raw = piece.encode("utf-8", "replace").decode("latin-1")
        ids = self[piece] = array("i", [self.ranks[raw]] if raw in self.ranks else self.backtracked(raw)).tobytes()
        return ids

    def longest(self, start: str) -> str:
        """The longest token that ``start``, itself the beginning of a token, begins with."""
        token = self.starts.get(start)
        if token is None:
            token = self.starts[start] = start if start in self.tokens else self.longest(start[:-1])
        return token

    def stand(self, left: str, right: str) -> bool:
        """Whether merging the bytes of two adjacent tokens gives back these two tokens.

        Undoes the merges of both from the last to the first. The tokens fall if, at any moment, the
        pieces at their border could have merged before the merge undone last; of equal merges the
        leftmost comes first.
        """
        ranks, halves, limit = self.ranks, self.halves, len(self.ranks) + 1
        while True:
            if ranks.get(left + right, limit) < limit:
                return False
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                limit, left = ranks[left], halves[left][1]
            elif len(right) > 1:
                limit, right = ranks[right] + 1, halves[right][0]
            else:
                return True

    def known_to_stand(self, left: str, right: str) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            found = self.pairs[left, right] = self.stand(left, right)
        return found

    def backtracked(self, raw: str) -> list[int]:
        chosen, given_up, at, token = [], set(), 0, None
        while at < len(raw):
            if token is None:
                ahead = raw[at:at + self.widest]
                token = self.longest(ahead[:self.tokens.longest_prefix(ahead)])
            while token and (at + len(token) in given_up or chosen and not self.known_to_stand(chosen[-1], token)):
                token = self.longest(token[:-1])
            if token:
                chosen.append(token)
                at, token = at + len(token), None
            else:
                given_up.add(at)
                token = chosen.pop()
                at, token = at - len(token), self.longest(token[:-1])
        return [self.ranks[t] for t in chosen]


class TextEncoder(dict):
    """Encodes whole texts; remembers the ids of each word with the space before it.

    A single space between two characters that are no white space always starts a new piece, so a text
    with no other spaces is the sum of its words. A text with any other space is split by ``PATTERN``
    as a whole.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.split, self.pieces = regex.compile(PATTERN).findall, Encoder(ranks)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise LookupError
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.by_pattern(" " + word)
        return ids

    def by_pattern(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def ids(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        if words and first and not first[-1].isspace():
            try:
                return np.frombuffer(self.by_pattern(first) + b"".join(map(self.__getitem__, words)), np.int32)
            except LookupError:
                pass
        return np.frombuffer(self.by_pattern(text), np.int32)


class Decoder:
    """Token ids to the bytes they stand for, gathered from one buffer of all tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.buffer = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.buffer[places + np.arange(len(places))].tobytes()


def text_encoder(own: dict) -> TextEncoder:
    """The encoder of this Python worker for ``own["ranks"]``, built once and kept, with the words it remembers."""
    if "encoder" not in own:
        own["encoder"] = TextEncoder(own["ranks"])
        gc.freeze()  # so that looking for cycles passes over the encoder's many entries
    return own["encoder"]


def encoded(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function: text to its token ids. No text is taken for a special token; a missing text has no ids."""
    shared = spark.sparkContext.broadcast({"ranks": ranks})

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = text_encoder(shared.value)
        for series in texts:
            yield pd.Series([encoder.ids(t or "") for t in series], dtype=object)

    return ids


def decoded(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function: token ids to the bytes they stand for."""

    @F.pandas_udf("binary")
    def raw(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = Decoder(ranks)
        for series in ids:
            yield pd.Series(map(decode, series), dtype=object)

    return raw


def encoded_and_decoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, the ids of ``text`` and the bytes (raw) that they decode to, in one Python worker.

    ``AT_ONCE`` texts are passed on at a time, so that a worker never holds the ids of a whole batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        decode = Decoder(shared.value["ranks"])
        for batch in batches:
            for some in (batch.slice(i, AT_ONCE) for i in range(0, len(batch), AT_ONCE)):
                ids = [encoder.ids(text or "") for text in some["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(map(decode, ids), pa.binary())],
                    ["doc_id", "ids", "raw"])

    return docs.select("doc_id", "text").mapInArrow(both, "doc_id long, ids array<int>, raw binary")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes that they decode to."""
    return encoded_and_decoded(documents(spark, folder), vocabulary(tokenizer_dir)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("raw", 256).alias("decoded_sha256"))
