"""Token ids of texts, put together from those of their distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to about this many bytes, and each of their distinct words is encoded once.
BYTES_AT_ONCE = 32 << 20
WORDS_AT_ONCE = 1000


class WordIds:
    """Encodes texts by a byte-level vocabulary.

    Such a vocabulary starts a new piece at a single space between two characters that are no white space.
    So a text is the sum of its words with the space before each. Many distinct words are encoded as one
    text, which is cut again at the ids that begin with a space.

    ``encode`` gives the ids of one text as 32-bit integers, and ``starts`` tells for every id whether its token
    begins with a space.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], starts: dict[int, bool]) -> None:
        self.encode = encode
        self.spaced = np.zeros(max(starts) + 1, bool)
        self.spaced[list(starts)] = list(starts.values())

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a missing one has none."""
        texts = pc.fill_null(texts, "")
        lot = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(lot)) + 1).tolist(), len(texts)]
        for start, end in zip(edges, edges[1:]):
            if start < end:
                yield from self.together(texts.slice(start, end - start))

    def of_words(self, words: pa.Array) -> list[np.ndarray]:
        """The ids of ``words``, each with a space before it, in runs of ``WORDS_AT_ONCE``."""
        edges = pa.array([*range(0, len(words), WORDS_AT_ONCE), len(words)], pa.int32())
        return [self.encode(" " + some) for some in pc.binary_join(pa.ListArray.from_arrays(edges, words), " ").to_pylist()]

    def together(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(texts, " ")
        found, edges, first = split.values.dictionary_encode(), split.offsets.to_numpy(), pc.list_element(split, 0)
        words, places, starts = found.dictionary, found.indices.to_numpy(), edges[:-1]
        # A text with any other white space at a space is encoded as a whole.
        odd = pc.or_(pc.equal(words, ""), pc.not_equal(pc.utf8_trim_whitespace(words), words)).to_numpy(zero_copy_only=False)[places]
        odd[starts] = pc.not_equal(pc.utf8_rtrim_whitespace(first), first).to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(odd, starts)
        # The first word of a text has no space before it.
        spaced = np.repeat(~whole, np.diff(edges))
        spaced[starts] = False
        needed = np.bincount(places[spaced], minlength=len(words)) > 0
        ids = self.of_words(words.filter(pa.array(needed)))
        cuts = np.flatnonzero(self.spaced[np.concatenate(ids)]) if ids else np.empty(0, np.int64)
        if len(cuts) != needed.sum():
            raise ValueError("the vocabulary does not start a new piece at every space")
        ids += [self.encode(text) for text in pc.if_else(pa.array(whole), texts, first).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)])[-len(texts) - 1:]
        known = pa.ListArray.from_arrays(pa.array(np.concatenate([cuts, ends]), pa.int32()), pa.array(np.concatenate(ids)))
        places = np.where(spaced, (np.cumsum(needed) - 1)[places], -1)
        places[starts] = len(cuts) + np.arange(len(texts))
        parts = known.take(pa.array(places, mask=places < 0))
        joined, at = parts.values.to_numpy(), parts.offsets.to_numpy()[edges].tolist()
        return (joined[start:end] for start, end in zip(at, at[1:]))
