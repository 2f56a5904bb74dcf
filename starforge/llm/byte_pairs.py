"""Byte-level BPE: texts to token ids by a ranked vocabulary, and back to bytes.

A text is cut into pieces by the vocabulary's split pattern, and each piece is merged alone:
the adjacent pair of tokens whose joined bytes have the lowest rank becomes one token, the
leftmost first, until no pair is in the vocabulary. A segment tree over the byte positions of
a piece holds the least (rank, position) of all live pairs at its root. A merge changes three
leaves: the pair that starts at the merged token, the one it swallowed, and the one before
it. So it costs a logarithmic number of updates however long the piece is. The trees of many
pieces are kept side by side in numpy arrays and merged in step.

Ids are held as binary, four little-endian bytes per id. A null text has the ids of an empty
text, which are none; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text_arrays import small_batches, text_slices

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the vocabulary; white space is Unicode's property.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same split in the faster engine of the standard library, for texts without characters
# that the two engines class differently (such as superscript digits). The underscore, a word
# character to this engine, is named as the punctuation that it is to the vocabulary.
FAST_SPLIT = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?(?:[^\W\d_]+|\d+|(?:[^\s\w]|_)+)|\s+(?!\S)|\s+")

NO_PAIR = np.int64(1 << 62)
NO_TOKEN = (1 << 31) - 1
CACHED_PIECES = 60_000
MERGED_BYTES = 1 << 17


@lru_cache(maxsize=1)
def _differing_characters() -> re.Pattern:
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))
    kinds = ((r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d"), (r"\p{White_Space}", r"\s"))
    odd = set()
    for ours, theirs in kinds:
        odd |= set(regex.findall(ours, every)) ^ set(re.findall(theirs, every))
    # All characters beyond the basic plane count as differing, which keeps the class small.
    return re.compile("[" + "".join(map(re.escape, sorted(odd))) + "\U00010000-\U0010ffff]")


def pieces(text: str) -> list[str]:
    """The parts of ``text`` that are merged separately, in order."""
    return (SPLIT if _differing_characters().search(text) else FAST_SPLIT).findall(text)


class BytePairEncoder:
    """Encodes and decodes by the ranks of one vocabulary file (base64 token, rank per line)."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
        tokens = {rank: token for token, rank in self.ranks.items()}
        known = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(known), np.uint8)
        self.token_sizes = np.fromiter(map(len, known), np.int64, len(known))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.cache: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of ids whose joined bytes are a token, as sorted keys, and their ranks."""
        found = np.array([(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank)
                          for t, rank in self.ranks.items() for i in range(1, len(t))
                          if t[:i] in self.ranks and t[i:] in self.ranks], np.int64).reshape(-1, 2)
        found = found[np.argsort(found[:, 0])]
        return found[:, 0].copy(), found[:, 1].copy()

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        known, ranks = self.pairs
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, ranks[at], NO_PAIR)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of 1 to ``width`` bytes; ``width`` is a power of two."""
        count = len(words)
        sizes = np.fromiter(map(len, words), np.int64, count)
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((count, width + 1), NO_TOKEN, np.int64)
        ids[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        live = inside.copy()
        after = np.tile(np.arange(1, width + 2), (count, 1))
        after[np.arange(count), sizes - 1] = width
        before = np.tile(np.arange(-1, width), (count, 1))

        tree = np.full((count, 2 * width), NO_PAIR)
        first = self._pair_rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(first < NO_PAIR, first * width + np.arange(width), NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            follower = after[rows, gone]
            previous = before[rows, at]
            ids[rows, at] = rank
            live[rows, gone] = False
            after[rows, at] = follower
            before[rows, follower] = at
            has_previous = previous >= 0
            previous = np.where(has_previous, previous, gone)
            leaves = np.stack([at, previous, gone])
            ranks = np.full(leaves.shape, NO_PAIR)
            ranks[0] = self._pair_rank(rank, ids[rows, follower])
            ranks[1, has_previous] = self._pair_rank(ids[rows, previous], rank)[has_previous]
            tree[rows, leaves + width] = np.where(ranks < NO_PAIR, ranks * width + leaves, NO_PAIR)
            nodes = leaves + width
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < NO_PAIR]

        packed = ids[:, :width][live].astype("<u4").tobytes()
        ends = (np.cumsum(live.sum(axis=1)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _learn(self, new: list[str]) -> None:
        """Put the ids of unseen pieces into the cache."""
        words = [piece.encode() for piece in new]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        widths = 1 << np.ceil(np.log2(np.maximum(sizes[order], 1))).astype(np.int64)
        start = 0
        while start < len(order):
            width = int(widths[start])
            end = min(int(np.searchsorted(widths, width, side="right")), start + max(1, MERGED_BYTES // width))
            chosen = order[start:end].tolist()
            ids = self.merge([words[i] for i in chosen], width)
            self.cache.update(zip([new[i] for i in chosen], ids, strict=True))
            start = end
        # A piece that is a token itself is that token, whatever its parts would merge to.
        whole = [piece for piece, word in zip(new, words, strict=True) if word in self.ranks]
        self.cache.update((piece, self.ranks[piece.encode()].to_bytes(4, "little")) for piece in whole)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = [pieces(text) for text in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache = {}
        self._learn([piece for piece in set(chain.from_iterable(split)) if piece not in self.cache])
        return [b"".join(map(self.cache.__getitem__, found)) for found in split]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, joined, and how many bytes each id gives."""
        sizes = self.token_sizes[ids]
        shift = self.token_starts[ids] - (np.cumsum(sizes) - sizes)
        return self.token_bytes[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> BytePairEncoder:
    return BytePairEncoder(vocabulary)  # built once per Python worker


class BytePairCodec:
    """Column functions ``encode`` and ``decode`` for one vocabulary.

    ``path`` names the vocabulary file; it defaults to the multilingual one in the folder that
    the environment variable TOKENIZER_DIR names. The driver reads the file and broadcasts it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        small_batches(spark)
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
            vocabulary = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            out = [pa.array([], pa.binary())]
            for start, end, _, _ in text_slices(texts):
                out.append(pa.array(_encoder(vocabulary.value).encode(
                    [text or "" for text in texts[start:end].to_pylist()]), pa.binary()))
            return pa.concat_arrays(out)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            out = []
            for _, _, data, offsets in text_slices(ids):
                found, sizes = _encoder(vocabulary.value).decode(data.view("<u4"))
                ends = np.concatenate([[0], np.cumsum(sizes)])[offsets // 4].tolist()
                joined = found.tobytes()
                out += [joined[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            return pa.array(out, pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        # A call straight on ``encode`` would share its Python stage, which encodes once for the
        # ids and once more for the bytes. An expression of Spark's own between them prevents it.
        return self._decode(F.coalesce(ids, F.lit(bytearray())))
