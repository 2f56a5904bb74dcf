"""Finds benchmark items in training documents with BM25 and block-max WAND.

Every document is read as overlapping passages that are long enough to hold any item whole. Each
passage is a query against an inverted index of the items. An item's BM25 score is taken as a
share of the score of its own text, so one threshold fits all. Posting lists keep the highest
weight of each block of items, and WAND skips blocks and items that cannot reach the threshold.
Weights and passage lengths come from all items, so it makes no difference how many indexes they
are split over. What is retrieved counts as contaminated if the passage holds most five-word shingles of the item,
and some of both its first half, the question, and its second half, the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from starforge.llm.text_arrays import shingle_hashes, small_batches, text_slices, word_hashes
from starforge.session import cut_lineage

SHINGLE_WORDS = 5
RETRIEVED_ABOVE = 0.7
OVERLAP = 0.8
BLOCKS = 64            # of items; a term keeps its highest weight in each
INDEX_WORDS = 500_000  # more are searched in several passes, so an index stays small
K1, B = 1.2, 0.75


@dataclass
class ItemCounts:
    """What the weights need to know of all items, however many of them an index holds."""

    items: int
    mean_words: float
    longest: int
    terms: np.ndarray      # hashed words, sorted; at least those of the index
    found_in: np.ndarray   # items that hold each term


@F.arrow_udf(ArrayType(LongType()))
def _words(texts: pa.Array) -> pa.Array:
    """The hashed words of each text, in order."""
    out = []
    for _, _, data, offsets in text_slices(texts):
        words, sizes = word_hashes(data, offsets)
        out += np.split(words.view(np.int64), np.cumsum(sizes)[:-1])
    return pa.array(out, pa.list_(pa.int64()))


class ItemIndex:
    """Posting lists of items over hashed words, with weights as shares of an item's own score."""

    def __init__(self, ids: list[int], texts: list[str], known: ItemCounts):
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
        words, sizes = word_hashes(data, offsets)
        owners = np.repeat(np.arange(len(ids)), sizes)
        self.ids, self.longest = np.array(ids, np.int64), known.longest
        order = np.lexsort((owners, words))
        words, owners = words[order], owners[order]
        new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owners[1:] != owners[:-1]))) if len(words) else order
        times = np.diff(new, append=len(words))
        self.words, self.items = words[new], owners[new]
        self.terms, self.starts, found_in = np.unique(self.words, return_index=True, return_counts=True)
        holders = known.found_in[np.searchsorted(known.terms, self.terms)]
        idf = np.log1p((known.items - holders + 0.5) / (holders + 0.5))
        length = K1 * (1 - B + B * sizes / known.mean_words)
        weights = np.repeat(idf, found_in) * times * (K1 + 1) / (times + length[self.items])
        own = np.bincount(self.items, weights, minlength=len(ids))
        self.weights = weights / own[self.items]
        self.ends = self.starts + found_in
        self.most = np.maximum.reduceat(self.weights, self.starts) if len(self.words) else np.zeros(0)
        self.block_items = -(-len(ids) // BLOCKS) or 1
        self.block_most = np.zeros((len(self.terms), BLOCKS), np.float32)
        np.maximum.at(self.block_most, (np.repeat(np.arange(len(self.terms)), found_in),
                                        self.items // self.block_items), self.weights)
        # Shingles of each half of each item; a short item is one shingle.
        self.shingles = []
        for item in range(len(ids)):
            own_words = word_hashes(data[offsets[item]:offsets[item + 1]], np.array([0, offsets[item + 1] - offsets[item]]))[0]
            width = min(SHINGLE_WORDS, max(1, len(own_words)))
            made, _ = shingle_hashes(own_words, np.array([len(own_words)]), width, distinct=False)
            self.shingles.append((width, made))

    def search(self, terms: np.ndarray, bounds: np.ndarray, least: float) -> list[int]:
        """All items whose score for a passage with these distinct terms reaches ``least``.

        ``bounds`` has the highest score that any item of each block can have.
        """
        lists = [(self.items[self.starts[t]:self.ends[t]], self.weights[self.starts[t]:self.ends[t]], self.most[t])
                 for t in terms]
        open_blocks = np.flatnonzero(bounds >= least - 1e-4)
        found, target = [], 0
        while True:
            # On to the next item in a block that can qualify.
            later = open_blocks[open_blocks >= target // self.block_items]
            if not len(later):
                return found
            target = max(target, int(later[0]) * self.block_items)
            heads = []
            for items, weights, most in lists:
                at = int(items.searchsorted(target))
                if at < len(items):
                    heads.append((int(items[at]), most, weights[at]))
            heads.sort(key=lambda head: head[0])
            bound, pivot = 0.0, None
            for item, most, _ in heads:
                bound += most
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                return found
            if heads[0][0] == pivot:
                if sum(weight for item, _, weight in heads if item == pivot) >= least - 1e-9:
                    found.append(pivot)
                target = pivot + 1
            else:
                target = pivot

    def overlap(self, item: int, words: np.ndarray) -> float:
        """Share of the item's shingles in a passage; 0 unless both of its halves are touched."""
        width, wanted = self.shingles[item]
        if len(words) < width:
            return 0.0
        held = np.isin(wanted, shingle_hashes(words, np.array([len(words)]), width, distinct=False)[0])
        half = (len(held) + 1) // 2
        return float(held.mean()) if held[:half].any() and held[-half:].any() else 0.0

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, overlap) of all items found in the passages of some texts."""
        words, sizes = word_hashes(data, offsets)
        if not len(words) or not len(self.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        bound = np.concatenate([[0.0], np.cumsum(np.where(known, self.most[term], 0.0))])
        ends = np.cumsum(sizes)
        step = self.longest
        count = np.maximum(-(-sizes // step) - 1, 1) * (sizes > 0)
        text = np.repeat(np.arange(len(sizes)), count)
        starts = (ends - sizes)[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
        stops = np.minimum(starts + 2 * step, ends[text])
        # Repeated words only raise this bound, so no passage that could qualify is left out.
        maybe = np.flatnonzero(bound[stops] - bound[starts] >= RETRIEVED_ABOVE - 1e-6)
        for chunk in range(0, len(maybe), 256):
            chosen = maybe[chunk:chunk + 256]
            size = stops[chosen] - starts[chosen]
            at = np.arange(size.sum()) + np.repeat(starts[chosen] - (np.cumsum(size) - size), size)
            pairs = np.unique((np.repeat(np.arange(len(chosen)), size) * len(self.terms) + term[at])[known[at]])
            owner, terms = np.divmod(pairs, len(self.terms))
            heads = np.searchsorted(owner, np.arange(len(chosen) + 1))
            bounds = np.add.reduceat(self.block_most[terms], heads[:-1], axis=0)
            for k in np.flatnonzero(bounds.max(axis=1) >= RETRIEVED_ABOVE - 1e-4):
                passage = words[starts[chosen[k]]:stops[chosen[k]]]
                for item in self.search(terms[heads[k]:heads[k + 1]], bounds[k], RETRIEVED_ABOVE):
                    share = self.overlap(item, passage)
                    if share >= OVERLAP:
                        yield int(text[chosen[k]]), int(self.ids[item]), share


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``overlap`` of every document that holds a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Null and empty texts, and rows without an
    id, match nothing.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = items.select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    items = cut_lineage(items.where("item_id is not null and text rlike '\\\\S'").withColumn("words", _words("text")))
    docs = (docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
            .where("doc_id is not null and text is not null"))
    size = F.size("words")
    count, total, longest = items.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.max(size), F.lit(1))).first()
    holders = (items.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term")
               .agg(F.count("*").alias("found_in")))
    parts = max(1, math.ceil(total / INDEX_WORDS))
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = own.select("item_id", "text").toPandas()
        terms = holders.join(own.select(F.explode("words").alias("term")).distinct(), "term").toPandas()
        hashes = terms["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        known = ItemCounts(count, max(total / max(count, 1), 1.0), max(longest, 1), hashes[order],
                           terms["found_in"].to_numpy(np.int64)[order])
        index = spark.sparkContext.broadcast(ItemIndex(rows["item_id"].tolist(), rows["text"].tolist(), known))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_numpy()
                for start, _, data, offsets in text_slices(batch.column("text")):
                    rows = [(ids[start + text], item, share) for text, item, share in index.value.leaks(data, offsets)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in zip(*rows, strict=True)], ["doc_id", "item_id", "overlap"])

        # Written at once, so no more than one index is held at a time.
        found.append(cut_lineage(docs.mapInArrow(search, "doc_id long, item_id long, overlap double")))
        index.unpersist()
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))
