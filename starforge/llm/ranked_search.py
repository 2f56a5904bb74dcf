"""Ranked lexical search: the best documents for each item of a query set.

The terms are split among a few owners, the rarest terms first, and the documents into slices of
some thousands. For every slice, a bundle of items travels from owner to owner. It carries the
scores that its items have given the slice's documents so far. Each owner joins it with the
slice's postings of its own terms and adds their contributions. These are integers, so the order
of adding doesn't matter.

Behind each owner a document is dropped for an item if even the most that later owners can add
leaves it below the best ones of its slice. Common terms come last and so meet few documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.text_arrays import small_batches, text_slices, word_hashes
from starforge.session import cut_lineage

TOP = 50
SLICE_DOCS = 8192
SLICE_POSTINGS = 1 << 21
BUNDLE_ITEMS = 256
BLOCK_TERMS = 1 << 20  # items' terms that are broadcast at once, about 20 bytes each
SLOTS = 1 << 20        # hashed terms; a table of this fixed size says which ones items hold, and their owners
# An owner has the terms of at most this share of all documents, the last one has the others.
OWNER_SHARES = (0.001, 0.01, 0.1)
OWNERS = len(OWNER_SHARES) + 1
MOST = 1_000_000       # no term adds as much as this times its weight

# Terms consist of ASCII letters, digits and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False

_SLICE = "doc_ids binary, lengths binary, terms binary, held_by binary, docs binary, times binary"
_POSTINGS = "slice long, bundle int, doc_ids binary, terms binary, held_by binary, docs binary, parts binary"
_ITEMS = "bundle int, items binary, terms binary, owners binary, places binary, weights binary"
_STATE = f"slice long, {_ITEMS}, open binary, score_places binary, score_docs binary, scores binary"

_FOUND = "item_id long, doc_id long, score long"


def _binary(**arrays: np.ndarray) -> dict[str, pa.Array]:
    return {name: pa.array([values.tobytes()], pa.binary()) for name, values in arrays.items()}


def _array(table: pa.Table | pa.RecordBatch, column: str, kind: type = np.int64, row: int = 0) -> np.ndarray:
    return np.frombuffer(table.column(column)[row].as_py() or b"", kind)


def _slot(terms: np.ndarray) -> np.ndarray:
    return terms & (SLOTS - 1)


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part of a text column: its first row, the distinct terms of each row as row, term and
    times, and the number of all terms of each row."""
    for first, _, data, offsets in text_slices(column):
        hashes, counts = word_hashes(data, offsets, _BETWEEN)
        rows = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order].view(np.int64), rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        at = np.flatnonzero(new)
        yield first, rows[at], hashes[at], np.diff(at, append=len(rows)), counts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows, terms, _, _ in _terms(batch.column("text")):
            yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id").take(pa.array(first + rows)), "term": terms})


def _sliced(wanted: np.ndarray) -> Callable:
    """Packs documents into slices, with postings of the terms in wanted slots, sorted by term."""
    def packed(parts: list[tuple]) -> pa.RecordBatch:
        ids, lengths, docs, terms, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(terms, kind="stable")
        terms, held_by = np.unique(terms, return_counts=True)
        return pa.RecordBatch.from_pydict(_binary(
            doc_ids=ids, lengths=lengths, terms=terms, held_by=held_by, docs=docs[order].astype(np.int32),
            times=times[order].astype(np.int32)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_docs, n_postings = [], 0, 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, rows, terms, times, counts in _terms(batch.column("text")):
                keep = wanted[_slot(terms)]
                parts.append((ids[first:first + len(counts)], counts, rows[keep] + n_docs, terms[keep], times[keep]))
                n_docs += len(counts)
                n_postings += int(keep.sum())
                if n_docs >= SLICE_DOCS or n_postings >= SLICE_POSTINGS:
                    yield packed(parts)
                    parts, n_docs, n_postings = [], 0, 0
        if parts:
            yield packed(parts)

    return cut


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a slice hold each term. The null term stands for any term; it comes
    with the number of all terms."""
    for batch in batches:
        for row in range(len(batch)):
            lengths, terms = _array(batch, "lengths", row=row), _array(batch, "terms", row=row)
            yield pa.RecordBatch.from_pydict({
                "term": pa.array([None, *terms.tolist()], pa.int64()),
                "held_by": np.append(np.count_nonzero(lengths), _array(batch, "held_by", row=row)),
                "length": np.append(lengths.sum(), np.zeros(len(terms), np.int64))})


def _owned(owner: int, owners: np.ndarray, documents: int, length: int, bundles: list[int]) -> Callable:
    """The postings of one owner, with what each adds to a score per weight, once for every bundle."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                terms, held_by = _array(batch, "terms", row=row), _array(batch, "held_by", row=row)
                own = owners[_slot(terms)] == owner
                each = np.repeat(own, held_by)
                docs, times = (_array(batch, name, np.int32, row)[each] for name in ("docs", "times"))
                damping = 100 - 50 + 50 * _array(batch, "lengths", row=row) * documents // max(length, 1)
                times = times.astype(np.int64)
                parts = 1_000_000_000 * times // (1000 * times + 20 * damping[docs])
                made = _binary(doc_ids=_array(batch, "doc_ids", row=row), terms=terms[own], held_by=held_by[own],
                               docs=docs, parts=parts.astype(np.int32))
                for bundle in bundles:
                    yield pa.RecordBatch.from_pydict({
                        "slice": batch.column("slice").slice(row, 1), "bundle": pa.array([bundle], pa.int32()), **made})

    return select


def _bundled(table: pa.Table) -> pa.Table:
    """The items of a bundle and their terms, sorted by term, as one row."""
    items, places = np.unique(table["item_id"].to_numpy(), return_inverse=True)
    order = np.argsort(table["term"].to_numpy(), kind="stable")
    values = {name: table[name].to_numpy()[order] for name in ("term", "owner", "weight")}
    return pa.table({"bundle": table["bundle"][:1], **_binary(
        items=items, terms=values["term"], owners=values["owner"], places=places[order], weights=values["weight"])})


def _passed(owner: int, top: int) -> Callable:
    """What an owner makes of a bundle: the next state, or after the last one the best documents."""
    last = owner == OWNERS - 1

    def add(state: pa.Table, postings: pa.Table) -> pa.Table:
        items, terms, places, weights = (_array(state, name) for name in ("items", "terms", "places", "weights"))
        doc_ids, docs, parts = (_array(postings, *x) for x in (("doc_ids",), ("docs", np.int32), ("parts", np.int32)))
        scores = np.zeros((len(items), len(doc_ids)), np.int64)
        is_open = _array(state, "open", bool) if state["open"][0].is_valid else np.ones(len(items), bool)
        at = _array(state, "score_places", np.int32), _array(state, "score_docs", np.int32)
        scores[at] = _array(state, "scores")
        dropped = ~is_open[:, None] & (scores == 0)
        own, ends = _array(postings, "terms"), np.cumsum(_array(postings, "held_by"))
        lows, highs = np.searchsorted(terms, own), np.searchsorted(terms, own, side="right")
        for k in np.flatnonzero(highs > lows):
            held = slice(ends[k - 1] if k else 0, ends[k])
            asking = slice(lows[k], highs[k])
            scores[np.ix_(places[asking], docs[held])] += weights[asking, None] * parts[held].astype(np.int64)
        scores[dropped] = 0
        to_come = np.bincount(places, weights * (_array(state, "owners", np.int32) > owner), minlength=len(items)) * MOST
        best = np.zeros(len(items), np.int64)
        if len(doc_ids) > top:
            best = np.partition(scores, len(doc_ids) - top, axis=1)[:, len(doc_ids) - top]
        least = best - to_come.astype(np.int64)
        place, doc = np.nonzero((scores > 0) & (scores >= least[:, None]))
        if last:
            return pa.table({"item_id": items[place], "doc_id": doc_ids[doc], "score": scores[place, doc]})
        kept = _binary(open=least <= 0, score_places=place.astype(np.int32), score_docs=doc.astype(np.int32),
                       scores=scores[place, doc])
        return pa.table({name: kept.get(name, state[name]) for name in state.column_names})

    return add


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``top`` best documents of each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored. Equal
    scores are ranked by ascending doc_id. Documents without a term of the item are not listed, so
    a null or empty text, or an item without terms, gives no row. Rows without an id are left out.
    Rows of one item_id are one item with the terms of all its rows; rows of one doc_id are ranked
    one by one. A term in many documents weighs little, and one that repeats in a document adds
    less each time; long documents count less.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    asked = cut_lineage(items.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
                        .mapInArrow(_item_terms, "item_id long, term long").distinct())
    slot = F.col("term").bitwiseAND(SLOTS - 1).cast("int")
    wanted = np.zeros(SLOTS, bool)
    wanted[[row[0] for row in asked.select(slot).distinct().collect()]] = True  # at most SLOTS rows

    slices = cut_lineage(docs.mapInArrow(_sliced(wanted), _SLICE).withColumn("slice", F.monotonically_increasing_id()))
    counts = cut_lineage(slices.select("lengths", "terms", "held_by")
                         .mapInArrow(_counted, "term long, held_by long, length long")
                         .groupBy("term").agg(F.sum("held_by").alias("held_by"), F.sum("length").alias("length")))
    documents, length = (counts.where("term is null").select("held_by", "length").first() or (0, 0))

    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("held_by") + 1))).cast("long")
    known = asked.join(counts.select("term", "held_by"), "term").withColumn("slot", slot)
    shares = known.groupBy("slot").agg(F.max("held_by").alias("most"))
    owner = sum((F.col("most") > share * documents).cast("int") for share in OWNER_SHARES)
    shares = cut_lineage(shares.select("slot", owner.alias("owner")))
    owners = np.full(SLOTS, -1, np.int8)
    for row in shares.collect():  # at most SLOTS rows
        owners[row["slot"]] = row["owner"]

    size = asked.agg(F.count("*"), F.count_distinct("item_id")).first()
    blocks = max(1, math.ceil(size[0] / BLOCK_TERMS))
    bundles = max(blocks, math.ceil(size[1] / BUNDLE_ITEMS))
    packed = cut_lineage(known.join(shares, "slot")
                         .select(F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle"),
                                 "item_id", "term", "owner", weight.alias("weight"))
                         .groupBy("bundle").applyInArrow(_bundled, _ITEMS))
    present = sorted(row[0] for row in packed.select("bundle").collect())
    found = [docs.sparkSession.createDataFrame([], _FOUND)]
    for block in range(blocks if present else 0):
        members = [bundle for bundle in present if bundle % blocks == block]
        state = (slices.select("slice", F.explode(F.array(*map(F.lit, members))).alias("bundle"))
                 .join(F.broadcast(packed.where(F.col("bundle").isin(members))), "bundle"))
        state = state.select("*", *[F.lit(None).cast("binary").alias(name)
                                    for name in ("open", "score_places", "score_docs", "scores")])
        for number in range(OWNERS):
            postings = slices.mapInArrow(_owned(number, owners, documents, length, members), _POSTINGS)
            schema = _STATE if number < OWNERS - 1 else _FOUND
            state = (state.select(*[name.split()[0] for name in _STATE.split(", ")]).groupBy("slice", "bundle")
                     .cogroup(postings.groupBy("slice", "bundle")).applyInArrow(_passed(number, top), schema))
        found.append(state)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
