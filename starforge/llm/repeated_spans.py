"""Removal of byte strings that repeat across documents, found with suffix arrays.

A byte goes if a string of 50 bytes that covers it also starts in a document with a smaller id.
All such strings are judged on the input.

Every 50-byte window has an anchor: the 20 bytes in it whose hash is least. Equal windows have
equal anchors, so a window can only repeat where its anchor does. Spark first finds anchors that
occur in several documents. Then the text around those is dealt out by anchor, so that all
occurrences of a window meet in one task. There an induced-sorting suffix array puts equal
windows next to each other, whatever surrounds them. What does not repeat is never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.suffix_array import PrefixHashes, shares_prefix, suffix_order
from starforge.llm.text_arrays import mix, small_batches, text_slices
from starforge.session import cut_lineage

LENGTH = 50
ANCHOR_BYTES = 20
SORTED_BYTES = 1 << 19
_PLACE_BITS = np.uint64(28)  # a slice of texts, or one long text, has fewer than 2**28 bytes


@dataclass
class Anchored:
    """Runs of windows with the same anchor: first and last window start, document and key."""

    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    key: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Anchored:
        return Anchored(self.first[chosen], self.last[chosen], self.row[chosen], self.key[chosen])


def anchored_windows(data: np.ndarray, offsets: np.ndarray) -> Anchored:
    inside = np.zeros(len(data) + 1, np.int8)
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(starts):
        return Anchored(*(np.zeros(0, np.int64),) * 4)
    hashes = mix(PrefixHashes(data).of_all(ANCHOR_BYTES))
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, LENGTH - ANCHOR_BYTES + 1
    while width < wanted:  # the least of each window, by doubling
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchors, prepend=-1))
    first, last = starts[cuts], starts[np.append(cuts[1:], len(starts)) - 1]
    return Anchored(first, last, np.searchsorted(offsets, first, side="right") - 1,
                    (hashes[anchors[cuts]] >> np.uint64(16)).astype(np.int64))


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = keys % buckets
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        if end > start:
            yield k, order[start:end]


def _joined(batches: Iterator[pa.RecordBatch], **kinds: str) -> dict[str, np.ndarray]:
    """Packed binary columns of all batches, as one array each."""
    found: dict[str, list[bytes]] = {name: [] for name in kinds}
    for batch in batches:
        for name in kinds:
            found[name] += batch.column(name).to_pylist()
    return {name: np.frombuffer(b"".join(found[name]), kind) for name, kind in kinds.items()}


def _by_document(ids: np.ndarray, values: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``values`` with the documents they belong to, packed for each part of the documents."""
    out = [(part, ids[own].astype("<i8").tobytes(), values[own].astype("<i8").tobytes())
           for part, own in _by_bucket(ids, parts)]
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["part", "ids", "found"])


def _collected(packed: DataFrame, parts: int) -> DataFrame:
    """One row per document with all that was found for it."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = _joined(batches, ids="<i8", found="<i8")
        ids, values = x["ids"], x["found"].reshape(len(x["ids"]), -1) if len(x["ids"]) else x["found"]
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        ends = np.append(starts[1:], len(ids))
        for k in range(0, len(starts), 1024):
            yield pa.RecordBatch.from_pydict({"doc_id": ids[starts[k:k + 1024]], "found": pa.array(
                [values[a:b].tobytes() for a, b in zip(starts[k:k + 1024], ends[k:k + 1024], strict=True)], pa.binary())})

    return packed.repartition(parts, "part").mapInArrow(collect, "doc_id long, found binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``found``, packed int64 pairs (start, end) of bytes to remove, and ``whole``, which
    marks documents that go altogether.

    ``docs`` has unique, non-null doc_ids and text. Documents without such bytes have no row.
    """
    small_batches(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * parts

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for start, _, data, offsets in text_slices(batch.column("text")):
                found = anchored_windows(data, offsets)
                out = [(k, ids[start + found.row[own]].astype("<i8").tobytes(),
                        (found.key[own] // buckets).astype("<u4").tobytes()) for k, own in _by_bucket(found.key, buckets)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*out, strict=True)], ["bucket", "ids", "keys"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for bucket, ids, keys in zip(*(batch.column(c).to_pylist() for c in ("bucket", "ids", "keys")), strict=True):
                found.append((bucket, np.frombuffer(ids, "<i8"), np.frombuffer(keys, "<u4")))
        for bucket in sorted({x[0] for x in found}):
            ids = np.concatenate([x[1] for x in found if x[0] == bucket])
            keys = np.concatenate([x[2] for x in found if x[0] == bucket])
            order = np.argsort(keys, kind="stable")
            ids, keys = ids[order], keys[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
            several = np.repeat(several, np.diff(starts, append=len(keys)))
            ids, keys = ids[several], keys[several].astype(np.int64) * buckets + bucket
            yield from _by_document(ids, keys, parts)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("keys")
            for start, end, data, offsets in text_slices(batch.column("text")):
                wanted = np.frombuffer(b"".join(keys[start:end].to_pylist()), "<i8")
                found = anchored_windows(data, offsets)
                short = (found.key // buckets & 0xFFFFFFFF) * buckets + found.key % buckets
                found = found[np.isin(short, wanted)]
                sizes = found.last + LENGTH - found.first
                out = []
                for k, own in _by_bucket(found.key, buckets):
                    shift = found.first[own] - (np.cumsum(sizes[own]) - sizes[own])
                    text = data[np.arange(sizes[own].sum()) + np.repeat(shift, sizes[own])]
                    out.append((k, ids[start + found.row[own]].astype("<i8").tobytes(),
                                (found.first[own] - offsets[found.row[own]]).astype("<i8").tobytes(),
                                (found.key[own] // buckets).astype("<u4").tobytes(), sizes[own].astype(np.uint8).tobytes(),
                                text.tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*out, strict=True)], ["bucket", "ids", "places", "keys", "sizes", "texts"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = _joined(batches, ids="<i8", places="<i8", keys="<u4", sizes="u1", texts="u1")
        sizes = x["sizes"].astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        # Equal surroundings are sorted once, for the document with the smallest id.
        content = np.zeros(len(sizes), np.uint64)
        for first in range(0, len(sizes), 1 << 14):
            own = slice(first, first + (1 << 14))
            begin, end = starts[own], starts[own] + sizes[own]
            content[own] = PrefixHashes(x["texts"][begin[0]:end[-1]]).of(begin - begin[0], end - begin[0])
        order = np.lexsort((x["ids"], content, x["keys"]))
        content, keys = content[order], x["keys"][order]
        new = np.ones(len(order), bool)
        new[1:] = (content[1:] != content[:-1]) | (keys[1:] != keys[:-1])
        number = np.cumsum(new) - 1
        firsts, first_keys = order[new], keys[new]
        least = np.repeat(x["ids"][firsts], sizes[firsts] - LENGTH + 1)  # per window of each content
        window_ends = np.cumsum(sizes[firsts] - LENGTH + 1)
        # A content that no other one shares its anchor with has no window in common with any.
        same = np.append(False, first_keys[1:] == first_keys[:-1])
        compared = np.flatnonzero(same | np.append(same[1:], False))
        ends = np.cumsum(sizes[firsts[compared]])
        start = 0
        while start < len(compared):
            # Whole groups of equal anchors, up to half a megabyte at a time unless one group is larger.
            end = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SORTED_BYTES)), start + 1)
            while end < len(compared) and same[compared[end]]:
                end += 1
            chosen = firsts[compared[start:end]]
            if end - start > 1:
                size = sizes[chosen]
                gaps = size + 1  # a zero byte ends each content, and no window may hold it
                text = np.zeros(gaps.sum(), np.uint8)
                into = np.cumsum(gaps) - gaps
                each = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                text[each + np.repeat(into, size)] = x["texts"][each + np.repeat(starts[chosen], size)]
                windows = size - LENGTH + 1
                within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                slot = np.full(len(text), -1)
                slot[within + np.repeat(into, windows)] = np.arange(windows.sum())
                suffixes = suffix_order(text, LENGTH)
                equal = shares_prefix(text, suffixes, LENGTH)
                suffix_slot = slot[suffixes]
                equal &= (suffix_slot[1:] >= 0) & (suffix_slot[:-1] >= 0)
                heads = np.flatnonzero(np.append(True, ~equal))
                own = within + np.repeat(window_ends[compared[start:end]] - windows, windows)
                part = least[own]
                owner = np.where(suffix_slot >= 0, part[suffix_slot], np.iinfo(np.int64).max)
                owner = np.repeat(np.minimum.reduceat(owner, heads), np.diff(heads, append=len(owner)))
                least[own[suffix_slot[suffix_slot >= 0]]] = owner[suffix_slot >= 0]
            start = end
        spans = []
        for start in range(0, len(order), 1 << 16):  # back to every occurrence
            part, kind = order[start:start + (1 << 16)], number[start:start + (1 << 16)]
            windows = sizes[part] - LENGTH + 1
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            ids = np.repeat(x["ids"][part], windows)
            known = least[within + np.repeat(window_ends[kind] - windows, windows)] < ids
            place = (within + np.repeat(x["places"][part], windows))[known]
            ids = ids[known]
            run = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(ids) != 0))) if len(ids) else place
            spans.append(np.stack([ids[run], place[run], place[np.append(run[1:], len(place)) - 1] + LENGTH], axis=1)
                         if len(ids) else np.zeros((0, 3), np.int64))
        if spans:
            found = np.concatenate(spans)
            yield from _by_document(found[:, 0], found[:, 1:], parts)

    # All but the first of equal texts go whole, if they are long enough to hold a window.
    texts = docs.select("doc_id", "text")
    data = F.col("text").cast("binary")
    equal = texts.select("doc_id", F.xxhash64(data).alias("a"), F.xxhash64(data, F.lit(1)).alias("b"),
                         F.octet_length(data).alias("size")).where(f"size >= {LENGTH}")
    firsts = equal.groupBy("a", "b", "size").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    copies = cut_lineage(equal.join(firsts, "doc_id", "left_anti").select("doc_id", "size"))

    repeated = _collected(texts.mapInArrow(anchors, "bucket long, ids binary, keys binary")
                          .repartition(buckets, "bucket").mapInArrow(shared, "part long, ids binary, found binary"), parts)
    repeated = cut_lineage(repeated.join(copies, "doc_id", "left_anti").withColumnRenamed("found", "keys"))
    spans = _collected(
        texts.join(repeated, "doc_id")
        .mapInArrow(surroundings, "bucket long, ids binary, places binary, keys binary, sizes binary, texts binary")
        .repartition(buckets, "bucket").mapInArrow(repeats, "part long, ids binary, found binary"), parts)
    return spans.select("doc_id", "found", F.lit(False).alias("whole")).union(
        copies.select("doc_id", F.lit(None).cast("binary"), F.lit(True)))


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, whole = batch.column("found"), batch.column("whole")
        for start, end, data, offsets in text_slices(batch.column("text")):
            kept, removed, runs = [], [], []
            for row in range(end - start):
                text = data[offsets[row]:offsets[row + 1]]
                found = np.frombuffer(spans[start + row].as_py() or b"", "<i8").reshape(-1, 2)
                if whole[start + row].as_py():
                    found = np.array([[0, len(text)]])
                if len(found):
                    depth = (np.bincount(found[:, 0], minlength=len(text) + 1)
                             - np.bincount(found[:, 1], minlength=len(text) + 1))
                    gone = np.cumsum(depth[:-1]) > 0
                    text = text[~gone]
                    removed.append(int(gone.sum()))
                    runs.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                else:
                    removed.append(0)
                    runs.append(0)
                kept.append(text.tobytes().decode(errors="ignore") if as_text else text.tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[start:end], "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                "n_bytes": np.diff(offsets), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64())})


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """doc_id, the ``kept`` bytes, n_bytes, n_removed and n_spans (maximal removed runs) per document.

    ``docs`` has unique doc_ids and text. A null text counts as empty; rows without an id are left
    out. The kept bytes may start or end inside a character. With ``as_text``, ``kept`` is a string
    without such parts of characters.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return docs.join(repeated_spans(docs), "doc_id", "left").mapInArrow(
        lambda batches: _cut(batches, as_text),
        f"doc_id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
