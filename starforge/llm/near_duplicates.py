"""Near duplicates by a chosen-path set similarity join.

Each text is the set of its shingles, runs of consecutive words. Minwise tokens are samples of a set on which two
sets agree as often as they are similar. In a tree, a node sends each text down the branch named
by one of its tokens, and which token that is depends on the node. So similar texts stay together
far more often than others. Independent trees repeat this until a pair at the limit of similarity
meets in no node less than once in 100,000 times.

Candidates pass a comparison of 64 one-bit minwise samples and are confirmed on full sets. At first
only pairs with a few pivots of a node are candidates. They link most copies, but not all: copies may
resemble one original and not each other. So all other pairs of a small node follow, as far as they are
not connected yet. Texts of overlapping large nodes form a crowd, and at the end its full sets are
compared wherever two texts are not connected yet, in blocks that are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text_arrays import UniversalHashes, mix, shingle_hashes, small_batches, text_slices, word_hashes
from starforge.operators.components import connected_components
from starforge.session import cut_lineage

SHINGLE_WORDS = 2
SIMILAR_PERCENT = 80
TREES = 24
LEVELS = 4            # tokens that name a node
SMALL_NODE = 48
PIVOTS = 4
CARRIED_ROWS = 1 << 15
TRIED = 3             # candidates per text that are compared first
BLOCK = 512           # texts on each side of one comparison within a crowd
DENSE_COLUMNS = 4096
TOKENS = 64
# Of 64 bits, texts at the limit of similarity share 57.6 on average, with a deviation of 2.4.
SHARED_BITS = 45
_TOKENS = UniversalHashes(TOKENS, seed=1)
_BITS = UniversalHashes(64, seed=2)


def _paths(tokens: np.ndarray) -> np.ndarray:
    """For each text and tree the node it reaches."""
    rows = np.arange(len(tokens))
    out = np.zeros((len(tokens), TREES), np.uint64)
    for tree in range(TREES):
        node = np.full(len(tokens), mix(np.array([tree + 1], np.uint64))[0])
        for _ in range(LEVELS):
            token = tokens[rows, (node % np.uint64(TOKENS)).astype(np.int64)]
            node = mix(node * np.uint64(0x9E3779B97F4A7C15) + token)
        out[:, tree] = node
    return out


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column("text")):
            hashes, counts = shingle_hashes(*word_hashes(data, offsets), width)
            ends = np.cumsum(counts)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])
                    for x in (mix(hashes), mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
            paths = _paths(_TOKENS.minima(hashes, counts))
            bits = np.packbits(_BITS.minima(hashes, counts) & 1, axis=1).view(np.int64)[:, 0]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[start:end].cast(pa.int64()),
                "n_shingles": counts.astype(np.int64),
                "set_1": (sums[0][ends] - sums[0][ends - counts]).view(np.int64),
                "set_2": (sums[1][ends] - sums[1][ends - counts]).view(np.int64),
                "bits": bits,
                "paths": pa.array([row.tobytes() for row in paths], pa.binary())})


def _split_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 2048):
            part = batch.slice(start, 2048)
            yield pa.RecordBatch.from_pydict({
                "node": np.frombuffer(b"".join(part.column("paths").to_pylist()), np.int64),
                **{c: np.repeat(part.column(c).to_numpy(), TREES) for c in ("doc_id", "n_shingles", "bits", "component", "crowd")}})


def _may_link(rows: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Candidate pairs of doc_ids, the larger first, that sizes and bits don't rule out.

    Pairs that are connected already, or left to the comparison of their crowd, are none.
    """
    apart = (rows["component"][i] != rows["component"][j]) & (rows["crowd"][i] != rows["crowd"][j])
    a, b = rows[i[apart]], rows[j[apart]]
    small, large = np.minimum(a["n"], b["n"]), np.maximum(a["n"], b["n"])
    near = ((100 * small >= SIMILAR_PERCENT * large)
            & (64 - np.bitwise_count(a["bits"] ^ b["bits"]).astype(np.int64) >= SHARED_BITS))
    a, b = a["id"][near], b["id"][near]
    return np.stack([np.maximum(a, b), np.minimum(a, b)])


def _candidates(batches: Iterator[pa.RecordBatch], every_pair: bool) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of texts in the same node; the rows arrive sorted by node.

    At first these are the pairs with a few pivots of each node, so they stay linear in its size.
    Rows with ``crowded`` are no candidates: they tie each text of a large node to its first one, and
    each text of a small node with further pairs to itself. With ``every_pair``, all pairs of small
    nodes are given out; those of large ones are in one crowd.
    """
    kind = np.dtype([("node", np.int64), ("id", np.int64), ("n", np.int64), ("bits", np.uint64),
                     ("component", np.int64), ("crowd", np.int64)])
    carried = np.zeros(0, kind)
    parted = None  # the node of which a part was handled before

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        # The same few texts come first in most trees, so repeated trees add few pairs.
        rows = rows[np.lexsort((mix(rows["id"].astype(np.uint64)), rows["node"]))]
        starts = np.flatnonzero(np.diff(rows["node"], prepend=~rows["node"][:1]))
        sizes = np.diff(starts, append=len(rows))
        pairs = []
        for size in np.unique(sizes[(sizes > 1) & (sizes <= SMALL_NODE)]):  # all small nodes of a size at once
            i, j = np.triu_indices(size, 1)
            if not every_pair:
                i, j = i[i < PIVOTS], j[i < PIVOTS]
            first = starts[sizes == size][:, None]
            pairs.append(_may_link(rows, (first + i).ravel(), (first + j).ravel()))
        if not every_pair:
            large = (sizes > SMALL_NODE) | (rows["node"][starts] == parted)
            tied = np.repeat(large | (sizes > PIVOTS + 1), sizes)
            to = np.where(np.repeat(large, sizes), rows["id"][np.repeat(starts, sizes)], rows["id"])
            ties = np.unique(np.stack([rows["id"], to])[:, tied], axis=1)
            yield pa.RecordBatch.from_pydict({"a": ties[0], "b": ties[1], "crowded": np.ones(ties.shape[1], bool)})
            for start, size in zip(starts[sizes > SMALL_NODE], sizes[sizes > SMALL_NODE], strict=True):
                pairs.append(_may_link(rows, np.tile(np.arange(start, start + size), PIVOTS),
                                       np.repeat(np.arange(start, start + PIVOTS), size)))
        if pairs:
            a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "crowded": np.zeros(len(a), bool)})

    for batch in batches:
        rows = np.zeros(len(batch), kind)
        for name, column in (("node", "node"), ("id", "doc_id"), ("n", "n_shingles"), ("component", "component"), ("crowd", "crowd")):
            rows[name] = batch.column(column).to_numpy()
        rows["bits"] = batch.column("bits").to_numpy().view(np.uint64)
        rows = np.concatenate([carried, rows])
        if not len(rows):
            continue
        last = int(np.searchsorted(rows["node"], rows["node"][-1]))
        yield from found(rows[:last])
        carried = rows[last:]
        if len(carried) > CARRIED_ROWS:  # a very large node goes on in parts that share its first rows
            yield from found(carried)
            parted, carried = carried["node"][0], carried[:PIVOTS]
    yield from found(carried)


def _met(texts: DataFrame, every_pair: bool) -> DataFrame:
    """The pairs and ties that ``_candidates`` finds among sketched texts with component and crowd."""
    return cut_lineage(
        texts.mapInArrow(_split_paths, "node long, doc_id long, n_shingles long, bits long, component long, crowd long")
        .repartition("node").sortWithinPartitions("node")
        .mapInArrow(lambda batches: _candidates(batches, every_pair), "a long, b long, crowded boolean").distinct())


def _confirmed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            hashes, owners, sizes = [], [], np.zeros(len(part), np.int64)
            for name in ("text_a", "text_b"):
                for first, end, data, offsets in text_slices(part.column(name)):
                    found, counts = shingle_hashes(*word_hashes(data, offsets), width)
                    hashes.append(found)
                    owners.append(np.repeat(np.arange(first, end), counts))
                    sizes[first:end] += counts
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            order = np.lexsort((hashes, owners))
            hashes, owners = hashes[order], owners[order]
            twice = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
            common = np.bincount(owners[1:][twice], minlength=len(part))
            linked = 100 * common >= SIMILAR_PERCENT * (sizes - common)
            yield part.select(["a", "b"]).filter(pa.array(linked))


def _confirm(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(lambda batches: _confirmed(batches, width), "a long, b long"))


def _joined(table: pa.Table, width: int) -> pa.Table:
    """Links between the components of two blocks of a crowd, from all pairs of their full sets.

    Components that pairs connect are linked to the least of them, so the links stay linear.
    """
    sides = []
    for side in (table.filter(table["asks"]), table.filter(pc.invert(table["asks"]))):
        hashes, owners, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(len(side), np.int64)
        for first, end, data, offsets in text_slices(side["text"]):
            found, sizes[first:end] = shingle_hashes(*word_hashes(data, offsets), width)
            hashes.append(found)
            owners.append(np.repeat(np.arange(first, end), sizes[first:end]))
        sides.append((np.concatenate(hashes), np.concatenate(owners), sizes, side["component"].to_numpy()))
    (hashes_a, owners_a, sizes_a, least_a), (hashes_b, owners_b, sizes_b, least_b) = sides
    shared = np.intersect1d(hashes_a, hashes_b)
    common = np.zeros((len(sizes_a), len(sizes_b)), np.float32)
    for start in range(0, len(shared), DENSE_COLUMNS):
        columns = shared[start:start + DENSE_COLUMNS]
        held = []
        for hashes, owners, sizes, _ in sides:
            at = np.minimum(np.searchsorted(columns, hashes), len(columns) - 1)
            inside = columns[at] == hashes
            held.append(np.zeros((len(sizes), len(columns)), np.float32))
            held[-1][owners[inside], at[inside]] = 1
        common += held[0] @ held[1].T
    common = common.astype(np.int64)
    linked = 100 * common >= SIMILAR_PERCENT * (sizes_a[:, None] + sizes_b - common)
    own, far = np.concatenate([least_a, least_b]), np.iinfo(np.int64).max
    while linked.any():
        before = least_a, least_b
        least_b = np.minimum(least_b, np.where(linked, least_a[:, None], far).min(axis=0))
        least_a = np.minimum(least_a, np.where(linked, least_b, far).min(axis=1))
        if np.array_equal(before[0], least_a) and np.array_equal(before[1], least_b):
            break
    links = np.stack([own, np.concatenate([least_a, least_b])])
    a, b = np.unique(links[:, links[0] != links[1]], axis=1)
    return pa.table({"a": a, "b": b})


def _crowd_links(crowds: DataFrame, known: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Links between components of ``known`` whose texts met in large nodes only.

    The largest component of a crowd needs no comparison within itself. All other texts ask
    every text of the crowd.
    """
    members = cut_lineage(crowds.join(known.toDF("doc_id", "component"), "doc_id", "left")
                          .select("doc_id", "crowd", F.coalesce("component", "doc_id").alias("component")))
    split = (members.groupBy("crowd", "component").agg(F.count("*").alias("n"))
             .groupBy("crowd").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"))
             .where("all > main.n")
             .select("crowd", F.col("main.component").alias("main"), F.ceil(F.col("all") / BLOCK).alias("blocks"),
                     F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("asking_blocks")))
    rows = cut_lineage(members.join(split, "crowd").join(texts, "doc_id"))
    block = [F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col(n)) for salt, n in enumerate(("blocks", "asking_blocks"))]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("blocks", "asking_blocks")]
    shown = ["crowd", "component", "text"]
    asked = rows.select(*shown, block[0].alias("block"), every[1].alias("asking_block"), F.lit(False).alias("asks"))
    asking = rows.where("component <> main").select(
        *shown, every[0].alias("block"), block[1].alias("asking_block"), F.lit(True).alias("asks"))
    return asked.union(asking).groupBy("crowd", "block", "asking_block").applyInArrow(
        lambda table: _joined(table, width), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and ``kept`` of every row with an id.

    ``docs`` has the columns doc_id and text; ids are unique. ``component_id`` is the smallest doc_id
    that links of at least 80% similarity lead to, where texts are compared as sets of shingles of
    ``shingle_words`` words. A text with fewer words is one shingle; a text without words, or a null
    one, is linked with nothing. ``kept`` marks one document of each component. Rows without an id are
    left out.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketches = cut_lineage(docs.mapInArrow(
        lambda batches: _sketch(batches, shingle_words), "doc_id long, n_shingles long, set_1 long, set_2 long, bits long, paths binary"))
    # Equal sets count once, so exact copies never meet in a node.
    equal = ["n_shingles", "set_1", "set_2"]
    firsts = (sketches.where("n_shingles > 0").groupBy(*equal)
              .agg(F.min(F.struct("doc_id", "bits", "paths")).alias("first")))
    sketched = firsts.select("n_shingles", "first.*")
    met = _met(sketched.withColumns({"component": F.col("doc_id"), "crowd": F.col("doc_id")}), every_pair=False)
    pairs, ties = (met.where(kind).select("a", "b") for kind in ("not crowded", "crowded"))
    crowds = cut_lineage(connected_components(ties).toDF("doc_id", "crowd"))
    members = cut_lineage(met.select(F.col("a").alias("doc_id")).union(met.select("b")).distinct())
    texts = cut_lineage(docs.join(members, "doc_id", "left_semi"))

    # A few candidates per text connect nearly all of a large group of copies. The nodes then give out
    # only pairs that are neither connected by now nor in one crowd, which is compared as a whole.
    tried = cut_lineage(
        pairs.groupBy("a").agg(F.array(*[F.min_by("b", F.xxhash64("b", F.lit(salt))) for salt in range(TRIED)]).alias("b"))
        .select("a", F.explode(F.array_distinct("b")).alias("b")))
    links = cut_lineage(_confirm(tried, texts, shingle_words))
    known = connected_components(links).toDF("doc_id", "component")
    left = _met(sketched.join(members, "doc_id", "left_semi").join(known, "doc_id", "left").join(crowds, "doc_id", "left")
                .withColumns({name: F.coalesce(name, "doc_id") for name in ("component", "crowd")}), every_pair=True)
    links = cut_lineage(links.union(
        _confirm(left.select("a", "b").join(tried, ["a", "b"], "left_anti"), texts, shingle_words)))
    known = cut_lineage(connected_components(links))
    known = connected_components(links.union(_crowd_links(crowds, known, texts, shingle_words)))

    groups = (firsts.select(*equal, F.col("first.doc_id").alias("node")).join(known, "node", "left")
              .select(*equal, F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", *equal).join(groups, equal, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
