"""Even shards that keep equal texts together, by balanced label propagation.

Documents with equal texts are neighbours, linked through their text so that no pair is listed.
In each round the neighbours of a text vote for the shard most of them are in, and the others
ask to move there. A shard that more ask for than it has room for takes a random share of them.
Texts without a copy have no neighbours and fill the shards up. In the end all shards have the
same number of rows, at most one apart.

All work is done by Spark's own expressions. Ranks over a whole shard are split into blocks, so
no task ever sorts a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import cut_lineage

ROUNDS = 3
BLOCKS = 1024          # per shard; only their counts meet in one place
UNPLACED = -1
TEXT = ["text_hash", "text_crc32", "size"]


def _chance(column: str, salt: int) -> Column:
    """A repeatable number from 0 to 1 that depends on the column's value."""
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(1 << 20)) / float(1 << 20)


def _propagate(linked: DataFrame, room: float, salt: int) -> DataFrame:
    """One round over doc_id, text and shard of the documents that have copies."""
    votes = linked.groupBy(*TEXT, "shard").agg(F.count("*").alias("n"))
    chosen = (votes.groupBy(*TEXT).agg(F.max(F.struct("n", "shard")).alias("most"), F.sum("n").alias("members"))
              .select(*TEXT, F.col("most.shard").alias("target"), (F.col("members") - F.col("most.n")).alias("asking"), "members"))
    taken = votes.groupBy("shard").agg(F.sum("n").alias("taken"))            # one row per shard
    asked = chosen.groupBy("target").agg(F.sum("asking").alias("asked"))    # one row per shard
    share = (asked.join(taken, asked["target"] == taken["shard"])
             .select("target", ((F.lit(room) - F.col("taken")) / F.greatest("asked", F.lit(1))).alias("share")))
    chosen = chosen.join(F.broadcast(share), "target")
    # A small group moves as one; a group that may not fit moves document by document.
    chance = F.when(F.col("members") * 100 < room, _chance("text_hash", salt)).otherwise(_chance("doc_id", salt))
    return (linked.join(chosen, TEXT)
            .select("doc_id", *TEXT, F.when(chance < F.col("share"), F.col("target")).otherwise(F.col("shard")).alias("shard")))


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``docs`` has doc_id and text. ``size`` is the number of UTF-8 bytes plus 1; a null text has none
    and goes with the empty texts. Rows without an id are placed like others.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = cut_lineage(docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_crc32"),
        (F.octet_length(text) + 1).cast("long").alias("size")))
    copied = docs.groupBy(*TEXT).agg(F.count("*").alias("copies")).where("copies > 1").drop("copies")
    docs = docs.join(copied.withColumn("linked", F.lit(True)), TEXT, "left")
    start = F.pmod(F.xxhash64("doc_id", F.lit(-1)), F.lit(shards)).cast("int")
    docs = cut_lineage(docs.withColumn("shard", F.when(F.col("linked"), start).otherwise(UNPLACED)).drop("linked"))
    room = docs.count() / shards
    linked = docs.where(F.col("shard") != UNPLACED)
    for salt in range(ROUNDS):
        linked = cut_lineage(_propagate(linked, room, salt))
    return _fill(linked.unionByName(docs.where(F.col("shard") == UNPLACED)), shards)


def _fill(docs: DataFrame, shards: int) -> DataFrame:
    """Gives every document a slot: those beyond their shard's quota, and those without a shard,
    take the places that are free elsewhere."""
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(-2)), F.lit(BLOCKS)))
    counts = docs.groupBy("shard", "block").agg(F.count("*").alias("n"))     # at most shards * BLOCKS rows
    before = counts.select("shard", "block", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("before"))
    wanted = {row["shard"]: row["n"] for row in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    total = sum(wanted.values())
    quota = [total // shards + (k < total % shards) for k in range(shards)]
    stay = [min(wanted.get(k, 0), quota[k]) for k in range(shards)]
    # Those who don't stay are numbered through: first the overflow of shard 0, then of shard 1, ...
    surplus, first_free, shift, free = 0, [], {UNPLACED: 0}, 0
    for k in range(shards):
        shift[k] = surplus - stay[k]
        surplus += wanted.get(k, 0) - stay[k]
        first_free.append(free)
        free += quota[k] - stay[k]
    shift[UNPLACED] = surplus

    def by_shard(values: list[int], shard: Column) -> Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), shard)

    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1 + F.col("before")
    docs = docs.join(F.broadcast(before), ["shard", "block"]).withColumn("rank", rank)
    stays = (F.col("shard") >= 0) & (F.col("rank") < by_shard(stay, F.greatest("shard", F.lit(0))))
    number = F.col("rank") + by_shard([shift[k] for k in range(-1, shards)], F.col("shard") + 1)
    docs = docs.withColumn("number", F.when(~stays, number))
    into = sum((F.when(F.col("number") >= first, 1).otherwise(0) for first in first_free[1:]), F.lit(0))
    docs = docs.withColumn("into", into)
    return docs.select(
        "doc_id", "size", "text_crc32",
        F.when(stays, F.col("shard")).otherwise(F.col("into")).cast("int").alias("shard"),
        F.when(stays, F.col("rank")).otherwise(
            F.col("number") - by_shard(first_free, F.col("into")) + by_shard(stay, F.col("into"))).cast("long").alias("slot"))
