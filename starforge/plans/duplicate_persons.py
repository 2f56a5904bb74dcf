"""Persons recorded twice, under the same name or one that is one edit away.

No names are compared with each other. Two names of equal length are one replacement apart if they
agree once the same place is left out of both, and a name is one insertion away from another if
leaving out one of its characters gives the other. So the shortened names are keys. Persons of one
name count once, which leaves every key with few names, at most one for each character and place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.relational import lookup_key


def duplicate_persons(person: DataFrame) -> DataFrame:
    """Each person who matches one with a smaller id: that id as ``match_id``, and the ``edits``, 0 or 1.

    The full name is compared, without case and surplus spaces. Of several matches the smallest id is
    given. Persons without a first or last name are left out.
    """
    parts = [F.trim(c) for c in ("firstname", "lastname")]
    name = F.lower(F.regexp_replace(F.concat_ws(" ", *parts), " +", " "))
    named = (person.where((F.length(parts[0]) > 0) & (F.length(parts[1]) > 0))
             .select("businessentityid", name.alias("name")))
    names = named.groupBy("name").agg(F.min("businessentityid").alias("first_id"))

    cuts = names.select("first_id", "name", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("at"))
    rest = F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)"))
    # Names of equal length with the same cut (at > 0) match each other. Without a place, a whole name
    # matches the names that a cut turns into it.
    entries = (cuts.select("first_id", rest.alias("text"), F.col("at"), F.lit("any").alias("side"))
               .unionByName(cuts.select("first_id", rest.alias("text"), F.lit(0).alias("at"), F.lit("longer").alias("side")))
               .unionByName(names.select("first_id", F.col("name").alias("text"), F.lit(0).alias("at"), F.lit("shorter").alias("side"))))
    keyed = entries.select("first_id", "side", F.xxhash64(F.lit(1), "text", "at").alias("key_1"), F.xxhash64(F.lit(2), "text", "at").alias("key_2"))
    group = Window.partitionBy("key_1", "key_2")
    least = {side: F.min(F.when(F.col("side") == side, F.col("first_id"))).over(group) for side in ("any", "longer", "shorter")}
    near = keyed.select("first_id", F.when(F.col("side") == "any", least["any"]).when(F.col("side") == "longer", least["shorter"])
                        .otherwise(least["longer"]).alias("near_id"))
    near = near.groupBy("first_id").agg(F.min("near_id").alias("near_id"))
    # The least id of a name stands for it, so its own one tells an equal name from a similar one.
    found = names.join(near, "first_id").select("name", "first_id", F.least("first_id", "near_id").alias("match_id"))
    return (lookup_key(named, found, "name", "name", ["first_id", "match_id"])
            .where("match_id < businessentityid")
            .select("businessentityid", "match_id", (F.col("match_id") != F.col("first_id")).cast("int").alias("edits")))
