"""URL filters: explicit rules first, then templates of paths learned from labelled pages.

Each path is a way down a tree of its host. At every level a segment keeps a branch of its own
only if its labelled pages differ clearly from those of all its siblings together; all other
segments, such as page numbers and rare names, merge into one wildcard branch. A leaf is a
template such as ``/en/*``. It is rejected if the share of bad pages among its labelled ones,
smoothed towards the share of all pages, exceeds a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage

LEVELS = 4            # segments told apart; the rest of a path is part of the last one
DIFFERS = 3.0         # standard errors between a segment and its siblings
PRIOR_PAGES = 10.0    # weight of the overall share in a template's purity
BAD_ABOVE = 0.5

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, shape, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(known, shape, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none fits.

    ``rules`` maps a host followed by the start of a path, such as ``example.org/en/``, to a
    verdict. A rule holds for its host and all subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda name: (len(name), name)):  # later conditions win
        rule_host, slash, rest = name.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def path_templates(pages: DataFrame) -> DataFrame:
    """Adds ``template`` to rows with host, path and ``bad`` (1, 0 or null if not labelled)."""
    pages = pages.withColumn("steps", F.split(F.regexp_replace("path", "^/", ""), "/", LEVELS))
    pages = pages.withColumn("template", F.lit(""))
    for level in range(LEVELS):
        step = F.get("steps", F.lit(level))
        pages = pages.withColumn("step", F.coalesce(step, F.lit("")))
        own = (pages.groupBy("host", "template", "step")
               .agg(F.count("bad").alias("n"), F.sum("bad").alias("bad_n")).where("n > 0"))
        # The siblings are summed from the branches, so a busy host costs no more than a quiet one.
        siblings = own.groupBy("host", "template").agg(
            (F.sum("bad_n") / F.sum("n")).alias("share"), F.count("*").alias("branches"))
        error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.col("n"))
        apart = (own.join(siblings, ["host", "template"])
                 .where((F.col("branches") == 1) & (F.col("n") > 1)
                        | (F.abs(F.col("bad_n") / F.col("n") - F.col("share")) > DIFFERS * error))
                 .select("host", "template", "step", F.lit(True).alias("apart")))
        branch = F.when(F.coalesce("apart", F.lit(False)), F.col("step")).otherwise("*")
        pages = (pages.join(apart, ["host", "template", "step"], "left")
                 .withColumn("template", F.when(F.size("steps") > level, F.concat("template", F.lit("/"), branch))
                             .otherwise(F.col("template"))).drop("apart"))
        pages = cut_lineage(pages)  # each level reads the pages twice
    return pages.drop("steps", "step")


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule, template, purity and verdict of every row.

    ``pages`` has page_id, url and ``bad``: 1 or 0 where a page is labelled, else null. ``purity`` is
    the smoothed share of good pages of the row's template; without any label all pages pass.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("double").alias("bad"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    pages = path_templates(pages)
    overall = pages.agg(F.coalesce(F.avg("bad"), F.lit(0.0)).alias("overall"))  # one row
    purity = 1 - ((F.coalesce("bad_n", F.lit(0.0)) + PRIOR_PAGES * F.col("overall"))
                  / (F.coalesce("n", F.lit(0)) + PRIOR_PAGES))
    found = (pages.groupBy("host", "template").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad_n"))
             .join(F.broadcast(overall)).select("host", "template", purity.alias("purity")))
    return (pages.join(found, ["host", "template"])
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(ruled, F.when(F.col("purity") < 1 - BAD_ABOVE, BLOCK).otherwise(ALLOW)).alias("verdict"),
                    "template", "purity"))
