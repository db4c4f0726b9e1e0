"""Judging web addresses by given rules and by rules mined from labelled ones.

A given rule names a host and a path; the longest one that fits decides. For
the other addresses, FP-growth finds combinations of address parts (domain, host
labels, path segments, file ending, query keys) that go with blocked ones. A
combination becomes a rule when enough labelled addresses have it and most
of them are blocked; a rule that a shorter one already implies is dropped.
Mined rules are looked up through an inverted index from part to rule.

An address may have many parts, and the combinations double with each. So parts
are sorted out before they are combined, in ways that lose no rule: those with too
few blocked addresses are in none, one that is a rule by itself needs no others,
and parts that always come together count as one.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm.tables import put_back, read_table, set_apart

#: Verdict, host and path of the rules that always hold.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BLOCKED = "verdict=block"
ADDED = ["host", "path", "rule", "mined", "verdict"]


def with_address_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z in lower case), ``path`` and ``query``, all '' without '://'."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({
        "host": F.translate(host, upper, lower),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        "query": F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)})


def given_verdict(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``.

    A rule fits its host and every subdomain. Longer hosts come before longer
    paths.
    """
    name = verdict = F
    for says, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1])):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path))
        name = name.when(fits, host + path)
        verdict = verdict.when(fits, says)
    return (name, verdict) if rules else (F.lit(None).cast("string"), F.lit(None).cast("string"))


def parts() -> Column:
    """The distinct parts of an address that mined rules are made of. Every host
    label, path segment and query key is one; numbers in the latter two count as 0."""
    labels = F.split("host", r"\.")
    steps = F.filter(F.split("path", "/"), lambda s: s != "")
    plain = lambda text: F.regexp_replace(text, r"[0-9]+", "0")
    segment = lambda i: plain(F.get(steps, F.lit(i)))
    keys = F.transform(F.split("query", "&"), lambda q: F.substring_index(q, "=", 1))
    item = lambda name, value: F.when(value != "", F.concat(F.lit(name + "="), value))
    found = F.array(
        item("top", F.element_at(labels, -1)),
        item("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")),
        item("sub", F.when(F.size(labels) > 2, labels[0])),
        item("first", segment(0)), item("second", segment(1)),
        item("ending", F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})$", 1)),
        item("host", F.when(F.size(labels) > 1, F.col("host"))))
    every = lambda name, values: F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(name + "="), v))
    return F.array_distinct(F.concat(F.array_compact(found), every("label", labels), every("segment", F.transform(steps, plain)),
                                     every("key", F.transform(keys, plain))))


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules for blocking: ``rule_id``, ``confidence``, the number ``need`` of
    places that an address must fill, and a row for each ``item`` that fills a
    ``place``.

    ``labelled`` has ``items`` and a boolean ``blocked``. A share of at least
    ``support`` of the labelled addresses must be blocked and have the rule's
    parts, which bounds the number of parts that are combined.
    """
    least = max(1, math.ceil(support * labelled.count()))
    kinds = labelled.groupBy("items").agg(F.count("*").alias("n"), F.count_if("blocked").alias("bad"))
    seen = (kinds.select(F.explode("items").alias("item"), "n", "bad", F.xxhash64("items").alias("kind"))
            .groupBy("item").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.bit_xor("kind").alias("kinds"))
            .filter(F.col("bad") >= least).withColumn("confidence", F.col("bad") / F.col("n")))
    alone = (seen.filter(F.col("confidence") >= confidence)
             .select(F.xxhash64(F.array("item")).alias("rule_id"), "confidence", F.lit(1).alias("need"),
                     F.col("item").alias("place"), "item"))
    # Parts of the very same addresses share a place.
    places = (seen.filter(F.col("confidence") < confidence).groupBy("n", "bad", "kinds")
              .agg(F.min("item").alias("place"), F.collect_list("item").alias("item"))
              .select("place", F.explode("item").alias("item")))
    short = (kinds.select("items", F.explode("items").alias("item")).join(places, "item")
             .groupBy("items").agg(F.collect_set("place").alias("places")))
    filled = F.coalesce("places", F.array().cast("array<string>"))
    baskets = labelled.join(short, "items", "left").select(
        F.when(F.col("blocked"), F.array_append(filled, BLOCKED)).otherwise(filled).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCKED)))
             .select(F.array_sort("antecedent").alias("items"), "confidence"))
    # Drop a rule whose parts include all parts of a shorter one.
    per_item = rules.select(F.col("items").alias("short"), F.explode("items").alias("item"))
    implied = (rules.select("items", F.explode("items").alias("item")).join(per_item, "item")
               .filter(F.size("short") < F.size("items"))
               .groupBy("items", "short").count().filter(F.col("count") == F.size("short"))
               .select("items").distinct())
    combined = (rules.join(implied, "items", "left_anti")
                .select(F.xxhash64("items").alias("rule_id"), "confidence", F.size("items").alias("need"),
                        F.explode("items").alias("place")).join(places, "place"))
    return alone.unionByName(combined)


def judge_addresses(pages: DataFrame, url: str = "url", rules: list[tuple[str, str, str]] | None = None,
                    labelled: DataFrame | None = None, support: float = 0.005,
                    confidence: float = 0.8) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``mined`` and ``verdict`` to every row.

    ``rule`` names the given rule that decides, else NULL. Then ``mined`` lists
    its parts that the surest mined rule names, and the address is blocked if
    there is one and allowed if not. Rules are mined from ``labelled`` (``url``
    and a boolean ``blocked``), or else from all of ``pages``, where an address
    that no given rule blocks counts as not blocked; taking only the decided
    ones would teach that whatever the rules never allow is bad. A null or
    malformed address has no parts and is allowed. Repeated rows stay; input
    columns named like an added one are replaced.
    """
    name, verdict = given_verdict(SITE_RULES if rules is None else rules)
    judged = (with_address_parts(set_apart(pages), f"in_{url}").withColumns({"rule": name, "_given": verdict})
              .withColumn("_items", parts()))
    if labelled is None:
        teaching = judged.select(F.col("_items").alias("items"),
                                 F.coalesce(F.col("_given") == "block", F.lit(False)).alias("blocked"))
    else:
        teaching = with_address_parts(labelled).select(parts().alias("items"), "blocked")
    index = mined_rules(teaching, support, confidence)
    # Many addresses have the same parts; each set is looked up once.
    kinds = judged.filter(F.col("_given").isNull()).select("_items").distinct()
    hits = (kinds.select("_items", F.explode("_items").alias("item")).join(index, "item")
            .groupBy("_items", "rule_id", "need", "confidence")
            .agg(F.size(F.collect_set("place")).alias("filled"), F.array_sort(F.collect_set("item")).alias("mined"))
            .filter(F.col("filled") == F.col("need"))
            .groupBy("_items").agg(F.max_by("mined", F.struct("confidence", "mined")).alias("_mined")))
    found = (judged.join(hits, "_items", "left")
            .withColumns({"mined": F.when(F.col("_given").isNull(), F.col("_mined"))})
            .withColumn("verdict", F.coalesce("_given", F.when(F.col("mined").isNotNull(), "block").otherwise("allow"))))
    return put_back(found, [c for c in pages.columns if c not in ADDED], *ADDED)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Job: the verdict on the address of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_addresses(pages).drop("url")
