"""Allowing and blocking web addresses by rules, written and mined.

Written rules name a domain and the beginning of a path; the longest that fits
an address decides.  Other addresses are judged by rules mined from rated
pages: FP-growth finds combinations of address parts that occur often enough
and nearly always on bad pages.  An address that holds every part of such a
rule is blocked; parts look up their rules in an inverted index.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import corpus_table

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Domain, beginning of the path, verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
BAD = "rated bad"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """What stands between the first ``?`` after the host and the fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)


def _words(text: Column) -> Column:
    """The words of a path or query, A-Z lower-cased, with percent signs decoded where they can be."""
    plain = F.translate(F.coalesce(F.try_url_decode(text), text), ASCII_UPPER, ASCII_LOWER)
    return F.filter(F.split(plain, r"[^\p{L}\p{M}\p{N}]+"), lambda x: x != "")


def written_verdict(rules=SITE_RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``(rule, verdict)``; null where none does."""
    chosen = F.lit(None)
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit("." + domain))) & F.startswith("path", F.lit(start))
        chosen = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def address_parts() -> Column:
    """What rules are mined over: each label of the host by its place, each part of the path, and all words."""
    labels = F.transform(F.reverse(F.split("host", r"\.")), lambda x, i: F.concat(F.lit("host "), i, F.lit(" "), x))
    words = F.transform(F.split("host", r"[.-]"), lambda x: F.concat(F.lit("word "), x))
    path = F.transform(F.filter(F.split("path", "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path "), x))
    path_words = F.transform(_words(F.col("path")), lambda x: F.concat(F.lit("path "), x))
    query_words = F.transform(_words(F.col("query")), lambda x: F.concat(F.lit("query "), x))
    return F.array_distinct(F.concat(labels, words, path, path_words, query_words))


def mine_block_rules(rated: DataFrame, support: float, least_pages: int, confidence: float) -> tuple[DataFrame, DataFrame] | None:
    """Combinations of parts that mark bad pages, or None where there can be none.

    ``rated`` has ``row, parts, bad``.  A rule must hold for ``support`` as a share
    of the rated pages and for ``least_pages`` of them, and ``confidence`` is the
    least share of bad pages among those with its parts.

    Parts that occur on exactly the same rated pages count as one item, or the subsets
    of a site's common parts would all become rules.  Returns ``part, item`` and the
    rules as ``combination, size, item``; any part of an item stands for it.
    """
    least = max(math.ceil(support * rated.count()), least_pages)
    used = rated.select("row", "bad", F.explode("parts").alias("part"))
    pages = [F.bit_xor(F.xxhash64(F.lit(i), "row")).alias(f"pages_{i}") for i in (0, 1)]
    frequent = used.groupBy("part").agg(F.count_if("bad").alias("hits"), *pages).where(F.col("hits") >= least)
    items = cut_lineage(frequent.groupBy("pages_0", "pages_1").agg(F.min("part").alias("item"), F.collect_list("part").alias("parts"))
                        .select(F.explode("parts").alias("part"), "item"))
    if items.isEmpty():
        return None
    baskets = cut_lineage(used.join(items, "part").groupBy("row", "bad").agg(F.collect_set("item").alias("items")).select(
        F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / baskets.count(), minConfidence=confidence).fit(baskets)
    return items, model.associationRules.where(F.array_contains("consequent", BAD)).select(
        F.array_join(F.array_sort("antecedent"), "\n").alias("combination"), F.size("antecedent").alias("size"),
        F.explode("antecedent").alias("item"))


def judge_addresses(pages: DataFrame, ratings: DataFrame, rules=SITE_RULES, support: float = 0.002,
                    least_pages: int = 20, confidence: float = 0.8) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``ratings(page_id, bad)`` are what block rules are mined from.  ``rule`` is the
    written rule that decided, or null where mined rules did.  A null address
    or one without ``://`` has an empty host and path and is allowed.  Rows that
    repeat a ``page_id`` are judged each by its own address.
    """
    sited = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         query_of(F.col("url")).alias("query"))
    sited = sited.withColumn("parts", address_parts()).drop("query")
    rated = cut_lineage(sited.join(ratings, "page_id").select(F.monotonically_increasing_id().alias("row"), "parts", "bad"))
    mined = mine_block_rules(rated, support, least_pages, confidence)
    judged = sited.withColumn("written", written_verdict(rules))
    blocked = F.lit(False)
    if mined is not None:
        items, index = mined
        # equal sets of parts are looked up once
        undecided = judged.where("written is null").select("parts").distinct()
        held = undecided.select("parts", F.explode("parts").alias("part")).join(items, "part").select("parts", "item").distinct()
        bad_sites = held.join(index, "item").groupBy(
            "parts", "combination", "size").count().where("count = size").select("parts").distinct()
        judged = judged.join(bad_sites.withColumn("mined", F.lit(True)), "parts", "left")
        blocked = F.coalesce("mined", F.lit(False))
    return judged.select("page_id", "host", "path", "written.rule", F.coalesce(
        "written.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the whole ``pages`` table; a page is bad where its label says toxic or of low quality."""
    labels = corpus_table(spark, source_dir, "labels")
    ratings = labels.select(F.col("doc_id").alias("page_id"),
                            (F.coalesce(F.col("toxic") == 1, F.lit(False)) | (F.col("quality") == 0)).alias("bad"))
    return judge_addresses(corpus_table(spark, source_dir, "pages"), ratings.where("bad is not null").distinct())
