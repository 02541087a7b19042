"""Finding where patterns match in texts, as rows, with SQL functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .corpus import whole_text

BEFORE = 80  # characters kept of what stands before a match


class Pattern(NamedTuple):
    """A regular expression, and a cheap one that any text with a match must also match."""

    kind: str
    regex: str
    needs: str


def find_spans(docs: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """Every leftmost non-overlapping match of each pattern in each whole text.

    Returns ``doc_id, row, kind, start, end, value, before``: offsets count code
    points, ``end`` is exclusive, ``row`` numbers the input rows and ``before``
    holds the last characters before the match, back to the match before it.
    """
    text = F.col("text")
    found = [F.when(text.rlike(p.needs), F.struct(
        F.lit(p.kind).alias("kind"), F.split(text, p.regex, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(p.regex), F.lit(0)).alias("values"))) for p in patterns]
    texts = docs.select("doc_id", whole_text().alias("text")).where(text.rlike("|".join(p.needs for p in patterns)))
    numbered = texts.withColumn("row", F.monotonically_increasing_id())  # before a row unfolds into its matches
    hits = numbered.select("doc_id", "row", F.explode(F.array(*found)).alias("hit"))
    steps = F.zip_with(F.slice("hit.gaps", 1, F.size("hit.values")), "hit.values", lambda gap, value: F.struct(
        (F.length(gap) + F.length(value)).alias("moved"), value.alias("value"), F.right(gap, F.lit(BEFORE)).alias("before")))
    rows = hits.where(F.size("hit.values") > 0).select("doc_id", "row", "hit.kind", F.posexplode(steps).alias("at", "step"))
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("end", F.sum("step.moved").over(so_far)).select(
        "doc_id", "row", "kind", (F.col("end") - F.length("step.value")).alias("start"), "end", "step.value", "step.before")


def apart_from(candidates: DataFrame, spans: DataFrame) -> DataFrame:
    """The ``candidates`` that overlap none of ``spans``; both as :func:`find_spans` returns them."""
    both = candidates.withColumn("taken", F.lit(False)).unionByName(spans.withColumn("taken", F.lit(True)))
    order = Window.partitionBy("row").orderBy("start", F.col("taken").desc())
    before = F.max(F.when(F.col("taken"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(F.col("taken"), F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    return both.withColumn("ends_before", before).withColumn("starts_after", after).where(
        ~F.col("taken") & (F.coalesce("ends_before", F.lit(0)) <= F.col("start"))
        & (F.col("starts_after").isNull() | (F.col("starts_after") >= F.col("end")))).select(*candidates.columns)


def spans_by_document(docs: DataFrame, spans: DataFrame, kinds: list[str], kind_first: bool) -> DataFrame:
    """One row per row of ``docs``: counts and offsets of its spans.

    ``spans`` has ``doc_id, kind, start, end, added``.  Returns ``doc_id``, a count
    ``n_<kind>`` of the spans not added later, their digest ``base_sha256``, and
    ``spans``, all of them as ``kind:start:end`` joined by commas.  ``kind_first``
    orders by kind, as listed, and then start; otherwise start comes first.
    """
    number = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))  # 0 for any other kind
    keys = [number.alias("no"), F.col("start")] if kind_first else [F.col("start"), number.alias("no")]
    entry = F.struct(*keys, F.col("end"), F.col("added"), F.concat_ws(":", "kind", "start", "end").alias("shown"))

    def shown(entries: Column) -> Column:
        return F.array_join(F.transform(entries, lambda s: s["shown"]), ",")

    listed = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(entry)).alias("all"),
        *[F.count(F.when((F.col("kind") == k) & ~F.col("added"), 1)).alias(f"n_{k}") for k in kinds]).select(
        "doc_id", *[f"n_{k}" for k in kinds], shown(F.col("all")).alias("spans"),
        shown(F.filter("all", lambda s: ~s["added"])).alias("base"))
    return docs.select("doc_id").join(listed, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in kinds],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
