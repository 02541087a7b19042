"""Personal data in texts: known formats, and what stands where they usually stand.

Addresses and numbers in a known format are the seeds.  The words before them
form lexical patterns ("call me at").  A pattern earns confidence by how often a known
identifier follows it, against how often harmless words and numbers do; what looks like an
identifier of an unknown format counts neither for nor against it.  Identifiers earn
confidence by the patterns they appear behind, in turns with the patterns.  Confident
patterns then reveal identifiers in formats that were not known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import corpus_table, stored, whole_text
from .spans import BEFORE, Pattern, apart_from, digits_of, find_spans, spans_by_document

KINDS = ["email", "ip", "card", "phone"]
# A name may only begin where the one before it ended or where no name character precedes.
PATTERNS = [
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Pattern("ip", r"[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]"),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
]
# What may be an identifier of an unknown format: a word with an at-sign, or groups of digits joined by single
# blanks, dots, slashes, hyphens or brackets that do not continue a word ("(555) 555-0199", but not "AB-4711").
CANDIDATE = Pattern(
    "other", r"(?<![^ \t-\r])[^ \t-\r@]*+@(?:[^ \t-\r]*[A-Za-z0-9])?"
             r"|(?<![\p{L}0-9_#.-])[+(]{0,2}[0-9](?:\)?[ ./-]?\(?[0-9])++", "[0-9]|@")
CANDIDATE_DIGITS = (7, 19)
DATES = r"^(?:[12][0-9]{3}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2[12][0-9]{3}|[12][0-9]{3}[ /-][12][0-9]{3})$"


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    reverse = F.split(F.reverse(digits), "")
    doubled = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") * 2 / 10).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _well_formed() -> Column:
    """Whether a match holds a possible address or number of its kind."""
    digits = digits_of(F.col("value"))
    count = F.length(digits)
    low_byte = r"0*+(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])?"
    return (F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{low_byte}(?:\.{low_byte}){{3}}$"))
            .when(F.col("kind") == "card", F.when(count.between(13, 19), _luhn(digits)).otherwise(False))
            .when(F.col("kind") == "phone", count.between(9, 15))
            .when(F.col("kind") == "other", F.when(F.contains("value", F.lit("@")), F.col("value").rlike("^[^@]+@[^@]+$")).otherwise(
                count.between(*CANDIDATE_DIGITS) & ~F.col("value").rlike(DATES)))
            .otherwise(True))


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"\P{L}+")


def _patterns(third: Column, second: Column, last: Column) -> Column:
    """Hashes of the patterns that end in ``last``: one word, two and three; null where words are missing."""
    return F.array(F.xxhash64(last), F.when(second.isNotNull(), F.xxhash64(second, last)),
                   F.when(third.isNotNull(), F.xxhash64(third, second, last)))


def _contexts(spans: DataFrame) -> DataFrame:
    """Each span with the lexical patterns it appears behind."""
    words = _words(F.col("before"))
    whole = F.when(F.length("before") < BEFORE, words).otherwise(F.slice(words, 2, BEFORE))  # the first may be cut
    named = spans.withColumn("words", F.filter(whole, lambda w: w != "")).where(F.size("words") > 0)
    found = _patterns(*[F.try_element_at("words", F.lit(-i)) for i in (3, 2, 1)])
    return named.withColumn("pattern", F.explode(found)).where("pattern is not null").drop("words")


def count_patterns(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How many ``times`` each ``pattern`` of ``wanted`` occurs in all texts, whatever follows it."""
    words = F.concat(F.array(F.lit(None), F.lit(None)), _words(whole_text()))
    runs = docs.select(words.alias("first")).select("first", *[
        F.slice("first", start, F.size("first")).alias(name) for start, name in ((2, "second"), (3, "third"))])
    runs = runs.select(F.inline(F.arrays_zip("first", "second", "third"))).where("third <> ''")
    patterns = runs.select(F.explode(_patterns(F.col("first"), F.col("second"), F.col("third"))).alias("pattern"))
    return patterns.join(wanted, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("times"))


def score_patterns(edges: DataFrame, seeds: DataFrame, harmless: DataFrame, rounds: int, support: int,
                   confidence: float) -> DataFrame:
    """Confidence ``score`` of each ``pattern`` for each ``kind`` of identifier.

    ``edges(pattern, value, times)`` links patterns to the identifiers behind them,
    ``seeds(value, kind)`` names the known ones, and ``harmless(pattern, harmless)`` says how often
    a pattern precedes anything else; patterns that it lacks are left out.  A pattern needs ``support``
    different seeds' worth of identifiers and ``confidence``.
    """
    seeds = cut_lineage(seeds.distinct().withColumn("score", F.lit(1.0)))
    known = seeds
    for _ in range(rounds):
        patterns = cut_lineage(
            edges.join(known, "value").groupBy("pattern", "kind").agg(
                F.sum("score").alias("hits"), F.sum(F.col("score") * F.col("times")).alias("weight"))
            .where(F.col("hits") >= support).join(harmless, "pattern")
            .withColumn("score", F.col("weight") / (F.col("weight") + F.col("harmless") + 1))
            .where(F.col("score") >= confidence).select("pattern", "kind", "score"))
        doubt = F.exp(F.sum(F.log1p(-F.col("score"))))
        inferred = edges.join(patterns, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("score"))
        known = cut_lineage(seeds.unionByName(inferred).groupBy("value", "kind").agg(F.max("score").alias("score")))
    return patterns


def find_personal_data(docs: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """Spans of personal data: ``doc_id, kind, start, end, value, added``.

    Matches of a known format come first (``added`` false).  Identifiers that
    confident patterns reveal follow with the kind of their pattern; they never
    overlap known ones.  Needs ``doc_id`` and ``text``; a null text is empty.
    """
    found = stored(find_spans(docs, [*PATTERNS, CANDIDATE]).where(_well_formed()), "identifiers")
    base = found.where("kind <> 'other'")
    others = _contexts(apart_from(found.where("kind = 'other'"), base))
    behind = _contexts(base).select("pattern", "value").unionByName(others.select("pattern", "value"))
    edges = cut_lineage(behind.groupBy("pattern", "value").agg(F.count("*").alias("times")))
    # a pattern can only ever be confident with enough different identifiers behind it
    enough = F.col("values") >= support
    used = stored(edges.groupBy("pattern").agg(F.count("*").alias("values"), F.sum("times").alias("behind")).where(enough), "patterns")
    # once the table is too large to broadcast, this condition lets Spark filter the corpus by its keys at run time
    used = used.where(enough)
    harmless = cut_lineage(used.join(count_patterns(docs, used), "pattern", "left").select(
        "pattern", F.greatest(F.coalesce("times", F.lit(0)) - F.col("behind"), F.lit(0)).alias("harmless")))
    patterns = score_patterns(edges, base.select("value", "kind"), harmless, rounds, support, confidence)
    fits = (F.col("kind") == "email") == F.contains("value", F.lit("@"))
    revealed = others.drop("kind").join(patterns, "pattern").where(fits).groupBy("doc_id", "row", "start", "end", "value").agg(
        F.max(F.struct("score", "kind")).alias("best"))
    columns = ["doc_id", "kind", "start", "end", "value"]
    return base.select(*columns, F.lit(False).alias("added")).unionByName(
        revealed.select("doc_id", "best.kind", "start", "end", "value", F.lit(True).alias("added")))


def personal_data_by_document(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the counts and offsets of its personal data.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``; counts
    and digest cover known formats, ``spans`` everything found.  Rows that
    repeat a ``doc_id`` share what is found in any of them.  An empty table
    gives an empty result.
    """
    return spans_by_document(docs, find_personal_data(docs), KINDS, kind_first=True)


def find_document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data_by_document(corpus_table(spark, source_dir, "documents"))
