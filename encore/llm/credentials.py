"""Secrets in texts: known formats, and strings too random to be words.

A window slides over every candidate string and keeps the count of each
character in it.  Moving on by one character changes two counts, from which
the window's Shannon entropy follows.  Each class of characters has its own
threshold, because hexadecimal digits can never be as varied as letters and
digits.  What an allow list names, such as UUIDs, is random but no secret; the
rest of a string is still examined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, stored
from .spans import Pattern, apart_from, find_spans, spans_by_document

KINDS = ["assign", "access", "hex"]
PATTERNS = [
    Pattern("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", "[:=]"),
    Pattern("access", r"AKIA[A-Z0-9]+", "AKIA"),
    Pattern("hex", r"[0-9a-f]{32,}", "[0-9a-f]{32}"),
]
ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?(.*)$"""
WINDOW = 20
CANDIDATE = Pattern("entropy", r"[A-Za-z0-9+/_=-]{20,}", "[A-Za-z0-9+/_=-]{20}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# The least entropy of a secret's window, in bits, by the class of a candidate's characters.
HEX_ONLY, HEX_BITS, MIXED_BITS = "^[0-9A-Fa-f-]+$", 3.2, 3.8
ALLOWED = [
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUID
    "(?i)example|sample|placeholder|changeme|abcdefgh|12345678",  # stand-ins
]
# A path has three slashes, and few changes between cases and digits inside its names, unlike base64.
PATH, CHANGES, CHARACTERS_PER_CHANGE = "(/[^/]*){3}", "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])", 5


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row.

    ``value`` must hold at least ``window`` characters.  Characters outside the
    alphabet count as one and the same.
    """
    def weight(count: Column) -> Column:  # c * log2(c)
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    entering = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) + 1)
    leaving = F.concat(F.array_repeat(F.lit(0), window), entering)  # 0: the window is not full yet
    steps = F.zip_with(entering, F.slice(leaving, F.lit(1), F.size(entering)),
                       lambda a, b: F.struct(a.alias("enters"), b.alias("leaves")))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 2).alias("counts"), F.lit(0.0).alias("weights"),
                     F.lit(float("inf")).alias("least"), F.lit(0).alias("seen"))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state["counts"], step["enters"], step["leaves"]
        more, fewer = F.get(counts, enters), F.get(counts, leaves)
        change = weight(more + 1) - weight(more) + F.when(
            leaves > 0, weight(fewer - 1) - weight(fewer)).otherwise(F.lit(0.0))
        moved = F.transform(counts, lambda n, i: n + (i == enters).cast("int") - (i == leaves).cast("int"))
        return F.struct(
            moved.alias("counts"), (state["weights"] + F.when(enters == leaves, 0.0).otherwise(change)).alias("weights"),
            F.when(state["seen"] >= window, F.least(state["least"], state["weights"])).otherwise(state["least"])
            .alias("least"), (state["seen"] + 1).alias("seen"))

    # the entropy of n characters is log2(n) - sum(c * log2(c)) / n
    return F.aggregate(steps, start, slide, lambda s: F.lit(math.log2(window))
                       - F.least(s["least"], s["weights"]) / F.lit(float(window)))


def find_secrets(docs: DataFrame, window: int = WINDOW, allowed: list[str] | None = None) -> DataFrame:
    """Spans of secrets: ``doc_id, kind, start, end, added``.

    Strings in a known format come first (``added`` false); strings of high
    entropy that overlap none of them follow with kind ``entropy``.  What an
    ``allowed`` pattern matches does not count, and the names of a path count
    one by one.  Needs ``doc_id`` and ``text``; a null text is empty.
    """
    value = F.col("value")
    long_enough = (F.when(F.col("kind") == "assign", F.length(F.regexp_extract(value, ASSIGNED, 1)) >= 8)
                   .when(F.col("kind") == "access", F.length(value) >= 16)
                   .when(F.col("kind") == "entropy", value.rlike("[0-9]") & value.rlike("[A-Za-z]"))
                   .otherwise(True))
    found = stored(find_spans(docs, [*PATTERNS, CANDIDATE]).where(long_enough), "credentials")
    base = found.where("kind <> 'entropy'")
    least = F.when(value.rlike(HEX_ONLY), HEX_BITS).otherwise(MIXED_BITS)
    suspects = apart_from(found.where("kind = 'entropy'"), base)
    apart = " " * window  # no window reaches from one side to the other
    is_path = value.rlike(PATH) & (F.regexp_count(value, F.lit(CHANGES)) * CHARACTERS_PER_CHANGE < F.length(value))
    rest = F.when(is_path, F.regexp_replace(value, "/", apart)).otherwise(value)
    for pattern in ALLOWED if allowed is None else allowed:
        rest = F.regexp_replace(rest, pattern, apart)
    suspects = suspects.where(peak_entropy(rest, window) >= least)
    columns = ["doc_id", "kind", "start", "end"]
    return base.select(*columns, F.lit(False).alias("added")).unionByName(
        suspects.select(*columns, F.lit(True).alias("added")))


def secrets_by_document(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the counts and offsets of its secrets.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``; counts and
    digest cover known formats, ``spans`` everything found.  Rows that repeat a
    ``doc_id`` share what is found in any of them.  An empty table gives an
    empty result.
    """
    return spans_by_document(docs, find_secrets(docs), KINDS, kind_first=False)


def find_document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return secrets_by_document(corpus_table(spark, source_dir, "documents"))
