"""Fill-in-the-middle against the same rules in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from encore.llm.fill_in_middle import fill_in_middle, restored_text


def plain_output(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_plain_python_and_lead_back(spark):
    rng = random.Random(4)
    # made up for the test: line ends of every kind, marks and parts of marks
    bits = ["a", "Word", " ", "\n", "\r\n", "\x00", "é", "中", "😀", "<", "<P", ">", "S>", "1", "\\", "$1", "�", " ", "ÿ"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 30))), 1) for i in range(1500)]
    rows += [(2000 + i, t, 2) for i, t in enumerate([None, "", "x", "<P>", "a<S>b", "<M", "w " * 300000, "é" * 200000])]
    rows += [(7, "again, other text", 3), (7, "again, other text", 3), (None, "no id here", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output int")  # a clashing name
    done = fill_in_middle(docs)
    assert sorted(map(repr, map(tuple, done.collect()))) == sorted(repr(plain_output(i, t)) for i, t, _ in rows)
    texts = done.select(restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(r[0] for r in texts) == sorted(t or "" for _, t, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_shares_of_the_forms(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(docs, seed=9, plain_percent=50, suffix_first_percent=50).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 2000) < 200 and abs(forms["spm"] - 1000) < 200 and abs(forms["psm"] - 1000) < 200
