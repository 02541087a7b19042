"""Exact duplicates, mixing, leaks, quality, chat and address rules on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.chat import format_conversations, format_turns, read_turns, summarize_formatted
from encore.llm.decontaminate import find_leaks, placeholder_values, template_words
from encore.llm.exact_dedup import exact_duplicates
from encore.llm.quality import graded_labels, judge_quality, select_quality, train_quality_model
from encore.llm.url_rules import address_parts, host_of, judge_addresses, path_of, query_of


def test_exact_duplicates_match_plain_grouping(spark):
    texts = [None, "", " ", "a b", "a  b", "a\t\nb", "A b", "a b ", "x" * 200000, "x" * 200000, "a\u00a0b"] * 3
    docs = spark.createDataFrame([(90 - i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, copies int")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(90 - i)
    expected = {d: (min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for d in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_duplicates(docs, salts=2).collect()} == expected
    assert exact_duplicates(docs.limit(0)).count() == 0


ITEM = "A train leaves Boston at 9 with 120 passengers and at the next stop 120 km later meets Anna who carries 9 heavy bags"


@pytest.mark.parametrize("text, leaks", [
    (ITEM, True),
    ("intro words, " + ITEM.lower().replace("boston", "Boston").replace("anna", "Anna") + " and so on.", True),
    (ITEM.replace("120", "75").replace("9", "4").replace("Boston", "Paris").replace("Anna", "Tom"), True),
    (ITEM.replace("120 km", "75 km"), False),  # one value, replaced in two ways
    (ITEM.replace("9 heavy", "4 heavy") + " " + ITEM, True),  # the second passage is consistent
    (" ".join(ITEM.split()[:8]), False),
    (None, False), ("", False), ("<n> <u> <name> " * 50, False),
])
def test_leaks_are_found_by_template(spark, text, leaks):
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == ([(1, 7)] if leaks else [])
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_items_that_repeat_a_window_are_found(spark):
    row, sums = "next in the row: 2 4 8 16 32 64 128", "3 + 4 = 7 , 5 + 6 = 11"
    items = spark.createDataFrame([(1, row), (2, "then comes the row: 2 4 2 4 2 4 2"), (3, sums)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"so what comes {row} and why"), (2, "next in the row: 3 9 27 81 243 729 2187"),
        (3, "then comes the row: 3 9 27 81 243 729 2187"),  # 2 is replaced in four ways
        (4, f"we know {sums} by heart"), (5, f"1 + 1 = 2 , {sums} , 9 + 9 = 18")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (2, 1), (4, 3), (5, 3)}


def test_tables_of_figures_match_only_equal_numbers(spark):
    rng = random.Random(6)
    def figures(n):
        return " ".join(str(rng.randrange(10000)) for _ in range(n))
    series, long = "2 4 8 16 32 64 128", f"add these up: {figures(40)}"
    items = spark.createDataFrame([(1, series), (2, long), (3, "Ann Bob Cid Dan Eve Fay Gus")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "sales by region 17 23 99 4 1821 77 31 612 8 total"), (2, figures(50)), (3, f"add these up: {figures(40)}"), (4, figures(3000)),
        (5, f"total {figures(20)} {series} {figures(20)}"), (6, f"{figures(9)} so {long}"), (7, "then Hal Ida Jon Kim Lea Max Ned Ole left")],
        "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(5, 1), (6, 2)}


def test_units_and_names_after_numbers_are_placeholders(spark):
    assert template_words(b"runs 120 km  with 5 Annas, 3kg Tom") == b"runs <n> <u> with <n> <name> <n> <u> <name>".split()
    assert placeholder_values(b"runs 120 km  with 5 Annas, 3kg Tom") == ["120", "km", "5", "annas", "3", "kg", "tom"]
    item = "a road of 120 km is cut into parts of 4 km each"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.replace("km", "miles"))], "doc_id long, text string")
    assert find_leaks(docs, items).count() == 1


def test_quality_learns_grades_and_keeps_good_rows(spark):
    rng = random.Random(2)
    common = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(900):
        words, grade = rng.choices(common, k=rng.randint(30, 200)), i % 3
        if grade == 0:  # an invented insult
            words[5::25] = ["grumblewort"] * len(words[5::25])
        if grade == 1:
            words = [w + "$$$" for w in words]
        rows.append((i, " ".join(words), grade, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, kept string")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "int(grade > 1) quality", "int(grade = 0) toxic")
    model = train_quality_model(docs, graded_labels(labels))
    assert np.all(np.diff(model.thresholds) > 0)
    judged = {r.doc_id: r for r in judge_quality(docs, model).collect()}
    held_out = [judged[i].kept == (i % 3 == 2) for i in range(600, 900)]
    assert sum(held_out) > 290
    kept = select_quality(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, r in judged.items() if r.kept}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 300000)], "doc_id long, text string")
    assert judge_quality(odd, model).count() == 3
    untrained = train_quality_model(docs, graded_labels(labels.limit(0)))
    assert all(r.kept for r in judge_quality(odd, untrained).collect())


def test_chat_markup_in_texts_survives_the_round_trip(spark):
    nasty = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|says|>", "\\<\\\\", "", None, "é\n<|image:1|>"]
    rows = [(1, i, r, t, 0) for i, t in enumerate(nasty) for r in ("assistant", None)]
    turns = spark.createDataFrame(rows + [(2, None, "user", "x", 0), (2, 0, "a<b\\", "y", 0)],
                                  "conv_id long, turn int, role string, text string, loss int")
    formatted = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert read_turns(formatted[1].formatted) == [(r or "", t or "") for t in nasty for r in (None, "assistant")]
    assert read_turns(formatted[2].formatted) == [("user", "x"), ("a<b\\", "y")]
    said = "".join(t or "" for t in nasty)
    digest = {r.conv_id: r for r in summarize_formatted(format_conversations(turns)).collect()}
    assert (digest[1].n_turns, digest[1].loss_chars) == (12, len(said))
    assert digest[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert summarize_formatted(format_conversations(turns.limit(0))).count() == 0


def test_typed_parts_become_numbered_placeholders():
    content = [{"type": "text", "text": "see <"}, {"type": "image", "uri": "a.png", "width": 57, "height": 28},
               {"type": "audio", "uri": "b.wav", "seconds": 1.5}, {"type": "document", "uri": "c.pdf", "pages": 2}]
    text, loss, attached = format_turns([{"role": "assistant", "content": content}])
    assert text[slice(*loss[0])] == "see \\<<|image:1|><|audio:2|><|document:3|>"
    assert [(a.uri, a.tokens) for a in attached] == [("a.png", 3), ("b.wav", 38), ("c.pdf", 1024)]


def test_address_rules(spark):
    urls = {1: "http://Sub.Example.ORG/es/x", 2: "https://example.org/en/12?q", 3: "https://example.org/en/2#t", 4: "http://org",
            5: "x://a.com/de/1", 6: "x://a.com/fr/", 7: None, 8: "no scheme", 9: "http://notorg/x", 10: "http://a.net?u=://b.org/x"}
    urls |= {i: f"http://{'casino' if i % 2 else 'news'}-{i % 7}.net/p/{i}" for i in range(100, 300)}
    pages = spark.createDataFrame([(i, u, "") for i, u in urls.items()], "page_id long, url string, verdict string")
    ratings = spark.createDataFrame([(i, i % 2 == 1) for i in range(100, 260)], "page_id long, bad boolean")
    got = {r.page_id: tuple(r)[1:] for r in judge_addresses(pages, ratings).collect()}
    assert got[1] == ("sub.example.org", "/es/x", "example.org/es/", "block")
    assert got[2][2:] == ("example.org/en/1", "block") and got[3][2:] == ("org/", "allow")
    assert got[4] == ("org", "", None, "allow") and got[5][2:] == ("com/de/", "block") and got[6][2:] == ("com/fr/", "allow")
    assert got[7] == got[8] == ("", "", None, "allow") and got[9][2] is None and got[10][:2] == ("a.net", "")
    assert all(got[i][3] == ("block" if i % 2 else "allow") for i in range(260, 300))
    assert {r.verdict for r in judge_addresses(pages, ratings.limit(0)).where("rule is null").collect()} == {"allow"}


def test_words_inside_paths_and_queries_make_rules(spark):
    kinds = ["http://a.net/en/free-{}-{}.html", "http://a.net/list?Cat={}&n={}"]
    urls = [(i, kinds[i // 2 % 2].format("casino" if i % 2 else "garden", i)) for i in range(240)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    ratings = spark.createDataFrame([(i, i % 2 == 1) for i in range(200)], "page_id long, bad boolean")
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in judge_addresses(pages, ratings).collect())


def test_mined_rules_match_every_subset_tried_in_turn(spark):
    rng = random.Random(9)
    urls = [f"http://{rng.choice('ab')}.net/{rng.choice('cd')}/{rng.choice('ef')}?{rng.choice('gh')}" for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    ratings = {i: rng.random() < (0.95 if "a.net/c" in u or "/f?g" in u else 0.3) for i, u in enumerate(urls[:200])}
    url = {"host": host_of, "path": path_of, "query": query_of}
    parts = dict(pages.select("page_id", *[f(F.col("url")).alias(n) for n, f in url.items()]).select("page_id", address_parts()).collect())
    blocked = set()
    for i in range(300):
        for size in range(1, len(parts[i]) + 1):
            for some in itertools.combinations(parts[i], size):
                rated = [bad for j, bad in ratings.items() if set(some) <= set(parts[j])]
                if sum(rated) >= 20 and sum(rated) >= 0.8 * len(rated):
                    blocked.add(i)
        if i > 60:
            break  # every address has occurred by then
    same = {urls[i] for i in blocked}
    judged = judge_addresses(pages, spark.createDataFrame(list(ratings.items()), "page_id long, bad boolean")).collect()
    assert same and {r.page_id for r in judged if r.verdict == "block"} == {i for i, u in enumerate(urls) if u in same}


def test_sites_with_many_common_parts_are_mined(spark):
    shared = "/".join(f"part{i}" for i in range(30))
    pages = spark.createDataFrame([(i, f"http://bad.net/{shared}/{i}") for i in range(220)], "page_id long, url string")
    ratings = spark.createDataFrame([(i, True) for i in range(200)], "page_id long, bad boolean")
    assert {r.verdict for r in judge_addresses(pages, ratings).collect()} == {"block"}
