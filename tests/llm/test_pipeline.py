"""The pipeline from documents to a mix, on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from encore.llm.corpus import stored


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    rows, labels = [], []
    for i in range(400):
        text = prose(150)
        if i % 4 == 0:
            text += " grumblewort" * 5  # an invented insult
        rows.append((i, text))
        labels.append((i, 1, int(i % 4 == 0)))
    item = prose(30)
    long = prose(3000)
    rows += [(500, rows[1][1]), (501, rows[1][1].replace(" ", "\n")), (502, long), (503, long + " end"),
             (504, prose(40) + " " + item), (505, None), (506, None), (507, "short"), (507, "short")]
    # extra columns named like those that the stages work with
    docs = spark.createDataFrame([(i, t, f"s{i % 3}", i, f"d{i}") for i, t in rows],
                                 "doc_id long, text string, source string, key long, text_sha256 string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    assert all(r.key == r.doc_id and r.text_sha256 == f"d{r.doc_id}" for r in kept.collect())
    left = sorted(r.doc_id for r in kept.collect())
    assert left == sorted([i for i in range(400) if i % 4] + [502, 505, 507])
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in mix.collect()) == left
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_null_and_repeated_ids_lose_only_duplicates(spark, tmp_path):
    rng = random.Random(3)
    one, two, three, four, five, leak = (" ".join(str(rng.random()) for _ in range(600)) for _ in range(6))
    item = "which of the many old roads leads from the mill to the sea"
    rows = [(None, one), (None, two), (None, two), (5, three), (5, one + " "), (5, four), (3, four), (None, five),
            (5, f"{leak} {item}")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates,
                  corpus_pipeline.drop_benchmark_leaks):
        kept = stored(stage(spark, kept, str(tmp_path)), "kept")
    left = [(None, two), (None, five), (5, three), (5, one + " "), (3, four)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(left, key=repr)
    mix = corpus_pipeline.mix_to_weights(spark, kept, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in mix), key=repr) == [3, 5, 5, None, None]
    assert all(0 < r.taken <= 2 * r.size for r in mix)
