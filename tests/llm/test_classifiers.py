import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm import quality_rules, text_stats, toxicity, words
from tests.llm.docs import documents


def held_out_quality(scores, labels, column):
    """Precision and recall of label 1 on the rows that weren't learned from."""
    rows = scores.join(labels, "doc_id").where("held_out").select("predicted", column).collect()
    both = sum(r[0] and r[1] for r in rows)
    return both / max(1, sum(r[0] for r in rows)), both / max(1, sum(r[1] for r in rows))


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = toxicity.toxicity_scores_job(spark, folder)
    precision, recall = held_out_quality(scores, spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    assert precision > 0.8 and recall > 0.85


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = quality_rules.quality_scores_job(spark, folder)
    precision, recall = held_out_quality(scores, spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    assert precision > 0.97 and recall > 0.97


@pytest.mark.parametrize("job", [toxicity.toxicity_scores, quality_rules.quality_scores])
def test_odd_rows_and_labels(spark, job):
    # The texts and labels are made up for the test.
    rows = [(i, ("you utter fool number" if i % 3 else "### $$$ !!!") + f" {i}") for i in range(60)]
    docs = documents(spark, rows + [(100, None), (101, ""), (None, "words"), (3, rows[3][1]), (102, "long " * 400_000)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 > 0)) for i in range(50)] + [(50, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = job(docs, labels).collect()
    assert len(got) == 65 and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in got)
    by_id = {}
    for r in got:
        assert by_id.setdefault(r.doc_id, r) == r
    assert by_id[100].score == by_id[101].score
    assert by_id[58].score > by_id[57].score
    assert job(docs.limit(0), labels).count() == 0
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert len({r.score for r in job(docs, some).collect()}) == 1


def test_long_texts_are_read_whole():
    # The word at the far end decides, blocks away from the start.
    texts = pa.array(["plain words here"] * 30 + ["plain words fool here"] * 30)
    model = toxicity.train(texts, np.repeat([0, 1], 30))
    filler = "plain words here " * 200_000
    low, high = model.score(pa.array([filler, filler + "fool here"]))
    assert high - low > 0.4


def test_statistics_over_blocks():
    text = "Ab ab 12 ##\n" * 300_000
    assert len(text) > 3 * words._BLOCK
    whole, part, nothing, null = text_stats.statistics(pa.array([text, text[:1200], "", None]))
    named = dict(zip(text_stats.STATISTICS, whole))
    assert named["words"] == 600_000 and named["distinct_share"] == 1 / 600_000 and named["top_word_share"] == 1
    assert named["word_length"] == 2 and named["capital_share"] == 0.25 and named["digit_share"] == 2 / 12
    assert part[0] == 200 and np.allclose(part[4:8], whole[4:8])
    assert not nothing[:8].any() and not null.any()


def test_rules_compile_to_what_they_say(spark):
    model = quality_rules.RuleModel([(frozenset({("words", True, 2.0), ("digit_share", False, 0.5)}), 2.0)], -1.0)
    docs = documents(spark, [(1, "one two three"), (2, "one two"), (3, "a b c 123456789")])
    scores = docs.select("doc_id", text_stats.statistics_column(F.col("text")).alias("stats")).select(
        "doc_id", model.score().alias("s"))
    high, low = 1 / (1 + np.exp(-1)), 1 / (1 + np.exp(1))
    assert {r.doc_id: round(r.s, 6) for r in scores.collect()} == {1: round(high, 6), 2: round(low, 6), 3: round(low, 6)}
    assert model.describe() == ["+2.00 if digit_share <= 0.5 and words > 2"]
