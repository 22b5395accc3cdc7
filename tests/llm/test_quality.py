import os
import re

import numpy as np
from pyspark.sql import functions as F

from cellwright.llm.quality_model import isotonic, score_quality
from cellwright.llm.quality_rules import BASE, STRICT, Policy, passes, rule_ablations, rule_ledger
from tests.conftest import data_root

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = list(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} \
        if len(set(windows)) < len(windows) else set()
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_match_a_plain_count(documents, odd_documents):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    small = odd_documents.where("doc_id <=> null or doc_id != 6")
    made_up = small.sparkSession.createDataFrame(
        [(1, "a b c a b c a b c"), (2, "x x x x x"), (3, "a b c d a b c"), (4, "q a b c a b c d e f d e f")],
        "doc_id long, text string")
    for table in (documents, small, made_up):
        for row in rule_ledger(table).select("text", *names).collect():
            assert tuple(row)[1:] == counted(row.text), row.text


def test_ledger_keeps_columns_and_judges_odd_rows(odd_documents):
    ledger = rule_ledger(odd_documents)
    assert set(odd_documents.columns) < set(ledger.columns)
    failed = {r.doc_id: r.failures for r in ledger.collect()}
    assert failed[3] & 1 and failed[4] & 1 and not failed[6] & 1
    assert rule_ledger(odd_documents.limit(0)).count() == 0


def test_policies_and_ablations_read_the_same_bits(documents):
    ledger = rule_ledger(documents).cache()
    policy = Policy("two", ("few_words", "many_symbols"))
    ablation = {r.rule: r for r in rule_ablations(ledger, policy).collect()}
    rejected = ledger.where(~passes(policy)).count()
    without = ledger.where(~passes(Policy("one", ("few_words",)))).count()
    assert ablation["many_symbols"].n_only == rejected - without
    assert ablation["few_words"].n_failed == without == ledger.where("n_words < 50").count()
    assert ledger.where(passes(STRICT) & ~passes(BASE)).count() == 0


def test_rules_separate_labelled_quality(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rates = {r.quality: r.rate for r in rule_ledger(docs).where(passes(BASE)).groupBy("quality").agg(
        F.avg(passes(STRICT).cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.99 and rates.get(0, 0) < 0.2


def test_scores_rank_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality label")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scored = score_quality(docs, labels.where(~held))
    assert scored.count() == docs.count()
    rows = scored.join(labels.where(held), "doc_id").select("score", "label").collect()
    good = np.array([r.score for r in rows if r.label == 1])
    bad = np.array([r.score for r in rows if r.label == 0])
    auc = np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))
    assert auc > 0.97 and np.mean(bad < 0.3) > 0.8 and np.mean(good >= 0.3) > 0.98


def test_scores_of_odd_rows(odd_documents, spark):
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (4, None), (99, 1)], "doc_id long, label int")
    for table in (labels, labels.limit(0)):
        rows = score_quality(odd_documents, table).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(odd_documents.limit(0), labels).count() == 0


def test_isotonic_pools_violators():
    assert isotonic(np.arange(4.0), np.array([0, 1, 0, 1.0]), np.ones(4)) == ([0, 1.5, 3], [0, 0.5, 1])


def test_vowel_signs_count_as_letters(spark):
    text = "हिन्दी में लिखी हुई किताबें पढ़ने से बच्चों की भाषा सुधरती है"
    row = rule_ledger(spark.createDataFrame([(text,)], "text string")).first()
    assert row.n_letters == row.word_chars and not row.failures & Policy("", ("few_letters",)).mask
