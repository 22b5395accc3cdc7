from pyspark.sql import functions as F

import corpus_pipeline
from cellwright.llm.tables import stored


def test_stages_keep_the_documents_columns(spark, documents, odd_documents):
    # Columns named like outputs of the stages keep their values.
    odd = odd_documents.withColumns({"topic": F.lit("own"), "failures": F.lit(9), "removed_lines": F.lit(5)})
    for table in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, table, "")
            assert result.dtypes == table.dtypes, name
            assert all((r.topic, r.failures, r.removed_lines) == ("own", 9, 5) for r in result.collect()), name
        assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() >= table.count()


def test_near_dedup_keeps_one_document_of_each_group(spark, odd_documents):
    kept = [r.doc_id for r in corpus_pipeline.simhash_dedup(spark, odd_documents, "").collect()]
    assert sorted(kept) == [1, 3, 6, 6, 7, 8]  # both rows of a repeated id stay


def test_clean_documents_pass_and_each_stage_works(spark, documents):
    docs, counts = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.4 * counts[0]
