import os

import pytest

from tests.conftest import data_root

# Odd documents, made up for the tests: nulls, blanks, repeated rows, columns whose
# names clash with outputs, and a text far longer than the rest.
SENTENCE = "The quick brown fox jumps over the lazy dog while seven small birds watch from a tree."


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    long_text = " ".join(f"word{i % 977} and{i % 31}" for i in range(40_000))
    rows = [(1, SENTENCE, "en", "a", 1), (2, SENTENCE, "en", "b", 1), (3, None, None, None, None),
            (4, "", "en", "a", 0), (5, " \t\n ", "en", "c", 3), (None, SENTENCE, "en", "c", 1),
            (6, long_text, "en", "a", 9), (6, long_text, "en", "a", 9), (7, "Two words", "de", "b", 9),
            (8, "ÄÖ ß € x\n\nA  line\nA  line", "de", "b", 9)]
    return spark.createDataFrame(
        [(*r, "kept", 7) for r in rows],
        "doc_id long, text string, lang string, source string, n_chars long, shard string, `row` int")


@pytest.fixture(scope="session")
def benchmark_items(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "benchmark.parquet"))
