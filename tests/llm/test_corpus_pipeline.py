"""The stages on odd rows, and the whole pipeline on a small corpus."""

import os

import pytest
from cases import ODD_TEXTS, SCHEMA, documents, random_words

import corpus_pipeline


@pytest.fixture(scope="module", autouse=True)
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_stages_take_odd_and_empty_tables(spark, small_dir):
    odd = documents(spark, [*ODD_TEXTS, (None, " ".join(random_words(1, 90))), (3, "word"), (3, "word")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, small_dir)
        assert kept.columns == odd.columns
        assert kept.count() <= odd.count()
        assert stage(spark, spark.createDataFrame([], SCHEMA), small_dir).count() == 0


def test_packed_documents_are_those_that_stay(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    docs = corpus_pipeline.documents(spark, small_dir)
    n = packed.select("doc_id").distinct().count()
    assert 0 < n < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
