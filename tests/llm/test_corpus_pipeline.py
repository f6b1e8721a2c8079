"""The whole chain over the odd tables: every stage's decisions take effect, and nothing crashes."""

import importlib
import os

import pytest

from crease.llm.tables import read_table, stored


def test_pipeline_on_odd_tables(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder with the tokenizer files")
    chain = importlib.import_module("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, folder, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in chain.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"test-{name.replace(' ', '-')}")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 0
    packed = chain.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
