import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from editpulse.llm import bpe, queries
from editpulse.sources.workspace import Workspace
from tests.comparing import collect_rows
from tests.llm.corpora import edge_case_rows, prose, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_is_applied_to_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: prose(rng, 20) for n in range(100)}
    # The low-quality documents and the credential are synthetic test data.
    low_quality = {n: prose(rng, 20).replace(" ", "$$$ ") for n in range(100, 130)}
    text_with_secret = f'{prose(rng, 20)} token = "made-up-made-up"'
    texts = {
        **clean,
        **low_quality,
        200: clean[0],
        201: f"{clean[1]} More.",
        202: text_with_secret,
    }
    labels = [(n, int(n in clean)) for n in range(130)]

    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts.items(), labels)
    )
    tokens = dict(collect_rows(packed.select("doc_id", "tokens")))
    assert set(tokens) == {*range(1, 100), 200, 202}
    tokenizer = Tokenizer.from_file(bpe.get_vocabulary_path(queries.VOCABULARY))
    masked = tokenizer.encode(
        text_with_secret.replace("made-up-made-up", "[SECRET]"),
        add_special_tokens=False,
    )
    assert np.frombuffer(tokens[202], "<u4").tolist() == [*masked.ids, 0]


@pytest.mark.parametrize(("stage", "rows_out"), [(0, 14), (1, 10), (2, 9), (3, 14)])
def test_stages_preserve_schema_on_edge_case_rows(spark, tmp_path, stage, rows_out):
    corpus_dir = write_corpus(
        spark, tmp_path, edge_case_rows(), [(1, 1), (5, 1), (None, 0), (4, None)]
    )
    docs = with_clashing_columns(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )
    result = Workspace(spark, "test").save(
        corpus_pipeline.STAGES[stage][1](spark, docs, corpus_dir)
    )
    assert (result.dtypes, result.count()) == (docs.dtypes, rows_out)


def test_pack_sequences_handles_edge_case_rows(spark):
    docs = with_clashing_columns(table(spark, edge_case_rows()))
    packed = corpus_pipeline.pack_sequences(spark, docs, "unused")
    assert packed.filter("piece = 0").count() == len(edge_case_rows())


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main(
        ["--data", write_corpus(spark, tmp_path, [], []), "--output", output_path]
    )
    result = spark.read.parquet(output_path)
    assert (result.columns, result.count()) == (
        ["sequence_id", "tokens", "ids", "lengths"],
        0,
    )
