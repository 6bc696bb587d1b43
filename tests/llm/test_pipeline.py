from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.sources.scratch import materialize
from tests.llm import plain


def collect_texts_by_id(docs_df) -> dict:
    return dict(docs_df.select("doc_id", "text").collect())


def test_each_stage_transforms_previous_stage_output(spark, corpus, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    footer = "This footer stands under many different pages."
    bodies = {doc_id: plain.generate_prose(doc_id, 80) for doc_id in range(20, 27)}
    texts = {doc_id: f"{bodies[doc_id]}\n{footer}" for doc_id in range(20, 25)}
    # Dummy password, not a real credential.
    texts |= {
        25: f"{bodies[25]} password=correct-horse",
        30: bodies[20],
        31: f"short\n{footer}",
    }
    docs_df = corpus([*plain.EDGE_CASE_ROWS, *texts.items(), (25, texts[25])])
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    stage_outputs, cleaned_df = [], docs_df
    for _, stage in cleaning_stages:
        cleaned_df = materialize(stage(spark, cleaned_df, "unused"))
        assert (
            cleaned_df.dtypes == docs_df.dtypes
            and cleaned_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(collect_texts_by_id(cleaned_df))

    del texts[31]
    assert stage_outputs[0] == texts
    texts |= {doc_id: bodies[doc_id] for doc_id in range(20, 24)}
    assert stage_outputs[1] == texts
    del texts[30]
    assert stage_outputs[2] == texts
    assert stage_outputs[3] == texts | {
        25: f"{bodies[25]} [REDACTED]"
    } and cleaned_df.count() == len(texts)
    assert {
        piece.doc_id for piece in pack(spark, cleaned_df, "unused").collect()
    } == texts.keys()


@pytest.mark.parametrize(
    "given, expected", [("'many'", "many"), ("array(1)", [1]), ("7", 210), ("7Y", None)]
)
def test_n_chars_is_recomputed_only_for_integer_types(spark, corpus, given, expected):
    # Dummy password, not a real credential.
    docs_df = corpus([(1, f"{'a ' * 100}password=correct-horse")]).withColumn(
        "n_chars", F.expr(given)
    )
    for stage in (corpus_pipeline.drop_common_lines, corpus_pipeline.redact_secrets):
        docs_df = stage(spark, docs_df, "unused")
    assert docs_df.first().n_chars == expected


def test_cli_writes_packed_pieces(spark, corpus, tmp_path):
    corpus([(1, plain.generate_prose(1, 80)), (2, "short")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/pieces"])
    assert {
        piece.doc_id for piece in spark.read.parquet(f"{tmp_path}/pieces").collect()
    } == {1}


@pytest.mark.parametrize(
    "rows", [[], plain.EDGE_CASE_ROWS], ids=["empty", "all_rejected"]
)
def test_output_is_empty_without_valid_documents(spark, corpus, tmp_path, rows):
    corpus(rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_packs_most_documents_without_duplicates(spark, medium_data, documents):
    pieces = sorted(corpus_pipeline.run(spark, medium_data).collect())
    token_bytes_by_doc = defaultdict(bytes)
    for piece in pieces:
        token_bytes_by_doc[piece.doc_id] += piece.ids
    assert all(
        len(token_bytes_by_doc[piece.doc_id]) == 4 * piece.doc_tokens
        for piece in pieces
    )
    assert (
        0.6 * len(documents)
        < len(set(token_bytes_by_doc.values()))
        == len(token_bytes_by_doc)
    )
