from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import language, queries
from tests.comparison import assert_rows, collect_row_counts
from tests.llm import plain

LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"


def spelled(gram: int) -> str:
    code_points = (
        gram >> language.CODE_POINT_BITS * i & 2**language.CODE_POINT_BITS - 1
        for i in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


def test_counts_padded_word_ngrams_regardless_of_chunk_size(monkeypatch):
    words = [f" {word} " for word in ["été", "a", "the", "the", "日本", "𝒳y"]]
    ngrams = (
        word[i:][:n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    expected = Counter(ngram for ngram in ngrams if ngram != " ")
    for chunk_size in (1, 5, 1000):
        monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", chunk_size)
        encoded_ngrams, counts = language.count_ngrams("ÉTÉ, a 12 the\nThe...日本 𝒳y")
        assert dict(zip(map(spelled, encoded_ngrams.tolist()), counts)) == expected


def test_out_of_place_distance():
    profiles = language.Profiles({"b": [7, 8, 9], "a": [9, 5, 7]}, size=3)
    assert profiles.distances(np.array([7, 9, 6])).tolist() == [2 + 1 + 3, 0 + 1 + 3]


def test_handles_edge_case_rows(table, corpus, with_clashes):
    train_rows = [
        (1, "aaa aab", "x"),
        (2, "zzz zzy", "z"),
        (3, "zzz zzy", "y"),
        (4, "qqq", None),
    ]
    profiles = language.learn_profiles(
        with_clashes(table([*train_rows, (5, None, "w")], LABELLED_DOC_SCHEMA))
    )
    expected_by_text = {
        None: "und",
        "": "und",
        "12 ... ́": "und",
        "AAB!": "x",
        "zzy": "y",
        "qqq": "x",
        "aab " * 10 + "zzz zzy " * 200_000: "y",
    }
    result = language.identify_languages(corpus(enumerate(expected_by_text)), profiles)
    assert_rows(
        result.select("doc_id", "lang_pred"), enumerate(expected_by_text.values())
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in result.collect())
    empty_profiles = language.learn_profiles(table([], LABELLED_DOC_SCHEMA))
    assert_rows(
        language.identify_languages(corpus([(None, "a")] * 2), empty_profiles),
        [(None, "und", 0.0)] * 2,
    )
    assert language.identify_languages(corpus([]), profiles).isEmpty()


def test_predictions_and_scores_match_reference(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    holdout_mask = [crc32(b"%d" % row.doc_id) % 3 == 1 for row in docs]
    train_samples = [
        (row.text, row.lang)
        for row, held_out in zip(docs, holdout_mask)
        if not held_out
    ]
    expected = zip(
        docs, holdout_mask, plain.languages(train_samples, [row.text for row in docs])
    )
    result = queries.predicted_languages(spark, small_data)
    assert_rows(
        result,
        [(row.doc_id, held_out, *prediction) for row, held_out, prediction in expected],
    )


def test_learns_all_languages_across_multiple_shards(table, corpus):
    train_samples = [(plain.generate_prose(i % 1400, 3), f"x{i}") for i in range(1500)]
    model = language.learn_profiles(
        table([(0, *sample) for sample in train_samples], LABELLED_DOC_SCHEMA)
    )
    assert [len(shard.languages) for shard in model.shards()] == [1000, 500]
    texts = [text for text, _ in train_samples[::25]] * 2 + [""]
    result = language.identify_languages(corpus((None, text) for text in texts), model)
    assert_rows(result.drop("doc_id"), plain.languages(train_samples, texts))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    result = queries.predicted_languages(spark, medium_data)
    rows = result.join(docs_df, "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97

    held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_row_counts(
        queries.predicted_languages(spark, str(tmp_path))
    ) == collect_row_counts(result)
