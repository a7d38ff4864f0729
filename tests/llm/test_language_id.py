"""Tests for language identification on synthetic languages and held-out documents."""

import tracemalloc

import numpy as np
import pytest
from forgepulse.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    hash_char_ngrams,
)
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_rows_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    edge_case_rows = [
        rows[0],
        (100, None, "zz"),
        (101, "123", "zz"),
        (102, "word", None),
        (None, "word", "zz"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows)
        ),
        n_landmarks=40,
    )


def test_hash_char_ngrams_returns_one_hash_per_distinct_ngram():
    def char_ngrams(text: str) -> set:
        return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    shared_hashes = np.intersect1d(
        hash_char_ngrams("Banana-ÉTÉ"), hash_char_ngrams("ananas été")
    )
    assert len(hash_char_ngrams("Banana-ÉTÉ")) == len(char_ngrams(" banana été "))
    assert len(shared_hashes) == len(
        char_ngrams(" banana été ") & char_ngrams(" ananas été ")
    )


def test_identifies_short_long_and_mixed_language_texts(spark, model):
    cases = [
        (generate_text(500 + n, n, lang), lang) for lang in SYLLABLES for n in (3, 5000)
    ]
    cases += [
        (generate_text(1, 10, "bb") + generate_text(2, 3000, "cc"), "cc"),
        (generate_text(3, 30, "bb").upper(), "bb"),
    ]
    predictions_df = identify_languages(
        documents(spark, [text for text, _ in cases]), model
    )
    assert model.languages == tuple(SYLLABLES)
    assert_rows(
        predictions_df.drop("score"), [(n, lang) for n, (_, lang) in enumerate(cases)]
    )


def test_handles_edge_case_documents_and_filters_unknown_languages(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "Это совсем другой язык",
        generate_text(1),
        generate_text(1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, None, None])
    )
    predictions = index_rows_by_id(identify_languages(docs_df, model))
    assert [
        i for i, row in predictions.items() if (row.lang_pred, row.score) == ("und", 0)
    ] == [0, 1, 2, 4]
    assert all(0 <= row.score <= 1 for row in predictions.values())
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    ids = [row.doc_id for row in filtered_df.collect()]
    assert ids.count(None) == 2 and 8 in ids and not {0, 1, 2, 4, 20} & set(ids)
    assert filter_by_language(
        docs_df.where("doc_id = 8"), model, languages=["bb"]
    ).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, ["text"]), empty_model), [(0, "und", 0.0)]
    )
    assert_rows(identify_languages(documents(spark, []), empty_model), [])


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [(1, "same", "bb"), (2, "same", "aa")])
    )
    assert_rows(
        identify_languages(documents(spark, ["same"]), tied_model), [(0, "aa", 0.5)]
    )


def test_fit_does_not_build_full_kernel_matrix_on_driver(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 1000)
    ]
    labelled_df = make_df(spark, LABELLED_SCHEMA, rows)
    fit_language_model(labelled_df.limit(3))
    tracemalloc.start()
    try:
        fitted_model = fit_language_model(labelled_df, n_landmarks=512)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fitted_model.languages == tuple(SYLLABLES)
    kernel_matrix_bytes = 2 * len(rows) * 512 * 8
    assert peak_bytes < kernel_matrix_bytes
