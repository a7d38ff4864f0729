"""Tests for the quality classifier and the pooling of its scores by host and section."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from forgepulse.llm.site_quality import fit_classifier, score_documents
from forgepulse.llm.urls import extract_host, extract_section
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_rows_by_id,
    documents,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality bigint"


class StubLogOddsClassifier:
    """Stub classifier that parses each text as its log odds."""

    base_log_odds = 0.0

    def log_odds(self, texts: pa.Array) -> pa.Array:
        return pc.cast(texts, pa.float64())


def score_neutral_documents(spark, counts_by_url: dict[str, tuple[int, int]]) -> dict:
    """Score one neutral document per URL, given the URL's (good, bad) document counts."""
    rows = [(doc_id, "0", url) for doc_id, url in enumerate(counts_by_url)]
    for url, (n_good, n_bad) in counts_by_url.items():
        rows += [(None, "9", url)] * n_good + [(None, "-9", url)] * n_bad
    docs_df = make_df(spark, "doc_id bigint, text string, url string", rows)
    scored_by_id = index_rows_by_id(score_documents(docs_df, StubLogOddsClassifier()))
    return {url: scored_by_id[doc_id].score for doc_id, url in enumerate(counts_by_url)}


def test_extracts_host_and_section_from_url(spark):
    rows = [
        (
            "HTTPS://me@WWW.Example.org:8080/news/2024/a?b=/c/",
            "www.example.org",
            "news",
        ),
        ("example.org/page.html", "example.org", ""),
        ("http://[::1]/a/", "[::1]", "a"),
        (None, "", ""),
    ]
    urls_df = make_df(spark, "url string", [row[:1] for row in rows])
    assert_rows(
        urls_df.select(
            "url", extract_host("url").alias("h"), extract_section("url").alias("s")
        ),
        rows,
    )


def test_neutral_documents_follow_site_prior_with_shrinkage_for_sparse_sites(spark):
    scores = score_neutral_documents(
        spark,
        {
            "good/a/": (60, 0),
            "good/b/": (58, 2),
            "good/spam/": (2, 28),
            "good/new/": (0, 0),
            "bad/a/": (0, 60),
            "bad/b/": (3, 27),
            "bad/new/": (0, 0),
            "sparse/a/": (1, 0),
            "unseen/a/": (0, 0),
        },
    )
    assert scores["unseen/a/"] == pytest.approx(0.51, abs=0.02)
    assert scores["unseen/a/"] < scores["sparse/a/"] < 0.85 < 0.95 < scores["good/a/"]
    assert scores["bad/new/"] < 0.15 and scores["good/new/"] > 0.7
    assert scores["good/spam/"] < 0.2


def test_sites_that_differ_only_by_sampling_noise_are_pooled(spark):
    scores = score_neutral_documents(
        spark, {"a/x/": (31, 29), "b/x/": (29, 31), "c/x/": (30, 30)}
    )
    assert list(scores.values()) == pytest.approx([0.5] * 3, abs=1e-3)


def test_handles_edge_case_documents_and_labels(spark):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids))
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (8, 1), (8, 1), (3, None), (None, 1), (50, 0), (50, 1)],
    )
    scored_rows = score_documents(
        docs_df, fit_classifier(docs_df, labels_df), "text"
    ).collect()
    assert sorted(map(str, (row.doc_id for row in scored_rows))) == sorted(
        map(str, doc_ids)
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.text_score for row in scored_rows if row.doc_id in (0, 1)}) == 1


def test_empty_labels_give_neutral_scores_and_ties_are_kept(spark):
    docs_df = documents(spark, ["a", "b"])
    empty_df = documents(spark, [])
    labels_df = make_df(spark, LABELS_SCHEMA, [])
    scored_df = score_documents(docs_df, fit_classifier(docs_df, labels_df), "source")
    assert_rows(
        scored_df.select("doc_id", "score", "kept"), [(0, 0.5, True), (1, 0.5, True)]
    )
    assert_rows(
        score_documents(empty_df, fit_classifier(empty_df, labels_df), "source"), []
    )
