"""Tests for line labelling, checking metrics against plain Python and the CRF by brute force."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from forgepulse.llm.chain_crf import ChainCrf
from forgepulse.llm.line_rules import BASELINE_CRF, fit_line_model, evaluate_documents
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_rows_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def score_labels(labels, emissions: np.ndarray, switch_cost: float) -> float:
    return np.dot(labels, emissions) - switch_cost * np.count_nonzero(np.diff(labels))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force_for_each_chain(seed):
    emissions = np.random.default_rng(seed).normal(size=(17, 1))
    chain_ids = np.repeat([0, 2, 3], [8, 1, 8])
    decoded = ChainCrf(np.ones(1), 0.8).decode(emissions, chain_ids)
    for chain_id in (0, 2, 3):
        chain_emissions = emissions[chain_ids == chain_id, 0]
        best_labels = max(
            product([False, True], repeat=len(chain_emissions)),
            key=lambda y: score_labels(y, chain_emissions, 0.8),
        )
        assert tuple(decoded[chain_ids == chain_id]) == best_labels


def test_fit_maximizes_log_posterior():
    rng = np.random.default_rng(0)
    chain_ids = np.repeat(np.arange(12), [4, 1, 3] * 4)
    labels = (chain_ids % 2) ^ (rng.random(len(chain_ids)) < 0.1)
    features = np.column_stack(
        [np.ones(len(chain_ids)), labels + rng.normal(size=len(chain_ids))]
    )

    def log_posterior(params: np.ndarray) -> float:
        total = -params @ params / 2
        for chain_id in range(12):
            emissions = features[chain_ids == chain_id] @ params[:2]
            scores = [
                score_labels(y, emissions, params[2])
                for y in product([0, 1], repeat=len(emissions))
            ]
            total += score_labels(
                labels[chain_ids == chain_id], emissions, params[2]
            ) - np.logaddexp.reduce(scores)
        return total

    model = ChainCrf(np.zeros(2), 0.0).fit(features, labels, chain_ids)
    fitted_params = np.append(model.weights, model.switch_cost)
    assert all(
        log_posterior(fitted_params + step) < log_posterior(fitted_params)
        for step in [*np.eye(3) / 100, *-np.eye(3) / 100]
    )


def test_labels_ambiguous_lines_by_context_and_filters_by_content_ratio(spark):
    article = generate_text(1, 40)
    ambiguous_line = "Figure 12345"
    menu = "\n".join(" | ".join(generate_text(n, 8).split()) for n in range(2, 10))
    texts = [
        f"HOME | NEWS | ABOUT\n{article}\n{ambiguous_line}\n{generate_text(11, 20)}\nAll rights reserved.",
        f"{article}\n{menu}\n{ambiguous_line}\nHOME | NEWS | ABOUT",
    ]
    results = index_rows_by_id(
        evaluate_documents(documents(spark, texts), with_content=True)
    )
    assert (results[0].content, results[0].kept) == (
        f"{article}\n{ambiguous_line}\n{generate_text(11, 20)}",
        True,
    )
    assert (results[1].content, results[1].kept, results[1].base_failed) == (
        article,
        False,
        False,
    )


def test_handles_edge_case_documents_and_base_rule_boundaries(spark):
    repeated_text = " ".join([f"r{n}" for n in range(15)] * 2)
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated_text} {generate_text(2, 70)}",
        f"{repeated_text} {generate_text(2, 69)}",
        "a " * 9,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(1, 20),
        generate_text(1, 20),
    ]
    ids = [*range(len(texts) - 2), len(EDGE_CASE_TEXTS) + 1, None]
    result_df = evaluate_documents(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    assert_rows(
        result_df.select(BASE_COLUMNS),
        [(i, *compute_base_metrics(text)) for i, text in zip(ids, texts)],
    )
    assert [compute_base_metrics(text)[-1] for text in boundary_texts] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert result_df.where("kept = base_failed").isEmpty()


def test_fit_and_evaluate_handle_empty_and_null_inputs(spark):
    labels_df = make_df(
        spark, "doc_id bigint, quality bigint", [(0, 1), (1, None), (5, 0)]
    )
    assert fit_line_model(documents(spark, [None, "text"]), labels_df) is BASELINE_CRF
    assert fit_line_model(documents(spark, []), labels_df) is BASELINE_CRF
    assert_rows(evaluate_documents(documents(spark, [])), [])
    assert_rows(
        evaluate_documents(documents(spark, [None])),
        [(0, 0, 0, 0, 0, 0, True, False, 0, 0, 0.0)],
    )
