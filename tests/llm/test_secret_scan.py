"""Secret scanning. All credentials here are made up for the tests, and none is valid anywhere."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from forgepulse.llm.automata import infer_automaton
from forgepulse.llm.secret_scan import fit_secret_model, redact, scan_documents
from forgepulse.llm.token_shapes import BASE32, TOKEN_SHAPES, generate_examples
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import index_rows_by_id, documents, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def make_fake_secret(
    seed: int, prefix="demo_", alphabet=string.ascii_letters + string.digits, n=24
) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=n))


def compute_base_result(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"api_key: {make_fake_secret(n)}" for n in range(80)] + [
        generate_text(n, 400, "bb") for n in range(20)
    ]
    known_secrets = [
        ("pin", make_fake_secret(n, "PIN-", string.digits, 14)) for n in range(80)
    ] + [(None, "x"), ("pin", None)]
    return fit_secret_model(
        documents(spark, texts),
        make_df(spark, "kind string, value string", known_secrets),
    )


def test_state_merging_preserves_prefix_and_collapses_body_into_loop():
    automaton = infer_automaton(make_fake_secret(n) for n in range(300))
    assert 6 <= len(automaton.successors) <= 8
    assert np.exp(automaton.log_chances).sum(axis=1) == pytest.approx(1)
    match_score, mismatch_score = automaton.log_likelihood(
        pa.array([make_fake_secret(999), make_fake_secret(999, "mode_")])
    )
    assert match_score == pytest.approx(-24 * np.log(62) - np.log(25) - 1, abs=2)
    assert mismatch_score < match_score - 20


def test_detects_unseen_secrets_in_learned_formats_and_ignores_lookalikes(spark, model):
    secrets = [make_fake_secret(n) for n in range(1000, 1050)] + [
        make_fake_secret(1000, "PIN-", string.digits, 14)
    ]
    non_secrets = [make_fake_secret(n, "user_") for n in range(20)] + [
        make_fake_secret(n, "", n=29) for n in range(20)
    ]
    non_secrets += ["verlichschungeiverachpftzgege", "VERLICHSCHUNGEIACH", "4" * 18]
    texts = [f"é😀 {token}." for token in secrets + non_secrets]
    results_by_id = index_rows_by_id(scan_documents(documents(spark, texts), model))
    for doc_id, token in enumerate(secrets + non_secrets):
        assert list(map(tuple, results_by_id[doc_id].spans)) == [
            ("format", 3, 3 + len(token))
        ] * (token in secrets)


@pytest.mark.parametrize("kind", TOKEN_SHAPES)
def test_detects_published_formats_without_labeled_examples(model, kind):
    unseen_tokens = generate_examples(kind, 200, seed=1)
    spans = model.find_spans(pa.array([f"é {token}." for token in unseen_tokens]))
    assert spans == [[("format", 2, 2 + len(token))] for token in unseen_tokens]
    reversed_tokens = pa.array([token[::-1] for token in unseen_tokens])
    assert not any(model.find_spans(reversed_tokens))


def test_identifiers_and_encoded_data_do_not_match_published_formats(model):
    identifiers = [
        "npm_config_registry_mirror_for_the_build",
        "hf_hub_download_timeout_in_seconds_v2",
        "sk_live_mode_is_switched_off_in_all_tests",
        "123e4567-e89b-12d3-a456-426614174000",
    ]
    alphabet = string.ascii_letters + string.digits + "+/"
    blobs = [make_fake_secret(n, "", alphabet, 20 + n % 90) for n in range(5000)]
    assert not any(model.find_spans(pa.array(identifiers + blobs)))


def test_detects_secrets_of_unseen_lengths(model):
    tokens = [make_fake_secret(1000, n=n) for n in (16, 23, 25, 40, 300)] + [
        make_fake_secret(1000, "ghp_", n=40)
    ]
    assert model.find_spans(pa.array(tokens)) == [
        [("format", 0, len(token))] for token in tokens
    ]


def test_small_alphabet_alone_does_not_match_at_unseen_lengths(model):
    tokens = [make_fake_secret(n, "", "ACGT", 80 * n) for n in range(1, 40)]
    tokens += [make_fake_secret(n, "", string.ascii_uppercase, 3000) for n in range(10)]
    tokens += [make_fake_secret(n, "", BASE32, 3000) for n in range(10)]
    assert model.log_ratio(pa.array(tokens)).max() < model.min_log_ratio


def test_secret_containing_slashes_is_detected_as_one_span(spark):
    def make_secret_with_slash(seed: int, n: int) -> str:
        return f"{make_fake_secret(seed)}/{make_fake_secret(-seed, '', n=n)}"

    fitted_model = fit_secret_model(
        documents(spark, [f"token={make_secret_with_slash(n, 20)}" for n in range(80)])
    )
    tokens = [make_secret_with_slash(1000, 20), make_secret_with_slash(1000, 30)]
    assert fitted_model.find_spans(pa.array(tokens)) == [
        [("format", 0, len(token))] for token in tokens
    ]


def test_learns_long_secrets_without_degrading_short_secret_detection(spark):
    training_secrets = [make_fake_secret(n, "long_", n=400) for n in range(80)] + [
        make_fake_secret(n) for n in range(80)
    ]
    fitted_model = fit_secret_model(
        documents(spark, [f"token={value}" for value in training_secrets])
    )
    tokens = [
        make_fake_secret(1000, "long_", n=400),
        make_fake_secret(1000, "long_", n=3000),
        make_fake_secret(1000),
    ]
    assert fitted_model.find_spans(pa.array(tokens)) == [
        [("format", 0, len(token))] for token in tokens
    ]
    alphabet = string.ascii_letters + string.digits + "+/"
    blobs = [make_fake_secret(n, "", alphabet, 300 + 10 * n) for n in range(200)]
    assert not any(fitted_model.find_spans(pa.array(blobs)))


def test_batch_scores_match_individual_scores():
    automaton = infer_automaton(make_fake_secret(n) for n in range(80))
    tokens = [make_fake_secret(n, n=10 + n) for n in range(200)]
    individual_scores = [
        automaton.log_likelihood(pa.array([token]))[0] for token in tokens
    ]
    assert automaton.log_likelihood(pa.array(tokens)) == pytest.approx(
        individual_scores
    )


def test_detects_secret_inside_url(model):
    token = make_fake_secret(1000)
    texts = ["a/b", f"é https://a.example/hooks/{token}/send and {token}", f"{token}/"]
    assert model.find_spans(pa.array(texts)) == [
        [("format", *match.span()) for match in re.finditer(token, text)]
        for text in texts
    ]


def test_published_formats_can_be_disabled(spark):
    assert (
        fit_secret_model(documents(spark, ["clean"]), published_kinds=()).formats == {}
    )


def test_redaction_removes_all_detected_secrets(spark, model):
    texts = [f"é token='{'ab12' * 6}' and {make_fake_secret(1000)} end", "clean", None]
    redacted_df = documents(spark, texts).withColumn("text", redact(model))
    expected = [(0, "é token='[REDACTED]' and [REDACTED] end"), (1, "clean"), (2, None)]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert scan_documents(redacted_df, model).where("size(spans) > 0").isEmpty()
