"""Tests for token rollups under inserts, updates, deletes, batch replays and failures."""

import os
from collections import Counter
from pathlib import Path

import pytest
from forgepulse.llm.token_rollups import TokenRollup
from forgepulse.llm.tokens import Tokenizer
from forgepulse.sinks.keyed_table import KeyedTable
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, lang string"
FIRST_BATCH = [
    (1, "a b c", "web", "en"),
    (2, "a b", "web", "en"),
    (3, "a", "books", "de"),
]


def compute_expected_rollup(rows, plain_ids) -> list[tuple]:
    n_docs, n_tokens = Counter(), Counter()
    for _, text, *group_key in rows:
        n_docs[tuple(group_key)] += 1
        n_tokens[tuple(group_key)] += len(plain_ids(text))
    return [
        (*group_key, n_docs[group_key], n_tokens[group_key]) for group_key in n_docs
    ]


def test_applies_deltas_idempotently_per_tokenizer(spark, tokenizer, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.apply(1, tokenizer, make_df(spark, DOCUMENTS_SCHEMA, FIRST_BATCH))
    upserts_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a b c d e", "web", "fr"), (4, "a", "web", "en")]
    )
    deletes_df = make_df(spark, "doc_id bigint", [(3,), (3,), (1,), (99,), (None,)])
    assert rollup.apply(2, tokenizer, upserts_df, deletes_df)
    assert not rollup.apply(2, tokenizer, upserts_df, deletes_df)
    assert not rollup.apply(1, tokenizer, make_df(spark, DOCUMENTS_SCHEMA, FIRST_BATCH))
    other_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    assert rollup.apply(
        5,
        other_tokenizer,
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a   b", "web", "fr")]),
    )
    assert_rows(
        rollup.totals(),
        [
            ("web", "en", tokenizer.version, 2, 3),
            ("web", "fr", tokenizer.version, 1, 5),
            ("web", "fr", other_tokenizer.version, 1, 2),
        ],
    )


def test_batch_that_fails_before_updating_totals_is_counted_once(
    spark, tokenizer, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("lost")

    rollup = TokenRollup(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "add", raise_os_error)
        rollup.apply(1, tokenizer, make_df(spark, DOCUMENTS_SCHEMA, FIRST_BATCH))
    rollup.apply(
        2, tokenizer, make_df(spark, DOCUMENTS_SCHEMA, [(2, "a", "web", "en")])
    )
    assert_rows(
        rollup.totals().drop("tokenizer"), [("web", "en", 2, 4), ("books", "de", 1, 1)]
    )


def test_sync_handles_edge_case_documents_and_empty_snapshots(
    spark, tokenizer, plain_ids, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.apply(0, tokenizer, make_df(spark, DOCUMENTS_SCHEMA, []))
    rollup.apply(
        1,
        tokenizer,
        make_df(spark, DOCUMENTS_SCHEMA, [*FIRST_BATCH, (4, "a", "en", None)]),
    )
    rows = [FIRST_BATCH[0], (2, "a b", "web", None), (4, "a", None, "en")]
    rows += [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)
    ]
    ignored_rows = [rows[0], (2, "a", "web", "en"), (None, "a", "web", "en")]
    rollup.sync(
        2,
        tokenizer,
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows + ignored_rows)),
    )
    assert_rows(
        rollup.totals().drop("tokenizer"), compute_expected_rollup(rows, plain_ids)
    )
    rollup.sync(3, tokenizer, make_df(spark, DOCUMENTS_SCHEMA, []))
    assert_rows(rollup.totals(), [])
