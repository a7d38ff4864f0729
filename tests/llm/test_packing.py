"""Tests for tokenization, bin packing (checked against brute force) and sequence round trips."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from forgepulse.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_instance
from forgepulse.llm.packing import assemble_sequences, pack_documents
from forgepulse.llm.tokens import Tokenizer
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x1f",
    "a",
    "é",
    "я",
    "7",
    "'s",
    "—",
    ".",
]


@cache
def fewest_bins(items: tuple[int, ...], rooms: tuple[int, ...], capacity: int) -> int:
    if not items:
        return len(rooms)
    choices = [(*rooms, capacity - items[0])]
    choices += [
        (*rooms[:i], r - items[0], *rooms[i + 1 :])
        for i, r in enumerate(rooms)
        if r >= items[0]
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(choice)), capacity) for choice in choices
    )


def get_bin_loads(plan) -> list[int]:
    return sorted(
        sum(size * n for size, n in runs)
        for n_bins, runs, _ in plan
        for _ in range(n_bins)
    )


def compute_expected_chunks(
    doc_id: int | None, token_ids: list[int], capacity: int
) -> list[tuple]:
    ends = range(len(token_ids), 0, -capacity)[::-1]
    return [
        (
            doc_id,
            chunk_index,
            start,
            end - start,
            zlib.crc32(np.array(token_ids[start:end], "<u4")),
        )
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def count_contiguous_sequences(chunks_df, capacity: int) -> int:
    rows = sorted(chunks_df.select("sequence_id", "offset", "length").collect())
    for _, chunks in groupby(rows, lambda row: row.sequence_id):
        end = 0
        for chunk in chunks:
            assert chunk.offset == end
            end += chunk.length
        assert end <= capacity
    return len({row.sequence_id for row in rows})


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "'", "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_fast_encoding_matches_reference_tokenizer(tokenizer, plain_ids, texts):
    token_ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_word_bpe_encoding_matches_reference_tokenizer():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Two  Words, é"
    expected = (
        tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
    assert Tokenizer.from_file(path).encode(pa.array([text]))[0].tolist() == expected


def test_reduction_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(0), Counter()
    for _ in range(1500):
        min_size = rng.randint(1, 9)
        items = [rng.randint(min_size, 22) for _ in range(rng.randint(1, 9))]
        fixed_patterns, remaining_counts = reduce_instance(Counter(items), 30)
        remaining_items = tuple(
            sorted(Counter(remaining_counts).elements(), reverse=True)
        )
        assert max(get_bin_loads(fixed_patterns), default=0) <= 30 and sum(
            get_bin_loads(fixed_patterns)
        ) + sum(remaining_items) == sum(items)
        optimal_bin_count = fewest_bins(tuple(sorted(items, reverse=True)), (), 30)
        assert (
            len(get_bin_loads(fixed_patterns)) + fewest_bins(remaining_items, (), 30)
            == optimal_bin_count
        )
        set_sizes.update(sum(n for _, n in pattern.runs) for pattern in fixed_patterns)
    assert set(set_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(0)
    for _ in range(200):
        items, loads = rng.choices(rng.sample(range(1, 31), 6), k=60), []
        for size in sorted(items, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + size <= 30), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + size)
        assert get_bin_loads(best_fit_decreasing(Counter(items), 30)) == sorted(loads)


def test_plan_size_is_bounded_regardless_of_item_count():
    histogram = {size: 10**12 // size for size in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    assert len(plan) <= 3 * 2048
    assert sum(n_bins * n for n_bins, runs, _ in plan for _, n in runs) == sum(
        histogram.values()
    )


def test_edge_case_documents_round_trip(spark, tokenizer, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        *[generate_text(1, 9)] * 3,
    ]
    doc_ids = [*range(len(texts) - 3), 50, 50, None]
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids))
    chunks_df = pack_documents(docs_df, tokenizer, capacity=64, with_ids=True)
    expected = [
        c
        for i, text in zip(doc_ids, texts)
        for c in compute_expected_chunks(i, [*plain_ids(text), 0], 64)
    ]
    assert_rows(chunks_df.select(chunks_df.columns[:5]), expected)
    count_contiguous_sequences(chunks_df, 64)
    unpacked = Counter(
        (doc_id, zlib.crc32(token_ids))
        for row in assemble_sequences(chunks_df).collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.array(row.input_ids, "<u4"), row.offsets[1:])
        )
    )
    assert unpacked == Counter((chunk[0], chunk[4]) for chunk in expected)
    assert_rows(pack_documents(documents(spark, []), tokenizer), [])
