"""Finding benchmark items in documents. The questions are made up for the tests."""

import re

import pytest
from forgepulse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_documents,
)
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} carries {} {} of flour to the mill and gives {} {} of it to {}. "
    "How much of the flour does {} still have when {} goes home?"
)
QUESTION = QUESTION_TEMPLATE.format("Tom", 12, "kg", 5, "kg", "Anna", "Tom", "Anna")
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Mei", "1,250.5", "pounds", "nine", "pounds", "Omar", "Mei", "Omar"
)
LONG_ITEM = generate_text(7, 80, line_words=80)
SHORT_ITEM = "Which river runs through this town?"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        QUESTION,
        LONG_ITEM,
        SHORT_ITEM,
        "Yes it is",
        None,
        "",
        "一二三四五六七八九十是什么数",
    ]
    return make_df(
        spark, BENCHMARK_SCHEMA, [*enumerate(items), (0, QUESTION), (9, QUESTION)]
    )


def test_flags_copies_and_variants_but_not_clean_documents(spark, benchmark):
    words = LONG_ITEM.split()
    cases = [
        (QUESTION, 0, 0),
        (QUESTION.upper().replace(" ", "!! "), 0, 0),
        (QUESTION.lower().replace(" ", " | "), 0, 0),
        (QUESTION_VARIANT, 0, 5),
        (
            QUESTION_TEMPLATE.format("Mei", 3, "kg", 4, "miles", "Omar", "Lea", "Mei"),
            None,
            0,
        ),
        (" ".join(words[20:33]), 1, 0),
        (" ".join(words[20:32]), None, 0),
        (" ".join([*words[20:30], "inserted", *words[30:40]]), 1, 0),
        (SHORT_ITEM, 2, 0),
        ("Yes it is", None, 0),
        ("请问一二三四五六七八九十是什么数呢", 6, 0),
        ("Tom carries 12 kg of flour, Anna 5 kg of rice.", None, 0),
    ]
    texts = [
        f"{generate_text(n)} {case[0]} {generate_text(-n)}"
        for n, case in enumerate(cases, 100)
    ]
    flagged_df = flag_documents(documents(spark, texts), benchmark)
    assert_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "changed_slots"),
        [
            (n, item_id is not None, item_id, n_changed)
            for n, (_, item_id, n_changed) in enumerate(cases)
        ],
    )


def test_reports_span_and_changed_slots_per_occurrence(spark):
    matches_df = find_contamination(
        documents(spark, [f"a b {QUESTION} c {QUESTION_VARIANT}"]),
        make_df(spark, BENCHMARK_SCHEMA, [(4, QUESTION)]),
    )
    assert_rows(matches_df, [(0, 4, 2, 32, 30, 1.0, 0), (0, 4, 33, 63, 30, 1.0, 5)])


def test_aligns_item_with_repeated_template_word_for_word(spark):
    template = "{} has {} apples, {} has {} apples, {} has {} apples. How many apples do they have in all?"
    item = template.format("Tom", 3, "Anna", 5, "Bob", 7)
    variant = template.format("Mei", 4, "Omar", 6, "Lea", 9)
    texts = [
        item,
        variant,
        variant.replace("How", "so How"),
        "Tom has 3 apples, Anna has 5 apples",
    ]
    assert_rows(
        find_contamination(
            documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, [(4, item)])
        ),
        [
            (0, 4, 0, 20, 20, 1.0, 0),
            (1, 4, 0, 20, 20, 1.0, 6),
            (2, 4, 0, 21, 20, 1.0, 6),
        ],
    )


def test_detects_long_literal_match_regardless_of_other_slot_values(spark):
    text = QUESTION_TEMPLATE.format("Tom", 12, "kg", 5, "kg", "Anna", "Anna", "Tom")
    matches_df = find_contamination(
        documents(spark, [text]), make_df(spark, BENCHMARK_SCHEMA, [(4, QUESTION)])
    )
    assert_rows(matches_df, [(0, 4, 0, 23, 23, 23 / 30, 0)])


def test_detects_slot_heavy_items_with_substituted_values(spark):
    english_template = (
        "{} buys {} kg, {} buys {} kg and {} buys {} kg. How many kg in all?"
    )
    german_template = (
        "{0} kauft {1} {2} {3} für {4} {5}. Wie viel {5} kosten {6} {2} {3}?"
    )
    low_numbers, high_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (0, 50)
    )
    cases = [
        (
            english_template.format("Tom", 3, "Anna", 5, "Bob", 2),
            english_template.format("Mei", 4, "Omar", 6, "Lea", 9),
            6,
        ),
        (
            german_template.format("Tom", 3, "kg", "Mehl", 5, "Euro", 7),
            german_template.format("Lea", 2, "Liter", "Milch", 4, "Dollar", 9),
            7,
        ),
        (f"Find the mean of {low_numbers}", f"Find the mean of {high_numbers}", 30),
        (
            f"{low_numbers} are in which order?",
            f"{high_numbers} are in which order?",
            30,
        ),
        ("Convert 5 kg to pounds", "Convert 7 miles to km", 3),
    ]
    items = [*(item for item, _, _ in cases), "Who is Mary Ann Evans?"]
    clean_texts = [
        high_numbers,
        "This is New York City",
        "Lea kauft 2 Liter Milch für 4 Dollar",
    ]
    texts = [
        f"{generate_text(1)} {text} {generate_text(2)}"
        for text in [*(case[1] for case in cases), *clean_texts]
    ]
    flagged_df = flag_documents(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, [*enumerate(items)])
    )
    assert_rows(
        flagged_df.where("contaminated").select(
            "doc_id", "item_id", "coverage", "changed_slots"
        ),
        [(n, n, 1.0, n_changed) for n, (_, _, n_changed) in enumerate(cases)],
    )


def test_detects_question_followed_by_substituted_number_list(spark):
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(4, f"{QUESTION} 1 2 3 4 1 2 3 4 1 2 3 4")]
    )
    texts = [f"{QUESTION_VARIANT} 21 22 23 24 25 26 27 28 29 30 31 32"]
    assert_rows(
        find_contamination(documents(spark, texts), benchmark_df),
        [(0, 4, 0, 33, 33, 33 / 42, 8)],
    )


def test_handles_edge_case_documents(spark, benchmark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} {QUESTION_VARIANT}",
        QUESTION,
        QUESTION,
        QUESTION,
    ]
    unflagged_ids = [*range(len(EDGE_CASE_TEXTS)), None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*unflagged_ids[:-1], 20, 21, 21, None])
    )
    flagged_df = flag_documents(docs_df, with_conflicting_columns(benchmark)).select(
        "doc_id", "n_items"
    )
    assert_rows(
        flagged_df, [*((i, 0) for i in unflagged_ids), (20, 2), (21, 2), (21, 2)]
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows(decontaminated_df.select("doc_id"), [(i,) for i in unflagged_ids])


def test_handles_empty_inputs(spark, benchmark):
    assert_rows(flag_documents(documents(spark, []), benchmark), [])
    unflagged_df = flag_documents(
        documents(spark, [QUESTION]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows(unflagged_df, [(0, False, 0, None, 0.0, 0)])
