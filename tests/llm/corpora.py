"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ri mo ta ne su hi yo ku wa".split(),
    "bb": "sch ung ei ver lich ach pf tz ö ge".split(),
    "cc": "eau que é oi ment aux ç elle è vi".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block cell component_id digest draw figures group guess host key kept kind label layout length
    n n_bytes n_rows n_tokens n_words page pieces rank root row score section site size slot spans
    tokenizer turn value windows words item_id
""".split()


def generate_text(
    seed: int, n_words: int = 60, lang: str = "aa", line_words: int = 20
) -> str:
    """Generate deterministic synthetic text, distinct per seed, with one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(f"{' '.join(line).capitalize()}." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "12 34 !?",
    "naïve café 😀 漢字\x00  x\x1c y",
    "\n\nTwice the line.\nTwice the line.\r\nTwice the line.\n",
    "x" * 20_000,
    generate_text(-1, 30_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    texts = list(texts)
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    rows = [
        (i, text, "aa", "crawl", None if text is None else len(text))
        for i, text in id_text_pairs
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def index_rows_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
