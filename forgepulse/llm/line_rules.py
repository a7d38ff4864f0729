"""Quality rules: label lines as content or boilerplate, and keep documents with enough content."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import (
    to_numpy_mask,
    lists,
    lengths_to_segment_ids,
    apply_text_udf,
    records,
)
from forgepulse.llm.chain_crf import ChainCrf
from forgepulse.llm.surface import count_characters, share
from forgepulse.llm.training import sample_labelled_documents
from forgepulse.llm.words import (
    HASH_MULTIPLIER,
    hash_strings,
    split_words,
    hash_word_windows,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5
SAMPLE_SIZE = 4000
LINES_PER_EXAMPLE = 8
MAX_NOTICE_WORDS = 25
# Common phrases in legal notices, consent banners and site controls.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright|©|licen[sc]ed under|released under|privacy policy"
    r"|terms of (use|service)|cookies|javascript|subscribe|sign (in|up)|log in|read more|click here"
)
# Line feature weights before training. Positive weights favour content over boilerplate.
RULE_WEIGHTS = {
    "any_line": 0.5,
    "log_words": 0.5,
    "ends_sentence": 1.0,
    "capital_share": -6.0,
    "digit_share": -5.0,
    "symbols_per_word": -8.0,
    "shouts_per_word": -6.0,
    "stutter_share": -10.0,
    "repeats_a_line": -3.0,
    "is_notice": -12.0,
}
BASELINE_CRF = ChainCrf(np.array(list(RULE_WEIGHTS.values())), switch_cost=1.0)
METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_lines bigint, n_content_lines bigint, content_share double
"""


class _LineBatch:
    """The non-blank lines of a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        lines_per_text = pc.split_pattern(texts, "\n")
        lines = lines_per_text.flatten()
        has_word = (pc.binary_length(lines).to_numpy() > 0) & ~to_numpy_mask(
            pc.ascii_is_space(lines)
        )
        self.n_texts = len(texts)
        self.lines = lines.filter(has_word)
        self.owners = lengths_to_segment_ids(
            pc.list_value_length(lines_per_text).to_numpy()
        )[has_word]
        self.words = split_words(self.lines)
        self.characters = count_characters(self.lines)
        codes = self.lines.dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(
            self.owners.astype(np.int64) << 32 | codes, return_index=True
        )
        self.is_repeat = np.ones(len(codes), bool)
        self.is_repeat[first_indices] = False

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-line ``values`` for each text, or count its lines if ``values`` is None."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, with columns in ``RULE_WEIGHTS`` order."""
        n_words = self.words.count()
        characters = self.characters
        is_notice = n_words <= MAX_NOTICE_WORDS
        is_notice[is_notice] = to_numpy_mask(
            pc.match_substring_regex(self.lines.filter(is_notice), NOTICE_PATTERN)
        )
        last_char = pc.utf8_slice_codeunits(
            pc.utf8_rtrim(self.lines, " \t\r\"')»”’"), -1
        )
        columns = {
            "any_line": np.ones(len(n_words)),
            "log_words": np.log(np.minimum(n_words, 100)),
            "ends_sentence": to_numpy_mask(
                pc.is_in(last_char, pa.array(list(".!?。！？।؟")))
            ),
            "capital_share": share(
                np.maximum(characters.upper - 1, 0), characters.visible
            ),
            "digit_share": share(characters.digits, characters.visible),
            "symbols_per_word": np.minimum(share(characters.symbols, n_words), 1),
            "shouts_per_word": np.minimum(share(characters.shouts, n_words), 1),
            "stutter_share": share(self.words.stutters(), n_words),
            "repeats_a_line": self.is_repeat,
            "is_notice": is_notice,
        }
        return np.column_stack([columns[name] for name in RULE_WEIGHTS])

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text that are covered by a window repeated within that text."""
        text_ids = self.owners[self.words.owners]
        word_hashes = hash_strings(self.words.vocabulary)[self.words.codes]
        starts, window_hashes = hash_word_windows(word_hashes, text_ids, REPEAT_WINDOW)
        window_hashes += text_ids[starts].astype(np.uint64) * HASH_MULTIPLIER
        order = np.argsort(window_hashes)
        duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
        duplicate_starts = starts[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        is_covered = np.zeros(len(text_ids), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[duplicate_starts + offset] = True
        return np.bincount(text_ids[is_covered], minlength=self.n_texts)


def fit_line_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> ChainCrf:
    """Fine-tune ``BASELINE_CRF`` on a slice of lines from up to ``sample_size`` labelled documents.

    Each line inherits its document's ``quality`` as its label. Slices are concatenated in pairs,
    so that the model also sees transitions between content and boilerplate. Without labels, the
    baseline weights are unchanged.
    """
    features_df = sample_labelled_documents(documents, labels, sample_size).select(
        F.xxhash64("doc_id").alias("draw"),
        "label",
        apply_text_udf(_extract_line_features, "array<array<double>>").alias("lines"),
    )
    start = (
        F.pmod("draw", F.greatest(F.size("lines") - LINES_PER_EXAMPLE + 1, F.lit(1)))
        + 1
    )
    sliced_df = features_df.withColumn(
        "lines", F.slice("lines", start.cast("int"), LINES_PER_EXAMPLE)
    )
    sample = sliced_df.toArrow().sort_by("draw")
    lines = sample["lines"].combine_chunks()
    text_ids = lengths_to_segment_ids(pc.list_value_length(lines).to_numpy())
    features = lines.flatten().flatten().to_numpy().reshape(-1, len(RULE_WEIGHTS))
    return BASELINE_CRF.fit(
        features, sample["label"].to_numpy()[text_ids], text_ids // 2
    )


def evaluate_documents(
    documents: DataFrame,
    model: ChainCrf = BASELINE_CRF,
    min_content_share: float = MIN_CONTENT_SHARE,
    with_content: bool = False,
) -> DataFrame:
    """Compute metrics for each ``text``, label its lines by Viterbi decoding, and flag rows to keep.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Returns ``doc_id`` and

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``, the duplicates of an earlier line, and ``n_repeat_words``, the words in an
      8-word window that occurs more than once (windows are compared by 64-bit hash);
    - ``base_failed``: fewer than 20 words, or over 30% of words in repeated windows;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``;
    - ``n_lines``, ``n_content_lines``, ``content_share`` (the fraction of ``word_chars`` in
      content lines) and, if ``with_content`` is set, those lines as ``content``.

    A null or empty text has all metrics 0 and is not kept. Every input row produces one output
    row, including duplicates and rows with a null id. Empty input gives empty output, and other
    columns are ignored.
    """
    compute_metrics = partial(
        _compute_text_metrics, model=model, with_content=with_content
    )
    metrics_col = apply_text_udf(
        compute_metrics, f"struct<{METRICS_SCHEMA}{', content string' * with_content}>"
    )
    metrics_df = documents.select("doc_id", metrics_col.alias("figures")).select(
        "doc_id", "figures.*"
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("content_share") >= min_content_share)).alias("kept"),
        *("n_lines", "n_content_lines", "content_share"),
        *["content"] * with_content,
    )


def _extract_line_features(texts: pa.Array) -> pa.ListArray:
    batch = _LineBatch(texts)
    features = batch.features()
    return lists(
        lists(features.ravel(), np.full(len(features), len(RULE_WEIGHTS))),
        batch.total(),
    )


def _compute_text_metrics(
    texts: pa.Array, model: ChainCrf, with_content: bool
) -> pa.StructArray:
    batch = _LineBatch(texts)
    is_content = model.decode(batch.features(), batch.owners)
    visible_chars = batch.characters.visible
    columns = {
        "n_words": batch.total(batch.words.count()),
        "word_chars": batch.total(visible_chars),
        "n_symbols": batch.total(batch.characters.symbols),
        "n_dup_lines": batch.total(batch.is_repeat),
        "n_repeat_words": batch.repeated_words(),
        "n_lines": batch.total(),
        "n_content_lines": batch.total(is_content),
        "content_share": share(
            batch.total(visible_chars * is_content), batch.total(visible_chars)
        ),
    }
    if with_content:
        content_lines = lists(
            batch.lines.filter(is_content), columns["n_content_lines"]
        )
        columns["content"] = pc.binary_join(content_lines, "\n")
    return records(**columns)
