"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of character n-grams (lengths one
to four) they share, divided by the geometric mean of their distinct n-gram counts. Each text is
compared with only a few hundred landmark texts (the Nyström method), and languages are
classified with one-vs-rest kernel ridge regression.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import to_numpy_mask, lists, apply_text_udf, records
from forgepulse.llm.training import stratified_sample, join_texts
from forgepulse.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_SIZE = 8000
NUM_LANDMARKS = 512
MAX_LANDMARK_CHARS = 1500
EXCERPT_WORDS = 12
EXAMPLE_ORDER = ("turn", "lang", "is_excerpt")
EXAMPLES_PER_BLOCK = 256
RIDGE_PENALTY = 0.03
MIN_SCORE = 0.2
MAX_MATRIX_CELLS = 2**20
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LETTER_PATTERN = r"\p{L}"


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps everything but letters and marks to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    # Unicode has no letters beyond its fourth plane.
    is_letter = np.zeros(len(code_points), bool)
    is_letter[:0x40000] = [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(0x40000)
    ]
    return np.where(is_letter, code_points, np.uint32(ord(" ")))


def hash_char_ngrams(text: str) -> np.ndarray:
    """Return sorted, distinct 32-bit n-gram hashes of the lowercased text, non-letters as spaces."""
    code_points = _build_letter_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    hashes = [code_points * NGRAM_HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * NGRAM_HASH_MULTIPLIER)
    sorted_hashes = np.sort(np.concatenate(hashes))
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def _iter_presence_blocks(
    ngram_sets: Sequence[np.ndarray], vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row blocks of the binary text-by-n-gram matrix. ``vocabulary`` must be sorted."""
    rows_per_block = max(1, MAX_MATRIX_CELLS // len(vocabulary))
    for start in range(0, len(ngram_sets), rows_per_block):
        block_ngrams = ngram_sets[start : start + rows_per_block]
        block = np.zeros((len(block_ngrams), len(vocabulary)), np.float32)
        for row, ngrams in zip(block, block_ngrams):
            columns = vocabulary.searchsorted(ngrams)
            row[columns[vocabulary.take(columns, mode="clip") == ngrams]] = 1
        yield block


def _multiply_presence_matrix(
    texts: pa.Array, vocabulary: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the texts' presence matrix times ``matrix``, and their distinct n-gram counts."""
    ngram_sets = [hash_char_ngrams(text) for text in texts.to_pylist()]
    product = np.concatenate(
        [block @ matrix for block in _iter_presence_blocks(ngram_sets, vocabulary)]
    )
    return product, np.array([len(ngrams) for ngrams in ngram_sets])


def _compute_kernel_rows(
    texts: pa.Array, landmarks: Sequence[np.ndarray]
) -> pa.ListArray:
    """Compute the kernel between each text and each landmark."""
    vocabulary = np.unique(np.concatenate(landmarks))
    shared_counts, ngram_counts = _multiply_presence_matrix(
        texts,
        vocabulary,
        np.concatenate([*_iter_presence_blocks(landmarks, vocabulary)]).T,
    )
    kernel = shared_counts / np.sqrt(
        np.outer(ngram_counts, [len(ngrams) for ngrams in landmarks])
    )
    return lists(kernel.astype(np.float32).ravel(), np.full(len(texts), len(landmarks)))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the landmark n-gram vocabulary and its per-language weights.

    A score is presence row x landmark matrix x coefficients. The product of the last two is
    precomputed as ``weights``, so each batch of texts needs only one narrow matrix product.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` predicted from ``text_col``."""
        return apply_text_udf(
            self._predict, "struct<lang_pred string, score double>", text_col
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        best_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = to_numpy_mask(pc.match_substring_regex(texts, LETTER_PATTERN))
        if self.languages and has_letter.any():
            augmented_weights = np.column_stack(
                [self.weights, np.ones(len(self.grams))]
            )
            product, ngram_counts = _multiply_presence_matrix(
                texts.filter(has_letter), self.grams, augmented_weights
            )
            positive_scores = np.maximum(product[:, :-1], 0)
            coverage = product[:, -1] / ngram_counts
            best_indices[has_letter] = product[:, :-1].argmax(axis=1)
            top_share = positive_scores.max(axis=1) / np.maximum(
                positive_scores.sum(axis=1), 1e-12
            )
            scores[has_letter] = np.round(top_share * np.sqrt(coverage), 6)
        predictions = np.array([*self.languages, UNDETERMINED], object)[best_indices]
        return records(lang_pred=pa.array(predictions, pa.string()), score=scores)


def fit_language_model(
    documents: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    sample_size: int = SAMPLE_SIZE,
    n_landmarks: int = NUM_LANDMARKS,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a round-robin stratified sample.

    The sample has up to about ``per_language`` documents per language, and at most ``sample_size``
    in total. Rows with a null id, a null language or no letters are skipped. If no rows remain,
    the model has no languages.
    """
    valid_df = documents.where(F.col("text").rlike(LETTER_PATTERN)).dropna(
        subset=["doc_id", "lang"]
    )
    hashed_df = valid_df.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    sampled_df = stratified_sample(
        materialize(hashed_df), "lang", "doc_id", per_language, sample_size
    )
    examples_df = _with_excerpts(join_texts(sampled_df, valid_df))
    examples_df = materialize(
        examples_df.repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )

    examples_df = examples_df.withColumn(
        "is_short", F.length("text") <= MAX_LANDMARK_CHARS
    )
    candidates_df = examples_df.where("is_short").orderBy(*EXAMPLE_ORDER)
    landmarks = [hash_char_ngrams(row.text) for row in candidates_df.take(n_landmarks)]
    if not landmarks:
        return LanguageModel((), np.zeros(0, np.uint32), np.zeros((0, 0)))
    kernel_col = apply_text_udf(
        partial(_compute_kernel_rows, landmarks=landmarks), "array<float>"
    ).alias("kernel")
    training_df = examples_df.select(*EXAMPLE_ORDER, "is_short", kernel_col)
    languages, coefficients = _fit_kernel_ridge(training_df.toArrow(), len(landmarks))
    pa.default_memory_pool().release_unused()

    vocabulary = np.unique(np.concatenate(landmarks))
    weights = np.zeros((len(vocabulary), len(languages)))
    for ngrams, coefficient in zip(landmarks, coefficients):
        weights[vocabulary.searchsorted(ngrams)] += coefficient / np.sqrt(len(ngrams))
    return LanguageModel(tuple(languages), vocabulary, weights)


def _fit_kernel_ridge(
    sample: pa.Table, n_landmarks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit kernel ridge regression and return the languages and landmark-by-language coefficients.

    The landmarks are the first short examples, so the sample already contains their kernel rows.
    Kernel rows stay in Arrow buffers and are cast to float64 only one block at a time.
    """
    order = pc.sort_indices(
        sample, [(key, "ascending") for key in EXAMPLE_ORDER]
    ).to_numpy()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)

    def get_kernel_rows(indices: np.ndarray) -> np.ndarray:
        return np.array(
            [sample["kernel"][i].values.to_numpy() for i in indices.tolist()], float
        )

    landmark_indices = order[sample["is_short"].to_numpy()[order]][:n_landmarks]
    # Diagonal jitter keeps the system nonsingular when there are duplicate landmarks.
    lhs = RIDGE_PENALTY * (
        get_kernel_rows(landmark_indices) + 1e-3 * np.eye(n_landmarks)
    )
    one_hot = np.eye(len(languages))
    rhs = np.zeros((n_landmarks, len(languages)))
    for start in range(0, len(order), EXAMPLES_PER_BLOCK):
        block_indices = order[start : start + EXAMPLES_PER_BLOCK]
        kernel = get_kernel_rows(block_indices)
        lhs += kernel.T @ kernel
        rhs += kernel.T @ one_hot[labels[block_indices]]
    return languages, np.linalg.solve(lhs, rhs)


def _with_excerpts(sample_df: DataFrame) -> DataFrame:
    """Emit each training text in full and as a short excerpt, so the model learns short texts."""
    valid_text = F.make_valid_utf8("text")
    words = F.regexp_extract_all(valid_text, F.lit(r"[\p{L}\p{M}]{1,40}"), 0)
    length = F.pmod(F.xxhash64("draw"), EXCERPT_WORDS).cast("int") + 1
    start = F.pmod("draw", F.greatest(F.size("words"), F.lit(1))).cast("int") + 1
    excerpt = F.array_join(F.slice("words", start, length), " ")
    stacked = F.stack(F.lit(2), F.lit(False), valid_text, F.lit(True), excerpt)
    return sample_df.withColumn("words", words).select(
        "turn", "lang", stacked.alias("is_excerpt", "text")
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, using only its full ``text``.

    The score, from 0 to 1, is the top language's share of the positive outputs, discounted for
    out-of-vocabulary n-grams. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages. Ties are broken alphabetically. Duplicate rows
    get identical results, empty input gives empty output, and other columns are ignored.
    """
    return documents.select("doc_id", model.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    predicted_df = documents.select(
        F.struct("*").alias("row"), model.predict().alias("guess")
    )
    is_match = F.col("guess.lang_pred").isin(allowed_languages) & (
        F.col("guess.score") >= min_score
    )
    return predicted_df.where(is_match).select("row.*")
