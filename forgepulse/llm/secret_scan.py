"""Detect secrets in text with three regex rules and formats learned from labelled credentials.

Every long run of credential characters is a candidate, as is each long path segment. A candidate is
reported if its likelihood under a learned automaton is far higher than under both a background
model of the corpus's ordinary long words and a random-string model.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm import automata, token_shapes
from forgepulse.llm.batches import (
    to_numpy_mask,
    lengths_to_offsets,
    apply_text_udf,
    configure_workers,
    iter_text_slices,
    get_utf8_buffer,
    sanitize_text,
)
from forgepulse.llm.training import stratified_sample
from forgepulse.workspace import cached

# Regex rules by kind, in reporting order. Each has a pattern whose capture group is the secret,
# and the secret's minimum length.
BASE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "format"
KINDS = (*BASE_RULES, LEARNED_KIND)
MIN_CANDIDATE_LENGTH = 16
# Number of leading characters of an example learned in order. The rest are learned as counts.
HEAD_LENGTH = 256
EXAMPLES_PER_KIND = 500
EXAMPLES_PER_SHAPE = 200
SAMPLE_SIZE = 10_000
MIN_LOG_RATIO = 10.0
REPLACEMENT = "[REDACTED]"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class Format:
    """The learned automaton and length range for one kind of credential."""

    automaton: automata.Automaton
    shortest: int
    longest: int
    n_examples: int
    has_slashes: bool

    @classmethod
    def infer(
        cls, examples: Sequence[str], tails: Sequence[Sequence[int]] = ()
    ) -> "Format":
        """Infer a format from one or more examples of a kind; see ``automata.infer_automaton``."""
        lengths = [
            len(head) + sum(tail)
            for head, tail in zip_longest(examples, tails, fillvalue=())
        ]
        automaton = automata.infer_automaton(examples, tails=tails)
        slash_index = automata.ALPHABET.index("/")
        has_slashes = any("/" in head for head in examples) or any(
            tail[slash_index] for tail in tails
        )
        return cls(automaton, min(lengths), max(lengths), len(examples), has_slashes)

    def log_likelihood(
        self,
        tokens: pa.StringArray,
        noise_sizes: np.ndarray,
        observed_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return each token's log-likelihood, penalising lengths outside the training range.

        Given n examples, a new credential is the longest with probability 1 / (n + 1), and likewise
        the shortest. The penalty then grows with the ratio to the nearest observed length. At such
        lengths, extra characters and a narrow alphabet score no better than noise; otherwise any
        long gene sequence would be reported as a key.
        """
        lengths = pc.binary_length(tokens).to_numpy()
        scores = self.automaton.log_likelihood(tokens)
        too_long = np.flatnonzero(lengths > self.longest)
        heads = pc.utf8_slice_codeunits(tokens.take(too_long), 0, self.longest)
        tail_scores = _random_string_log_prob(
            lengths, noise_sizes
        ) - _random_string_log_prob(self.longest, noise_sizes)
        scores[too_long] = np.minimum(
            scores[too_long],
            self.automaton.log_likelihood(heads) + tail_scores[too_long],
        )
        length_penalty = np.abs(
            np.log(lengths / lengths.clip(self.shortest, self.longest))
        )
        alphabet_penalty = lengths * np.log(noise_sizes / observed_sizes)
        return scores - np.where(
            length_penalty > 0,
            np.log(self.n_examples + 1) + length_penalty + alphabet_penalty,
            0,
        )


@dataclass(frozen=True)
class SecretModel:
    """The learned ``formats`` by kind, and a ``background`` model of non-secret candidates."""

    formats: dict[str, Format]
    background: automata.Automaton
    min_log_ratio: float = MIN_LOG_RATIO

    def log_ratio(self, tokens: pa.StringArray) -> np.ndarray:
        """Return each token's log-likelihood ratio of its best format to background or noise."""
        lengths = pc.binary_length(tokens).to_numpy()
        best_scores = np.full(len(tokens), -np.inf)
        noise_sizes = _noise_alphabet_sizes(tokens)
        observed_sizes = _observed_alphabet_sizes(tokens)
        for fmt in self.formats.values():
            best_scores = np.maximum(
                best_scores, fmt.log_likelihood(tokens, noise_sizes, observed_sizes)
            )
        baseline_scores = _random_string_log_prob(lengths, len(automata.ALPHABET))
        above_baseline = best_scores > baseline_scores
        candidates = tokens.filter(above_baseline)
        noise_scores = _random_string_log_prob(
            lengths[above_baseline], noise_sizes[above_baseline]
        )
        baseline_scores[above_baseline] = np.maximum(
            noise_scores, self.background.log_likelihood(candidates)
        )
        return best_scores - baseline_scores

    def find_spans(
        self, texts: pa.StringArray, whole_matches: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        """Return each text's ``(kind, start, end)`` code point spans, sorted by start, then kind."""
        spans_by_text = _find_base_spans(texts, whole_matches)
        byte_starts, lengths = self._learned_spans(texts)
        data, offsets = get_utf8_buffer(texts)
        text_ids = np.searchsorted(offsets, byte_starts, side="right") - 1
        for text_id in np.unique(text_ids).tolist():
            span_slice = slice(*np.searchsorted(text_ids, [text_id, text_id + 1]))
            byte_to_char = (
                np.cumsum(data[offsets[text_id] : offsets[text_id + 1]] & 0xC0 != 0x80)
                - 1
            )
            is_covered = np.zeros(byte_to_char[-1] + 1, bool)
            for _, start, end in spans_by_text[text_id]:
                is_covered[start:end] = True
            char_starts = byte_to_char[byte_starts[span_slice] - offsets[text_id]]
            for start, end in zip(
                char_starts.tolist(), (char_starts + lengths[span_slice]).tolist()
            ):
                if not is_covered[start:end].all():
                    spans_by_text[text_id].append((LEARNED_KIND, start, end))
                    is_covered[start:end] = True
        return [
            sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for spans in spans_by_text
        ]

    def _learned_spans(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch byte offsets and lengths of credentials that match a learned format.

        If a path segment is a credential, the full path is dropped unless it matches a format that
        contains slashes.
        """
        tokens, starts = _with_path_segments(*_extract_candidates(texts))
        is_secret = self.log_ratio(tokens) >= self.min_log_ratio
        tokens = tokens.filter(is_secret)
        starts = starts[is_secret]
        lengths = pc.binary_length(tokens).to_numpy()
        path_indices = np.flatnonzero(starts[1:] < (starts + lengths)[:-1])
        slash_formats = {
            kind: fmt for kind, fmt in self.formats.items() if fmt.has_slashes
        }
        log_ratios = replace(self, formats=slash_formats).log_ratio(
            tokens.take(path_indices)
        )
        drop_indices = path_indices[log_ratios < self.min_log_ratio]
        return np.delete(starts, drop_indices), np.delete(lengths, drop_indices)


def fit_secret_model(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    per_kind: int = EXAMPLES_PER_KIND,
    sample_size: int = SAMPLE_SIZE,
    published_kinds: Iterable[str] = tuple(token_shapes.TOKEN_SHAPES),
) -> SecretModel:
    """Fit one automaton per kind on about ``per_kind`` examples, at most ``sample_size`` in total.

    Examples come from regex rule matches in ``documents``, the optional ``credentials``
    (``kind, value``), and synthetic tokens for any ``published_kinds`` with no other examples. The
    background model is fitted on all documents without a rule match. Without examples, the model
    finds only what the regex rules find.

    Examples longer than ``HEAD_LENGTH`` characters form a separate kind, ``KIND/long``, since a
    single one could outweigh all the short ones.
    """
    configure_workers(documents.sparkSession)
    texts_df = documents.select(sanitize_text().alias("text"))
    schema = "kind string, value string, cell int, n bigint"
    with cached(texts_df.mapInArrow(_extract_training_data, schema)) as training_df:
        bigram_rows = (
            training_df.where(F.isnull("kind"))
            .groupBy("cell")
            .agg(F.sum("n"))
            .collect()
        )
        labelled_df = training_df.select("kind", "value")
        if credentials is not None:
            labelled_df = labelled_df.union(credentials.select("kind", "value"))
        tokens_col = F.split("value", f"[^{re.escape(automata.ALPHABET)}]+")
        tokens_df = labelled_df.dropna().select(
            "kind", F.explode(tokens_col).alias("token")
        )
        tokens_df = tokens_df.where(F.length("token") >= MIN_CANDIDATE_LENGTH)
        suffix = F.when(F.length("token") > HEAD_LENGTH, "/long")
        tokens_df = tokens_df.withColumn("kind", F.concat_ws("", "kind", suffix))
        sampled_df = stratified_sample(
            tokens_df.distinct(), "kind", "token", per_kind, sample_size
        )
        sample_rows = sampled_df.select(
            "kind", *_split_head_and_tail("token")
        ).collect()

    examples_by_kind: dict[str, list[tuple[str, list[int]]]] = {}
    for kind, head, tail in sample_rows:
        examples_by_kind.setdefault(kind, []).append((head, tail))
    formats = {kind: _infer_published_format(kind) for kind in published_kinds}
    formats |= {
        kind: Format.infer(*zip(*examples))
        for kind, examples in examples_by_kind.items()
    }
    bigram_counts = np.zeros((automata.END_SYMBOL + 1) ** 2)
    for bigram_id, count in bigram_rows:
        bigram_counts[bigram_id] = count
    return SecretModel(formats, automata.build_bigram_automaton(bigram_counts))


def scan_documents(
    documents: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a list of ``kind, start, end``, for every row.

    Offsets are code points in ``text``, with an exclusive end. The rule-based kinds are ``assign``
    (a value assigned to a password, secret, token or key), ``access`` and ``hex``. Each reports its
    leftmost non-overlapping matches, though spans of different kinds may overlap. The model adds
    ``format`` spans for credentials the rules do not fully cover. Spans are sorted by start, then
    kind. With ``whole_matches``, an ``assign`` span starts at its keyword instead of its value.

    A null or empty text has no spans. Every input row produces one output row, including duplicates
    and rows with a null id. Empty input gives empty output, and other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.find_spans(texts, whole_matches), pa.list_(SPAN_TYPE))

    spans_col = apply_text_udf(
        scan_batch, "array<struct<kind string, start bigint, end bigint>>"
    )
    return documents.select("doc_id", spans_col.alias("spans"))


def redact(
    model: SecretModel, text_col: str = "text", replacement: str = REPLACEMENT
) -> Column:
    """Return ``text_col`` with secrets replaced, merging overlapping spans. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, model.find_spans(texts))
        redacted = [
            _redact_spans(text.as_py(), spans, replacement) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    return F.coalesce(apply_text_udf(redact_batch, "string", text_col), F.col(text_col))


@cache
def _infer_published_format(kind: str) -> Format:
    return Format.infer(token_shapes.generate_examples(kind, EXAMPLES_PER_SHAPE))


def _split_head_and_tail(token_col: str) -> tuple[Column, Column]:
    """Split a token into its leading characters and counts of the rest, to bound its size."""
    tail = F.substr(token_col, F.lit(HEAD_LENGTH + 1))
    alphabet = F.lit(list(automata.ALPHABET))
    counts = F.transform(
        alphabet, lambda char: F.length(tail) - F.length(F.replace(tail, char))
    )
    return F.left(token_col, F.lit(HEAD_LENGTH)), counts


def _random_string_log_prob(
    lengths: np.ndarray | int, alphabet_sizes: np.ndarray | int
) -> np.ndarray:
    """Return the log probability of a uniformly random string, including a length prior."""
    return -lengths * np.log(alphabet_sizes) - np.log(lengths + 1) - 1


def _noise_alphabet_sizes(tokens: pa.StringArray) -> np.ndarray:
    """Return each token's alphabet size without unused letter cases, as serial numbers use one."""
    n_missing_cases = sum(
        ~to_numpy_mask(pc.match_substring_regex(tokens, pattern))
        for pattern in ("[a-z]", "[A-Z]")
    )
    return len(automata.ALPHABET) - len(string.ascii_lowercase) * n_missing_cases


def _observed_alphabet_sizes(tokens: pa.StringArray) -> np.ndarray:
    """Return each token's alphabet size without the digit and letter classes it does not use."""
    char_classes = filter(str.isalnum, automata.CHAR_CLASSES)
    missing_sizes = (
        len(chars) * ~to_numpy_mask(pc.match_substring_regex(tokens, f"[{chars}]"))
        for chars in char_classes
    )
    return len(automata.ALPHABET) - sum(missing_sizes)


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], replacement: str
) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_base_spans(
    texts: pa.StringArray, whole_matches: bool = False
) -> list[list[tuple[str, int, int]]]:
    """Find regex rule spans, prefiltering in Arrow so only the few matching texts are searched."""
    spans_by_text = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    combined_pattern = "|".join(pattern for pattern, _ in BASE_RULES.values())
    matched_ids = np.flatnonzero(
        to_numpy_mask(pc.match_substring_regex(texts, combined_pattern))
    )
    for kind, (pattern, min_length) in BASE_RULES.items():
        for text_id in matched_ids[
            to_numpy_mask(pc.match_substring_regex(texts.take(matched_ids), pattern))
        ]:
            matches = re.finditer(pattern, texts[text_id].as_py(), re.ASCII)
            spans_by_text[text_id] += [
                (kind, *m.span(group)) for m in matches if len(m[1]) >= min_length
            ]
    return spans_by_text


def _extract_candidates(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all long runs of credential characters and their byte offsets in the batch."""
    data, offsets = get_utf8_buffer(texts)
    in_alphabet = automata.BYTE_TO_SYMBOL[data] != automata.END_SYMBOL
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_alphabet[1:] != in_alphabet[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    long_runs = np.flatnonzero(np.diff(boundaries) >= MIN_CANDIDATE_LENGTH)
    candidate_indices = long_runs[in_alphabet[boundaries[long_runs]]]
    runs = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return runs.take(candidate_indices), boundaries[candidate_indices]


def _with_path_segments(
    tokens: pa.StringArray, starts: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Insert each candidate's long path segments after it, since URLs can embed keys there."""
    is_path = to_numpy_mask(pc.match_substring(tokens, "/"))
    paths = pc.split_pattern(tokens.filter(is_path), "/")
    segments = paths.flatten()
    counts = pc.list_value_length(paths).to_numpy()
    lengths = pc.binary_length(segments).to_numpy()
    segment_starts = lengths_to_offsets(lengths + 1)[:-1]
    segment_starts += np.repeat(
        starts[is_path] - segment_starts[lengths_to_offsets(counts)[:-1]], counts
    )
    is_long = lengths >= MIN_CANDIDATE_LENGTH
    starts = np.concatenate([starts, segment_starts[is_long]])
    order = np.argsort(starts, kind="stable")
    return (
        pa.concat_arrays([tokens, segments.filter(is_long)]).take(order),
        starts[order],
    )


def _extract_training_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's regex rule matches, then candidate bigram counts from its other texts."""
    schema = pa.schema(
        {"kind": pa.string(), "value": pa.string(), "cell": pa.int32(), "n": pa.int64()}
    )
    bigram_counts = np.zeros((automata.END_SYMBOL + 1) ** 2, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            spans_by_text, secrets = _find_base_spans(texts), []
            is_clean = np.array([not spans for spans in spans_by_text])
            bigram_counts += automata.count_bigrams(
                _extract_candidates(texts.filter(is_clean))[0]
            )
            for text_id in np.flatnonzero(~is_clean):
                text = texts[text_id].as_py()
                secrets += [
                    {"kind": kind, "value": text[start:end]}
                    for kind, start, end in spans_by_text[text_id]
                ]
            yield pa.RecordBatch.from_pylist(secrets, schema)
    bigram_rows = [
        {"cell": bigram_id, "n": bigram_counts[bigram_id]}
        for bigram_id in np.flatnonzero(bigram_counts).tolist()
    ]
    yield pa.RecordBatch.from_pylist(bigram_rows, schema)
