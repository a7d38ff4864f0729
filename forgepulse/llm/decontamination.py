"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Both sides are canonicalised into templates, and windows of template words are joined on their
hash. A match counts if its slots are substituted consistently: each value in the item maps to a
single value in the document throughout. Windows of the literal words are joined as well, to catch
copies with different casing and passages that consist entirely of slots.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.batches import lists, lengths_to_offsets, apply_text_udf, records
from forgepulse.llm.templates import NAME_PLACEHOLDER_HASH, Templates, canonicalise
from forgepulse.llm.words import HASH_MULTIPLIER, hash_word_windows
from forgepulse.workspace import broadcast_if_small, materialize

WINDOWS_SCHEMA = """
    array<struct<
        key bigint, place int, n_words int,
        words array<bigint>, is_slot array<boolean>, is_name array<boolean>
    >>
"""
MAX_PREFILTER_BITS = 28
PAIR_KEYS = ("doc_id", "item_id", "item_text", "n_words")
OCCURRENCE_KEYS = (*PAIR_KEYS, "occurrence")
# Match levels, strictest first. Each accepts more windows and is evaluated separately, so a loose
# match never invalidates a strict one.
PLAIN, HALF_FIXED, ANY_TEMPLATE = range(3)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that determine whether a document contains a benchmark item.

    Matching windows of ``window`` words must cover ``min_share`` of the item or ``min_words`` of
    its words. An item shorter than ``window`` forms a single window, and one with fewer than
    ``shortest_item`` words is ignored as too unspecific. Windows belong to the same occurrence as
    long as insertions and deletions shift them by at most ``max_drift`` words.
    ``min_consistency`` is the fraction of slot values that must map one-to-one. Each shift is
    evaluated both alone and merged with its neighbours, and a long enough literal match counts
    regardless of the surrounding slot values.

    Slots alone cannot identify an item, so an occurrence must contain at least half a window of
    unchanged item words. If it covers the whole item, substituted numbers and units also count.
    Substituted names never count, because any capitalised word is treated as a name.
    """

    window: int = 8
    min_share: float = 0.5
    min_words: int = 13
    shortest_item: int = 5
    max_drift: int = 4
    min_consistency: float = 0.8


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Find every occurrence of a ``benchmark`` item (``item_id, text``) in ``documents``.

    Returns ``doc_id, item_id``, the document's word span ``first_word`` to ``end_word``
    (exclusive), the item's ``matched_words`` and their fraction ``coverage``, and
    ``changed_slots``, the number of substituted values. Case and punctuation are ignored.
    """
    items = benchmark.select("item_id", "text").distinct()
    windows = apply_text_udf(
        partial(_extract_item_windows, rule=rule), WINDOWS_SCHEMA
    ).alias("windows")
    items = items.select("item_id", F.xxhash64("text").alias("item_text"), windows)
    item_windows = materialize(
        items.select("item_id", "item_text", F.inline("windows"))
    )
    n_windows, widths = item_windows.select(
        F.count("*"), F.collect_set(F.size("words"))
    ).first()

    extract_windows = partial(
        _extract_document_windows,
        widths=widths,
        sieve=_build_prefilter_bitmap(item_windows, n_windows),
    )
    windowed_docs = documents.select(
        "doc_id", apply_text_udf(extract_windows, WINDOWS_SCHEMA).alias("windows")
    )
    doc_windows = windowed_docs.select("doc_id", F.inline("windows")).select(
        "doc_id",
        "key",
        F.col("place").alias("doc_place"),
        F.col("words").alias("doc_words"),
    )
    matches = doc_windows.join(broadcast_if_small(item_windows), "key").where(
        F.col("doc_id").isNotNull()
    )
    return _select_best_alignments(matches, rule)


def flag_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count ``n_items``.

    ``item_id``, ``coverage`` and ``changed_slots`` describe the occurrence with the highest
    coverage, with ties broken by fewer changes and then the lower id. They are null, 0 and 0 for
    a clean document.

    Null and empty texts never match, on either side. Duplicate items count once. Rows with the
    same ``doc_id`` get the same result, and rows with a null id are never flagged. An empty
    benchmark flags nothing, empty input returns no rows, and other columns are ignored.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("lack"), "changed_slots", "item_id")
    )
    occurrences = find_contamination(documents, benchmark, rule).groupBy(
        "doc_id", "item_id"
    )
    per_item = occurrences.agg(best_match.alias("best")).groupBy("doc_id")
    per_doc = per_item.agg(F.count("*").alias("n_items"), F.min("best").alias("best"))
    return (
        documents.select("doc_id")
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.lack"), F.lit(0.0)).alias("coverage"),
            F.coalesce("best.changed_slots", F.lit(0)).alias("changed_slots"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the rows that ``flag_documents`` would not flag, unchanged."""
    contaminated_ids = (
        find_contamination(documents, benchmark, rule).select("doc_id").distinct()
    )
    contaminated_ids = broadcast_if_small(contaminated_ids).alias("leaked")
    join_condition = F.col("document.doc_id") == F.col("leaked.doc_id")
    return documents.alias("document").join(
        contaminated_ids, join_condition, "left_anti"
    )


def _build_prefilter_bitmap(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a bitmap of at most 32 MiB, indexed by the leading bits of the item window keys.

    It filters out nearly all non-matching corpus windows before they become rows. False positives
    are dropped by the join.
    """
    n_bits = min(n_windows.bit_length() + 12, MAX_PREFILTER_BITS)
    bit_indices = item_windows.select(
        F.shiftrightunsigned("key", 64 - n_bits).cast("int").alias("spot")
    )
    masks = bit_indices.groupBy(F.shiftright("spot", 6).alias("word"))
    masks = masks.agg(
        F.expr("bit_or(shiftleft(1L, spot % 64))").alias("mask")
    ).toArrow()
    bitmap = np.zeros(2**n_bits // 64, "<i8")
    bitmap[masks["word"].to_numpy()] = masks["mask"].to_numpy()
    return bitmap.view(np.uint8)


def _extract_item_windows(texts: pa.Array, rule: ContaminationRule) -> pa.ListArray:
    """Extract all literal and template windows of the benchmark items."""
    templates, window_groups = canonicalise(texts), []
    n_words = np.bincount(templates.owners, minlength=len(texts))
    for width in range(min(rule.shortest_item, rule.window), rule.window + 1):
        for starts, keys in _iter_window_keys(templates, width):
            is_item_width = (
                np.minimum(n_words[templates.owners[starts]], rule.window) == width
            )
            window_groups.append((starts[is_item_width], keys[is_item_width], width))
    return _build_window_lists(templates, window_groups, len(texts))


def _extract_document_windows(
    texts: pa.Array, widths: Sequence[int], sieve: np.ndarray
) -> pa.ListArray:
    """Extract the literal and template windows that pass the prefilter bitmap ``sieve``."""
    templates, window_groups = canonicalise(texts), []
    shift_bits = np.uint64(65 - (8 * len(sieve)).bit_length())
    for width in widths:
        for starts, keys in _iter_window_keys(templates, width):
            bit_idx = (keys >> shift_bits).view(np.int64)
            byte_hits = np.flatnonzero(sieve.take(bit_idx >> 3))
            hits = byte_hits[
                sieve[bit_idx[byte_hits] >> 3] >> (bit_idx[byte_hits] & 7) & 1 == 1
            ]
            window_groups.append((starts[hits], keys[hits], width))
    return _build_window_lists(templates, window_groups, len(texts))


def _iter_window_keys(
    templates: Templates, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and keys of the literal windows, then of the template windows.

    A window containing only slots would match throughout any numeric table. Its key is therefore
    anchored to the nearest fixed word in the same text, once on the left and once on the right.
    """
    text_ids = templates.owners
    yield hash_word_windows(templates.values, text_ids, width)
    starts, keys = hash_word_windows(templates.forms, text_ids, width)
    is_fixed = templates.forms == templates.values
    fixed_idx = np.flatnonzero(is_fixed)
    n_fixed_before = lengths_to_offsets(is_fixed)
    is_all_slots = (n_fixed_before[width:] == n_fixed_before[:-width])[starts]
    yield starts[~is_all_slots], keys[~is_all_slots]

    starts = starts[is_all_slots]
    keys = keys[is_all_slots]
    for nearest in (n_fixed_before[starts] - 1, n_fixed_before[starts]):
        valid_idx = np.flatnonzero((nearest >= 0) & (nearest < len(fixed_idx)))
        valid_idx = valid_idx[
            text_ids[fixed_idx[nearest[valid_idx]]] == text_ids[starts[valid_idx]]
        ]
        anchors = fixed_idx[nearest[valid_idx]]
        distances = (anchors - starts[valid_idx]).view(np.uint64)
        anchored_keys = (keys[valid_idx] + templates.forms[anchors]) * HASH_MULTIPLIER
        yield starts[valid_idx], (anchored_keys + distances) * HASH_MULTIPLIER


def _build_window_lists(
    templates: Templates,
    window_groups: Sequence[tuple[np.ndarray, np.ndarray, int]],
    n_texts: int,
) -> pa.ListArray:
    """Convert ``(starts, keys, width)`` tuples to one deduplicated window list per text.

    The result conforms to ``WINDOWS_SCHEMA``.
    """
    rows = [np.zeros((0, 3), np.int64)]
    for starts, keys, width in window_groups:
        rows.append(
            np.column_stack([starts, keys.view(np.int64), np.full(len(starts), width)])
        )
    starts, keys, widths = np.unique(np.concatenate(rows), axis=0).T
    word_idx = np.arange(widths.sum()) + np.repeat(
        starts - lengths_to_offsets(widths)[:-1], widths
    )
    text_ids = templates.owners[starts]
    n_words = np.bincount(templates.owners, minlength=n_texts)
    windows = records(
        key=np.ascontiguousarray(keys),
        place=(starts - lengths_to_offsets(n_words)[text_ids]).astype(np.int32),
        n_words=n_words[text_ids].astype(np.int32),
        words=lists(templates.values[word_idx].view(np.int64), widths),
        is_slot=lists(templates.values[word_idx] != templates.forms[word_idx], widths),
        is_name=lists(templates.forms[word_idx] == NAME_PLACEHOLDER_HASH, widths),
    )
    return lists(windows, np.bincount(text_ids, minlength=n_texts))


def _select_best_alignments(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Select the highest-coverage alignment that satisfies ``rule`` for each occurrence."""
    slot_mapping = F.when(F.col("is_slot"), F.struct("words", "doc_words"))
    is_unchanged = F.col("words") == F.col("doc_words")
    alignments = _build_candidate_alignments(_align_words(matches, rule)).groupBy(
        *OCCURRENCE_KEYS, "level", "reading"
    )
    alignments = alignments.agg(
        F.min("doc_place").alias("first_word"),
        F.max(F.col("doc_place") + 1).alias("end_word"),
        F.count("*").cast("int").alias("matched_words"),
        F.count_if(is_unchanged).alias("kept_words"),
        F.count_if(is_unchanged | ~F.col("is_name")).alias("telling_words"),
        F.collect_set(slot_mapping).alias("fillings"),
    )
    n_one_to_one = F.least(
        *(F.size(F.array_distinct(f"fillings.{s}")) for s in ("words", "doc_words"))
    )
    coverage = F.col("matched_words") / F.col("n_words")
    is_long_enough = (coverage >= rule.min_share) | (
        F.col("matched_words") >= rule.min_words
    )
    changed_slots = F.filter(
        "fillings", lambda mapping: mapping["words"] != mapping["doc_words"]
    )
    is_consistent = n_one_to_one >= rule.min_consistency * F.size("fillings")
    n_informative = F.when(coverage == 1, F.col("telling_words")).otherwise(
        F.col("kept_words")
    )
    is_specific = 2 * n_informative >= F.least("n_words", F.lit(rule.window))
    metrics = F.struct(
        *("first_word", "end_word", "matched_words"),
        coverage.alias("coverage"),
        F.size(changed_slots).alias("changed_slots"),
    )
    best_match = F.min_by(
        metrics, F.struct(-coverage, F.size(changed_slots), "first_word", "end_word")
    )
    accepted = alignments.where(is_long_enough & is_consistent & is_specific).groupBy(
        *OCCURRENCE_KEYS
    )
    return accepted.agg(best_match.alias("fullest")).select(
        "doc_id", "item_id", "fullest.*"
    )


def _align_words(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Explode matches into item-document word pairs, once per ``level`` that accepts the window.

    Windows with similar shifts are assigned to the same ``occurrence``.
    """
    shift = F.col("doc_place") - F.col("place")
    by_shift = Window.partitionBy(*PAIR_KEYS).orderBy(shift)
    is_new_occurrence = (shift - F.lag(shift).over(by_shift) > rule.max_drift).alias(
        "is_new"
    )
    numbered = matches.repartition("doc_id").select("*", is_new_occurrence)
    numbered = numbered.withColumn("occurrence", F.count_if("is_new").over(by_shift))

    level = (
        F.when(F.col("words") == F.col("doc_words"), PLAIN)
        .when(
            2 * F.size(F.array_remove("is_slot", True)) >= F.size("words"), HALF_FIXED
        )
        .otherwise(ANY_TEMPLATE)
    )
    word_pairs = F.posexplode(F.arrays_zip("words", "doc_words", "is_slot", "is_name"))
    words = numbered.withColumns({"shift": shift, "level": level})
    words = words.select(
        *OCCURRENCE_KEYS, "shift", "level", "place", word_pairs.alias("step", "word")
    )
    words = words.withColumn("place", F.col("place") + F.col("step"))
    words = words.groupBy(*OCCURRENCE_KEYS, "shift", "place", "word").agg(
        F.min("level").alias("level")
    )
    return words.select(
        *(*OCCURRENCE_KEYS, "shift", "place", "word.*"),
        (F.col("place") + F.col("shift")).alias("doc_place"),
        F.explode(F.sequence("level", F.lit(ANY_TEMPLATE))).alias("level"),
    )


def _build_candidate_alignments(words: DataFrame) -> DataFrame:
    """Build one candidate alignment per shift, plus one that merges all shifts.

    The ``reading`` column holds the shift, or null for the merged alignment.

    An item with a repeating template also matches its own copy one period to either side. The
    merged alignment therefore uses each word of either text once, at the shift with the most
    matches. Ties go to the shift that best centres the item on the passage.
    """
    group_keys = [*OCCURRENCE_KEYS, "level"]
    by_group = Window.partitionBy(*group_keys)
    doc_bounds_sum, item_bounds_sum = (
        F.min(p).over(by_group) + F.max(p).over(by_group)
        for p in ("doc_place", "place")
    )
    words = words.select(
        "*",
        F.count("*").over(Window.partitionBy(*group_keys, "shift")).alias("support"),
        F.abs(2 * F.col("shift") - (doc_bounds_sum - item_bounds_sum)).alias(
            "off_centre"
        ),
        F.lit(True).alias("is_merged"),
    )
    for position_col in ("doc_place", "place"):
        by_position = Window.partitionBy(*group_keys, position_col)
        by_position = by_position.orderBy(
            F.desc("is_merged"), F.desc("support"), "off_centre", "shift"
        )
        is_best = F.row_number().over(by_position) == 1
        words = words.withColumn("is_merged", F.col("is_merged") & is_best)
    alignment_ids = F.when(F.col("is_merged"), F.array("shift", F.lit(None))).otherwise(
        F.array("shift")
    )
    return words.withColumn("reading", F.explode(alignment_ids))
