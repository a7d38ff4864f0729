"""Per-document word shingle sets, ordered by corpus-wide document frequency.

Nearly all shingles occur once, and one row per shingle would be several times larger than the text.
Documents are therefore hash-partitioned into blocks of a few megabytes. Each block pre-aggregates
its shingle counts and packs them by hash range. The counts are summed per range, and only those of
shared shingles are shuffled back. Even a very frequent shingle costs just one entry per block.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import (
    ROW_OVERHEAD_BYTES,
    lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    configure_workers,
    sanitize_text,
)
from forgepulse.llm.words import hash_strings, split_words, hash_word_windows
from forgepulse.workspace import store

BLOCK_BYTES = 4 * 2**20
SHINGLE_SET_SCHEMA = """
    doc_id bigint, size bigint, set_key binary, group_key binary, n_prefix int, shared array<bigint>
"""


def shingle(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    n_words = words.count()
    # Zero-pad non-empty texts shorter than the shingle width so that they yield one shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = hash_strings(words.vocabulary)[words.codes]
    hashes = np.insert(hashes, np.repeat(np.cumsum(n_words), padding), 0)
    row_ids = lengths_to_segment_ids(n_words + padding)
    starts, shingles = hash_word_windows(hashes, row_ids, width)
    row_ids = row_ids[starts]
    for start, end in pairwise(lengths_to_offsets(np.bincount(row_ids)).tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (row_ids[1:] != row_ids[:-1])
    return shingles[is_first], np.bincount(row_ids[is_first], minlength=len(texts))


def build_shingle_sets(
    documents: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build and store one row per input row, with its ``doc_id`` and shingle set ``size``.

    Two sets can reach ``threshold`` only if their prefixes, the rarest ``size - ceil(threshold *
    size) + 1`` shingles, overlap. A document with no shared shingle in its prefix cannot match and
    has no values in the other columns. The remaining candidates get:

    - ``shared``: the shingles that also occur in other documents, rarest first, of which the first
      ``n_prefix`` are in the prefix;
    - ``set_key``, a hash of the whole set, and ``group_key``, a hash of its size and prefix.
    """
    spark = documents.sparkSession
    configure_workers(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    total_bytes = (
        texts.select(
            F.sum(F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    # Shingles are counted by their hash range plus the next 32 bits. A collision overestimates the
    # frequency of both shingles, which changes their order but never drops a matching pair.
    dropped_bits = np.uint64(33 - n_blocks.bit_length())

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles, _ = shingle(block["text"].combine_chunks(), width)
        return _partition_by_hash_range(
            block["block"][0].as_py(), shingles >> dropped_bits
        )

    def build_block_sets(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingles, sizes = shingle(block["text"].combine_chunks(), width)
        frequencies = _lookup_document_frequencies(
            shingles >> dropped_bits, shared_counts
        )
        return _build_set_table(
            block["doc_id"], shingles, sizes, frequencies, threshold
        )

    partition_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    blocks = texts.withColumn("block", F.pmod(partition_hash, n_blocks)).repartition(
        "block"
    )
    counts_schema = "block bigint, range bigint, tails array<int>, counts array<int>"
    block_counts = blocks.groupBy("block").applyInArrow(
        count_block_shingles, counts_schema
    )
    shared_counts = block_counts.groupBy("range").applyInArrow(
        _count_shared_keys, counts_schema
    )
    sets = (
        blocks.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(build_block_sets, SHINGLE_SET_SCHEMA)
    )
    return store(sets, "shingle-sets")


def _partition_by_hash_range(block_id: int, keys: np.ndarray) -> pa.Table:
    """Return one row per hash range with the block's distinct keys and their counts."""
    keys, counts = np.unique(keys, return_counts=True)
    ranges, lengths = np.unique(keys >> np.uint64(32), return_counts=True)
    return pa.table(
        {
            "block": np.full(len(ranges), block_id),
            "range": ranges.astype(np.int64),
            "tails": lists(keys.astype(np.uint32).view(np.int32), lengths),
            "counts": lists(counts.astype(np.int32), lengths),
        }
    )


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _count_shared_keys(questions: pa.Table) -> pa.Table:
    """Sum the per-block counts of one hash range, keeping only keys that occur more than once."""
    _, key_ids = np.unique(
        _flatten_list_column(questions, "tails"), return_inverse=True
    )
    totals = np.minimum(
        np.bincount(key_ids, _flatten_list_column(questions, "counts")), 2**31 - 1
    )[key_ids]
    is_shared = totals > 1
    row_ids = lengths_to_segment_ids(
        pc.list_value_length(questions["tails"]).to_numpy()
    )
    lengths = np.bincount(row_ids[is_shared], minlength=len(questions))
    shared_counts = {
        "block": questions["block"],
        "range": questions["range"],
        "tails": lists(_flatten_list_column(questions, "tails")[is_shared], lengths),
        "counts": lists(totals[is_shared].astype(np.int32), lengths),
    }
    return pa.table(shared_counts).filter(lengths > 0)


def _lookup_document_frequencies(
    keys: np.ndarray, shared_counts: pa.Table
) -> np.ndarray:
    """Look up each key's document frequency in ``shared_counts``, defaulting to 1."""
    if not len(shared_counts):
        return np.ones(len(keys), np.int32)
    shared_counts = shared_counts.sort_by("range")
    ranges = np.repeat(
        shared_counts["range"].to_numpy(), pc.list_value_length(shared_counts["tails"])
    )
    shared_keys = ranges.astype(np.uint64) << np.uint64(32) | _flatten_list_column(
        shared_counts, "tails"
    ).view(np.uint32)
    indices = np.minimum(shared_keys.searchsorted(keys), len(shared_keys) - 1)
    return np.where(
        shared_keys[indices] == keys,
        _flatten_list_column(shared_counts, "counts")[indices],
        1,
    )


def _build_set_table(
    doc_ids: pa.ChunkedArray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    n_shared = np.bincount(
        lengths_to_segment_ids(sizes)[frequencies > 1], minlength=len(sizes)
    )
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_prefix = n_shared - min_overlap + 1
    is_candidate = (sizes > 0) & (n_prefix > 0)
    offsets = lengths_to_offsets(sizes)
    shared_arrays = [np.zeros(0, np.uint64)]
    set_keys = [None] * len(sizes)
    group_keys = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate).tolist():
        row_slice = slice(offsets[row], offsets[row + 1])
        shared = shingles[row_slice][
            np.argsort(frequencies[row_slice], kind="stable")[-n_shared[row] :]
        ]
        set_keys[row] = xxhash.xxh3_128_digest(shingles[row_slice])
        group_keys[row] = xxhash.xxh3_128_digest(
            shared[: n_prefix[row]], int(sizes[row])
        )
        shared_arrays.append(shared)
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "group_key": pa.array(group_keys, pa.binary()),
            "n_prefix": pa.array(n_prefix.astype(np.int32), mask=~is_candidate),
            "shared": lists(
                np.concatenate(shared_arrays).view(np.int64), n_shared * is_candidate
            ),
        }
    )
