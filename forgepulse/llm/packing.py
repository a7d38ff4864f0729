"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of chunk lengths, at most ``capacity`` rows, is collected to the driver. It is
used to build one bin-packing plan for the whole corpus, which chunks are joined to by rank.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import (
    lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    apply_text_udf,
    records,
)
from forgepulse.llm.bin_plan import BinPattern, plan_bins
from forgepulse.llm.tokens import Tokenizer
from forgepulse.operators.ranking import add_row_numbers
from forgepulse.workspace import materialize

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
CHUNK_FIELDS = "piece int, start bigint, length bigint, ids_crc32 bigint"
PLACEMENT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Assign every document chunk to a position in a sequence of at most ``capacity`` tokens.

    Each document is the token ids of its ``text`` followed by ``end_id``. Only documents longer
    than ``capacity`` are split; the first chunk may be shorter and the rest are full length.
    Provably optimal groups of chunks are fixed first (Martello-Toth dominance), and the remaining
    chunks are placed by best-fit decreasing.

    Returns one row per chunk with ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    whether its sequence was fixed ``by_dominance``, and its ``ids`` if ``with_ids`` is set.

    A null or empty text becomes just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Chunks of equal length are placed in ``doc_id`` order. Empty input gives
    empty output, and other columns are ignored.
    """
    fields = CHUNK_FIELDS + ", ids array<int>" * with_ids
    chunk_texts = partial(
        _tokenize_and_chunk,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
        with_ids=with_ids,
    )
    tokenized_df = documents.select(
        "doc_id",
        apply_text_udf(chunk_texts, f"array<struct<{fields}>>").alias("pieces"),
    )
    chunks_df = materialize(tokenized_df.select("doc_id", F.inline("pieces")))

    plan = plan_bins(dict(chunks_df.groupBy("length").count().collect()), capacity)
    # Small enough to broadcast: at most a few patterns per size, each with fewer than
    # sqrt(2 * capacity) distinct sizes.
    schema = pa.schema(
        {**dict.fromkeys(PLACEMENT_COLUMNS, pa.int64()), "by_dominance": pa.bool_()}
    )
    placements_df = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_seats(plan)), schema)
    )

    ranked_df = add_row_numbers(
        chunks_df, ["length", "doc_id", "piece", "ids_crc32"], "rank"
    )
    join_condition = F.expr("length = size AND rank >= first_rank AND rank < end_rank")
    return ranked_df.join(F.broadcast(placements_df), join_condition).select(
        *("doc_id", "piece", "start", "length", "ids_crc32"),
        F.expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
        "by_dominance",
        *["ids"] * with_ids,
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Build ``sequence_id, input_ids, doc_ids, offsets`` from chunks packed using ``with_ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("input_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_chunk(
    texts: pa.Array, tokenizer: Tokenizer, capacity: int, end_id: int, with_ids: bool
) -> pa.ListArray:
    """Tokenise each text, append ``end_id``, and split into chunks of up to ``capacity`` tokens."""
    token_ids, offsets = tokenizer.encode(texts)
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    n_extra_chunks, remainders = np.divmod(np.diff(offsets), capacity)
    text_ids = lengths_to_segment_ids(n_extra_chunks + 1)
    first_chunk = lengths_to_offsets(n_extra_chunks + 1)
    chunk_indices = np.arange(len(text_ids)) - first_chunk[text_ids]
    lengths = np.where(chunk_indices == 0, remainders[text_ids] + 1, capacity)
    chunk_offsets = lengths_to_offsets(lengths)
    columns = {
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_offsets[:-1] - chunk_offsets[first_chunk[text_ids]],
        "length": lengths,
        "ids_crc32": np.array(
            [zlib.crc32(chunk) for chunk in np.split(token_ids, chunk_offsets[1:-1])]
        ),
    }
    if with_ids:
        columns["ids"] = lists(token_ids.astype(np.int32), lengths)
    return lists(records(**columns), n_extra_chunks + 1)


def _seats(plan: Sequence[BinPattern]) -> Iterator[dict]:
    """Yield one placement row per pattern run, with the range of length-ranked chunks it holds."""
    counts_by_size = Counter()
    for pattern in plan:
        counts_by_size.update(
            {size: copies * pattern.bins for size, copies in pattern.runs}
        )
    sizes = sorted(counts_by_size)
    next_rank = dict(
        zip(
            sizes,
            (lengths_to_offsets([counts_by_size[size] for size in sizes]) + 1).tolist(),
        )
    )
    sequence_id = 0
    for pattern in plan:
        offset = 0
        for size, copies in pattern.runs:
            first_rank, next_rank[size] = (
                next_rank[size],
                next_rank[size] + copies * pattern.bins,
            )
            placement = dict(
                zip(
                    PLACEMENT_COLUMNS,
                    (size, first_rank, next_rank[size], copies, sequence_id, offset),
                )
            )
            yield {**placement, "by_dominance": pattern.is_dominant}
            offset += size * copies
        sequence_id += pattern.bins
