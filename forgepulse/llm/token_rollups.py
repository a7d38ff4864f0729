"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.batches import apply_text_udf, sanitize_text
from forgepulse.llm.tokens import Tokenizer
from forgepulse.operators.ranking import first_per_key
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.workspace import broadcast_if_small, materialize

GROUP = ["tokenizer", "source", "lang"]
GROUP_FIELDS = "tokenizer string, source string, lang string"


class TokenRollup:
    """Maintains two tables under one path: per-document token counts and per-group totals.

    Each batch tokenises only its own documents. Their counts are added to the totals, and the
    previous counts of updated or deleted documents are subtracted.

    Batches must have increasing ids and a single writer. A batch is committed once its counts are
    stored. The totals are derived from the stored counts, so after a failure between the two writes
    they are recovered on the next call. Replaying the same or an older batch is a no-op.

    Null or empty text counts as a document with 0 tokens, and a null source or language forms its
    own group. Rows with a null ``doc_id`` cannot be updated and are ignored. Each batch is
    deduplicated by id, keeping the row with the most tokens. An empty batch is committed like any
    other, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counts = KeyedTable(
            spark,
            f"{path}/documents",
            f"doc_id bigint, {GROUP_FIELDS}, digest bigint, n_tokens bigint",
            ["doc_id", "tokenizer"],
        )
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"{GROUP_FIELDS}, n_docs bigint, n_tokens bigint",
            GROUP,
        )

    def apply(
        self,
        batch_id: int,
        tokenizer: Tokenizer,
        documents: DataFrame,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Upsert ``documents`` and delete the ids in ``deleted`` for one tokenizer.

        If an id appears in both, the upsert takes precedence. Unknown ids in ``deleted`` are
        ignored. Returns whether the batch was new.
        """
        if not self._is_new(batch_id):
            return False
        version = F.lit(tokenizer.version).alias("tokenizer")
        n_tokens = apply_text_udf(
            partial(_count_tokens, tokenizer=tokenizer), "bigint"
        ).alias("n_tokens")
        raw_counts = documents.where(F.col("doc_id").isNotNull()).select(
            "doc_id", version, "source", "lang", _content_hash(), n_tokens
        )
        counts = first_per_key(raw_counts, ["doc_id"], [F.desc("n_tokens"), "digest"])
        delete_keys = None
        if deleted is not None:
            counts = materialize(counts)
            delete_keys = (
                deleted.select("doc_id").dropna().subtract(counts.select("doc_id"))
            )
            delete_keys = delete_keys.select("doc_id", version)
        self._counts.upsert(counts, batch_id, replacing=delete_keys)
        self._catch_up()
        return True

    def sync(self, batch_id: int, tokenizer: Tokenizer, snapshot: DataFrame) -> bool:
        """Synchronise with a full corpus ``snapshot``, tokenising only new or changed rows."""
        if not self._is_new(batch_id):
            return False
        stored = self._counts.read().where(F.col("tokenizer") == tokenizer.version)
        stored = materialize(stored.select("doc_id", "digest"))
        incoming = materialize(snapshot.select("doc_id", _content_hash()))
        changed_ids = broadcast_if_small(incoming.subtract(stored).select("doc_id"))
        deleted = stored.join(incoming, "doc_id", "left_anti")
        return self.apply(
            batch_id,
            tokenizer,
            snapshot.join(changed_ids, "doc_id", "left_semi"),
            deleted,
        )

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens`` for every non-empty group."""
        groups = self._totals.read().where(F.col("n_docs") != 0)
        return groups.select("source", "lang", "tokenizer", "n_docs", "n_tokens")

    def _is_new(self, batch_id: int) -> bool:
        last_batch_id = self._catch_up()
        return last_batch_id is None or batch_id > last_batch_id

    def _catch_up(self) -> int | None:
        """Idempotently apply the last committed batch's deltas to the totals and return its id."""
        last_batch_id = self._counts.newest_version()
        if last_batch_id != self._totals.newest_version():
            token_delta = F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
            grouped_changes = self._counts.newest_changes().groupBy(*GROUP)
            self._totals.add(
                grouped_changes.agg(F.sum("sign").alias("n_docs"), token_delta),
                last_batch_id,
            )
        return last_batch_id


def _content_hash() -> Column:
    """Hash a document's text, source and language for change detection."""
    return F.xxhash64(sanitize_text(), F.to_json(F.struct("source", "lang"))).alias(
        "digest"
    )


def _count_tokens(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    return pa.array(np.diff(tokenizer.encode(texts)[1]))
