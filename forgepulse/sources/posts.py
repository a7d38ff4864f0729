"""Parse results posted to the dashboard, which are JSON objects of parallel arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.config import RESULTS, ResultFormat
from forgepulse.functions.documents import parse_json_object, with_column_evaluated_once


def _array_fields_ddl(element_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{key}` array<{element_type}>" for key, element_type in element_types.items()
    )


def _parse_payload(result: ResultFormat) -> Column:
    """Parse a payload with its result's schema and normalize it to a struct common to all results."""
    element_types = {result.label_key: "string", result.value_key: result.value_type}
    if result.time_key:
        element_types[result.time_key] = "string"

    def normalize_if_valid(document: Column) -> Column:
        labels = document[result.label_key]
        values = document[result.value_key]
        is_valid = (
            (F.size(labels) > 0)
            & (F.size(labels) == F.size(values))
            & F.forall(labels, F.isnotnull)
            & F.forall(values, F.isnotnull)
        )
        counts = values if result.value_type == "bigint" else F.lit(None)
        time_labels = document[result.time_key] if result.time_key else F.lit(None)
        arrays = F.struct(
            labels.alias("labels"),
            values.cast("array<double>").alias("values"),
            counts.cast("array<bigint>").alias("counts"),
            time_labels.cast("array<string>").alias("time_labels"),
        )
        return F.when(is_valid, arrays)

    return F.transform(
        F.array(parse_json_object("payload", _array_fields_ddl(element_types))),
        normalize_if_valid,
    )[0]


def parse_valid_posts(
    posts: DataFrame, results: Sequence[ResultFormat] = RESULTS
) -> DataFrame:
    """Return posts of ``results`` whose labels and values are non-empty, equal-length and null-free.

    Adds the arrays ``labels``, ``values`` (doubles), ``counts`` (the same values as exact
    integers, if the result holds counts) and ``time_labels`` (if the result has them).
    """
    result_name = F.col("result_name")
    arrays = F.coalesce(
        *(F.when(result_name == r.name, _parse_payload(r)) for r in results)
    )
    parsed = with_column_evaluated_once(
        posts.where(result_name.isin([r.name for r in results])), "arrays", arrays
    )
    return parsed.where(F.col("arrays").isNotNull()).select(*posts.columns, "arrays.*")


def get_value_for_label(label: Column | str, values_col: str = "values") -> Column:
    """Return the value of a valid post's first entry matching ``label``, or null if none does."""
    position = F.array_position("labels", label)
    return F.get(values_col, (position - 1).cast("int"))


def unpack_posts(posts: DataFrame) -> DataFrame:
    """Explode valid posts into one row per entry."""
    entries = parse_valid_posts(posts).select(
        "post_id",
        "result_name",
        "posted_at",
        F.posexplode(
            F.arrays_zip(
                "labels", "values", F.coalesce("time_labels", F.array()).alias("times")
            )
        ).alias("index", "entry"),
    )
    return entries.where(F.col("entry.labels").isNotNull()).select(
        "post_id",
        (F.col("index") + 1).cast("bigint").alias("position"),
        "result_name",
        "posted_at",
        F.col("entry.labels").alias("label"),
        F.col("entry.values").alias("value"),
        F.col("entry.times").alias("time_label"),
    )


def from_column_json(
    documents: DataFrame, element_types: Mapping[str, str]
) -> DataFrame:
    """Convert a column-oriented JSON ``payload`` of the form ``{column: [values]}`` to rows.

    ``element_types`` maps column names to their element types. Short or missing arrays are padded
    with nulls, ``position`` is 1-based, and an unparseable payload yields no rows.
    """
    passthrough_cols = [name for name in documents.columns if name != "payload"]
    parsed = with_column_evaluated_once(
        documents,
        "document",
        parse_json_object("payload", _array_fields_ddl(element_types)),
    )
    arrays = [
        F.coalesce(F.col("document")[key], F.array()).alias(key)
        for key in element_types
    ]
    exploded = parsed.select(
        *passthrough_cols, F.posexplode(F.arrays_zip(*arrays)).alias("index", "row")
    )
    return exploded.select(
        *passthrough_cols,
        (F.col("index") + 1).cast("bigint").alias("position"),
        "row.*",
    )
