"""Strict parsing of JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse ``fields`` from ``text``, returning null unless it is exactly one valid JSON object.

    Plain ``from_json`` ignores trailing content after the first value and returns a struct of
    nulls for malformed input. Parsing ``[text, sentinel]`` detects both cases in a single pass:
    the sentinel is the second element only if exactly one complete value precedes it. The
    sentinel contains a hash of the text, so the input cannot spoof it.
    """
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_end_of_text":"'), digest, F.lit('"}]')
    )
    values = F.from_json(
        wrapped, f"array<struct<{fields}, _end_of_text string>>", STRICT_JSON_OPTIONS
    )

    def unwrap(parsed: Column) -> Column:
        is_complete = (F.size(parsed) == 2) & (
            F.get(parsed, 1).getField("_end_of_text") == digest
        )
        return F.when(is_complete, F.get(parsed, 0).dropFields("_end_of_text"))

    return F.transform(F.array(values), unwrap)[0]


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a plain projection into every filter that references it, but does not inline
    a generator's output.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))
