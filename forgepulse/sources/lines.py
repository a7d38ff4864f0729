"""Read and parse the text feed: one unquoted ``language,stars,description`` line per record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import filesystem
from forgepulse.sources.tables import build_stream_reader, stream_table

# Matches the language field and a star count of at most 18 digits, which always fits a bigint.
LINE_PREFIX_PATTERN = "^[^,]*,[+-]?[0-9]{1,18}"


def read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read a directory of text files as ``received_at, value``.

    ``received_at`` is the file's modification time. LF, CR and CRLF are all line terminators.
    """
    reader = build_stream_reader(spark, max_files) if streaming else spark.read
    lines = reader.option("recursiveFileLookup", "true").text(path)
    return lines.select(
        F.col("_metadata.file_modification_time").alias("received_at"), "value"
    )


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the line feed from a data directory's ``wire_lines`` table or from raw text files."""
    if any(
        name.endswith(".parquet") for name in filesystem.child_names(spark, directory)
    ):
        return stream_table(spark, directory, "wire_lines")
    return read_lines(spark, directory, streaming=True)


def encode_lines(records: DataFrame) -> DataFrame:
    """Replace the three fields of cleaned records with a comma-separated ``value`` column."""
    fields = ("language", "stars", "description")
    return records.withColumn("value", F.concat_ws(",", *fields)).drop(*fields)


def is_valid_line() -> Column:
    """Check that ``value`` has all three fields and an integer star count."""
    return F.col("value").rlike(LINE_PREFIX_PATTERN + ",")


def _extract_field(position: int) -> Column:
    """Extract the field at a 1-based position, which must exist. Unused fields are never parsed."""
    return F.substring_index(F.substring_index("value", ",", position), ",", -1)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``language, stars, description, is_valid`` to every line; malformed fields are null.

    Whitespace is not trimmed, quotes are treated as literals and fields after the third are ignored.
    """
    value = F.col("value")
    return lines.withColumns(
        {
            "language": _extract_field(1),
            "stars": F.when(
                value.rlike(LINE_PREFIX_PATTERN + r"(,|\z)"),
                _extract_field(2).try_cast("bigint"),
            ),
            "description": F.when(value.like("%,%,%"), _extract_field(3)),
            "is_valid": is_valid_line(),
        }
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with ``value`` parsed into ``language, stars, description``."""
    stars = _extract_field(2).try_cast("bigint")
    fields = {
        "language": _extract_field(1),
        "stars": stars,
        "description": _extract_field(3),
    }
    return lines.where(is_valid_line()).withColumns(fields).drop("value")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged."""
    return lines.where(~is_valid_line())
