"""Read input tables, each stored as ``NAME.parquet`` (file or directory) in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from forgepulse import filesystem

SCHEMAS = {
    "observations": """
        seq bigint, observed_at timestamp, poll_id bigint, query_language string,
        full_name string, language string, stars bigint, pushed_at timestamp, description string
    """,
    "search_pages": "poll_id bigint, observed_at timestamp, query_language string, body string",
    "wire_lines": "line_id bigint, received_at timestamp, value string",
    "result_posts": "post_id bigint, posted_at timestamp, result_name string, payload string",
    "dashboard_loads": "load_id bigint, loaded_at timestamp",
    "tracked_languages": "language string, query_language string, label string",
}
# Limits the input size of each micro-batch when processing a backlog.
BYTES_PER_TRIGGER = 64 * 2**30
# By default Spark silently skips a moved or restored file that is a week older than the newest.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def build_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that limits micro-batches by ``max_files`` if set, else by size."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.option("maxFilesPerTrigger", max_files)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file stream source only accepts directories and glob patterns.
        path = f"{data_dir}/{{{name}.parquet}}"
    return build_stream_reader(spark, max_files).schema(SCHEMAS[name]).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that lets Catalyst prune the joins and unions that use it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)
