"""File and directory operations missing from the DataFrame API, for any Hadoop file system."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, creating the target's parent directories."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, source), _resolve_hadoop_path(
        spark, target
    )
    if not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
        raise OSError(f"could not move {source} to {target}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [child.rpartition("/")[2] for child in listing.splitlines()]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
