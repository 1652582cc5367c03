"""Small file-system steps that DataFrame readers and writers do not offer."""

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list:
    """Paths that match a glob pattern, in order; none if its folder is missing."""
    fs, path = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step that readers see whole or not at all."""
    fs, marker = _file_system(spark, path)
    if not fs.createNewFile(marker):
        raise FileExistsError(path)
