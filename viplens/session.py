"""Session settings and the shared checkpoint folder."""

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time; the Spark UI stays off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state that outgrows memory is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "viplens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def share_package(spark: SparkSession) -> None:
    """Put this package's folder on the Python path of the tasks.

    On a cluster whose machines lack that folder, ship the package with the job.
    """
    folder = str(Path(__file__).resolve().parents[1])
    spark.sparkContext.environment.setdefault("PYTHONPATH", folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: `spark.checkpoint.dir`.

    On a cluster this must be set to shared storage when the session starts,
    or by `SparkContext.setCheckpointDir`. Only a local session without either
    gets a fresh private folder, which its later jobs use as well.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="viplens-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def settled(frame: DataFrame) -> DataFrame:
    """The frame stored in the shared checkpoint folder, so that it is computed once.

    Later steps read the stored rows, also after executors are lost.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()
