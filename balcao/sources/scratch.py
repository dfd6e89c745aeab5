"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# For tables that grow with the feeds: mostly ids, which Spark's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Local mode falls back to a temporary directory. Any other master must have one configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="balcao-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint_rows(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def stash(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back, giving the optimizer accurate size statistics.

    Iterative joins need this instead of `checkpoint_rows`. A checkpoint keeps the size estimate,
    which every join multiplies until it has millions of digits and planning outlasts execution.
    Pass `spark` to read back in another session: a stream's own session lacks adaptive execution.
    """
    path = new_scratch_dir(df.sparkSession, "stash")
    df.write.parquet(path, compression=codec)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
