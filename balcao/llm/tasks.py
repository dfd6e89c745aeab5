"""Helpers for running this package's Python code on Spark executors in small Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from balcao.sources.folder import Folder
from balcao.sources.scratch import new_scratch_dir

# A task's working memory is tens of times its batch size, and is allocated outside the JVM heap.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "balcao-tasks.zip"
_PACKAGE_ROOT = Path(__file__).resolve().parents[1]
_ARCHIVE_UPLOAD_LOCK = threading.Lock()


def prepare(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    sc = spark.sparkContext
    with _ARCHIVE_UPLOAD_LOCK:
        # If the package is not a directory, it came from an archive that Spark already distributed.
        if _PACKAGE_ROOT.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            staging_dir = Folder(spark, new_scratch_dir(spark, "library"))
            staging_dir.create(_ARCHIVE_NAME, _zip_package())
            sc.addPyFile(staging_dir.uri_of(_ARCHIVE_NAME))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF.

    The UDF is marked non-deterministic only to stop the optimizer from inlining it into downstream
    filters, which would evaluate it twice.
    """
    prepare(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(apply, return_type).asNondeterministic()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(_PACKAGE_ROOT.rglob("*.py")):
            archive.writestr(
                path.relative_to(_PACKAGE_ROOT.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
