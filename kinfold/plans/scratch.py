"""Scratch space in the shared directory configured by `spark.checkpoint.dir`."""

import atexit
import re
import shutil
import tempfile

from pyspark.sql import SparkSession

from kinfold.errors import KinfoldError
from kinfold.folders import ManagedTempDir


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session falls back to a temporary one, deleted on exit."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise KinfoldError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="kinfold-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if checkpoint_dir is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


class ScratchFolder(ManagedTempDir):
    """A new directory under this application's subdirectory of the shared root."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark,
            f"{get_shared_root(spark)}/kinfold-{spark.sparkContext.applicationId}",
            f"{prefix}-",
        )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path under the shared root."""
    return ScratchFolder(spark, prefix).path
