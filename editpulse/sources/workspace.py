"""Per-run scratch directories on storage shared by all executors."""

import tempfile
from functools import cache
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from editpulse.session import is_local
from editpulse.sources import storage

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's configured directory for intermediate data.

    Local sessions fall back to a temporary directory. On a cluster that would scatter files
    across the executors' local disks, so the setting is required there.
    """
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_dir()


@cache
def _local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='editpulse-')}"


class Workspace:
    """A unique scratch directory under the shared directory.

    Results are read from it lazily, so it outlives the job that created it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = f"{get_shared_dir(spark)}/editpulse/{label}-{uuid4().hex}"
        self._steps = count()
        self._saved: dict[DataFrame, str] = {}

    def path(self, name: str) -> str:
        """Return the path of `name` inside this workspace."""
        return f"{self.root}/{name}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and read it back, so it is computed once and survives executor loss."""
        path = self.path(f"step-{next(self._steps)}")
        df.write.parquet(path)
        saved_df = self.spark.read.schema(df.schema).parquet(path)
        self._saved[saved_df] = path
        return saved_df

    def discard(self, *saved_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by `save`. They must not be read again."""
        for df in saved_dfs:
            self.remove(self._saved.pop(df))

    def finish(self, result_df: DataFrame) -> DataFrame:
        """Materialize a job's final result and delete all intermediate results."""
        intermediate_dfs = list(self._saved)
        saved_df = self.save(result_df)
        self.discard(*intermediate_dfs)
        return saved_df

    def remove(self, path: str) -> None:
        """Delete a directory inside this workspace. Raises ValueError for any other path."""
        if not path.startswith(f"{self.root}/") or ".." in path[len(self.root) :].split(
            "/"
        ):
            raise ValueError(f"{path} was not made by this run")
        storage.remove(self.spark, path)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return `output_dir` if set, otherwise the root of a new workspace."""
    return output_dir or Workspace(spark, label).root
