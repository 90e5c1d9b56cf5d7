"""Distribute this package to executors where it is not installed or provided via `--py-files`."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from importlib.util import find_spec
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from editpulse.sources import storage
from editpulse.sources.workspace import Workspace

_PACKAGE = __name__.partition(".")[0]
_SUPPLIED: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ensure that tasks can import the package, checking once per application."""
    context = spark.sparkContext
    if context not in _SUPPLIED and not _tasks_can_import(spark):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _iter_modules(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, module.read_bytes())
        path = Workspace(spark, "code").path(f"{_PACKAGE}-{uuid4().hex}.zip")
        storage.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(storage.qualify_path(spark, path))
    _SUPPLIED.add(context)


def _tasks_can_import(spark: SparkSession) -> bool:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch for batch in batches if find_spec(_PACKAGE))

    return bool(spark.range(1, numPartitions=1).mapInArrow(probe, "id long").collect())


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
