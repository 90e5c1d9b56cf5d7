import zipfile
from weakref import WeakSet

from pyspark import SparkContext

from editpulse.llm import shipping


def test_distributes_package_once_when_missing_on_executors(spark, monkeypatch):
    added_paths = []
    monkeypatch.setattr(shipping, "_SUPPLIED", WeakSet())
    monkeypatch.setattr(shipping, "find_spec", lambda name: None)
    monkeypatch.setattr(
        SparkContext, "addPyFile", lambda _, path: added_paths.append(path)
    )
    shipping.distribute_package(spark)
    shipping.distribute_package(spark)
    [path] = added_paths
    with zipfile.ZipFile(path.removeprefix("file:")) as archive:
        assert {"editpulse/__init__.py", "editpulse/llm/bpe.py"} < set(
            archive.namelist()
        )
