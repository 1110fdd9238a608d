"""Distribute the library so that the executors' Python workers can import it."""

import io
import weakref
import zipfile
from importlib.util import find_spec
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from reelbook.storage import files
from reelbook.storage.scratch import new_scratch_path

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's sources via shared storage, unless the executors already have them."""
    context = spark.sparkContext
    with _shipping_lock:
        if context in _shipped_contexts:
            return
        is_installed = udf(lambda: find_spec("reelbook") is not None, "boolean")
        if not spark.range(1, numPartitions=1).select(is_installed()).first()[0]:
            path = files.child(
                new_scratch_path(spark, "sources"), "reelbook-sources.zip"
            )
            files.write_bytes(spark, path, _zip_sources())
            context.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(context)


def _zip_sources() -> bytes:
    package = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
