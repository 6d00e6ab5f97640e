"""Distribute this package to the executors so it does not have to be installed on them."""

import io
from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

import porchlight
from porchlight.sources import files
from porchlight.sources.scratch import scratch_folder


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the package importable in the session's Python tasks."""
    package_dir = Path(porchlight.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive passed to spark-submit, which the executors already receive.
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{scratch_folder(spark)}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
