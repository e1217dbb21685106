"""Distribute this package to the executors so that Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from cowatch.plans.workspace import scratch_path
from cowatch.sources.folders import write_file

PACKAGE = Path(__file__).resolve().parents[1]
ARCHIVE = f"{PACKAGE.name}.zip"

_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Send the package's modules to the executors, at most once per Spark application."""
    sc = spark.sparkContext
    with _ship_lock:
        if PACKAGE.is_dir() and not any(
            name.endswith(f"/{ARCHIVE}") for name in sc.listFiles
        ):
            path = f"{scratch_path(spark, 'code')}/{ARCHIVE}"
            write_file(spark, path, _zip_package())
            sc.addPyFile(path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE.parent))
    return buffer.getvalue()
