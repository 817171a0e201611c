"""Make the library importable on executors that do not have it installed."""

import io
import threading
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from tillsift.common.files import Folder
from tillsift.common.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package source to executors, once per application. Call this before defining a Python task."""
    sc = spark.sparkContext
    with _distribution_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        staging_dir = Folder(spark, create_scratch_dir(spark, "code"))
        staging_dir.write_bytes(_ARCHIVE_NAME, zip_buffer.getvalue())
        sc.addPyFile(f"{staging_dir.path}/{_ARCHIVE_NAME}")
