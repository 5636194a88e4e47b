"""Make this package importable in Python workers.

Functions passed to ``applyInPandas`` / ``mapInPandas`` are pickled by
reference to their module, so every executor's Python needs ``pressroom``.
When it is not installed there, the package is zipped once on the driver and
shipped with ``addPyFile`` — the same mechanism as ``--py-files``.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = Path(__file__).resolve().parents[1]
    folder = Path(tempfile.mkdtemp(prefix="pressroom-pyfiles-"))
    archive = folder / "pressroom.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, path.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(key)
