"""Make this package importable in Python workers.

Grouped pandas passes and pandas UDFs run functions of this package inside
executor Python processes.  The package is zipped once per session and added
with ``addPyFile``, which Spark ships to every executor, as ``--py-files``
would at submit time.  When the package is already importable everywhere
(installed on the cluster image), nothing is shipped.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def _package_root() -> str:
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ensure_importable(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        if sc.getConf().get("spark.tidecast.installed", "false") == "true":
            _shipped.add(key)
            return
        pkg = _package_root()
        archive = os.path.join(tempfile.mkdtemp(prefix="tidecast-pyfiles-"), "tidecast.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, files in os.walk(pkg):
                if "__pycache__" in folder:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
        sc.addPyFile(archive)
        _shipped.add(key)
