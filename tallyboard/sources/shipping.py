"""Make this package importable by Python workers of the running application."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from tallyboard.sources.storage import _fs, job_dir

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the ``tallyboard`` package into the shared work folder and add it
    to the application's Python path (once per application).

    Jobs with Python tasks call this first.  A cluster where the package is
    installed on every node does not need it, but it keeps a job self-contained.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(os.path.join(root, "tallyboard")):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    path = f"{job_dir(spark, 'python')}/tallyboard.zip"
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
