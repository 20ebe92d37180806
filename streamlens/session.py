"""Making this package importable where Spark runs Python."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Distribute the ``streamlens`` package with the job, once per application.

    Jobs that run Python on executors pickle functions by reference to this package, so the
    Python workers must be able to import it. The package is sent as one zip file, which
    clusters and local sessions accept alike. Deployments that already ship the package
    (``--py-files``) lose nothing but one small copy.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root, name = os.path.split(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="streamlens-package-"), name)
    sc.addPyFile(shutil.make_archive(target, "zip", root_dir=root, base_dir=name))
    _SHIPPED.add(sc.applicationId)
