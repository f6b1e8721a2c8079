"""Session helpers: a configured local session, and shipping this package to executors."""

import os
import zipfile

from pyspark.sql import SparkSession

from crease.sources.store import new_version, shared_root

_SHIPPED = "crease.package.shipped"


def local_session(app: str = "crease", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make ``crease`` importable in Python workers (pandas functions run there).

    A deployment that installs the package on every executor needs nothing
    more; otherwise the package is zipped once per session under the shared
    root and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED) == "1" or getattr(sc, "_crease_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        import tempfile

        local_root = tempfile.mkdtemp(prefix="crease-pkg-")
    target = os.path.join(local_root, "crease-package", new_version())
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "crease.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._crease_shipped = True
