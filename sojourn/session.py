"""Session settings the operators rely on, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job expects: wall-clock timestamps are compared in UTC so that
# truncation to minutes and days never shifts, adaptive execution re-plans
# joins and partition counts from runtime sizes, and skewed join keys are split.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "sojourn", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    Read from `spark.checkpoint.dir`; it must be set by whoever runs the job
    (on a cluster it names shared storage that every executor can reach).
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of the job `name`."""
    return f"{shared_dir(spark)}/sojourn/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()
# Hold the zips that the context serves; removed when this process ends.
_FOLDERS: list[tempfile.TemporaryDirectory] = []


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Python steps run library code on executors. When the package was not
    already shipped with the job (spark-submit --py-files), a zip of it is
    handed to the context, which serves it to every executor over Spark's own
    connections.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if "sojourn" not in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        package = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.TemporaryDirectory(prefix="sojourn-")
        _FOLDERS.append(folder)
        target = os.path.join(folder.name, "sojourn.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(package):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package)))
        sc.addPyFile(target)
    _SHIPPED.add(app)
