"""Session construction and scratch locations shared by the jobs."""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Timestamps are pinned to UTC because day and week boundaries in the
    reports are UTC boundaries.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which may not have it installed."""
    package = Path(__file__).resolve().parent
    if any(f"{package.name}-package" in name for name in spark.sparkContext.listFiles):
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / f"{package.name}-package.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for module in sorted(package.rglob("*.py")):
            packed.write(module, module.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))


@functools.cache
def code_fingerprint() -> str:
    """Identity of the code that makes published tables. Changed code publishes anew
    instead of serving what older code has made."""
    package = Path(__file__).resolve().parent
    digest = hashlib.sha256()
    for module in sorted(path for folder in ("functions", "operators", "plans", "sources") for path in (package / folder).glob("*.py")):
        digest.update(module.relative_to(package).as_posix().encode() + b"\0" + module.read_bytes() + b"\0")
    return digest.hexdigest()[:16]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store).
    Only a local-mode session without one gets a private folder, so tests and
    single-machine runs still work. The session's RDD checkpoint folder is
    set under it when missing, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="matchframe-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/matchframe/{name}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A deterministic folder under the checkpoint root, shared by later
    runs and applications (saved models, exports)."""
    return f"{checkpoint_root(spark)}/matchframe/{name}"
