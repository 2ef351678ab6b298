"""Spark session settings and shared storage locations.

The warehouse relies on adaptive query execution: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join only after measuring
the materialised side at run time, and splits skewed join partitions (a single
product or customer can carry a large share of all order lines).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of intermediate results are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "brickyard",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the warehouse jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one already
    set on the SparkContext). Only a local-mode session without either gets a
    fresh folder of its own; a cluster session without a shared folder is an error,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="brickyard-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def _looks_generated(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the given root.
    tail = path.rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, following :func:`checkpoint_root`."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path inside the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root \
        else f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back, so later steps don't recompute it.

    Tables of many rows take less time and space so than as a checkpoint, which stores row by row. The order of rows isn't kept.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would), once per application.

    Needed only by the few operators that run Python code inside tasks (pandas
    grouped-state functions and model helpers). The archive is built on the driver
    and distributed by Spark itself.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="brickyard-pyfiles-")
    archive = os.path.join(folder, "brickyard.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("brickyard", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def checkpointed(df):
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where several branches of a job read the same intermediate result: they
    read it back instead of recomputing it from the source tables, and a lost
    executor does not force the upstream scans and shuffles to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
