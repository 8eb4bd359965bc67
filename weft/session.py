"""Session helpers: building a session, locating shared storage, reading tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_FALLBACK: str | None = None


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "weft") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a distributed file system path) so that
    checkpoints and intermediate tables survive the loss of an executor. Only a
    local-mode session without the setting gets a fresh private folder, which
    is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        global _LOCAL_FALLBACK
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        if _LOCAL_FALLBACK is None:
            _LOCAL_FALLBACK = tempfile.mkdtemp(prefix="weft-")
        path = _LOCAL_FALLBACK
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one job's outputs."""
    root = shared_dir(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once to a Parquet table in the shared folder and read it from there.

    Takes a fraction of a checkpoint's space where values repeat, and readers fetch only
    the columns they use. Unlike a checkpoint it does not keep how rows are dealt out.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``weft`` importable by Python workers (once per application).

    Operators that run Python inside tasks (the batched logistic and mixture
    fits) pickle functions by reference; the package is zipped and added with
    ``addPyFile`` so every executor can import it.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="weft-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "weft"), "zip", os.path.dirname(package_dir), "weft")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
