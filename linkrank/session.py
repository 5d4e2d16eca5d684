"""Session helpers: a tuned local session for tests and tools, and the
shared folders that jobs need (checkpoints, run outputs)."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session setting naming the folder under which jobs file their outputs
#: when the caller gives none. Falls back to the checkpoint folder.
OUTPUT_ROOT_CONF = "spark.linkrank.outputRoot"


def local_session(cores: int = 8, partitions: int | None = None, app: str = "linkrank") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("LINKRANK_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage with ``checkpoint()``.

    On a cluster this must be shared storage named by ``spark.checkpoint.dir``
    (or set on the context). Only a local-mode session without one gets a
    fresh folder under the machine's temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "rank rounds are checkpointed there")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for outputs of jobs run without an explicit destination."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/linkrank-output"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`output_root` for one run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files``
    would), for the few steps that run Python inside tasks. A local session
    builds the archive in a temporary folder; on a cluster it is written to
    a new folder under :func:`output_root`, on shared storage."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    if sc.master.startswith("local"):
        archive = os.path.join(tempfile.mkdtemp(prefix="linkrank-pyfiles-"), "linkrank.zip")
        with open(archive, "wb") as fh:
            fh.write(buffer.getvalue())
    else:
        archive = fresh_folder(spark, "pyfiles") + "/linkrank.zip"
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(archive)
        out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(buffer.getvalue()))
        out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
