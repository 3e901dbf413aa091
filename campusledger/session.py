"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "campusledger") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode stays on (cleansing uses ``try_cast``/``try_to_date``), AQE is on so
    joins whose sides are only known at run time can still be broadcast, and the
    web UI is off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    That is the folder named by ``spark.checkpoint.dir``, or else the one the
    deployment has set with ``setCheckpointDir``. Only a local session without
    either gets a private temporary folder, once per application; on a cluster
    executors could not see such a folder, so there it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="campusledger-ckpt-")
        sc.setCheckpointDir(root)
    return root or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, on any file system that Spark reads."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small intermediate results that several branches of a plan read
    (for example a fuzzy-matching map), so that they are not recomputed per
    branch. The data goes to the shared checkpoint folder, so it survives the
    loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Like :func:`materialize` this cuts the lineage and survives lost executors.
    The table's size is then known, so Spark itself can tell whether to broadcast
    it, and readers load only the columns that they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Jobs that run Python inside tasks (``mapInPandas``) refer to functions of
    this package. Unless the package is installed on every executor, it is
    zipped once per application into the shared checkpoint folder and added
    with ``addPyFile``, which distributes it to all executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # the archive is built by the driver process, which serves it to the executors
        target = tempfile.mkdtemp(prefix="campusledger-pyfiles-")
    else:
        target = scratch_path(spark, "pyfiles").removeprefix("file:")
        os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(
        os.path.join(target, "campusledger"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
