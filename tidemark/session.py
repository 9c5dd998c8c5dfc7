"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "tidemark"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint when the cluster names a shared checkpoint folder.

    Used where one expensive intermediate feeds several later branches: it is
    computed once and written to the shared folder, so a lost executor
    re-reads it instead of recomputing the joins behind it.  Without a
    checkpoint folder the frame is returned unchanged.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            return df
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written tables, under the cluster's checkpoint folder.

    Jobs that land tables (raw, refined, state, models) write below
    ``<spark.checkpoint.dir>/tidemark/<name>`` unless the caller passes an
    explicit path.  Without a checkpoint folder there is nowhere that all
    machines can read, and this raises an error.
    """
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(
            "no output folder: pass one explicitly or set spark.checkpoint.dir to a shared folder"
        )
    return os.path.join(root.rstrip("/"), WORK_SUBDIR, name)


def written_once(df, name: str):
    """``df`` written to a new folder of its own and read back: every later use sees the same rows in the same pieces."""
    path = work_dir(df.sparkSession, f"{name}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for grouped Arrow functions).

    Executors that already have the package installed need nothing; otherwise
    the package is zipped once per application and added with ``addPyFile``.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="tidemark-pkg-")
    archive = shutil.make_archive(os.path.join(base, "tidemark"), "zip", os.path.dirname(pkg), os.path.basename(pkg))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
