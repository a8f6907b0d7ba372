"""Session-level helpers: the shared working folder and durable lineage cuts."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, because every
    executor can reach it and it outlives a lost executor. Only a local-mode
    session without the setting gets a fresh scratch folder of its own; on a
    cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
            )
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def make_current(spark: SparkSession, name: str, path: str) -> None:
    """Let ``name`` stand for the finished output at ``path`` from now on.

    Outputs are written to folders of their own. The empty file made here, in one step, names the latest one, so a
    failed run changes nothing and readers never see half an output.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}/current")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    mark = f"{time.time_ns():020d} {path.rstrip('/').rsplit('/', 1)[1]}"
    files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marks, mark)).close()


def current_path(spark: SparkSession, name: str) -> str:
    """The folder that :func:`make_current` named last for ``name``."""
    root = f"{shared_dir(spark)}/{name}"
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/current")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(marks):
        raise FileNotFoundError(f"nothing has been published as {name}")
    return f"{root}/{max(f.getPath().getName() for f in files.listStatus(marks)).split(' ', 1)[1]}"


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder.

    Used before a table is scanned several times (profiling, exact quantile
    passes), so that a lost executor re-reads the checkpoint instead of
    recomputing the joins behind it.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def publish(df: DataFrame, name: str, root: str | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` as a Parquet table in a new folder and return it read back.

    Each call takes a new folder, so an earlier table is superseded rather than
    deleted; the temporary view ``name``, and ``current_path`` where ``root`` is
    the shared folder, then point at the new one.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}" if root else new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    if not root:
        make_current(spark, name, path)
    out = spark.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out, path
