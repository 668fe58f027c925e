"""Session settings and shared-storage helpers used by every job.

All flight times are UTC instants, and the JSON and date formats written by the
jobs assume the session time zone is UTC, so every job entry point calls
:func:`use_utc`.

Intermediate tables and job outputs that are not given an explicit location go
to a fresh folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that a job will broadcast to every executor.
# Airport and zone tables are a few thousand rows; the bound keeps a broadcast
# well below executor memory even if a caller passes a much larger table.
BROADCAST_MAX_ROWS = 2_000_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (flight instants are zone-less UTC).

    Also turns off the optimizer's constraint propagation: the header-row
    filter references all 27 flight fields, and deriving constraints through
    the many aliased projections of the flight reports grows exponentially.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only a local session may do without one.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is.
    A local session without it (tests, a laptop) gets a fresh temporary folder;
    on a cluster, every machine would have its own, so there it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir")
        if not configured and sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="aeroflux-checkpoint-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/aeroflux/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small, reused intermediate tables (the airport dimension) so that
    a lost executor does not force the spatial join to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Unlike a checkpoint, the stored table doesn't carry along what the optimizer
    derived about its columns, which grows with every round of an iteration. Its
    true size is known, so small tables are broadcast and large ones are not.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be within ``max_rows``.

    The count runs on the (already materialized) table; beyond the bound the
    plain DataFrame is returned and Spark falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on any Hadoop file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def folder_of(spark: SparkSession, path: str) -> str:
    """The full name of the folder that ``path`` names, or of the last one that a file or glob names in full."""
    plain = re.split(r"[*?\[{]", path)[0]
    if plain != path or path_is_file(spark, path):
        plain = plain.rpartition("/")[0] or ("/" if plain.startswith("/") else ".")
    fs, hpath = _file_system(spark, plain)
    return fs.makeQualified(hpath).toString()
