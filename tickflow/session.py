"""Where jobs keep checkpoints and tables.

Streaming checkpoints and job-owned tables live under the session's shared
checkpoint folder (`spark.checkpoint.dir`), which on a cluster must be a
filesystem every executor can reach. Only when the session has none (local
runs and tests) is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

_stored: WeakKeyDictionary = WeakKeyDictionary()  # where `materialize` put the tables it returned


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
    local = tempfile.mkdtemp(prefix="tickflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_namespace(prefix: str) -> str:
    """A fresh catalog namespace name for the tables of one job run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write `df` as Parquet to a fresh folder under the shared checkpoint root and read it back.

    For inputs that are costly to recompute (e.g. decoded JSON) and are read
    by several passes; the written table also cuts the lineage.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return _owned(df.sparkSession.read.parquet(path), path)


def materialize_buckets(df, name: str, column: str):
    """`materialize`, with the rows dealt into buckets by `column`: (the stored table, the same read by bucket).

    Joins on `column` leave the second where it is and move only their other side.
    The first is for joins with very frequent keys, which Spark can split only if it moves both sides.
    """
    spark = df.sparkSession
    path, table = f"{new_run_dir(spark, name)}/data", f"stored_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table)
    dealt = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay; only the writer and the reader of buckets need the entry
    # An empty table has no file that tells the schema.
    return _owned(spark.read.schema(dealt.schema).parquet(path), path), dealt


def _owned(stored, path: str):
    """`stored`, read from `path`: the copy serves this session only."""
    sc = stored.sparkSession.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    store.deleteOnExit(folder)  # when the session's JVM ends
    _stored[stored] = store, folder
    return stored


def release(*stored) -> None:
    """Delete tables returned by `materialize` that nothing reads any more, to free their disk space early."""
    for df in stored:
        if found := _stored.pop(df, None):
            store, folder = found
            store.delete(folder, True)
