"""Where jobs persist intermediate and output tables.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs write their
tables below it and cut lineage with reliable checkpoints there.  Only a local
session without that setting gets a private folder, created once per session.
"""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode, a folder is created for this session and registered as its
    checkpoint directory; on a cluster an unset value is an error, because
    a folder on one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tidecast-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


@functools.lru_cache(maxsize=1)
def build_digest() -> str:
    """Digest of this library's source files: outputs of different builds
    live in different folders and never mix."""
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(pkg)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                full = os.path.join(folder, name)
                h.update(os.path.relpath(full, pkg).encode())
                with open(full, "rb") as f:
                    h.update(f.read())
    return h.hexdigest()[:12]


#: Raise it when a kept table changes its form; tables of the old form then start anew.
STATE_FORMAT = 1


def _job_folder(spark: SparkSession, data_root: str, job: str, kept: str) -> str:
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(f"{fs.makeQualified(path).toString()}|{kept}".encode()).hexdigest()[:12]
    return os.path.join(os.path.dirname(root.rstrip("/")), "tidecast-jobs", tag, job)


def job_folder(spark: SparkSession, data_root: str, job: str) -> str:
    """A folder for what one job derives from one data root, below the
    checkpoint folder.  Each library build has its own, since a changed rule may
    change the tables."""
    return _job_folder(spark, data_root, job, build_digest())


def state_folder(spark: SparkSession, data_root: str, job: str) -> str:
    """A folder for what a job must remember: progress, answers, appended events,
    recorded runs and frozen baselines.  It outlives changes of the library."""
    return _job_folder(spark, data_root, job, f"format {STATE_FORMAT}")


def write_by_ticker(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a panel table clustered by ticker: rows hash-partitioned on ticker,
    sorted by (ticker, date) within each file, so a ticker's rows sit in one
    file and Parquet min/max statistics prune reads of single tickers.  This
    avoids one directory per ticker, which would make many tiny files."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, "ticker").sortWithinPartitions("ticker", "date")
       .write.mode("overwrite").parquet(path))


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and modification times of the files under
    a path: it changes whenever data lands or is rewritten there."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    h = hashlib.sha1()
    files = fs.listFiles(p, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        h.update(e.encode())
    return h.hexdigest()[:16]


def _publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Have ``write`` fill ``folder``, unless an earlier job did."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = path(f"{folder}/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(done):
        return
    # Write into a private sibling folder, then move it into place with one
    # rename: concurrent writers never mix files, and a writer that loses
    # the race simply uses the winner's table.
    staging = f"{folder}.staging-{uuid.uuid4().hex}"
    write(staging)
    fs.mkdirs(path(folder).getParent())
    # rename() would move the folder inside an existing destination, so
    # publish only when the destination is still absent.
    published = not fs.exists(path(folder)) and fs.rename(path(staging), path(folder))
    if not published:
        fs.delete(path(staging), True)
        if not fs.exists(done):
            raise RuntimeError(f"could not publish {folder}")


def shared_by_ticker(spark: SparkSession, folder: str, build, buckets: int | None = None) -> DataFrame:
    """A panel table bucketed by ticker at ``folder``, written once and shared.

    The first job that needs it writes it; later jobs (in this or another
    session) register the written files as a bucketed table and read them,
    so the bucketing survives and no exchange is planned for per-ticker work.
    ``build`` returns the DataFrame to write.  With 0 ``buckets`` its rows stay in the
    order and the tasks in which they come, so that wide rows aren't sorted again."""
    if buckets == 0:
        _publish(spark, folder, lambda staging: build().write.parquet(staging))
        return spark.read.parquet(folder)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Files written with one bucket count must never be read as another: the
    # count is part of the folder, so each count has its own copy.
    folder = f"{folder.rstrip('/')}/buckets={n}"
    name = "tidecast_shared_" + hashlib.sha1(folder.encode()).hexdigest()[:16]
    if spark.catalog.tableExists(name):
        return spark.table(name)

    def write(staging: str) -> None:
        staging_name = name + "_" + uuid.uuid4().hex[:8]
        (build().write.mode("errorifexists").bucketBy(n, "ticker").sortBy("ticker", "date")
         .option("path", staging).saveAsTable(staging_name))
        spark.sql(f"DROP TABLE {staging_name}")

    _publish(spark, folder, write)
    df = spark.read.parquet(folder)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"CLUSTERED BY (ticker) SORTED BY (ticker, date) INTO {n} BUCKETS LOCATION '{folder}'")
    return spark.table(name)
