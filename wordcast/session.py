"""Session settings the jobs rely on, and where they keep their work.

Jobs that write stage tables, checkpoints or streaming state put them under
the shared folder named by ``spark.checkpoint.dir`` unless the caller gives
an explicit output root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stage tables.

    Where none is named, it is a fresh folder under /tmp of the default file
    system, which the session then keeps.  A cluster whose default file system
    is a local disk has to name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        context = spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"/tmp/run-{uuid.uuid4().hex}")
        system = path.getFileSystem(context._jsc.hadoopConfiguration())
        if system.getUri().getScheme() == "file" and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = system.makeQualified(path).toString()
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/wordcast/{job}-{uuid.uuid4().hex}"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for: UTC times, ANSI casts and AQE."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        # Streaming state (such as every request's first arrival) on local
        # disk through RocksDB rather than in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Checkpoint files of materialized intermediates are removed by Spark
        # once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Partitioned writes with few values per task need no local sort.
        "spark.sql.maxConcurrentOutputFileWriters": "16",
        "spark.ui.showConsoleProgress": "false",
    }
