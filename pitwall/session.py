"""Session helpers: a sensibly configured SparkSession and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "pitwall", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE on and the web UI off.

    On a cluster, pass the master and partition count the deployment needs; the
    defaults suit a single machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or, when that is unset, the
    context's checkpoint directory).  Jobs that persist state or output tables
    write below it, so every executor sees the same files, a lost executor loses
    nothing, and a later session finds the state of earlier runs.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; only when none is configured, set ``fallback``.

    Meant for tests and single-machine runs; on a cluster the deployment names
    a shared folder in ``spark.checkpoint.dir``.
    """
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return shared_dir(spark)


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable folder below the shared folder for a job whose output or state survives runs.

    With ``source`` (the job's input folder) each input gets its own subfolder,
    so runs over different inputs never overwrite each other.
    """
    if source is None:
        return f"{shared_dir(spark)}/{name}"
    import hashlib
    return f"{shared_dir(spark)}/{name}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_new_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has just made and found to be of no use."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
