"""Spark session settings and shared working folders.

The settings below are the ones the jobs rely on: adaptive execution (runtime
broadcast of small join sides, skew-join splitting, partition coalescing),
ANSI arithmetic (a division by zero or a malformed timestamp fails the job,
as the marts require), and a session time zone that never moves a
``timestamp_ntz`` value.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects; ``build_session`` applies them and
#: ``apply_defaults`` can add them to an existing session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen sale ids, running totals) grows with the data:
    # RocksDB keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "vitrine",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or get) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``RECOMMENDED_CONF`` on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need working space (lake roots, stream checkpoints, landing
    folders built from tables) place it here, never on a machine-local disk.
    A single-process session that names none gets a temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="vitrine-shared-")  # driver and tasks are one process
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path)"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/vitrine-{purpose}-{uuid.uuid4().hex[:12]}"


#: Write option for new folders that nobody reads before the job ends: every task moves its own files there,
#: where otherwise the driver moves those of all tasks one by one in the end.
COMMIT_BY_TASK = ("mapreduce.fileoutputcommitter.algorithm.version", "2")

#: Removes a job's shuffle files when the job ends instead of when the driver collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write a table under the shared folder and read it back.

    Cuts the lineage so that a lost executor costs no recomputation, computes
    the rows once for all later uses, and tells the optimizer their real size.
    The shuffle files behind the rows go once they are written, and so does
    ``instead_of``, an earlier stored table that nothing needs any more.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_in = path
    if instead_of is not None:
        discard(instead_of)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote; they and what was derived from them cannot be read again."""
    for table in tables:
        path = table.__dict__.pop("_stored_in", None)
        if path:
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            settings = table.sparkSession.sparkContext._jsc.hadoopConfiguration()
            folder.getFileSystem(settings).delete(folder, True)
