"""Session helpers: a session for the command-line jobs and shared work space for outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or build one tuned for the batch jobs.

    Adaptive execution re-plans shuffles at run time (coalescing small partitions and
    splitting skewed ones), which matters because one author, publisher, location or
    pickup zone can hold a large share of the rows.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def add_storage_arguments(parser) -> None:
    """Command-line options for object-store access, shared by the job entry points."""
    parser.add_argument("--key-file", help="service-account key file for gs:// locations")
    parser.add_argument("--grpc", action="store_true", help="use the object-store connector's gRPC transport")


def job_session(app_name: str, args) -> SparkSession:
    """A session for a command-line job, with object-store access when a key file is given."""
    from scrubjay.sources.object_store import session_settings

    key_file = getattr(args, "key_file", None)
    return build_session(app_name, session_settings(key_file, getattr(args, "grpc", False)) if key_file else None)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this must be set (for example to an HDFS or object-store prefix). Only a
    local session with no such setting gets a fresh temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scrubjay-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


#: Work folders that this process made.
_RUN_DIRS: list[str] = []


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job called ``name``."""
    _RUN_DIRS.append(f"{shared_dir(spark)}/scrubjay-runs/{name}-{uuid.uuid4().hex[:12]}")
    return _RUN_DIRS[-1]


def remove_run_dirs(spark: SparkSession) -> int:
    """Remove the work folders that this process made, on whatever store; returns how many.

    Call it when no result that reads from them is needed any more.
    """
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _RUN_DIRS:
        path = spark._jvm.org.apache.hadoop.fs.Path(_RUN_DIRS.pop())
        removed += path.getFileSystem(settings).delete(path, True)
    return removed
