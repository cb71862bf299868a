"""Where jobs keep the tables and checkpoints they write.

Jobs that store tables, cut lineage or run streams need a folder every
executor can reach. That is the cluster's ``spark.checkpoint.dir``, read from
the session; callers may also pass an explicit location to each job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The configured folder is preferred over the context's per-application
    checkpoint subfolder, so state such as load manifests survives across
    applications.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all executors "
            "or pass explicit output locations"
        )
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder set with ``SparkContext.setCheckpointDir``, where a context exists."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def application_id(spark: SparkSession) -> str:
    """The id of the running Spark application."""
    return spark.conf.get("spark.app.id", None) or spark.sparkContext.applicationId


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's stored tables, under the shared work root."""
    return "/".join([work_root(spark), "leadflow", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder for one run (output locations, stream checkpoints)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def app_dir(spark: SparkSession, *parts: str) -> str:
    """A folder scoped to this Spark application, for state that a job keeps
    between calls in one application (stream checkpoints, load manifests).

    Long-lived pipelines that must resume across applications pass explicit
    checkpoint and table locations to the streaming and loading functions.
    """
    return job_dir(spark, *parts, application_id(spark))


def folder_tag(folder: str) -> str:
    """A path-safe name for an input folder."""
    return folder.rstrip("/").replace("/", "_").replace(":", "_").strip("_")


def output_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job stores the tables it computes from ``folder``: one place
    per job, Spark application and input folder. Overwrites therefore only
    ever replace tables written earlier by the same application, and runs
    over different inputs never touch each other's tables."""
    return f"{app_dir(spark, job)}/{folder_tag(folder)}"


def table_name(prefix: str, place: str) -> str:
    """A catalog table name unique to one storage folder (prefix plus a short digest)."""
    import hashlib

    return f"{prefix}_{hashlib.sha1(place.encode('utf-8')).hexdigest()[:12]}"
