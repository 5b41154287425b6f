"""Spark session settings and the shared working folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits skewed
# shuffle partitions at run time; dates are compared in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A union of differently coalesced shuffles must not claim its inputs' hash
    # partitioning; with adaptive execution that claim can remove a needed shuffle.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str | None = None, app: str = "simledger", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the library's defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set by the deployment. Only a local session without one
    gets a fresh folder of its own, so tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="simledger-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``; never reused."""
    return f"{shared_dir(spark)}/simledger-runs/{job}/{uuid.uuid4().hex}"
