"""Continuous validated ingest of SIM activation requests.

Each micro-batch is labelled by the activation rules of ``ingest_sims`` against the
persons table and against every SIM accepted by earlier micro-batches (codes and
phones already taken are 'duplicate'). ``foreachBatch`` writes the accepted and the
rejected rows of a batch under its batch id and a fresh attempt id, then a commit
marker; a batch whose marker exists is skipped, and readers see only committed
attempts, so a replay after a restart adds nothing to either output.

Arrival order within a batch is (file by its time, then name; row within the file). SIMs accepted
by earlier batches hold their code and phone whatever became of their owner since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from simledger.catalog import TABLES
from simledger.operators.ingest import validate_rows
from simledger.sources.tables import ARRIVAL, SEQ, read_stream, read_table, table_path
from simledger.session import run_dir

COLS = TABLES["active_sims"].names
_FILE_SHIFT = 1 << 40


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Rows of ``name`` ('accepted' or 'rejected') from committed attempts only."""
    if not _exists(spark, f"{out}/_commits") or not _exists(spark, f"{out}/{name}"):
        schema = ", ".join(f"{c} {TABLES['active_sims'].schema[c].dataType.simpleString()}" for c in COLS)
        extra = ", reason string" if name == "rejected" else ""
        return spark.createDataFrame([], f"{schema}{extra}, {SEQ} long, batch_id long")
    commits = spark.read.parquet(f"{out}/_commits")
    rows = spark.read.parquet(f"{out}/{name}")
    return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _handler(spark: SparkSession, persons: DataFrame, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if _exists(spark, f"{out}/_commits/batch_id={batch_id}"):
            return
        # Files of one batch in order of arrival; a small frame, one row per file.
        ranks = batch.select("_time", "_file").distinct().withColumn(
            "_frank", F.dense_rank().over(Window.orderBy("_time", "_file")) - 1).drop("_time")
        fresh = (batch.join(F.broadcast(ranks), "_file")
                 .withColumn(SEQ, F.col("_frank") * F.lit(_FILE_SHIFT) + F.col("_row")).select(*COLS, SEQ))
        store = {"persons": persons, "active_sims": committed(spark, out, "accepted").select(*COLS)}
        labelled = validate_rows(store, "active_sims", fresh).checkpoint()
        attempt = uuid.uuid4().hex
        tag = [F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt")]
        (labelled.filter(F.col("reason").isNull()).select(*COLS, SEQ, *tag)
         .write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{out}/accepted"))
        (labelled.filter(F.col("reason").isNotNull()).select(*COLS, "reason", SEQ, *tag)
         .write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{out}/rejected"))
        spark.createDataFrame([(attempt,)], "attempt string").write.mode("errorifexists") \
            .parquet(f"{out}/_commits/batch_id={batch_id}")
    return handle


def stream_validated_ingest(spark: SparkSession, requests_path: str, persons: DataFrame, out: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the ingest stream over the SIM request files at ``requests_path``."""
    stream = (read_stream(spark, requests_path, TABLES["active_sims"].schema, max_files_per_trigger)
              .select(*COLS, *(F.col(c).alias(name) for name, c in ARRIVAL.items())))
    w = stream.writeStream.foreachBatch(_handler(spark, persons, out)).option("checkpointLocation", f"{out}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """Every request handled so far with its reason (null when accepted)."""
    acc = committed(spark, out, "accepted").select(*COLS, F.lit(None).cast("string").alias("reason"))
    rej = committed(spark, out, "rejected").select(*COLS, "reason")
    return acc.unionByName(rej)


def run_stream_validated_ingest(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Ingest the SIM list as a stream of activation requests until drained."""
    out = out or run_dir(spark, "stream_validated_ingest")
    q = stream_validated_ingest(spark, table_path(path, "active_sims"), read_table(spark, path, "persons"), out)
    q.awaitTermination()
    return ingested(spark, out)
