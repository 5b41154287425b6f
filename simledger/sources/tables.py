"""Reading and writing snapshot tables with their declared schemas.

Row order in a raw feed is arrival order and carries meaning (first-come rules and
rating follow it). Parquet keeps it, so readers can attach it as ``_seq``: the row's
position within its file, offset by the file's rank among the table's files. It is
derived from file metadata, so it is stable when a lost task is recomputed.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.catalog import SNAPSHOT_TABLES, TABLES
from simledger.session import run_dir

SEQ = "_seq"
#: Spark's setting to remove a query's shuffle files when it has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: For frames of narrow rows that pass Python: batches end by their number of rows only. Else Spark sums up the batch's size at every row.
BATCHES_BY_ROWS = {"spark.sql.execution.arrow.maxBytesPerBatch": str((1 << 31) - 1)}
#: What orders the rows of a streamed table: files by their time, files of one time by name, then rows.
ARRIVAL = {"_time": "_metadata.file_modification_time", "_file": "_metadata.file_path", "_row": "_metadata.row_index"}
# Rows per file never reach 2**40, so (file rank, row index) packs into one long.
_FILE_SHIFT = 1 << 40


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, *, ordered: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under folder ``path`` with its declared schema.

    With ``ordered`` the frame carries ``_seq`` (arrival order, unique per row).
    """
    if schema is None:
        schema = TABLES[name].schema
    df = spark.read.schema(schema).parquet(table_path(path, name))
    return with_file_order(df) if ordered else df


def _normalise(p: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", p)


def _spellings(uri: str) -> set[str]:
    """``uri`` as it is, and with its empty authority left out or put in: Spark names one file in both ways."""
    return {uri, re.sub(r"^([^:/]+):///", r"\1:/", uri), re.sub(r"^([^:/]+):/(?!/)", r"\1:///", uri)}


def with_file_order(df: DataFrame) -> DataFrame:
    """Attach ``_seq``: arrival order of the rows of a file-backed frame."""
    files = sorted(df.inputFiles(), key=_normalise)
    meta = df.select("*", F.col("_metadata.row_index").alias("_row"), F.col("_metadata.file_path").alias("_file"))
    if len(files) <= 1:
        return meta.withColumn(SEQ, F.col("_row")).drop("_row", "_file")
    # A few rows per file: a bounded broadcast, so the table's own rows aren't shuffled, and are looked up by the path as it stands.
    names = [(name, i) for i, f in enumerate(files) for name in _spellings(f)]
    ranks = df.sparkSession.createDataFrame(pa.table({"_file": [n for n, _ in names], "_frank": [i for _, i in names]}))
    out = meta.join(F.broadcast(ranks), "_file").withColumn(SEQ, F.col("_frank") * F.lit(_FILE_SHIFT) + F.col("_row"))
    return out.drop("_row", "_file", "_frank")


def load_snapshot(spark: SparkSession, path: str, tables=SNAPSHOT_TABLES, *, ordered: bool = False) -> dict[str, DataFrame]:
    """Read a snapshot folder as a dict of DataFrames keyed by table name."""
    return {t: read_table(spark, path, t, ordered=ordered) for t in tables}


def publish(db: dict[str, DataFrame]) -> None:
    """Register every table as a temporary view, for SQL users."""
    for name, df in db.items():
        df.createOrReplaceTempView(name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster: bool = False) -> str:
    """Write ``df`` to a new folder, compressed with zstd (the write fails rather than replace existing data).

    With ``cluster`` (for partition columns with many values, such as dates) the
    rows are first range-partitioned on the partition columns, spread within a value by a hash of the whole row: each task then
    writes a contiguous slice of values, so the file count stays near the task
    count instead of tasks x values, and a large value still spans many tasks.
    The hash is deterministic, so a recomputed task writes the same rows.
    """
    w = df
    if partition_by and cluster:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        w = df.repartitionByRange(n, *partition_by, F.xxhash64(*df.columns))
    w = w.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_tables(frames: dict[str, DataFrame], partition_by: list[str] | None = None) -> None:
    """Write each frame to the new folder that is its key, as concurrent Spark jobs.

    The jobs share the executors, so small tables fill the cores that large ones leave idle. The
    frames should stand on stored ones, or each job repeats their common work.
    """
    with ThreadPoolExecutor(8) as pool:
        # Each job needs its own copy of the caller's Spark properties, as Spark notes the running query there.
        for job in [pool.submit(inheritable_thread_target(df.sparkSession)(write_parquet), df, path, partition_by) for path, df in frames.items()]:
            job.result()


def stored(df: DataFrame, name: str, codec: str | None = None, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    A lost executor then makes later steps read the files again, and not the work before them. The
    shuffle files of the work are removed at once, as nothing reads them again. ``codec`` compresses the files
    other than the session does: zstd makes them smaller for some more time. ``settings`` hold for the session
    while the work runs.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    settings = {CLEAN_SHUFFLES: "true"} | (settings or {})
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df.write.parquet(path, compression=codec)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return spark.read.schema(df.schema).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


#: New data of one table that a micro-batch takes, about; it always takes a file.
BATCH_BYTES = 128 << 20


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming reader over a Parquet table: a folder of files, or one file (then
    its folder is watched for that file name only).

    A micro-batch takes files of ``BATCH_BYTES`` together, so that many small ones don't cost a
    batch each, or with ``max_files_per_trigger`` that many files. ``ARRIVAL`` orders its rows.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)
