"""The shops' tables, loaded from the back office's feed of mixed records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.catalog import TABLES
from simledger.functions.columns import first_reason, too_long
from simledger.functions.first_come import accept_first_come
from simledger.sources.tables import SEQ, stored, table_path, with_file_order, write_parquet
from simledger.session import run_dir

#: Parents before the stock that refers to them.
SHOP_TABLES = ("sites", "phone_models", "store_stock")
PARENTS = {"store_stock": (("site_code", "sites", "no_site"), ("model_name", "phone_models", "no_model"))}
COLUMNS = ("site_code", "address", "model_name", "brand", "description", "product_code", "price", "quantity")


def read_office_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The records of one type as the table of that name, with their arrival order."""
    records = with_file_order(spark.read.parquet(table_path(path, "office_records")))
    return records.where(F.col("record_type") == table).select(*(F.col(c.name).cast(c.dtype).alias(c.name) for c in TABLES[table].columns), SEQ)


def label_shop_rows(rows: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the first rule that each breaks as ``reason``; ``accepted`` has the accepted parents."""
    spec = TABLES[table]
    any_of = lambda checks: reduce(lambda a, b: a | b, (F.coalesce(c, F.lit(False)) for c in checks), F.lit(False))
    checks = [(any_of(F.col(c.name).isNull() for c in spec.columns if c.required), "missing"),
              (any_of(too_long(c.name, c.max_len) for c in spec.columns if c.max_len), "too_long"),
              (any_of(F.col(c.name) < c.min_value for c in spec.columns if c.min_value is not None), "bad_value")]
    for column, parent, reason in PARENTS.get(table, ()):
        rows = rows.join(accepted[parent].select(column, F.lit(True).alias(f"_{parent}")).distinct(), column, "left")
        checks.append((F.col(f"_{parent}").isNull(), reason))
    judged = accept_first_come(rows.withColumn("reason", first_reason(*checks)), F.col("reason").isNull(), [list(spec.key)])
    repeated = F.col("reason").isNull() & ~F.col("_accepted")
    return judged.withColumn("reason", F.when(repeated, "duplicate").otherwise(F.col("reason"))).select(*spec.names, SEQ, "reason")


def run_ingest_retail(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Check and write sites, phone models and store stock; columns that a table lacks are null."""
    out = out or run_dir(spark, "ingest_retail")
    accepted, labelled = {}, []
    for table in SHOP_TABLES:
        rows = stored(label_shop_rows(read_office_records(spark, path, table), table, accepted).drop(SEQ), f"labelled-{table}")
        accepted[table] = rows.where("reason is null").drop("reason")
        write_parquet(accepted[table], table_path(out, table))
        write_parquet(rows.where("reason is not null"), f"{out}/quarantine/{table}")
        missing = {c: F.lit(None).cast(t.dtype) for x in SHOP_TABLES for t in TABLES[x].columns if (c := t.name) not in rows.columns}
        labelled.append(rows.withColumns(missing).select(F.lit(table).alias("table_name"), *COLUMNS, "reason"))
    return reduce(DataFrame.unionByName, labelled)
