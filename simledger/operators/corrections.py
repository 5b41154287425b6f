"""Master data kept current: a row that comes again with other details replaces them, and the changes are logged."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.catalog import AS_OF, TABLES
from simledger.functions.columns import row_key
from simledger.functions.prefix import BUSY_ROWS, previous_row, running_sum, spread_busy_keys
from simledger.operators import ingest, retail
from simledger.session import run_dir
from simledger.sources.tables import SEQ, read_table, stored, table_path, write_tables

#: Tables whose rows may come again with corrected details.
CORRECTED = ("persons", "account_holders", *retail.SHOP_TABLES)
#: Rows in arrival order that a busy key is split by.
_BLOCK_ROWS = 1024


def change_log(rows: DataFrame, table: str, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """What each row of ``rows`` changes of the one before it with the same key, as one row per changed column.

    ``rows`` is a stored frame with its arrival order. Values are compared exactly; null equals only
    null. ``change_no`` numbers the key's rows that change anything. A key with over ``busy_rows``
    rows is spread over several tasks.
    """
    key = list(TABLES[table].key)
    details = [c for c in TABLES[table].names if c not in key]
    rows, part = spread_busy_keys(rows.withColumn("_block", F.floor(F.col(SEQ) / _BLOCK_ROWS)), key, ["_block"], busy_rows)
    rows = previous_row(rows, key, [SEQ], details, "_old", part)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value"),
                               (~F.col(c).eqNullSafe(F.col(f"_old.{c}"))).alias("changed")) for c in details))
    changed = F.when(F.col("_old").isNotNull(), F.filter(cells, lambda cell: cell["changed"]))
    counted = running_sum(rows.withColumn("_changes", changed), key, [SEQ], F.when(F.size("_changes") > 0, 1).otherwise(0), "change_no", part)
    return counted.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), "change_no", F.inline("_changes")).drop("changed")


def latest_details(rows: DataFrame, table: str) -> DataFrame:
    """The last row of each key."""
    names = TABLES[table].names
    return rows.groupBy(*TABLES[table].key).agg(F.max_by(F.struct(*names), SEQ).alias("_row")).select("_row.*")


def merge_corrections(labelled: dict[str, DataFrame], out: str, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Write the latest details per key of each table and the refused rows; return the log of changes.

    ``labelled`` rows have the rule that each breaks as ``reason``. Those that only repeat a key ('duplicate')
    are corrections.
    """
    logs = []
    for table, rows in labelled.items():
        rows = stored(rows.select(*TABLES[table].names, SEQ, "reason"), f"labelled-{table}")
        refused = F.coalesce(F.col("reason") != "duplicate", F.lit(False))
        good = rows.where(~refused).drop("reason")
        write_tables({table_path(out, table): latest_details(good, table), f"{out}/quarantine/{table}": rows.where(refused).drop(SEQ)})
        logs.append(change_log(good, table, busy_rows))
    return reduce(DataFrame.unionByName, logs)


def run_merge_corrections(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Merge the corrections of persons, account holders, sites, phone models and store stock."""
    persons = read_table(spark, path, "persons", ordered=True)
    accounts = ingest.ingest_accounts(read_table(spark, path, "accounts", ordered=True)).where("reason is null")
    labelled = {"persons": ingest.ingest_persons(persons, as_of),
                "account_holders": ingest.ingest_account_holders(read_table(spark, path, "account_holders", ordered=True), accounts, persons)}
    for table in retail.SHOP_TABLES:
        parents = {name: labelled[name].where("reason is null") for name in retail.SHOP_TABLES if name in labelled}
        labelled[table] = retail.label_shop_rows(retail.read_office_records(spark, path, table), table, parents)
    return merge_corrections(labelled, out or run_dir(spark, "merge_corrections"))
