"""Load the operator's whole database from raw tables, so that every reference in it holds."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.catalog import AS_OF, TABLES, USAGE_FEEDS
from simledger.operators import ingest, retail
from simledger.session import run_dir
from simledger.sources.tables import read_table, stored, table_path, write_tables

#: Each table comes after those that it refers to.
LOAD_ORDER = ("persons", "employees", "sites", "phone_models", "store_stock", "contracts", "degrees", "accounts", "account_holders",
              "plans", "active_sims", "inactive_sims", "active_offers", "inactive_offers", *USAGE_FEEDS)


def label_table(table: str, rows: DataFrame, held: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """``rows`` with the first rule that each breaks, given the accepted rows of the tables before it."""
    rules = {
        "persons": lambda: ingest.ingest_persons(rows, as_of),
        "employees": lambda: ingest.ingest_employees(rows, held["persons"], as_of),
        "contracts": lambda: ingest.ingest_contracts(rows, held["employees"], sites=held["sites"]),
        "degrees": lambda: ingest.ingest_degrees(rows, held["employees"]),
        "accounts": lambda: ingest.ingest_accounts(rows),
        "account_holders": lambda: ingest.ingest_account_holders(rows, held["accounts"], held["persons"]),
        "plans": lambda: ingest.ingest_plans(rows),
        "active_sims": lambda: ingest.ingest_sims(rows, held["persons"]),
        "inactive_sims": lambda: ingest.ingest_archived_sims(rows, held["persons"], as_of),
        "active_offers": lambda: ingest.ingest_offers(rows, held["plans"], held["active_sims"]),
        "inactive_offers": lambda: ingest.ingest_archived_offers(rows, held["plans"], held["active_sims"], as_of),
        **{shop: lambda: retail.label_shop_rows(rows, table, held) for shop in retail.SHOP_TABLES},
        **{feed: lambda: ingest.validate_feed(rows, table, held["active_sims"], held["accounts"]) for feed in USAGE_FEEDS},
    }
    return rules[table]()


def load_database(raw: dict[str, DataFrame], out: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check the raw tables, parents first, and write accepted rows and rejects of each.

    Only accepted rows count as parents: the SIMs of a refused person are refused, and then
    their offers and usage. ``raw`` frames carry their arrival order. Returns how many rows of
    each table had each reason, null for accepted ones.
    """
    held, counts = {}, []
    for table in LOAD_ORDER:
        labelled = stored(label_table(table, raw[table], held, as_of), f"labelled-{table}", "zstd")
        held[table] = labelled.where("reason is null").drop("reason")
        names = TABLES[table].names
        write_tables({table_path(out, table): held[table].select(*names),
                      f"{out}/quarantine/{table}": labelled.where("reason is not null").select(*names, "reason")})
        counts.append(labelled.groupBy("reason").agg(F.count("*").alias("row_count")).select(F.lit(table).alias("table_name"), "reason", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def run_load_database(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Load all eighteen tables of a folder; the shops' tables come from the office's mixed records."""
    raw = {table: retail.read_office_records(spark, path, table) if table in retail.SHOP_TABLES else read_table(spark, path, table, ordered=True)
           for table in LOAD_ORDER}
    return load_database(raw, out or run_dir(spark, "load_database"), as_of)
