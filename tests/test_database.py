"""The whole database from raw tables, and corrections of its master data."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from simledger.catalog import TABLES
from simledger.operators import corrections, ingest, retail
from simledger.plans import database
from simledger.sources.tables import SEQ, read_table, stored

import brute as B
from oracle import bag

#: References that hold in a loaded database, beside those that the tables declare.
MORE = {"contracts": [("site_code", "sites", "site_code")], "topups": [("iban", "accounts", "iban")]}
REASONS = {("persons", "active_sims"): "no_owner", ("persons", "inactive_sims"): "no_owner", ("employees", "contracts"): "no_employee", ("employees", "degrees"): "no_employee",
           "persons": "no_person", "plans": "no_plan", "active_sims": "no_sim", "accounts": "no_account", "sites": "no_site", "phone_models": "no_model"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_reference_of_a_loaded_database_holds(spark, data_dir, tmp_path, scale):
    path, out = f"{data_dir}/{scale}", str(tmp_path / "db")
    counts = database.run_load_database(spark, path, out=out).collect()
    rows = Counter()
    for r in counts:
        rows[r.table_name] += r.row_count
    office = Counter(r["record_type"] for r in B.rows(path, "office_records"))
    assert rows == {t: office[t] if t in retail.SHOP_TABLES else len(B.rows(path, t)) for t in database.LOAD_ORDER}
    count = lambda sql: duckdb.connect().execute(sql).fetchone()[0]
    for table in database.LOAD_ORDER:
        kept, refused = f"'{out}/{table}.parquet/*.parquet'", f"'{out}/quarantine/{table}/*.parquet'"
        assert count(f"SELECT count(*) FROM {kept}") == sum(r.row_count for r in counts if (r.table_name, r.reason) == (table, None))
        for column, parent, key in [*TABLES[table].references, *MORE.get(table, [])]:
            parents = f"(SELECT {key} FROM '{out}/{parent}.parquet/*.parquet')"
            assert count(f"SELECT count(*) FROM {kept} WHERE {column} NOT IN {parents}") == 0
            # Nobody is refused for a parent that is there.
            reason = REASONS.get((parent, table)) or REASONS[parent]
            assert count(f"SELECT count(*) FROM {refused} WHERE reason = '{reason}' AND {column} IN {parents}") == 0


def sequential(rows, table):
    """Latest details per key, and the log, row by row."""
    key, held, changes, log = TABLES[table].key, {}, Counter(), []
    text = lambda v: None if v is None else str(v)
    for r in rows:
        k = tuple(r[c] for c in key)
        new = {c: r[c] for c in TABLES[table].names}
        old = held.get(k, new)
        changed = [c for c in new if new[c] != old[c]]
        changes[k] += bool(changed)
        log += [(table, "|".join(map(str, k)), changes[k], c, text(old[c]), text(new[c])) for c in changed]
        held[k] = new
    return [tuple(r.values()) for r in held.values()], log


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_corrections(spark, data_dir, tmp_path, scale):
    path, out = f"{data_dir}/{scale}", str(tmp_path / "merged")
    got = corrections.run_merge_corrections(spark, path, out=out).collect()
    persons = read_table(spark, path, "persons", ordered=True)
    accounts = ingest.ingest_accounts(read_table(spark, path, "accounts", ordered=True)).where("reason is null")
    labelled = {"persons": ingest.ingest_persons(persons), "account_holders": ingest.ingest_account_holders(read_table(spark, path, "account_holders", ordered=True), accounts, persons)}
    shops = {}
    for table in retail.SHOP_TABLES:
        labelled[table] = retail.label_shop_rows(retail.read_office_records(spark, path, table), table, shops)
        shops[table] = labelled[table].where("reason is null")
    want = []
    for table, rows in labelled.items():
        good = sorted(rows.where("reason is null or reason = 'duplicate'").collect(), key=lambda r: r[SEQ])
        latest, log = sequential(good, table)
        want += log
        assert bag(read_table(spark, out, table).collect()) == bag(latest)
    assert bag(got) == bag(want) and got


def test_corrections_of_one_busy_key(spark):
    rng = random.Random(5)
    values = [("a" if rng.random() < 0.8 else "b", rng.choice(["x", "X", "x ", "", "y"]), rng.choice([None, "", "d"])) for _ in range(9000)]
    rows = spark.createDataFrame([(m, b, d, i) for i, (m, b, d) in enumerate(values)], f"model_name string, brand string, description string, {SEQ} long")
    rows = stored(rows.repartition(5), "busy-models")
    want = sequential([dict(zip(TABLES["phone_models"].names, v)) for v in values], "phone_models")[1]
    for busy_rows in (1500, 1_000_000):
        assert bag(corrections.change_log(rows, "phone_models", busy_rows).collect()) == bag(want)
    # A row sent again right after itself changes nothing.
    twice = rows.select(*TABLES["phone_models"].names, F.explode(F.array(F.col(SEQ) * 2, F.col(SEQ) * 2 + 1)).alias(SEQ))
    assert corrections.change_log(stored(twice, "sent-twice"), "phone_models").count() == len(want)
