import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from simledger.operators import quality as Q

import brute
from oracle import assert_same, duck

CASES = [
    ("check_required", Q.run_check_required, Q.CHECK_REQUIRED_SQL),
    ("check_types", Q.run_check_types, Q.CHECK_TYPES_SQL),
    ("check_ranges", Q.run_check_ranges, Q.CHECK_RANGES_SQL),
    ("check_enums", Q.run_check_enums, Q.CHECK_ENUMS_SQL),
    ("check_references", Q.run_check_references, Q.CHECK_REFERENCES_SQL),
    ("check_person_age", Q.run_check_person_age, Q.CHECK_PERSON_AGE_SQL),
    ("check_employee_age", Q.run_check_employee_age, Q.CHECK_EMPLOYEE_AGE_SQL),
    ("check_contract_dates", Q.run_check_contract_dates, Q.CHECK_CONTRACT_DATES_SQL),
    ("check_active_sim_dates", Q.run_check_active_sim_dates, Q.CHECK_ACTIVE_SIM_DATES_SQL),
    ("check_inactive_sim_dates", Q.run_check_inactive_sim_dates, Q.CHECK_INACTIVE_SIM_DATES_SQL),
    ("check_active_offer_dates", Q.run_check_active_offer_dates, Q.CHECK_ACTIVE_OFFER_DATES_SQL),
    ("check_inactive_offer_dates", Q.run_check_inactive_offer_dates, Q.CHECK_INACTIVE_OFFER_DATES_SQL),
    ("check_contract_overlap", Q.run_check_contract_overlap, Q.CONTRACT_OVERLAP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_dir, name, job, sql, scale):
    path = f"{data_dir}/{scale}"
    assert_same(job(spark, path), duck(path), sql)


def _ordered_duck(path):
    """DuckDB views that expose each row's position in its file as ``rn``."""
    import duckdb
    from simledger.catalog import SNAPSHOT_TABLES
    con = duckdb.connect()
    for t in SNAPSHOT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet', file_row_number=true)")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_unique_matches_brute_force(spark, data_dir, scale):
    from simledger.catalog import SNAPSHOT_TABLES, TABLES
    path = f"{data_dir}/{scale}"
    con = _ordered_duck(path)
    parts = []
    for t in SNAPSHOT_TABLES:
        spec = TABLES[t]
        rk = "concat_ws('|', " + ", ".join(f"coalesce(CAST(a.{c} AS VARCHAR), '')" for c in spec.key) + ")"
        for cols in [spec.key, *spec.unique]:
            same = " AND ".join(f"b.{c} = a.{c}" for c in cols)
            parts.append(f"SELECT '{t}', 'unique:{','.join(cols)}', {rk} FROM {t} a WHERE EXISTS "
                         f"(SELECT 1 FROM {t} b WHERE {same} AND b.file_row_number < a.file_row_number)")
    assert_same(Q.run_check_unique(spark, path), con, " UNION ALL ".join(parts))


def _contracts(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2020, 1, s) if s else None, t, dt.date(2020, 1, e) if e else None, i)
         for i, (t, s, e) in enumerate(rows)],
        "start_date date, tax_code string, end_date date, _seq long")


def test_admit_contracts_in_order(spark):
    # Days 1 to 10, 5 to 15, 12 to 20: the first and third are accepted.
    df = _contracts(spark, [("A", 1, 10), ("A", 5, 15), ("A", 12, 20), ("B", 3, None), ("B", 4, None)])
    out = {(r.tax_code, r.start_date.day): r.accepted for r in Q.admit_contracts(df).collect()}
    assert out == {("A", 1): True, ("A", 5): False, ("A", 12): True, ("B", 3): True, ("B", 4): False}


def test_overlap_boundaries(spark):
    # Old 10-20 against new 20-30 (passes), 15-25 and 5-25 (conflict).
    for new, hit in [((20, 30), False), ((15, 25), True), ((5, 25), True)]:
        df = _contracts(spark, [("A", 10, 20), ("A", *new)])
        pairs = Q.check_contract_overlap(df).filter(F.col("new_start") == dt.date(2020, 1, new[0])).count()
        assert (pairs > 0) == hit
    # Old 10-20 with new 5-20, and old open from 10 with new 5-15: pass, but conflict when strict.
    for old, new in [((10, 20), (5, 20)), ((10, None), (5, 15))]:
        df = _contracts(spark, [("A", *old), ("A", *new)])
        sel = F.col("new_start") == dt.date(2020, 1, 5)
        assert Q.check_contract_overlap(df).filter(sel).count() == 0
        assert Q.check_contract_overlap(df, strict=True).filter(sel).count() == 1


def test_age_boundaries(spark):
    as_of = dt.date(2023, 3, 1)
    persons = spark.createDataFrame(
        [("A", as_of - dt.timedelta(days=4383)), ("B", as_of - dt.timedelta(days=4382)), ("C", None)],
        "tax_code string, birth_date date")
    assert [r.row_key for r in Q.check_person_age(persons, as_of).collect()] == ["B"]
    adults = spark.createDataFrame([("E", dt.date(2005, 3, 1))], "tax_code string, birth_date date")
    emp = spark.createDataFrame([(1, "E")], "employee_id long, tax_code string")
    assert Q.check_employee_age(emp, adults, as_of).count() == 1
    assert Q.check_employee_age(emp, adults, dt.date(2023, 3, 2)).count() == 0


def test_degree_faculty(spark):
    d = spark.createDataFrame([(1, "diploma", "X"), (2, "bachelor", None), (3, "diploma", None), (4, "Diploma", "Y")],
                              "degree_id int, level string, faculty string")
    assert [r.degree_id for r in Q.check_degree_faculty(d).collect()] == [1]


def test_audit_snapshot_counts_every_check(spark, data_dir):
    path, want = f"{data_dir}/odd", Counter()
    for check in (Q.run_check_required, Q.run_check_types, Q.run_check_ranges, Q.run_check_enums, Q.run_check_unique, Q.run_check_references,
                  Q.run_check_person_age, Q.run_check_employee_age, Q.run_check_contract_dates, Q.run_check_active_sim_dates,
                  Q.run_check_inactive_sim_dates, Q.run_check_active_offer_dates, Q.run_check_inactive_offer_dates):
        want.update((r.table_name, r.rule) for r in check(spark, path).select("table_name", "rule").collect())
    got = Q.run_audit_snapshot(spark, path).collect()
    assert {(r.table_name, r.rule): r.violations for r in got} == want
    assert all(r.table_rows == len(brute.rows(path, r.table_name)) for r in got)


def _conflict(ns, ne, os_, oe):
    if ne is None and oe is None:
        return True
    if ne is None:
        return oe > ns
    if oe is None:
        return os_ < ns
    return os_ < ns < oe or os_ < ne < oe or (ns < os_ and ne > oe)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admit_contracts_matches_sequential(spark, data_dir, scale):
    import brute as B
    from oracle import bag
    path = f"{data_dir}/{scale}"
    kept, exp = {}, []
    for r in B.rows(path, "contracts"):
        s, t, e = r["start_date"], r["tax_code"], r["end_date"]
        ok = s is not None and t is not None and not any(_conflict(s, e, os_, oe) for os_, oe in kept.get(t, []))
        if ok:
            kept.setdefault(t, []).append((s, e))
        exp.append((s, t, e, ok))
    assert bag(Q.run_admit_contracts(spark, path).collect()) == bag(exp)
