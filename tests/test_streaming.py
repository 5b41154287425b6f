import json
import os
import tempfile
import time
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from simledger.operators import ingest as I
from simledger.streaming import ingest_stream as IS
from simledger.streaming import rating_stream as RS

import brute_rating as BR
from oracle import bag


def _split(src_dir, dst_dir, table, parts):
    """Copy ``table`` into a folder of ``parts`` files, oldest first, keeping row order."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    os.makedirs(f"{dst_dir}/{table}.parquet")
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        f = f"{dst_dir}/{table}.parquet/part-{i:03d}.parquet"
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), f)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(f)
    return files


def _copy(src_dir, dst_dir, table):
    pq.write_table(pq.read_table(f"{src_dir}/{table}.parquet"), f"{dst_dir}/{table}.parquet")


def _expected_calls(path):
    out, *_ = BR.rate(path, ["call"], row_order=True)
    return [(e["row"]["phone"], e["row"]["event_date"], e["row"]["time_us"], e["row"]["peer_phone"],
             e["row"]["status"], e["outcome"], e["plan_name"], e["cost"], e["credit_after"]) for e in out]


def test_stream_rate_calls_one_batch(spark, sf001):
    assert bag(RS.run_stream_rate_calls(spark, sf001).collect()) == bag(_expected_calls(sf001))


def test_stream_rate_calls_batches_and_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-calls-")
    for t in ("active_sims", "active_offers"):
        _copy(sf0001, work, t)
    files = _split(sf0001, work, "calls", 3)
    # Hold back the last file, drain, then let it arrive and restart from the checkpoint.
    held = f"{work}/held.parquet"
    os.rename(files[-1], held)
    out = f"{work}/out"
    RS.run_stream_rate_calls(spark, work, out)
    os.rename(held, files[-1])
    os.utime(files[-1], (time.time(), time.time()))
    second = f"{work}/out"
    sims = RS.read_table(spark, work, "active_sims", ordered=True)
    offers = RS.read_table(spark, work, "active_offers")
    RS.rate_stream(spark, work, ["calls"], sims, offers, second).awaitTermination()
    got = spark.read.parquet(f"{out}/events").filter("rec = 'event'")
    got = got.selectExpr(
        "phone", "event_date", "time_us", "peer_phone", "status", "outcome", "plan_name",
        "cast(case when outcome = 'credit' then cost_c / 100 when outcome in ('free', 'offer') then 0 end as decimal(6,2))",
        "cast(credit_after_c / 100 as decimal(6,2))")
    assert bag(got.collect()) == bag(_expected_calls(sf0001))


def test_rate_usage_stream_one_batch_equals_batch(spark, sf001):
    out, *_ = BR.rate(sf001, ["topup", "message", "call", "data"])
    from decimal import Decimal
    exp = [(e["kind"], e["row"]["phone"], e["row"]["event_date"], e["row"]["time_us"], e["outcome"], e["plan_name"],
            e["cost"] if e["outcome"] in ("credit", "topup") else Decimal(0), e["credit_after"]) for e in out]
    assert bag(RS.run_rate_usage_stream(spark, sf001).collect()) == bag(exp)


def _expected_sims(spark, path):
    return I.ingest_sims(I.read_table(spark, path, "active_sims", ordered=True),
                         I.read_table(spark, path, "persons")).select(*IS.COLS, "reason")


def test_stream_validated_ingest_equals_batch(spark, sf001):
    got = IS.run_stream_validated_ingest(spark, sf001)
    assert bag(got.collect()) == bag(_expected_sims(spark, sf001).collect())


def test_stream_validated_ingest_batches_restart_and_replay(spark, data_dir):
    src = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="stream-sims-")
    _copy(src, work, "persons")
    files = _split(src, work, "active_sims", 4)
    held = [f"{work}/held-{i}.parquet" for i in range(len(files[2:]))]
    for f, h in zip(files[2:], held):
        os.rename(f, h)
    out = f"{work}/out"
    persons = IS.read_table(spark, work, "persons")
    IS.stream_validated_ingest(spark, f"{work}/active_sims.parquet", persons, out).awaitTermination()
    for f, h in zip(files[2:], held):
        os.rename(h, f)
        os.utime(f, (time.time(), time.time()))
    IS.stream_validated_ingest(spark, f"{work}/active_sims.parquet", persons, out).awaitTermination()
    # A replay of committed batches adds nothing.
    handler = IS._handler(spark, persons, out)
    handler(spark.createDataFrame([], "sim_code string, activated_on date, expires_on date, phone string, "
                                      "credit decimal(6,2), tax_code string, _file string, _row long"), 0)
    got = IS.ingested(spark, out)
    exp = _expected_sims(spark, src)
    assert bag(got.collect()) == bag(exp.collect())


def _batches(spark, out):
    return len([f for f in os.listdir(f"{out}/checkpoint/commits") if f.isdigit()])


def test_small_request_files_share_a_micro_batch(spark, sf0001):
    requests = tempfile.mkdtemp(prefix="stream-small-")
    _split(sf0001, requests, "active_sims", 4)
    _copy(sf0001, requests, "persons")
    got = IS.run_stream_validated_ingest(spark, requests, f"{requests}/out")
    assert bag(got.collect()) == bag(_expected_sims(spark, requests).collect())
    assert _batches(spark, f"{requests}/out") == 1


def test_small_call_files_share_a_micro_batch_in_order_of_arrival(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-small-")
    for t in ("active_sims", "active_offers"):
        _copy(sf0001, work, t)
    files = _split(sf0001, work, "calls", 4)
    expected = _expected_calls(sf0001)
    # The files' names now run against the order in which they came.
    for i, f in enumerate(files):
        os.rename(f, f"{os.path.dirname(f)}/later-{9 - i}.parquet")
    got = RS.run_stream_rate_calls(spark, work, f"{work}/out")
    assert bag(got.collect()) == bag(expected)
    assert _batches(spark, f"{work}/out") == 1


def test_stream_rate_calls_file_by_file(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-files-")
    files = _split(sf0001, work, "calls", 3)
    # A file that comes again holds only calls that were seen.
    again = f"{work}/calls.parquet/part-again.parquet"
    pq.write_table(pq.read_table(files[0]), again)
    sims, offers = RS.read_table(spark, sf0001, "active_sims", ordered=True), RS.read_table(spark, sf0001, "active_offers")
    RS.rate_stream(spark, work, ["calls"], sims, offers, f"{work}/out", max_files=1).awaitTermination()
    assert _batches(spark, f"{work}/out") == 4
    events = spark.read.parquet(f"{work}/out/events").filter("rec = 'event'")
    assert [r.outcome for r in events.filter("_file like '%part-again%'").select("outcome").distinct().collect()] == ["duplicate"]
    first = events.filter("_file not like '%part-again%'").groupBy("outcome").count().collect()
    assert {r.outcome: r["count"] for r in first} == dict(Counter(e[5] for e in _expected_calls(sf0001)))


class _State(dict):
    """A phone's state in memory, with the number of calls to it."""

    calls, balance = 0, None

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value

    def update(self, value):
        self.calls, self.balance = self.calls + 1, value


def _rate_made_up(state, days):
    """Outcomes of calls made up for the test, one on each of ``days``."""
    balance = SimpleNamespace(get=lambda: state.balance, update=state.update)
    rows = [("300", json.dumps({"kind": "call", "_date": day, "time_us": 1, "_key": "", "_pre": "free", "_time": 0, "_file": "a", "_row": i}), '{"credit": 500}')
            for i, day in enumerate(days)]
    rated = [e for row in RS._rate_phone(iter(rows), balance, state, True) for e in json.loads(row.rated)]
    return Counter(e["outcome"] for e in rated if "outcome" in e)


def test_a_phone_with_few_events_needs_few_calls_to_the_state_store():
    state = _State()
    assert _rate_made_up(state, range(0, 360, 30)) == {"free": 12}
    assert state.calls == 1 and not len(state)
    assert _rate_made_up(state, range(0, 390, 30)) == {"duplicate": 12, "free": 1}


def test_many_seen_events_are_kept_by_month():
    state = _State()
    assert _rate_made_up(state, range(200)) == {"free": 200}
    assert _rate_made_up(state, range(100, 400)) == {"duplicate": 100, "free": 200}
    assert len(state) == 14 and state.balance[-1] is None
    state.calls = 0
    assert _rate_made_up(state, [0, 1, 399, 400]) == {"duplicate": 3, "free": 1}
    assert state.calls == 4
