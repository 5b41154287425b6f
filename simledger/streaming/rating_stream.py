"""Continuous rating of usage feeds with Structured Streaming.

Events are grouped by phone with ``transformWithState``. The phone's credit and its
offers' allowances are one state value, which also holds the keys of the events already seen while they are few.
More are a map with an entry per month, so a micro-batch reads and writes only the months of its own events, however
long a phone's history is, and each phone needs few calls to the state store. Events pass the state as JSON, as each
column of a row costs time there. The state lives in the query's checkpoint, so balances carry over
between micro-batches and across restarts. The opening state comes from a stream-static
join with the SIM and offer snapshots and is read only on a phone's first event.
Events are rated in arrival order; there is no watermark, since a late event is
rated against the state at the time it arrives. The charging rules are the same
``PhoneLedger`` the batch jobs use.

Output goes to a Parquet file sink, whose commit log makes each micro-batch's
output exactly-once: a replayed batch adds no rows. Besides one row per event, each
micro-batch emits one balance row per phone it touched; the closing balances after
the stream drains are the latest balance row of each phone.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from simledger.catalog import TABLES
from simledger.functions.columns import from_cents, to_cents
from simledger.operators.rating import FEED_OF, KIND_RANK, PhoneLedger, prepare, rating_state
from simledger.operators.renewal import ALLOWANCES
from simledger.sources.tables import ARRIVAL, read_stream, read_table, table_path
from simledger.session import run_dir

BALANCE_SCHEMA = "credit long, offers string, version long, known boolean, seen string"
_EPOCH = dt.date(1970, 1, 1).toordinal()
#: Event keys of a phone that are kept with its balance, at most.
FEW_EVENTS = 256
#: Rated events that leave the state in one row, at most.
CHUNK = 1000
#: Spark's state store with one entry per map key, and the setting that chooses it.
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUT_SCHEMA = T.StructType([
    T.StructField("rec", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("event_date", T.DateType()), T.StructField("time_us", T.LongType()),
    T.StructField("iban", T.StringType()), T.StructField("peer_phone", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("amount", T.ShortType()),
    T.StructField("data_used", T.ShortType()), T.StructField("outcome", T.StringType()),
    T.StructField("plan_name", T.StringType()), T.StructField("cost_c", T.LongType()),
    T.StructField("credit_after_c", T.LongType()), T.StructField("left_after", T.LongType()),
    T.StructField("version", T.LongType()), T.StructField("offers", T.StringType()),
    T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType()),
])
#: Columns of a rated event as JSON, beside its phone and version.
_PACKED = T.StructType([f for f in OUT_SCHEMA if f.name not in ("phone", "version", "event_date")] + [T.StructField("_date", T.LongType())])
#: What only the rating of an event needs.
_NEEDED = ("_key", "_pre", "_units", "_cost_c", "_time")


def _feed_stream(spark: SparkSession, path: str, feed: str, max_files: int | None) -> DataFrame:
    kind = {v: k for k, v in FEED_OF.items()}[feed]
    df = read_stream(spark, table_path(path, feed), TABLES[feed].schema, max_files)
    fields = {"iban": "string", "peer_phone": "string", "status": "string", "amount": "smallint",
              "duration_us": "bigint", "data_used": "smallint", "cost": "decimal(6,2)"}
    cols = [F.lit(kind).alias("kind"), "phone", "event_date", "time_us"]
    cols += [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in fields.items()]
    cols += [F.col(c).alias(name) for name, c in ARRIVAL.items()]
    return df.select(*cols)


def _opening(active_sims: DataFrame, active_offers: DataFrame) -> DataFrame:
    """Per phone: opening credit in cents and its SIM's offers, packed as JSON.

    A SIM holds at most one offer per plan (plan and SIM are the offer's key), so the
    packed list is bounded by the plan catalogue.
    """
    sims, offers = rating_state(active_sims, active_offers)
    packed = offers.groupBy("phone").agg(F.sort_array(F.collect_list(F.struct("plan_name", "sim_code", *ALLOWANCES))).alias("offers"))
    return sims.join(packed, "phone", "left").select("phone", F.to_json(F.struct(to_cents("credit").alias("credit"), "offers")).alias("opening"))


class PhoneRater(StatefulProcessor):
    """Rates each phone's events against the state that its earlier ones left."""

    def __init__(self, event_order: bool):
        self.event_order = event_order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.balance = handle.getValueState("balance", BALANCE_SCHEMA)
        self.seen = handle.getMapState("seen", "month string", "events string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for row in _rate_phone(rows, self.balance, self.seen, self.event_order):
            yield Row(phone=key[0], version=row.version, rated=row.rated)

    def close(self) -> None:
        pass


class SeenEvents:
    """The event keys that a phone has had: few in one text, more by month."""

    def __init__(self, state, few: str | None):
        self.state, self.few, self.months, self.grown = state, None if few is None else set(json.loads(few)), {}, set()

    def add(self, date: int, key: str) -> bool:
        """Note the key of an event on ``date`` (days since 1970); False if it was there already."""
        key = f"{date} {key}"
        held = self._month(date) if self.few is None else self.few
        if key in held:
            return False
        held.add(key)
        if self.few is None:
            self.grown.add(_month_of(date))
        return True

    def _month(self, date: int) -> set[str]:
        month = _month_of(date)
        if month not in self.months:
            held = self.state.getValue((month,))
            self.months[month] = set(json.loads(held[0])) if held else set()
        return self.months[month]

    def save(self) -> str | None:
        """Store the months that have grown; returns the text of few keys, or None if they are kept by month."""
        if self.few is not None and len(self.few) <= FEW_EVENTS:
            return json.dumps(list(self.few))
        for key in self.few or ():
            self.months.setdefault(_month_of(int(key.split(" ", 1)[0])), set()).add(key)
        for month in self.grown if self.few is None else self.months:
            self.state.updateValue((month,), (json.dumps(list(self.months[month])),))
        return None


def _month_of(date: int) -> str:
    return f"{dt.date.fromordinal(_EPOCH + date):%Y-%m}"


def _rate_phone(rows: Iterator[Row], balance, held, event_order: bool) -> Iterator[Row]:
    def arrival(e):
        return e["_time"], e["_file"], e["_row"]

    def moment(e):
        date, time = e.get("_date"), e.get("time_us")
        return date is None, date or 0, time is None, time or 0, KIND_RANK[e["kind"]], arrival(e)

    events, opening = [], None
    for _, event, opening in rows:
        events.append(json.loads(event))
    events.sort(key=moment if event_order else arrival)
    found = balance.get()
    if found:
        credit, offers_js, version, known, few = found
        ledger = PhoneLedger(credit, json.loads(offers_js)) if known else None
    else:
        version, known, few, ledger = 0, opening is not None, "[]", None
        if known:
            first = json.loads(opening)
            ledger = PhoneLedger(first.get("credit"), [[o["plan_name"], o.get("sim_code"), *(o.get(a) for a in ALLOWANCES)] for o in first.get("offers") or []])
    version += 1
    seen = SeenEvents(held, few)
    for event in events:
        key, pre, units, cost, _ = (event.pop(c, None) for c in _NEEDED)
        kind = event["kind"]
        if key is not None and not seen.add(event["_date"], f"{event['time_us']} {kind} {key}"):
            pre = "duplicate"
        elif ledger is None:
            pre = "no_sim"
        result = ledger.apply(kind, pre, units, cost) if pre is None or pre == "free" else (pre, None, None, None, None)
        event["outcome"], event["plan_name"], event["cost_c"], event["credit_after_c"], event["left_after"] = result
    offers_js = json.dumps(ledger.offers if ledger else [])
    if ledger is not None:
        events.append({"rec": "balance", "credit_after_c": ledger.credit, "offers": offers_js})
    balance.update((ledger.credit if ledger else 0, offers_js, version, known, seen.save()))
    for i in range(0, len(events), CHUNK):
        yield Row(version=version, rated=json.dumps(events[i:i + CHUNK]))


def rate_stream(spark: SparkSession, path: str, feeds: list[str], active_sims: DataFrame, active_offers: DataFrame,
                out: str, event_order: bool = False, available_now: bool = True, max_files: int | None = None):
    """Start the rating stream over ``feeds`` under folder ``path``; returns the query.

    The sink is ``out/events`` and the checkpoint ``out/checkpoint``. A micro-batch takes
    ``max_files`` new files of each feed, or by default as many as ``read_stream`` does.
    """
    stream = reduce(DataFrame.unionByName, [_feed_stream(spark, path, f, max_files) for f in feeds])
    fields = [f.name for f in _PACKED if f.name in (*stream.columns, "_date")]
    packed = prepare(stream).withColumn("_time", F.unix_micros("_time")).select("phone", F.to_json(F.struct(*fields, *_NEEDED)).alias("event"))
    joined = packed.join(_opening(active_sims, active_offers), "phone", "left").select("phone", "event", "opening")
    rated = joined.groupBy("phone").transformWithState(PhoneRater(event_order), "phone string, version long, rated string", "append", "none")
    rated = rated.select("phone", "version", F.explode(F.from_json("rated", T.ArrayType(_PACKED))).alias("_e")).select("phone", "version", "_e.*")
    rated = rated.withColumns({"rec": F.coalesce("rec", F.lit("event")), "event_date": F.date_from_unix_date(F.col("_date").cast("int"))}).select(*OUT_SCHEMA.names)
    writer = (rated.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/checkpoint").option("path", f"{out}/events"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query keeps the settings that it was started with.
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STORE_SETTING, before)


def closing_balances(spark: SparkSession, out: str) -> DataFrame:
    """Latest balance per phone from a drained stream's output."""
    bal = spark.read.parquet(f"{out}/events").filter(F.col("rec") == "balance")
    return bal.groupBy("phone").agg(F.max_by(F.struct("credit_after_c", "offers"), "version").alias("b")).select(
        "phone", from_cents("b.credit_after_c").alias("credit"), F.col("b.offers").alias("offers"))


def _drain(spark, path, feeds, out, event_order):
    sims = read_table(spark, path, "active_sims", ordered=True)
    offers = read_table(spark, path, "active_offers")
    q = rate_stream(spark, path, feeds, sims, offers, out, event_order)
    q.awaitTermination()
    closing_balances(spark, out).write.mode("errorifexists").parquet(f"{out}/closing")
    return spark.read.parquet(f"{out}/events").filter(F.col("rec") == "event")


def run_stream_rate_calls(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Rate the call feed as a stream (arrival order) until drained."""
    out = out or run_dir(spark, "stream_rate_calls")
    ev = _drain(spark, path, ["calls"], out, event_order=False)
    charged = F.when(F.col("outcome") == "credit", from_cents("cost_c")).when(
        F.col("outcome").isin("free", "offer"), F.lit(0)).cast("decimal(6,2)")
    return ev.select("phone", "event_date", "time_us", "peer_phone", "status", "outcome", "plan_name",
                     charged.alias("cost"), from_cents("credit_after_c").alias("credit_after"))


def run_rate_usage_stream(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Rate all four feeds as one stream until drained."""
    out = out or run_dir(spark, "rate_usage_stream")
    ev = _drain(spark, path, ["topups", "messages", "calls", "data_sessions"], out, event_order=True)
    charged = (F.when(F.col("outcome").isin("credit", "topup"), F.col("cost_c")).otherwise(F.lit(0)))
    return ev.select("kind", "phone", "event_date", "time_us", "outcome", "plan_name",
                     from_cents(charged).alias("cost"), from_cents("credit_after_c").alias("credit_after"))
