"""Login lockouts per session from a stream of login attempts.

Per session, in seq order, failures are counted; the fifth straight failure
locks the session for 300 seconds and resets the count, a success resets it,
and attempts made while locked are ignored entirely. The per-session state
lives in Spark's state store via ``applyInPandasWithState``, so it survives micro-batches
and restarts; the locks go to a file sink, which commits each micro-batch exactly once.

Attempts may arrive in any order. The state keeps a log of the session's attempts; one that
arrives after a later attempt was counted makes the session start over from its log. The
locks found then replace the earlier ones: every row carries the session's revision, and only
those of its latest revision count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fieldledger.functions.dates import ntz
from fieldledger.streaming.state import read_feed

LIMIT = 5
LOCK_SECONDS = 300
EPOCH = dt.datetime(1970, 1, 1)

OUTPUT = "session_id LONG, revision LONG, trigger_seq LONG, locked_at_us LONG, locked_until_us LONG"
STATE = "failures INT, locked_until_us LONG, last_seq LONG, revision LONG, log BINARY"
# One logged attempt.
ATTEMPT = np.dtype([("seq", "<i8"), ("ts_us", "<i8"), ("success", "?")])


def lock_sessions(limit: int = LIMIT, seconds: int = LOCK_SECONDS):
    """The per-session state function (its arguments fix the lock rule)."""
    span = seconds * 1_000_000

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        failures, until, last, revision, log = state.get if state.exists else (0, None, None, 0, b"")
        past = np.frombuffer(bytes(log), ATTEMPT)
        events = pd.concat(list(batches)).drop_duplicates("seq").sort_values("seq")
        events = events[~events["seq"].isin(past["seq"])]
        new = np.zeros(len(events), ATTEMPT)
        for name in ATTEMPT.names:
            new[name] = events[name]
        out = []
        every = np.concatenate([past, new])
        if last is not None and len(new) and new["seq"][0] < last:
            every.sort(order="seq")
            new, failures, until, revision = every, 0, None, revision + 1
            out.append((int(key[0]), revision, None, None, None))  # takes back the locks found before
        for seq, ts, ok in new.tolist():
            if until is not None and ts < until:
                continue
            if ok:
                failures = 0
                continue
            failures += 1
            if failures >= limit:
                until = ts + span
                failures = 0
                out.append((int(key[0]), revision, seq, ts, until))
        last = int(every["seq"].max()) if len(every) else None
        state.update((int(failures), until, last, revision, every.tobytes()))
        yield pd.DataFrame(out, columns=["session_id", "revision", "trigger_seq", "locked_at_us", "locked_until_us"]).astype("Int64")

    return step


def attempts(events: DataFrame) -> DataFrame:
    """Login attempts of sessions with their time in microseconds."""
    return (events.filter((F.col("entity") == "session")
                          & F.col("action").isin("login.failure", "login.success"))
            .select(F.col("entity_id").alias("session_id"), "seq",
                    F.timestamp_diff("MICROSECOND", ntz(EPOCH), F.col("ts")).alias("ts_us"),
                    (F.col("action") == "login.success").alias("success")))


def run_lockout_stream(spark: SparkSession, events_path: str, root: str,
                       files_per_trigger: int | None = None) -> None:
    feed = attempts(read_feed(spark, events_path, "change_events", files_per_trigger))
    locks = feed.groupBy("session_id").applyInPandasWithState(
        lock_sessions(), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    query = (locks.writeStream.format("parquet").option("path", f"{root}/locks")
             .option("checkpointLocation", f"{root}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def current_locks(spark: SparkSession, root: str) -> DataFrame:
    found = spark.read.schema(OUTPUT).parquet(f"{root}/locks")
    latest = found.groupBy("session_id").agg(F.max("revision").alias("revision"))
    locks = found.where("trigger_seq is not null").join(latest, ["session_id", "revision"])
    epoch = ntz(EPOCH)
    return locks.select(
        "session_id",
        F.timestamp_add("MICROSECOND", F.col("locked_at_us"), epoch).alias("locked_at"),
        F.timestamp_add("MICROSECOND", F.col("locked_until_us"), epoch).alias("locked_until"),
        "trigger_seq")
