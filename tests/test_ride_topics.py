"""Quarantine, ride facts and the account of topics. All messages are made up for the tests."""

import datetime as dt
import hashlib
import os

import pytest

from farebox import jobs
from farebox.plans import models, staging
from farebox.schemas import MESSAGE_ENVELOPE, ZONES
from farebox.streaming import __main__ as shell
from farebox.streaming import rides as R
from farebox.streaming.jobs import start_quarantine, start_ride_facts
from farebox.streaming.topics import read_topic_batches
from tests.oracle import assert_matches

GOOD = "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2,1.0,B1"
VALUES = {
    GOOD: None,
    '"B,1",2019-01-01 00:00:00,,1,2,,': None,  # a comma in quotes, and empty fields
    ",,,,,,": None,
    None: "no value",
    "": "field count",
    "B2,2019-01-01 00:00:00": "field count",
    GOOD + ",more": "field count",
    '"B1,2019-01-01 00:00:00,,1,2,,B1': "field count",  # quotes never closed
    "B3,2019-01-01 00:00:00,,161.0,2,,B3": "bad field",
    "B3,yesterday,,1,2,,B3": "bad field",
    "B3,2019-01-01 00:00:00,,1,264,,B3": None,
    "B3,,2019-01-02 00:00:00,2,2,,": None,
}


def _messages(spark, values, first=0):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(b"", v if v is None else v.encode(), "rides", 0, i, at, 0) for i, v in enumerate(values, first)]
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


def _in_steps(spark, folder, steps, start):
    """Run a stream to its end after each part of the values, as if it had been stopped in between."""
    values, source = list(VALUES), os.path.join(folder, "source")
    size = -(-len(values) // steps)
    for first in range(0, len(values), size):
        _messages(spark, values[first : first + size], first).coalesce(1).write.mode("append").parquet(source)
        start(source).awaitTermination()


@pytest.mark.parametrize("steps", [1, 4])
def test_quarantine_holds_each_bad_message_once(spark, scratch, steps):
    _in_steps(spark, scratch, steps, lambda source: start_quarantine(spark, source, f"{scratch}/checkpoint", f"{scratch}/topics", available_now=True))
    found = R.decode_quarantine_records(read_topic_batches(spark, f"{scratch}/topics", R.QUARANTINE_TOPIC)).collect()
    expected = [(0, i, reason, None if v is None else v.encode()) for i, (v, reason) in enumerate(VALUES.items()) if reason]
    assert sorted((*r[:3], None if r.value is None else bytes(r.value)) for r in found) == expected


def test_quarantine_matches_its_statement(spark, odd):
    assert_matches(jobs.quarantine_ride_messages(spark, odd), odd, R.UNDECODED_RIDES_SQL)


@pytest.mark.parametrize("steps", [1, 4])
def test_ride_facts_hold_each_ride_once(spark, scratch, steps):
    zones = spark.createDataFrame([(1, "Queens", "Astoria", "x"), (2, "Bronx", "Soundview", "x"), (264, "Unknown", "NA", "N/A")], ZONES)
    _in_steps(spark, scratch, steps, lambda source: start_ride_facts(spark, source, f"{scratch}/checkpoint", zones, f"{scratch}/facts", available_now=True))
    found = {r.offset: r for r in spark.read.parquet(f"{scratch}/facts").collect()}
    values = list(VALUES)
    wanted = [0, 1, values.index(GOOD + ",more"), values.index("B3,yesterday,,1,2,,B3"), len(values) - 1]
    assert sorted(found) == wanted and spark.read.parquet(f"{scratch}/facts").count() == len(wanted)
    ride = found[0]
    assert (ride.pickup_borough, ride.dropoff_zone, ride.sr_flag, ride.pickup_datetime) == ("Queens", "Soundview", 1, dt.datetime(2019, 1, 1))
    assert found[len(values) - 1].tripid == hashlib.md5(b"B3-_null_").hexdigest()


def test_ride_facts_equal_the_batch_models(spark, sf0001):
    """Keys, times and zones are those that the for-hire models give the same trips."""
    messages = spark.read.parquet(f"{sf0001}/ride_messages.parquet").where("topic = 'rides'")
    dim = models.dim_zones(spark.read.parquet(f"{sf0001}/taxi_zones.parquet"))
    wanted = models.fact_fhv_trips(staging.stage_fhv(R.decode_rides(messages)), dim)
    found = jobs.stream_rides_to_facts(spark, sf0001).drop("partition", "offset")
    assert found.count() == wanted.count() and found.exceptAll(wanted).count() == 0


def test_no_ride_is_lost_between_topics(spark, sf0001):
    counts = jobs.ride_topic_round_trip(spark, sf0001)
    fhv = spark.read.parquet(f"{sf0001}/fhv_trips.parquet").groupBy("pulocationid").count()
    expected = {(None if r[0] is None else int(r[0]), r[1], r[1], r[1]) for r in fhv.collect()}
    assert {tuple(r) for r in counts.collect()} == expected


def test_shell_hands_sink_settings_on_and_refuses_wrong_ones(monkeypatch):
    started = []
    query = type("Query", (), {"awaitTermination": lambda self: None})()
    for name in ("start_metrics", "start_mirror", "start_quarantine"):
        monkeypatch.setattr(shell, name, lambda *a, name=name, **k: started.append((name, k["sink_options"])) or query)
    settings = ["--checkpoint-location", "c", "--bootstrap-servers", "b:1", "--sink-option", "kafka.linger.ms=0", "--sink-option", "kafka.batch.size=250"]
    for flag, name in (("--metrics", "start_metrics"), ("--mirror", "start_mirror"), ("--quarantine", "start_quarantine")):
        shell.main([flag, *settings])
        assert started.pop() == (name, {"kafka.linger.ms": "0", "kafka.batch.size": "250"})
    for wrong in (["--source", "s"], ["--source", "s", "--topic-root", "t", "--sink-option", "a=b"], ["--bootstrap-servers", "b:1", "--sink-option", "a"]):
        with pytest.raises(SystemExit):
            shell.main(["--checkpoint-location", "c", *wrong])
    assert not started
