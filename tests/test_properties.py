"""Properties of deduplication over generated inputs (made-up trips with colliding keys)."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.relational import dedupe_by_key
from farebox.plans import staging
from farebox.schemas import GREEN_RAW

ROW = st.tuples(
    st.sampled_from([None, 1, 2]),
    st.sampled_from(["2019-01-01 00:00:00", "2019-01-01 00:00:01"]),
    st.sampled_from([None, 1.0, 2.0, float("nan")]),
    st.sampled_from([None, 5, 7]),
)


def _frame(spark, rows):
    full = []
    for vendor, pickup, fare, pu in rows:
        r = {f.name: None for f in GREEN_RAW.fields}
        r.update(vendorid=vendor, lpep_pickup_datetime=pickup, fare_amount=fare, pulocationid=pu)
        full.append(tuple(r[f.name] for f in GREEN_RAW.fields))
    return spark.createDataFrame(full, GREEN_RAW)


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=8), st.randoms())
def test_staging_ignores_input_order(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    assert _rows(staging.stage_green(_frame(spark, rows))) == _rows(staging.stage_green(_frame(spark, shuffled)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=8))
def test_dedupe_is_idempotent(spark, rows):
    once = dedupe_by_key(_frame(spark, rows), ["vendorid", "lpep_pickup_datetime"])
    twice = dedupe_by_key(once, ["vendorid", "lpep_pickup_datetime"])
    assert _rows(once) == _rows(twice)
    keys = {(r[0], r[1]) for r in rows}
    assert once.count() == len(keys)


def test_staged_count_helper_matches_model(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2]), f"2019-01-01 00:00:0{rnd.randint(0, 3)}", 1.0, 5) for _ in range(40)]
    raw = _frame(spark, rows)
    assert staging.staged_row_count(raw, "green") == staging.stage_green(raw).count()
