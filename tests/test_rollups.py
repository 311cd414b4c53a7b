"""Rolled-up changes against a full replay, and keys that are never given out twice."""

from datetime import datetime, timedelta
from functools import partial

import pytest

from orderflow.operators.replay import ORDER_IMAGE, table_as_of
from orderflow.plans.history import base_tables
from orderflow.sources.rollups import ChangeRollups, ranges
from orderflow.sources.sequences import KeySequence
from orderflow.sources.versions import paths_of
from tests.helpers import canonical


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("days", [0, 1, 6, 45, 64, 91])
def test_ranges_make_up_the_days(days):
    covered = [day for level, number in ranges(days) for day in range(number << level, (number + 1) << level)]
    assert covered == list(range(days)) and len(ranges(days)) == days.bit_count()


def test_rollups_added_in_parts_equal_a_replay(spark, sf, tmp_root):
    orders, changes, _, base_seq, start = base_tables(spark, sf)
    rollups = ChangeRollups(spark, tmp_root, base_seq, start, "order_id", ORDER_IMAGE)
    rollups.add(changes, 5)
    before = dict(paths_of(spark, rollups.versions, 5))
    rollups.add(changes.filter("ts >= '2024-01-06'"), 15)  # older changes are not read again
    after = dict(paths_of(spark, rollups.versions, 15))
    assert before.items() <= after.items() and {"0/14", "1/6", "2/2", "3/0"} <= after.keys() and "3/1" not in after
    ends = [start, start + timedelta(days=7), start + timedelta(days=14, hours=5), start + timedelta(days=15), datetime(2024, 1, 20, 3)]
    for target in ends:
        recent = changes.filter(changes.ts >= start + min(15, (target - start).days) * timedelta(days=1))
        assert _rows(rollups.as_of(orders, recent, target)) == _rows(table_as_of(orders, base_seq, changes, target=target))


def test_rollups_of_days_without_changes(spark, tmp_root):
    image = "k long, v string"
    base = spark.createDataFrame([(1, "a"), (2, "b")], image)
    moves = [(9, datetime(2024, 1, 4), "delete", 1, None), (10, datetime(2024, 1, 4, 1), "upsert", 3, "c")]
    changes = spark.createDataFrame(moves, f"seq long, ts timestamp_ntz, op string, {image}")
    rollups = ChangeRollups(spark, tmp_root, 5, datetime(2024, 1, 1), "k", ["v"])
    rollups.add(changes, 2)
    rollups.add(changes, 8)
    read = partial(rollups.as_of, base, changes.limit(0))
    assert _rows(read(datetime(2024, 1, 3))) == [(1, "a"), (2, "b")]
    assert _rows(read(datetime(2024, 1, 9))) == [(2, "b"), (3, "c")]


def test_reserved_keys_are_never_given_out_again(spark, tmp_root):
    keys = KeySequence(spark, tmp_root, size=10)
    assert keys.reserve(3, above=25) == 30
    assert KeySequence(spark, tmp_root, size=10).reserve(25, above=2) == 40  # the table's highest rows were deleted
    assert keys.reserve(1) == 70


def test_two_jobs_never_get_the_same_keys(spark, tmp_root, monkeypatch):
    keys, other = KeySequence(spark, tmp_root, size=10), KeySequence(spark, tmp_root, size=10)
    taken = keys._taken()
    assert other.reserve(20) == 0
    monkeypatch.setattr(keys, "_taken", lambda: taken)  # as if it had looked before the other job reserved
    assert keys.reserve(20) == 20
