"""Hourly action counts in time zones that are not whole hours from UTC or skip an hour."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from tessera.streaming.hourly import read_hourly_counts, stream_hourly_counts

# Made-up actions around full and half hours, one delivered twice, one NULL member,
# and some in the hour that New York's clocks skip.
ACTIONS = [
    (1, "u1", "view", datetime(2024, 3, 10, 1, 10)), (2, "u1", " View", datetime(2024, 3, 10, 1, 50)),
    (3, "u2", "view", datetime(2024, 3, 10, 1, 59, 59, 999999)), (3, "u2", "view", datetime(2024, 3, 10, 1, 59, 59, 999999)),
    (4, "u1", "view", datetime(2024, 3, 10, 2, 0)), (5, "u1", "view", datetime(2024, 3, 10, 2, 45)),
    (6, "u2", "view", datetime(2024, 3, 10, 3, 45)), (7, None, "buy", datetime(2024, 3, 10, 3, 15)),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_hours_are_those_of_the_recorded_clock(spark, tmp_path, zone):
    schema = "action_id bigint, user_id string, action_type string, action_time timestamp_ntz"
    source = spark.createDataFrame(ACTIONS, schema)
    source.write.parquet(str(tmp_path / "in"))
    actions, members = defaultdict(int), defaultdict(set)
    for _, user, kind, time in set(ACTIONS):
        key = time.replace(minute=0, second=0, microsecond=0), kind.strip().lower()
        actions[key] += 1
        members[key].add(user)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stream_hourly_counts(spark, str(tmp_path / "in"), source.schema, str(tmp_path / "out"), str(tmp_path / "log"))
        found = read_hourly_counts(spark, str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {(r.window_start, r.action_type): (r.actions, r.members) for r in found} == {
        key: (n, len(members[key])) for key, n in actions.items()}
    assert len(found) == len(actions)
