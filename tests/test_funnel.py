"""The registration funnel on a small log built for the test."""

import datetime as dt
import tempfile

from eventflow.plans import game_events
from eventflow.sources.schemas import GAME_EVENTS

BASE = dt.datetime(2026, 3, 1, 10, 0, 0)


def _event(i, kind, player, seconds):
    # Made-up players and events for the test.
    nick = None if kind == "PlayerIsLookingForAGame" else f"nick-{player}"
    game_type = "OneVsOne" if kind == "PlayerIsLookingForAGame" else None
    t = BASE + dt.timedelta(seconds=seconds)
    return (f"e{i:03d}", i, t, t, kind, player, nick, None, None, None, None, game_type)


def test_funnel_steps(spark):
    rows = [
        ("PlayerRegistered", "a", 0), ("PlayerOnline", "a", 60), ("PlayerIsLookingForAGame", "a", 120),
        ("PlayerRegistered", "b", 0), ("PlayerOnline", "b", 500), ("PlayerIsLookingForAGame", "b", 700),
        ("PlayerRegistered", "c", 0), ("PlayerIsLookingForAGame", "c", 30), ("PlayerOnline", "c", 60),
        ("PlayerRegistered", "d", 5), ("PlayerOnline", "d", 5), ("PlayerIsLookingForAGame", "d", 5),
        ("PlayerRegistered", "e", 0), ("PlayerOnline", "e", 601),
        ("PlayerRegistered", "f", 3700),
    ]
    events = [_event(i, kind, player, s) for i, (kind, player, s) in enumerate(rows)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(events, GAME_EVENTS)
    df.unionByName(df.limit(3)).write.parquet(f"{folder}/game_events.parquet")
    got = {r["hour_start"].hour: (r["registrations"], r["went_online"], r["looked_for_game"])
           for r in game_events.player_event_funnel(spark, folder).collect()}
    assert got == {10: (5, 4, 2), 11: (1, 0, 0)}
