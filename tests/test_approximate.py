"""Sketch-based jobs stay within their stated error of the exact answers."""

import bisect

import pytest

from eventflow.plans import game_events
from tests.compare import duckdb_result

EXACT_DELAYS = """
WITH e AS (
    SELECT DISTINCT event_id, event_time, received_at FROM game_events WHERE event_time IS NOT NULL
)
SELECT epoch_us(event_time) // 3600000000 * 3600000000 AS h,
       list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1000.0)) AS delays
FROM e GROUP BY 1
"""

EXACT_PLAYERS = """
SELECT epoch_us(event_time) // 3600000000 * 3600000000 AS h, count(DISTINCT player_id) AS players
FROM game_events
WHERE event_time IS NOT NULL AND player_id IS NOT NULL
  AND event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline')
GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lateness_quantile_ranks(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {int(r.h): list(r.delays) for r in duckdb_result(EXACT_DELAYS, base).itertuples()}
    rows = game_events.lateness_quantiles(spark, base).collect()
    assert len(rows) == len(exact)
    for row in rows:
        delays = exact[int(row["hour_start"].timestamp() * 1_000_000)]
        n = len(delays)
        assert row["events"] == n
        for q, value in ((0.5, row["p50_ms"]), (0.95, row["p95_ms"]), (0.99, row["p99_ms"])):
            lo = bisect.bisect_left(delays, value - 1e-9)
            hi = bisect.bisect_right(delays, value + 1e-9)
            assert lo < hi, "the quantile must be one of the hour's delays"
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= max(1.0, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_players_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {int(r.h): r.players for r in duckdb_result(EXACT_PLAYERS, base).itertuples()}
    rows = game_events.approx_distinct_players_hourly(spark, base).collect()
    assert len(rows) == len(exact)
    for row in rows:
        truth = exact[int(row["hour_start"].timestamp() * 1_000_000)]
        assert abs(row["players"] - truth) <= 0.05 * truth
