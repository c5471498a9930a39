"""Expressions over the flattened game-event union."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.sources.schemas import GAME_EVENT_TYPES, GAME_TYPES

_NICKNAMED = ("PlayerRegistered", "PlayerOnline", "PlayerOffline")
_PLAYER = ("PlayerRegistered", "PlayerOnline", "PlayerIsLookingForAGame", "PlayerOffline")


def invalid_reason(
    event_type: Column | None = None,
) -> Column:
    """Why a log row is not a valid event of its variant, or null when it is.

    Tags must match one of the six variants exactly, the event time must be
    present, and each variant needs its own fields (player, nickname, game,
    map, region, a known game type, and a non-empty player list without
    null members).
    """
    t = event_type if event_type is not None else F.col("event_type")
    c = F.col
    known_game_type = c("game_type").isin(*GAME_TYPES)
    players_ok = (
        c("player_ids").isNotNull()
        & (F.size(c("player_ids")) > 0)
        & ~F.exists(c("player_ids"), lambda p: p.isNull())
    )
    return (
        F.when(t.isNull(), F.lit("missing event_type"))
        .when(~t.isin(*GAME_EVENT_TYPES), F.lit("unknown event_type"))
        .when(c("event_time").isNull(), F.lit("missing event_time"))
        .when(t.isin(*_PLAYER) & c("player_id").isNull(), F.lit("missing player_id"))
        .when(t.isin(*_NICKNAMED) & c("nickname").isNull(), F.lit("missing nickname"))
        .when((t == "PlayerIsLookingForAGame") & ~F.coalesce(known_game_type, F.lit(False)), F.lit("bad game_type"))
        .when(t.isin("GameStarted", "GameFinished") & c("game_id").isNull(), F.lit("missing game_id"))
        .when((t == "GameStarted") & c("map_id").isNull(), F.lit("missing map_id"))
        .when((t == "GameStarted") & c("region_id").isNull(), F.lit("missing region_id"))
        .when((t == "GameStarted") & ~F.coalesce(known_game_type, F.lit(False)), F.lit("bad game_type"))
        .when((t == "GameStarted") & ~F.coalesce(players_ok, F.lit(False)), F.lit("bad player_ids"))
    )


def entity_id() -> Column:
    """The entity an event is about: ``game|<game_id>`` for game events,
    ``player|<player_id>|<nickname>`` for registered, online and offline
    events, ``player|<player_id>`` for a player looking for a game."""
    t = F.col("event_type")
    return (
        F.when(t.isin("GameStarted", "GameFinished"), F.concat(F.lit("game|"), F.col("game_id")))
        .when(t.isin(*_NICKNAMED), F.concat(F.lit("player|"), F.col("player_id"), F.lit("|"), F.col("nickname")))
        .when(t == "PlayerIsLookingForAGame", F.concat(F.lit("player|"), F.col("player_id")))
    )
