"""Game events as the servers send them: one JSON object a message, instants as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.sources.schemas import GAME_EVENTS

#: Instants such as 2026-03-01T08:15:00.250Z; any UTC offset and up to six decimals.
INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_BROKEN = "_broken"
_INSTANTS = [field.name for field in GAME_EVENTS if isinstance(field.dataType, T.TimestampType)]
_AS_SENT = T.StructType(
    [*[T.StructField(f.name, T.StringType() if f.name in _INSTANTS else f.dataType) for f in GAME_EVENTS], T.StructField(_BROKEN, T.StringType())]
)


def parsed_messages(messages: DataFrame, message: str = "value") -> DataFrame:
    """The typed columns of every message, the message itself, and why it is invalid (``reason``, null if it is valid).

    A field that is missing is null.  A message is invalid if it is not one whole
    JSON object, a field has the wrong type, or an instant is no instant.
    """
    sent = messages.select(F.col(message).alias("message"), F.from_json(message, _AS_SENT, {"columnNameOfCorruptRecord": _BROKEN}).alias("_sent"))
    instants = {name: F.try_to_timestamp(F.col(f"_sent.{name}"), F.lit(INSTANT)) for name in _INSTANTS}
    wrong = [F.when(F.col(f"_sent.{name}").isNotNull() & at.isNull(), f"{name} is no instant") for name, at in instants.items()]
    # The parser stops at the end of the first object; as an array of one, a message with more behind it is malformed.
    alone = F.json_array_length(F.concat(F.lit("["), "message", F.lit("]"))) == 1
    whole = alone & F.col("message").rlike(r"^\s*\{") & F.col(f"_sent.{_BROKEN}").isNull()
    return sent.select(
        *[instants.get(name, F.col(f"_sent.{name}")).alias(name) for name in GAME_EVENTS.names],
        "message",
        F.coalesce(F.when(~F.coalesce(whole, F.lit(False)), "not one whole JSON object of the right types"), *wrong).alias("reason"),
    )
