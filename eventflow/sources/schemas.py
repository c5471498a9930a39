"""Explicit schemas of the input tables.

Nothing is inferred from data: every reader passes one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six variants of a game server event, as written in event_type.
GAME_EVENT_TYPES = (
    "GameStarted",
    "GameFinished",
    "PlayerRegistered",
    "PlayerOnline",
    "PlayerIsLookingForAGame",
    "PlayerOffline",
)
PLAYER_EVENT_TYPES = (
    "PlayerRegistered",
    "PlayerOnline",
    "PlayerIsLookingForAGame",
    "PlayerOffline",
)
GAME_TYPES = ("OneVsOne", "TwoVsTwo", "ThreeVsThree", "FourVsFour")
REGISTRATION = "PlayerRegistered"

CART_ADD = "AddToShoppingCartEvent"
CART_REMOVE = "RemovedFromShoppingCartEvent"

GAME_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("player_ids", T.ArrayType(T.StringType())),
        T.StructField("map_id", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("game_type", T.StringType()),
    ]
)

CART_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("source_id", T.StringType()),
    ]
)

PRODUCT_VIEWS = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
    ]
)

# Lines of files: sales exports and prose share one layout.
FILE_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

NUMBER_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

# A sales order, bound by position to the nine CSV fields.
SALES_ORDER = T.StructType(
    [
        T.StructField("transaction_id", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price_per_unit", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# The header line of a sales export.
SALES_HEADER = (
    "Transaction_ID,Date,Customer_ID,Gender,Age,Product_Category,"
    "Quantity,Price_per_Unit,Total_Amount"
)

TABLE_SCHEMAS = {
    "game_events": GAME_EVENTS,
    "cart_events": CART_EVENTS,
    "page_cart_events": CART_EVENTS,
    "product_views": PRODUCT_VIEWS,
    "sales_feed": FILE_LINES,
    "text_lines": FILE_LINES,
    "number_feed": NUMBER_FEED,
}
