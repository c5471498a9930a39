"""Shop jobs over cart events and product views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import utc_day
from eventflow.operators.neighbours import with_next
from eventflow.operators.scan import prefix_scan
from eventflow.operators.sessions import sessions
from eventflow.operators.windows import sliding, top_per_window, tumbling
from eventflow.sources.schemas import CART_ADD, CART_REMOVE
from eventflow.sources.tables import load_table

SUBMISSION = ["user_id", "event_type", "sku", "quantity", "event_time", "source_id"]


def product_key(product_id: Column) -> Column:
    """Product code with surrounding spaces and case ignored."""
    return F.upper(F.trim(product_id))


def cart_delta(event_type: Column, quantity: Column) -> Column:
    """Items an event puts into the cart: +quantity for an add, -quantity for a
    removal, 0 for a null quantity; other values (even -1) count as written."""
    q = F.coalesce(quantity, F.lit(0)).cast("long")
    return F.when(event_type == CART_ADD, q).when(event_type == CART_REMOVE, -q).otherwise(F.lit(0).cast("long"))


def cart_adds_by_source_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add events and added quantity per source (null is one group) per 3-second window."""
    adds = load_table(spark, base_dir, "cart_events").where(F.col("event_type") == CART_ADD)
    return tumbling(
        adds,
        "event_time",
        "3 seconds",
        [F.count("*").alias("adds"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")],
        keys=["source_id"],
    )


def cart_duplicate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that repeat an earlier submission (same six values, nulls equal)
    under a new event id, with the first event id of that submission.

    The first id per submission comes from an aggregation with a map-side
    partial step; joining it back is a shuffle join whose hot submissions
    adaptive execution splits across tasks.
    """
    events = load_table(spark, base_dir, "cart_events").select("event_id", *SUBMISSION)
    firsts = events.groupBy(*SUBMISSION).agg(F.min("event_id").alias("original_event_id"))
    f = firsts.alias("f")
    e = events.alias("e")
    same = reduce(lambda a, b: a & b, [F.col(f"e.{c}").eqNullSafe(F.col(f"f.{c}")) for c in SUBMISSION])
    joined = e.join(f, same, "inner")
    return joined.where(F.col("e.event_id") > F.col("f.original_event_id")).select(
        F.col("e.event_id").alias("event_id"), F.col("f.original_event_id").alias("original_event_id")
    )


def cart_size_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the net number of items in the cart after each event, in event_id order."""
    events = load_table(spark, base_dir, "cart_events").select(
        "event_id", "user_id", cart_delta(F.col("event_type"), F.col("quantity")).alias("_delta")
    )
    scanned = prefix_scan(
        events,
        order_by=["event_id"],
        aggregates={"running_quantity": ("sum", F.col("_delta"))},
        keys=["user_id"],
    )
    return scanned.select("event_id", "user_id", "running_quantity")


def trending_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products by views in every 1-hour window sliding by 15 minutes."""
    views = load_table(spark, base_dir, "product_views").select(
        "event_time", product_key(F.col("product_id")).alias("product_id")
    )
    counted = sliding(
        views, "event_time", "1 hour", "15 minutes", [F.count("*").alias("views")], keys=["product_id"]
    )
    top = top_per_window(counted, "views", "product_id", 3)
    return top.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "product_id", "views")


def view_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user browsing sessions closed by 30 minutes without a view."""
    views = (
        load_table(spark, base_dir, "product_views")
        .where(F.col("user_id").isNotNull())
        .select("user_id", "event_time", product_key(F.col("product_id")).alias("product"))
    )
    return sessions(
        views,
        "event_time",
        30 * 60.0,
        [F.count("*").alias("views"), F.countDistinct("product").alias("products")],
        keys=["user_id"],
    )


def cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart sessions left with items in them.

    Per user, cart events form sessions closed by 30 minutes without a cart
    event; a session is abandoned when its net change in items (adds minus
    removals, null quantities as 0) is positive.  One row per abandoned
    session: user_id, session_start, session_end (last event + 30 minutes),
    events and net_quantity.  A user with a large share of events is
    sessionized across ordered time ranges rather than in one task.
    """
    events = load_table(spark, base_dir, "cart_events").select(
        "user_id", "event_time", cart_delta(F.col("event_type"), F.col("quantity")).alias("_delta")
    )
    carts = sessions(
        events,
        "event_time",
        30 * 60.0,
        [F.count("*").alias("events"), F.sum("_delta").cast("long").alias("net_quantity")],
        keys=["user_id"],
    )
    return carts.where(F.col("net_quantity") > 0)


#: How long after a view an add to the cart still counts.
CONVERSION_SECONDS = 3600


def view_to_cart_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and UTC day: views, and how many the same user followed by adding the product within an hour.

    Time is cut into blocks of an hour.  A view looks for the first add at or
    after it in its own block, else for the first add of the next block, so
    both sides meet by user, product and block, and a busy user or product is
    spread over many groups.
    """
    columns = ["event_type", "user_id", "sku", "event_time", "source_id"]
    carts = load_table(spark, base_dir, "cart_events").select(*columns)
    carts = carts.union(load_table(spark, base_dir, "page_cart_events").select(*columns))
    prefix = F.concat("source_id", F.lit("_"))
    bare = F.when(F.startswith("sku", prefix), F.substring("sku", F.length(prefix) + 1, F.length("sku"))).otherwise(F.col("sku"))
    at, span = F.unix_micros("event_time"), CONVERSION_SECONDS * 1_000_000
    keys = ["user_id", "product_id", "block"]
    adds = (
        carts.where(F.col("event_type") == CART_ADD)
        .select("user_id", product_key(bare).alias("product_id"), at.alias("at"), F.floor(at / span).alias("block"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("at")).alias("times"))
    )
    views = load_table(spark, base_dir, "product_views").select(
        "view_id", "user_id", product_key(F.col("product_id")).alias("product_id"),
        utc_day(F.col("event_time")).alias("day"), at.alias("at"), F.floor(at / span).alias("block"),
    )
    looking = views.where("user_id IS NOT NULL").withColumn("block", F.explode(F.array("block", F.col("block") + 1)))
    converted = (
        looking.join(adds, keys)
        .where(F.exists("times", lambda t: t.between(F.col("at"), F.col("at") + span)))
        .groupBy("product_id", "day")
        .agg(F.count_distinct("view_id").alias("converted"))
    )
    counted = views.groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("views"))
    hits = F.coalesce("converted", F.lit(0)).cast("long")
    return counted.join(converted, ["product_id", "day"], "left").select(
        "product_id", "day", "views", hits.alias("converted"), (hits / F.col("views")).alias("conversion_rate")
    )


def next_viewed_products(spark: SparkSession, base_dir: str, kept: int = 5) -> DataFrame:
    """For each product, the ``kept`` products that users most often view right after it.

    Two neighbouring views of a user count if they are of different products
    and at most 30 minutes apart; ties go to the smaller product key.
    """
    views = load_table(spark, base_dir, "product_views").where(F.col("user_id").isNotNull())
    keyed = views.select("view_id", "user_id", "event_time", product_key(F.col("product_id")).alias("product_id"))
    at = F.unix_micros("event_time")
    followed = with_next(
        keyed, ["user_id"], ["event_time", "view_id"], ["event_time", "product_id"], at, cuts_from=views
    )
    soon = F.unix_micros("next.event_time") - at <= 30 * 60 * 1_000_000
    moves = (
        followed.where(soon & (F.col("next.product_id") != F.col("product_id")))
        .groupBy("product_id", F.col("next.product_id").alias("next_product_id"))
        .agg(F.count("*").alias("moves"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("moves"), "next_product_id")
    ranked = moves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    return ranked.select("product_id", "rank", "next_product_id", "moves")
