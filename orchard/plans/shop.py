"""Runnable jobs: each reads a folder of shop tables and returns its result as a DataFrame.

Every job takes ``(spark, tables_dir)``; jobs that change a table also write
the new snapshot (and any quarantine or export) under a fresh folder of the
session's shared output area (see :mod:`orchard.session`) and return the
per-command outcomes read back from what was written, so the returned plan
does not recompute the job.

Fixed report parameters (report day, viewer, page) are keyword arguments
with the shop's usual values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import (
    accounts,
    assistant,
    assistant_turns,
    buying_habits,
    cart_changes,
    cart_replay,
    carts,
    catalogue,
    checkout,
    messages,
    notices,
    orders,
    reorders,
    sales,
    shop_log,
)
from orchard.operators import catalogue_history as history
from orchard.operators.suggested_replies import suggest_replies
from orchard.session import checkpoint_root, output_folder
from orchard.sources.order_book import append_orders
from orchard.sources.tables import Tables
from orchard.sources.writers import write_json_lines, write_snapshot

REPORT_DAY = "2025-12-31"
VIEWER = 7
SYNCS = "kind = 'sync' and user_id is not null"


def in_utc(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Plan a job with UTC as the session's time zone, then give the caller's zone back.

    Spark fixes the zone of date expressions when a plan is built, so days and labels come out the same in any session.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        zone = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)

    return run


def _t(spark: SparkSession, base: str) -> Tables:
    checkpoint_root(spark)
    return Tables(spark, base)


def _lines(t: Tables) -> DataFrame:
    return carts.current_lines(t.raw("session_events"))  # the latest sync stays the same when repeated


# --- catalogue -------------------------------------------------------------

def active_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The shop catalogue: active products ranked by name, sold-out ones included."""
    return catalogue.active_catalogue(_t(spark, base).products)


def out_of_stock_products(spark: SparkSession, base: str) -> DataFrame:
    """Active products that are sold out, ranked by name."""
    return catalogue.out_of_stock(_t(spark, base).products)


def stock_status(spark: SparkSession, base: str, low: int = 5) -> DataFrame:
    """Each active product labelled in stock, low or out."""
    return catalogue.stock_status(_t(spark, base).products, low)


def paginate_catalogue(spark: SparkSession, base: str, page: int = 3, size: int = 8) -> DataFrame:
    """One page of the active catalogue, the page clamped to the last."""
    return catalogue.paginate_catalogue(_t(spark, base).products, page, size)


def validate_product_changes(spark: SparkSession, base: str) -> DataFrame:
    """Validity and first failing check of each owner create or update command."""
    return catalogue.validate_product_changes(_t(spark, base).catalogue_changes)


def upsert_products(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue after the owners' create commands, applied as name-matched upserts."""
    t = _t(spark, base)
    return catalogue.upsert_products(t.products, t.catalogue_changes, t.users)


def update_products(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue after the owners' update commands."""
    t = _t(spark, base)
    return catalogue.update_products(t.products, t.catalogue_changes, t.users)


def deactivate_products(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue after the owners' delete commands (soft deletes)."""
    t = _t(spark, base)
    return catalogue.deactivate_products(t.products, t.catalogue_changes, t.users)


def catalogue_upkeep(spark: SparkSession, base: str) -> DataFrame:
    """Apply all owner commands in seq order, write the new product snapshot, return per-command outcomes."""
    t = _t(spark, base)
    new_products, outcomes = catalogue.apply_catalogue_changes(t.products, t.catalogue_changes, t.users)
    out = output_folder(spark, "catalogue_upkeep")
    write_snapshot(new_products, f"{out}/products")
    write_snapshot(outcomes, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def catalogue_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each product with its period of validity; written as a table."""
    t = _t(spark, base)
    out = output_folder(spark, "catalogue_history")
    return spark.read.parquet(write_snapshot(history.catalogue_history(t.products, t.catalogue_changes, t.users), f"{out}/versions"))


# --- sales -----------------------------------------------------------------

def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """The amount and line count of every order from its lines."""
    return sales.order_totals(_t(spark, base).order_items)


@in_utc
def daily_totals(spark: SparkSession, base: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Orders and revenue of one UTC day (always one row)."""
    t = _t(spark, base)
    return sales.daily_totals(t.shop_orders, t.order_items, as_of)


@in_utc
def daily_product_sales(spark: SparkSession, base: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Units and revenue per product and name as sold on one UTC day."""
    t = _t(spark, base)
    return sales.daily_product_sales(t.shop_orders, t.order_items, as_of)


@in_utc
def product_units_trend(spark: SparkSession, base: str, as_of: str = REPORT_DAY, days: int = 7) -> DataFrame:
    """Units of every active product on each of the last seven UTC days, zero-filled."""
    t = _t(spark, base)
    return sales.product_units_trend(t.shop_orders, t.order_items, t.products, as_of, days)


@in_utc
def units_trend_pivot(spark: SparkSession, base: str, as_of: str = REPORT_DAY, days: int = 7) -> DataFrame:
    """The seven-day units trend as one row per day with a map over all active products."""
    return sales.units_trend_pivot(product_units_trend(spark, base, as_of, days))


@in_utc
def revenue_trend(spark: SparkSession, base: str, as_of: str = REPORT_DAY, days: int = 7) -> DataFrame:
    """Revenue for the last seven Singapore days, zero-filled and labelled."""
    t = _t(spark, base)
    return sales.revenue_trend(t.shop_orders, t.order_items, as_of, days)


@in_utc
def product_sales_history(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue per UTC day, product and name as sold."""
    t = _t(spark, base)
    return sales.product_sales_history(t.shop_orders, t.order_items)


@in_utc
def daily_revenue_history(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per Singapore day over the whole history, without gaps."""
    t = _t(spark, base)
    return sales.daily_revenue_history(t.shop_orders, t.order_items)


@in_utc
def owner_dashboard_report(spark: SparkSession, base: str, as_of: str = REPORT_DAY) -> DataFrame:
    """The owner's daily summary as one long table of report entries."""
    t = _t(spark, base)
    return sales.dashboard_report(t.shop_orders, t.order_items, t.products, as_of)


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that customers buy in one order, and how much more often than chance."""
    return buying_habits.bought_together(_t(spark, base).order_items)


@in_utc
def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many customers won in each month order again in later months, and what they spend."""
    t = _t(spark, base)
    return buying_habits.customer_retention(t.shop_orders, t.order_items, t.users)


# --- orders ----------------------------------------------------------------

def nest_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Each order's lines as one ordered list."""
    return orders.nest_order_items(_t(spark, base).order_items)


@in_utc
def order_history_export(spark: SparkSession, base: str) -> DataFrame:
    """Every order with customer name, total, label and lines, newest first; also written as JSON documents."""
    t = _t(spark, base)
    history = orders.order_history(t.shop_orders, t.order_items, t.users)
    out = output_folder(spark, "order_history_export")
    write_snapshot(history, f"{out}/history")
    saved = spark.read.parquet(f"{out}/history")
    write_json_lines(orders.order_documents(saved), "json", f"{out}/documents")
    return saved


@in_utc
def customer_order_pages(spark: SparkSession, base: str, size: int = 6) -> DataFrame:
    """Each customer's orders, newest first, in pages of six."""
    t = _t(spark, base)
    return orders.customer_order_pages(t.shop_orders, t.order_items, t.users, size)


@in_utc
def receipt_lines(spark: SparkSession, base: str) -> DataFrame:
    """Printable receipt lines of every order."""
    t = _t(spark, base)
    return orders.receipt_lines(t.shop_orders, t.order_items)


def reorder_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Every past order line priced again at today's catalogue."""
    t = _t(spark, base)
    return orders.reorder_quotes(t.order_items, t.products)


# --- carts -----------------------------------------------------------------

def latest_carts(spark: SparkSession, base: str) -> DataFrame:
    """Each account's current saved cart as ordered lines."""
    return carts.latest_carts(_t(spark, base).raw("session_events"))


def cart_snapshot_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Accept or quarantine every cart sync and write the current carts as a new line table."""
    t = _t(spark, base)
    syncs = carts.parse_cart_syncs(t.only("session_events", SYNCS))
    status = syncs.select(
        "seq", "user_id", F.when(F.col("elements").isNotNull(), "accepted").otherwise("rejected").alias("status")
    )
    out = output_folder(spark, "cart_snapshot_refresh")
    write_snapshot(status, f"{out}/sync_status")
    rejected = t.only("session_events", SYNCS).join(
        spark.read.parquet(f"{out}/sync_status").filter(F.col("status") == "rejected").select("seq"), "seq", "left_semi"
    )
    write_snapshot(rejected, f"{out}/quarantine")
    write_snapshot(carts.latest_carts(t.raw("session_events")), f"{out}/cart_lines")
    return spark.read.parquet(f"{out}/sync_status")


def enrich_carts(spark: SparkSession, base: str) -> DataFrame:
    """Current cart lines with the catalogue's name and price."""
    t = _t(spark, base)
    return carts.enrich_carts(_lines(t), t.products)


def reconcile_carts(spark: SparkSession, base: str) -> DataFrame:
    """Current carts reconciled with today's catalogue."""
    t = _t(spark, base)
    return carts.reconcile_carts(_lines(t), t.products)


def cart_change_notices(spark: SparkSession, base: str) -> DataFrame:
    """What reconciling each current cart line would change."""
    t = _t(spark, base)
    return carts.cart_change_notices(_lines(t), t.products)


def cart_totals(spark: SparkSession, base: str) -> DataFrame:
    """Line counts and totals of every current cart at the stored prices."""
    return carts.cart_totals(_lines(_t(spark, base)))


def cart_interest(spark: SparkSession, base: str, viewer: int = VIEWER) -> DataFrame:
    """Units of each product in other customers' carts, leaving out the viewer."""
    t = _t(spark, base)
    return carts.cart_interest(_lines(t), t.users, viewer)


def cart_interest_by_viewer(spark: SparkSession, base: str) -> DataFrame:
    """For every customer and product in their cart: own units and other customers' units."""
    t = _t(spark, base)
    return carts.cart_interest_by_viewer(_lines(t), t.users)


def demand_pressure(spark: SparkSession, base: str, viewer: int = VIEWER) -> DataFrame:
    """For one viewer, each active product's demand from other carts and the viewer's own."""
    t = _t(spark, base)
    return carts.demand_pressure(t.products, _lines(t), t.users, viewer)


def checkout_ready_carts(spark: SparkSession, base: str) -> DataFrame:
    """Customers' carts as checkout requests, held when reconciliation changed them."""
    t = _t(spark, base)
    return carts.checkout_ready_carts(_lines(t), t.products, t.users)


# --- cart commands -----------------------------------------------------------

def normalize_quantity_entries(spark: SparkSession, base: str) -> DataFrame:
    """Typed set quantities cleaned into set, remove or no-op."""
    t = _t(spark, base)
    return cart_changes.normalize_quantity_entries(t.only("cart_commands", "op = 'set'"), t.products)


def resolve_products_exact(spark: SparkSession, base: str) -> DataFrame:
    """Product mentions of add commands matched exactly."""
    t = _t(spark, base)
    from orchard.operators.matching import resolve_exact

    return resolve_exact(t.only("cart_commands", "op = 'add'"), t.products).select("seq", "matched_id")


def resolve_products_fuzzy(spark: SparkSession, base: str) -> DataFrame:
    """Product mentions of remove commands matched through four tiers."""
    t = _t(spark, base)
    from orchard.operators.matching import resolve_fuzzy

    return resolve_fuzzy(t.only("cart_commands", "op = 'remove'"), t.products).select("seq", "matched_id", "tier")


def _write_carts(spark: SparkSession, job: str, lines: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    out = output_folder(spark, job)
    write_snapshot(lines, f"{out}/cart_lines")
    if notes is not None:
        write_snapshot(notes, f"{out}/notes")
    return spark.read.parquet(f"{out}/cart_lines")


def set_cart_quantities(spark: SparkSession, base: str) -> DataFrame:
    """Saved carts after the cleaned set-quantity commands; written as a new cart table."""
    t = _t(spark, base)
    entries = cart_changes.normalize_quantity_entries(t.only("cart_commands", "op = 'set'"), t.products)
    return _write_carts(spark, "set_cart_quantities", cart_changes.set_cart_quantities(_lines(t), entries, t.products))


def add_to_carts(spark: SparkSession, base: str) -> DataFrame:
    """Saved carts after the add commands, with notes; written as a new cart table."""
    t = _t(spark, base)
    lines, notes = cart_changes.add_to_carts(_lines(t), t.only("cart_commands", "op = 'add'"), t.products)
    return _write_carts(spark, "add_to_carts", lines, notes)


def remove_from_carts(spark: SparkSession, base: str) -> DataFrame:
    """Saved carts after the remove commands, with notes; written as a new cart table."""
    t = _t(spark, base)
    lines, notes = cart_changes.remove_from_carts(_lines(t), t.only("cart_commands", "op = 'remove'"), t.products)
    return _write_carts(spark, "remove_from_carts", lines, notes)


def cart_command_replay(spark: SparkSession, base: str) -> DataFrame:
    """Saved carts after every set, add, remove and clear command in order, with notes; written as a new cart table."""
    t = _t(spark, base)
    lines, notes = cart_replay.replay_commands(_lines(t), t.cart_commands, t.products)
    return _write_carts(spark, "cart_command_replay", lines, notes)


def _accepted_customers(spark: SparkSession, t: Tables) -> DataFrame:
    result = checkout.place_orders(t.checkout_requests, t.products, t.users)
    customers = t.users.filter(F.col("role") == "customer").select("user_id")
    return result["outcomes"].filter(F.col("status") == "accepted").select("user_id").join(customers, "user_id", "left_semi")


def clear_carts(spark: SparkSession, base: str) -> DataFrame:
    """Saved carts after clear requests and accepted checkouts; written as a new cart table."""
    t = _t(spark, base)
    cleared = t.only("cart_commands", "op = 'clear'").select("user_id").unionByName(_accepted_customers(spark, t))
    return _write_carts(spark, "clear_carts", cart_changes.clear_carts(_lines(t), cleared))


# --- checkout ----------------------------------------------------------------

@in_utc
def checkout_orders(spark: SparkSession, base: str, book: str | None = None) -> DataFrame:
    """Decide every checkout request; write closing stock and emptied carts, and add the accepted orders to a book.

    ``book`` is a folder of :mod:`orchard.sources.order_book`; without one, the run starts its own.
    """
    t = _t(spark, base)
    result = checkout.place_orders(t.checkout_requests, t.products, t.users)
    out = output_folder(spark, "checkout_orders")
    write_snapshot(result["outcomes"], f"{out}/outcomes")
    append_orders(book or f"{out}/order_book", result["orders"], result["order_items"])
    write_snapshot(result["products"], f"{out}/products")
    customers = t.users.filter(F.col("role") == "customer").select("user_id")
    done = spark.read.parquet(f"{out}/outcomes").filter(F.col("status") == "accepted").select("user_id").join(
        customers, "user_id", "left_semi"
    )
    write_snapshot(cart_changes.clear_carts(_lines(t), done), f"{out}/cart_lines")
    return spark.read.parquet(f"{out}/outcomes")


def shop_log_replay(spark: SparkSession, base: str) -> DataFrame:
    """Apply owner commands and checkout requests as one history; write orders, lines and the closing catalogue."""
    t = _t(spark, base)
    result = shop_log.replay_shop_log(t.products, t.catalogue_changes, t.checkout_requests, t.users)
    out = output_folder(spark, "shop_log_replay")
    for name, rows in result.items():
        write_snapshot(rows, f"{out}/{name}")
    return spark.read.parquet(f"{out}/outcomes")


def decrement_stock(spark: SparkSession, base: str) -> DataFrame:
    """Closing stock per product after the accepted checkout requests."""
    t = _t(spark, base)
    result = checkout.place_orders(t.checkout_requests, t.products, t.users)
    return checkout.decrement_stock(t.products, result["units"])


@in_utc
def reorder_checkout(spark: SparkSession, base: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Place each customer's latest order again; write orders, lines, notices, closing stock and emptied carts."""
    t = _t(spark, base)
    result = reorders.repeat_latest_orders(t.shop_orders, t.order_items, t.products, t.users, as_of)
    out = output_folder(spark, "reorder_checkout")
    for name, rows in result.items():
        write_snapshot(rows, f"{out}/{name}")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    write_snapshot(cart_changes.clear_carts(_lines(t), outcomes.filter("status = 'accepted'")), f"{out}/cart_lines")
    return outcomes


# --- messages and accounts ------------------------------------------------------

@in_utc
def customer_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's questions with replies and replier names, newest first."""
    t = _t(spark, base)
    return messages.customer_messages(t.messages, t.users)


@in_utc
def owner_inbox(spark: SparkSession, base: str) -> DataFrame:
    """All messages for the owners, pending first, newest first."""
    t = _t(spark, base)
    return messages.owner_inbox(t.messages, t.users)


def message_board_update(spark: SparkSession, base: str) -> DataFrame:
    """Apply posted questions and replies; write the new message table; return per-post outcomes."""
    t = _t(spark, base)
    new_messages, outcomes = messages.apply_message_posts(t.messages, t.message_posts, t.users)
    out = output_folder(spark, "message_board_update")
    write_snapshot(outcomes, f"{out}/outcomes")
    write_snapshot(new_messages, f"{out}/messages")
    return spark.read.parquet(f"{out}/outcomes")


def suggested_replies(spark: SparkSession, base: str) -> DataFrame:
    """For each pending question, the reply given to the most similar question already answered."""
    return suggest_replies(_t(spark, base).messages)


def account_signups(spark: SparkSession, base: str) -> DataFrame:
    """Register customers from the sign-up log; write the new user table; return per-request outcomes."""
    t = _t(spark, base)
    new_users, outcomes = accounts.register_customers(t.users, t.only("session_events", "kind = 'signup'"))
    out = output_folder(spark, "account_signups")
    write_snapshot(outcomes, f"{out}/outcomes")
    write_snapshot(new_users, f"{out}/users")
    return spark.read.parquet(f"{out}/outcomes")


def screen_commands(spark: SparkSession, base: str) -> DataFrame:
    """Every logged command sorted into allowed or refused by the role it needs."""
    t = _t(spark, base)
    names = ("checkout_requests", "catalogue_changes", "message_posts", "session_events", "assistant_calls")
    logs = {n: getattr(t, n) for n in names} | {"session_events": t.only("session_events", "kind = 'sync'")}
    return accounts.screen_commands(logs, t.users)


# --- assistant -----------------------------------------------------------------

def recent_turns(spark: SparkSession, base: str, n: int = 8, max_chars: int = 500) -> DataFrame:
    """The recent history sent with assistant requests."""
    return assistant.recent_turns(_t(spark, base).chat_turns, n, max_chars)


def flag_checkout_intent(spark: SparkSession, base: str) -> DataFrame:
    """User chat turns flagged when they ask to buy or check out."""
    return assistant.flag_checkout_intent(_t(spark, base).chat_turns)


def parse_assistant_actions(spark: SparkSession, base: str) -> DataFrame:
    """The checked JSON action of every raw model answer."""
    return assistant.parse_assistant_actions(_t(spark, base).assistant_calls)


def assistant_turn_batch(spark: SparkSession, base: str) -> DataFrame:
    """What every assistant answer leads to: replies (returned), carts, checkout requests and their orders, all written."""
    t = _t(spark, base)
    replies, lines, placed = assistant_turns.apply_assistant_actions(_lines(t), t.assistant_calls, t.products, t.users)
    out = output_folder(spark, "assistant_turn_batch")
    write_snapshot(lines, f"{out}/cart_lines")
    write_snapshot(placed["requests"], f"{out}/checkout_requests.parquet")
    for name in ("orders", "order_items", "products"):
        write_snapshot(placed[name], f"{out}/{name}")
    write_snapshot(replies, f"{out}/replies")
    return spark.read.parquet(f"{out}/replies")


def build_assistant_context(spark: SparkSession, base: str) -> DataFrame:
    """Prompt context per assistant request; the shared catalogue block is written once."""
    t = _t(spark, base)
    out = output_folder(spark, "build_assistant_context")
    write_json_lines(assistant.catalogue_block(t.products), "catalogue_json", f"{out}/catalogue")
    return assistant.build_assistant_context(t.assistant_calls, t.only("session_events", SYNCS), t.chat_turns, t.products)


def dedupe_notices(spark: SparkSession, base: str) -> DataFrame:
    """The cart notices worth showing: those that don't repeat the same user's previous one."""
    return notices.dedupe_notices(_t(spark, base).notice_log)


@in_utc
def localize_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Imported message times as instants and shop-time labels."""
    return messages.localize_timestamps(_t(spark, base).imported_messages)


# --- streams -------------------------------------------------------------------

def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    out = output_folder(spark, job)
    return f"{out}/result", f"{out}/_checkpoint"


@in_utc
def daily_sales_stream(spark: SparkSession, base: str, lateness: str | None = None) -> DataFrame:
    """Run the daily sales stream over the order log until it is caught up; return the running totals.

    With ``lateness`` (an interval like ``2 days``), days close that long after their end and later orders are set aside.
    """
    from orchard.streaming import live

    t = _t(spark, base)
    out, ckpt = _stream_folders(spark, "daily_sales_stream")
    if lateness:
        orders_stream = live.read_log_stream(spark, base, "shop_orders")
        live.start_closing_sales(orders_stream, t.order_items, out, ckpt, lateness).awaitTermination()
        return live.final_closing_sales(spark, out)
    live.start_daily_sales(live.read_log_stream(spark, base, "shop_orders"), t.order_items, out, ckpt).awaitTermination()
    return live.final_daily_sales(spark, out)


def cart_interest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the cart interest stream over the session log until it is caught up; return the live totals."""
    from orchard.streaming import live

    t = _t(spark, base)
    out, ckpt = _stream_folders(spark, "cart_interest_stream")
    live.start_cart_interest(live.read_log_stream(spark, base, "session_events"), t.users, out, ckpt).awaitTermination()
    return live.final_cart_interest(spark, out)


def checkout_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run checkout over the request log as a stream until it is caught up; return every decision."""
    from orchard.streaming import live

    t = _t(spark, base)
    out, ckpt = _stream_folders(spark, "checkout_stream")
    live.start_checkout(live.read_log_stream(spark, base, "checkout_requests"), t.products, t.users, out, ckpt).awaitTermination()
    return live.final_checkout(spark, out)


def device_carts(spark: SparkSession, base: str) -> DataFrame:
    """Each device's final cart after replaying the session log."""
    return carts.device_carts(_t(spark, base).only("session_events", "kind in ('edit', 'logout', 'sync', 'login')"))
