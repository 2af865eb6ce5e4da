"""Order analyses: payment timeouts and reconciliation against payment provider receipts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import non_empty
from footfall.functions.predicates import all_not_null, is_create, is_payment
from footfall.functions.time import (
    HOUR,
    MINUTE,
    ZERO,
    calendar_date,
    elapsed_micros,
    period_end,
    add_duration,
    micros_to_seconds,
)
from footfall.operators.episodes import find_episodes
from footfall.operators.joins import band_join, with_nearby_flag
from footfall.operators.running import with_next
from footfall.operators.sequences import match_followed_by

PAY_TIMEOUT = 15 * MINUTE
RECEIPT_TOLERANCE = 15 * MINUTE
ORDER_DELAY = ZERO

# Message suffixes appended to the order ID for paid and timed-out create events.
_PAID, _TIMED_OUT = " is success", " is time out"

_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def is_order_event() -> Column:
    """Match create and payment events with non-null `order_id` and `ts`."""
    return all_not_null("order_id", "ts") & (is_create() | is_payment())


def payment_outcomes(orders: DataFrame, timeout: timedelta = PAY_TIMEOUT) -> DataFrame:
    """Match each create event to the order's next payment, if it occurs before `deadline`.

    `pay_ts` and `tx_id` are null for create events that timed out. The deadline is exclusive.
    """
    events = orders.where(is_order_event())
    matches = match_followed_by(
        events, ["order_id"], is_create(), is_payment(), timeout, ["tx_id"]
    )
    msg_suffix = F.when(all_not_null("answer"), _PAID).otherwise(_TIMED_OUT)
    return matches.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        F.col("answer.ts").alias("pay_ts"),
        "answer.tx_id",
        add_duration("ts", timeout).alias("deadline"),
        F.concat(F.col("order_id").cast("string"), msg_suffix).alias("msg"),
    )


def filter_paid_orders(outcomes: DataFrame) -> DataFrame:
    """Return create events that were paid before the deadline."""
    return outcomes.where(all_not_null("pay_ts")).drop("deadline")


def filter_timed_out_orders(outcomes: DataFrame) -> DataFrame:
    """Return create events that were not paid before the deadline."""
    return outcomes.where(~all_not_null("pay_ts")).drop("pay_ts", "tx_id")


def find_overdue_orders(
    orders: DataFrame, timeout: timedelta = PAY_TIMEOUT
) -> DataFrame:
    """Find orders still unpaid `timeout` after creation, as `(order_id, create_ts, creates)`.

    Repeated create events within the timeout share one alert. Unlike in `payment_outcomes`, the
    deadline is inclusive.
    """
    episodes = find_episodes(
        orders.where(is_order_event()), ["order_id"], is_create(), is_payment(), timeout
    )
    return episodes.select("order_id", "first_ts", "events").toDF(
        "order_id", "create_ts", "creates"
    )


def unpaired(orders: DataFrame, timeout: timedelta = PAY_TIMEOUT) -> DataFrame:
    """Find create events with no payment within `timeout` on either side, allowing for clock skew."""
    events = orders.where(is_order_event())
    creates = events.where(is_create()).select("seq", "order_id", "ts")
    flagged = with_nearby_flag(
        creates, events.where(is_payment()), ["order_id"], timeout, "paired"
    )
    unmatched = flagged.where(~F.col("paired")).drop("paired")
    return unmatched.toDF("create_seq", "order_id", "create_ts")


def reconcile(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = RECEIPT_TOLERANCE
) -> DataFrame:
    """Join payments to receipts on transaction ID where their timestamps are within `tolerance`.

    `status` is `matched`, `no_receipt` or `no_payment`. A null or empty `tx_id` matches nothing.
    """
    join_key = non_empty(F.col("tx_id")).alias("transaction")
    payments = orders.where(is_payment() & all_not_null("ts")).select(
        join_key,
        F.col("tx_id").alias("pay_tx"),
        F.col("seq").alias("pay_seq"),
        "order_id",
        F.col("ts").alias("pay_ts"),
    )
    valid_receipts = receipts.where(all_not_null("ts")).select(
        join_key,
        F.col("tx_id").alias("receipt_tx"),
        F.col("seq").alias("receipt_seq"),
        "pay_channel",
        F.col("ts").alias("receipt_ts"),
    )
    status = (
        F.when(~all_not_null("receipt_ts"), "no_receipt")
        .when(~all_not_null("pay_ts"), "no_payment")
        .otherwise("matched")
    )
    joined = band_join(
        payments, valid_receipts, ["transaction"], ("pay_ts", "receipt_ts"), tolerance
    )
    return joined.select(
        status.alias("status"),
        F.coalesce("pay_tx", "receipt_tx").alias("tx_id"),
        "pay_seq",
        "order_id",
        "pay_ts",
        "receipt_seq",
        "pay_channel",
        "receipt_ts",
    )


def summarize_settlement(
    outcomes: DataFrame,
    receipts: DataFrame,
    window: timedelta = HOUR,
    tolerance: timedelta = RECEIPT_TOLERANCE,
) -> DataFrame:
    """Count create events per window: total, paid, timed out and `settled` (paid with a receipt)."""
    payments = outcomes.select(
        period_end("create_ts", window).alias("window_end"),
        all_not_null("pay_ts").alias("is_paid"),
        "tx_id",
        F.coalesce("pay_ts", "create_ts").alias("ts"),
    )
    valid_receipts = receipts.where(all_not_null("ts") & (F.col("tx_id") != ""))
    return (
        with_nearby_flag(payments, valid_receipts, ["tx_id"], tolerance, "is_settled")
        .groupBy("window_end")
        .agg(
            F.count("*").alias("created"),
            F.count_if("is_paid").alias("paid"),
            F.count_if(~F.col("is_paid")).alias("timed_out"),
            F.count_if("is_settled").alias("settled"),
        )
        .withColumn("timeout_rate", F.col("timed_out") / F.col("created"))
    )


def estimate_payment_latency(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of the seconds from each create event to its next payment, per UTC day.

    No timeout applies. Each quantile is an observed latency with a relative rank error of at most
    `1 / accuracy`.
    """
    events = orders.where(is_order_event()).select(
        "order_id", "event_type", "ts", "seq"
    )
    with_next_payment = with_next(events, ["order_id"], "pay", where=is_payment())
    latency = micros_to_seconds(elapsed_micros("ts", "pay.ts"))
    quantiles = F.percentile_approx(latency, list(_QUANTILES.values()), accuracy)
    return (
        with_next_payment.where(is_create() & all_not_null("pay"))
        .groupBy(calendar_date("ts").alias("create_date"))
        .agg(
            F.count("*").alias("n"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def derive_order_status(
    orders: DataFrame, timeout: timedelta = PAY_TIMEOUT
) -> DataFrame:
    """Return each order's first create event, first payment and the `status` derived from them."""
    facts = orders.where(is_order_event()).select(
        "order_id",
        F.when(is_create(), F.col("ts")).alias("create_ts"),
        F.when(is_payment(), F.col("ts")).alias("pay_ts"),
        F.col("seq").alias("pay_seq"),
        "tx_id",
    )
    return merged_status(facts, timeout)


def merged_status(facts: DataFrame, timeout: timedelta = PAY_TIMEOUT) -> DataFrame:
    """Merge `derive_order_status` results from arbitrary, possibly overlapping event subsets."""
    payment = F.when(all_not_null("pay_ts"), F.struct("pay_ts", "pay_seq", "tx_id"))
    status = (
        F.when(~all_not_null("create_ts"), "pay_only")
        .when(~all_not_null("pay_ts"), "unpaid")
        .when(F.col("pay_ts") < F.col("create_ts"), "paid_early")
        .when(F.col("pay_ts") < add_duration("create_ts", timeout), "paid")
        .otherwise("paid_late")
    )
    return (
        facts.groupBy("order_id")
        .agg(F.min("create_ts").alias("create_ts"), F.min(payment).alias("pay"))
        .select("order_id", "create_ts", "pay.*")
        .withColumn("status", status)
    )
