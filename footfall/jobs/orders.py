"""Streaming jobs that detect unpaid orders and reconcile payments with receipts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses import orders
from footfall.analyses.orders import (
    ORDER_DELAY,
    PAY_TIMEOUT,
    RECEIPT_TOLERANCE,
    is_order_event,
)
from footfall.functions.predicates import all_not_null, is_create, is_payment
from footfall.functions.time import add_duration
from footfall.sources.formats import ORDERS, RECEIPTS
from footfall.storage import staged
from footfall.streaming.intake import InputBatch, Input, ingest_batches
from footfall.streaming.job import Job
from footfall.streaming.patterns import emit_episodes, emit_pattern_matches


def overdue_orders(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    delay: timedelta = ORDER_DELAY,
    strict: bool = False,
) -> Job:
    """Write an order to `overdue` if it is still unpaid `timeout` after a create event."""
    job = Job(source.sparkSession, output, checkpoint)
    overdue_table = job.table("overdue", "order_id bigint, create_ts timestamp")

    def write_batch(expired_df: DataFrame, batch_id: int) -> None:
        overdue_table.append(
            expired_df.withColumnRenamed("first_ts", "create_ts"), batch_id
        )

    inputs = [Input(source, ORDERS, strict, unused=("tx_id",))]
    emit_episodes(
        job,
        inputs,
        delay,
        ["order_id"],
        is_create(),
        is_payment(),
        timeout,
        write_batch,
    )
    return job


def order_payments(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    delay: timedelta = ORDER_DELAY,
    strict: bool = False,
) -> Job:
    """Write each create event to `success` if paid in time, or to `late` at its deadline."""
    job = Job(source.sparkSession, output, checkpoint)
    schema = "order_id bigint, create_ts timestamp, msg string"
    success_table = job.table("success", schema)
    late_table = job.table("late", schema)

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        with staged(finalized_df) as outcomes_df:
            success_table.append(orders.filter_paid_orders(outcomes_df), batch_id)
            late_table.append(orders.filter_timed_out_orders(outcomes_df), batch_id)

    emit_pattern_matches(
        job,
        [Input(source, ORDERS, strict)],
        delay,
        keep=is_order_event(),
        match=partial(orders.payment_outcomes, timeout=timeout),
        decided_at=F.coalesce("pay_ts", "deadline"),
        reach=timeout,
        emit=write_batch,
    )
    return job


def unpaired_orders(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    delay: timedelta = ORDER_DELAY,
    strict: bool = False,
) -> Job:
    """Write a create event to `unpaired` at its deadline if it has no payment within `timeout`."""
    job = Job(source.sparkSession, output, checkpoint)
    unpaired_table = job.table(
        "unpaired", "create_seq bigint, order_id bigint, create_ts timestamp"
    )
    emit_pattern_matches(
        job,
        [Input(source, ORDERS, strict, unused=("tx_id",))],
        delay,
        keep=is_order_event(),
        match=partial(orders.unpaired, timeout=timeout),
        decided_at=add_duration("create_ts", timeout),
        reach=2 * timeout,
        emit=unpaired_table.append,
    )
    return job


def reconcile_payments(
    source: DataFrame,
    receipts: DataFrame,
    output: str,
    checkpoint: str,
    *,
    tolerance: timedelta = RECEIPT_TOLERANCE,
    delay: timedelta = RECEIPT_TOLERANCE,
    strict: bool = False,
) -> Job:
    """Write payment-receipt pairs to `matched`, and the rest to `unmatched` after `tolerance`.

    The watermark follows the slower stream, so either can lag by any amount; `delay` only needs to
    cover out-of-order events within a stream. While one is idle, the other's rows are buffered.
    """
    job = Job(source.sparkSession, output, checkpoint)
    schema = (
        "status string, tx_id string, pay_seq bigint, order_id bigint, pay_ts timestamp, "
        "receipt_seq bigint, pay_channel string, receipt_ts timestamp"
    )
    matched_table = job.table("matched", schema)
    unmatched_table = job.table("unmatched", schema)
    is_receipt = all_not_null("is_receipt")
    is_matched = F.col("status") == "matched"

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        with staged(finalized_df) as outcomes_df:
            matched_table.append(outcomes_df.where(is_matched), batch_id)
            unmatched_table.append(outcomes_df.where(~is_matched), batch_id)

    flagged_df = receipts.withColumn("is_receipt", F.lit(True))
    receipt_input = Input(flagged_df, RECEIPTS, strict, quarantine="receipt_quarantine")
    latest_ts = F.greatest("pay_ts", "receipt_ts")
    emit_pattern_matches(
        job,
        [Input(source, ORDERS, strict), receipt_input],
        delay,
        keep=is_payment() | is_receipt,
        match=lambda df: orders.reconcile(df, df.where(is_receipt), tolerance),
        decided_at=F.when(is_matched, latest_ts).otherwise(
            add_duration(latest_ts, tolerance)
        ),
        reach=2 * tolerance,
        emit=write_batch,
    )
    return job


def order_status(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    timeout: timedelta = PAY_TIMEOUT,
    strict: bool = False,
) -> Job:
    """Upsert each order's payment status into `orders`, accepting arbitrarily late events.

    Merging the earliest create and payment events does not depend on arrival order, so each batch
    writes only its own partial result and never reads the table.
    """
    job = Job(source.sparkSession, output, checkpoint)
    schema = (
        "order_id bigint, create_ts timestamp, pay_ts timestamp, pay_seq bigint, "
        "tx_id string, status string"
    )
    merge_status = partial(orders.merged_status, timeout=timeout)
    orders_table = job.keyed_table("orders", schema, ["order_id"], merge_status)

    def write_batch(input_batches: list[InputBatch], batch_id: int) -> None:
        if input_batches[0].count:
            orders_table.upsert(
                orders.derive_order_status(input_batches[0].in_order(), timeout),
                batch_id,
            )

    ingest_batches(job, "orders", [Input(source, ORDERS, strict)], write_batch)
    return job
