"""Order, payment and receipt queries. All timeouts and matching tolerances are 15 minutes."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import orders
from footfall.jobs import orders as jobs
from footfall.plans import sql
from footfall.sources.tables import read_table
from footfall.streaming.replay import Feed, replay


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def _read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_log")


def _of_type_sql(source: str, event_type: str) -> str:
    return sql.where(source, f"event_type = '{event_type}'", "order_id ts")


def _next_pay_sql(source: str) -> str:
    return f"""(
  SELECT c.seq AS create_seq, c.order_id, c.ts AS create_ts, p.ts AS pay_ts, p.tx_id,
         c.ts + INTERVAL 15 MINUTES AS deadline, ifnull(p.ts < deadline, false) AS in_time,
         c.order_id || if(in_time, ' is success', ' is time out') AS msg
  FROM {_of_type_sql(source, "create")} c LEFT JOIN {_of_type_sql(source, "pay")} p
    ON p.order_id = c.order_id AND (p.ts > c.ts OR p.ts = c.ts AND p.seq > c.seq)
  QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.ts, p.seq) = 1)"""


def _overdue_sql(source: str) -> str:
    open_condition = "event_type = 'create'"
    close_condition = "event_type = 'pay'"
    episodes = sql.find_episodes(
        source, "order_id", open_condition, close_condition, "15 minutes"
    )
    return f"SELECT order_id, first_ts AS create_ts, events AS creates FROM {episodes}"


def orders_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return create events paid before their deadline, with the matching payment."""
    return orders.filter_paid_orders(
        orders.payment_outcomes(_read_orders(spark, data_dir))
    )


PAID_ORDERS_SQL = f"""
SELECT create_seq, order_id, create_ts, pay_ts, tx_id, msg
FROM {_next_pay_sql(sql.ORDERS)} WHERE in_time"""


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return create events that were not paid in time, with their deadline."""
    return orders.filter_timed_out_orders(
        orders.payment_outcomes(_read_orders(spark, data_dir))
    )


TIMED_OUT_ORDERS_SQL = f"""
SELECT create_seq, order_id, create_ts, deadline, msg
FROM {_next_pay_sql(sql.ORDERS)} WHERE NOT in_time"""


def orders_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders unpaid at their deadline, merging create events in the same timeout window."""
    return orders.find_overdue_orders(_read_orders(spark, data_dir))


OVERDUE_ORDERS_SQL = _overdue_sql(sql.ORDERS)


def orders_unpaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find create events with no matching payment within 15 minutes before or after."""
    return orders.unpaired(_read_orders(spark, data_dir))


def stream_orders_unpaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed order events into alerts for create events with no matching payment."""
    return replay(spark, data_dir, jobs.unpaired_orders, Feed("order_log")).read(
        "unpaired"
    )


UNPAIRED_ORDERS_SQL = f"""
SELECT seq AS create_seq, order_id, ts AS create_ts FROM {_of_type_sql(sql.ORDERS, "create")} c
WHERE NOT EXISTS (
  SELECT 1 FROM {_of_type_sql(sql.ORDERS, "pay")} p
  WHERE p.order_id = c.order_id AND abs(epoch_us(p.ts) - epoch_us(c.ts)) <= 900000000)"""


def payment_receipt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with provider receipts, including unmatched records from both sides."""
    return orders.reconcile(
        _read_orders(spark, data_dir), _read_receipts(spark, data_dir)
    )


def stream_payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the payment and receipt streams, regardless of which side arrives first."""
    job = replay(
        spark, data_dir, jobs.reconcile_payments, Feed("order_log"), Feed("receipt_log")
    )
    return job.read("matched").union(job.read("unmatched"))


RECONCILED_PAYMENTS_SQL = f"""
SELECT if(r.seq IS NULL, 'no_receipt', if(p.seq IS NULL, 'no_payment', 'matched')) AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, order_id, p.ts AS pay_ts,
       r.seq AS receipt_seq, pay_channel, r.ts AS receipt_ts
FROM {sql.where(sql.ORDERS, "event_type = 'pay'", "ts")} p
FULL JOIN {sql.where(sql.RECEIPTS, filled="ts")} r
  ON p.tx_id = r.tx_id AND p.tx_id <> '' AND abs(epoch_us(p.ts) - epoch_us(r.ts)) <= 900000000"""


def order_settlement_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created, paid, receipt-confirmed and timed-out orders by UTC hour of creation."""
    outcomes_df = orders.payment_outcomes(_read_orders(spark, data_dir))
    return orders.summarize_settlement(outcomes_df, _read_receipts(spark, data_dir))


HOURLY_SETTLEMENT_SQL = f"""
WITH creates AS (
  SELECT *, in_time AND EXISTS (
    SELECT 1 FROM {sql.RECEIPTS} r
    WHERE r.tx_id = c.tx_id AND r.tx_id <> ''
      AND abs(epoch_us(r.ts) - epoch_us(c.pay_ts)) <= 900000000) AS confirmed
  FROM {_next_pay_sql(sql.ORDERS)} c
)
SELECT date_trunc('hour', create_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS created,
       count(*) FILTER (in_time) AS paid, count(*) FILTER (NOT in_time) AS timed_out,
       count(*) FILTER (confirmed) AS settled, timed_out / created AS timeout_rate
FROM creates GROUP BY 1"""


def pay_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail payment latency per UTC day, to help choose a timeout."""
    return orders.estimate_payment_latency(_read_orders(spark, data_dir))


def orders_overdue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order log lines into reports of orders still unpaid at their deadline."""
    return replay(spark, data_dir, jobs.overdue_orders, Feed("order_lines")).read(
        "overdue"
    )


OVERDUE_ORDERS_FROM_LINES_SQL = (
    f"SELECT order_id, create_ts FROM ({_overdue_sql(sql.ORDER_LINES)})"
)


def order_pay_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order log lines into separate success and timeout sinks, one row per create event."""
    job = replay(spark, data_dir, jobs.order_payments, Feed("order_lines"))
    return job.read("success").union(job.read("late"))


ORDER_OUTCOMES_FROM_LINES_SQL = f"""
SELECT order_id, create_ts, msg FROM {_next_pay_sql(sql.ORDER_LINES)}"""


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed order events into a table of every order's current payment status."""
    job = replay(
        spark, data_dir, jobs.order_status, Feed("order_log"), widen_delay=False
    )
    return job.read("orders").drop("pay_seq")


ORDER_STATUS_SQL = f"""
SELECT order_id, create_ts, p.ts AS pay_ts, tx_id,
       CASE WHEN create_ts IS NULL THEN 'pay_only'
            WHEN pay_ts IS NULL THEN 'unpaid'
            WHEN pay_ts < create_ts THEN 'paid_early'
            WHEN pay_ts - create_ts < INTERVAL 15 MINUTES THEN 'paid'
            ELSE 'paid_late' END AS status
FROM (SELECT order_id, min(ts) AS create_ts FROM {_of_type_sql(sql.ORDERS, "create")} GROUP BY ALL)
FULL JOIN (
  SELECT DISTINCT ON (order_id) * FROM {_of_type_sql(sql.ORDERS, "pay")} ORDER BY ts, seq
) p USING (order_id)"""
