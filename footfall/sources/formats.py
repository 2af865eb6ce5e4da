"""The line formats of the raw feeds, and their conversion to and from typed records.

Lines have no header, quoting or trimming: every separator ends a field, and extra fields are
ignored. A table of lines has the columns `seq` and `line`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import (
    MAX_EPOCH_SECONDS,
    epoch_time,
    int32,
    int64,
    log_time,
    non_empty,
)


@dataclass(frozen=True)
class Field:
    """One column of a record: where it stands in the line and how its text is read."""

    name: str
    position: int
    read: Callable[[Column], Column] = non_empty
    required: bool = True


@dataclass(frozen=True)
class LineFormat:
    """The declared schema of a feed of lines. Its event time is the field `ts`."""

    separator: str
    fields: tuple[Field, ...]

    def records(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Replace good lines by their fields. With `strict`, a bad line fails the query."""
        checked = self.checked(lines)
        good = F.col("reason").isNull()
        kept = [name for name in checked.columns if name not in ("line", "reason")]
        if not strict:
            return checked.where(good).select(*kept)
        # As a filter, the check could be reordered behind others that drop the bad line unseen.
        complaint = F.format_string("bad line (%s) at %s: %s", "reason", "seq", "line")
        record = F.when(good, F.array(F.struct(*kept))).otherwise(
            F.raise_error(complaint)
        )
        return checked.select(F.inline(record))

    def rejects(self, lines: DataFrame) -> DataFrame:
        """List the bad lines, unchanged, each with the first `reason` that applies to it.

        The reasons are `empty`, `short` (too few fields), `bad_field` and `bad_time`.
        """
        bad = self.checked(lines).where(F.col("reason").isNotNull())
        return bad.select("seq", "line", "reason")

    def checked(self, lines: DataFrame) -> DataFrame:
        """Add to all lines their fields, and the `reason` why they are bad or else null."""
        split = lines.withColumn(
            "parts", F.split("line", self.separator, self._needed + 1)
        )
        parsed = split.select(*lines.columns, self._record)
        return parsed.withColumn("reason", self._reason).drop("found")

    @property
    def _needed(self) -> int:
        return max(field.position for field in self.fields) + 1

    @cached_property
    def _record(self) -> Column:
        values = [f.read(F.get("parts", f.position)).alias(f.name) for f in self.fields]
        # A generator keeps later filters from each getting their own copy of the parsing.
        return F.inline(F.array(F.struct(F.size("parts").alias("found"), *values)))

    @cached_property
    def _reason(self) -> Column:
        reason = F.when(non_empty(F.col("line")).isNull(), "empty")
        reason = reason.when(F.col("found") < self._needed, "short")
        for field in self.fields:
            if field.required and field.name != "ts":
                reason = reason.when(F.col(field.name).isNull(), "bad_field")
        return reason.when(F.col("ts").isNull(), "bad_time")


BEHAVIOR = LineFormat(
    ",",
    (
        Field("user_id", 0, int64),
        Field("item_id", 1, int64),
        Field("category_id", 2, int32),
        Field("behavior", 3, required=False),
        Field("ts", 4, epoch_time),
    ),
)

AD_CLICKS = LineFormat(
    ",",
    (
        Field("user_id", 0, int64),
        Field("ad_id", 1, int64),
        Field("province", 2, required=False),
        Field("city", 3, required=False),
        Field("ts", 4, epoch_time),
    ),
)

LOGINS = LineFormat(
    ",",
    (
        Field("user_id", 0, int64),
        Field("ip", 1, required=False),
        Field("flag", 2, required=False),
        Field("ts", 3, epoch_time),
    ),
)

ORDERS = LineFormat(
    ",",
    (
        Field("order_id", 0, int64),
        Field("event_type", 1, required=False),
        Field("tx_id", 2, required=False),
        Field("ts", 3, epoch_time),
    ),
)

RECEIPTS = LineFormat(
    ",",
    (
        Field("tx_id", 0, required=False),
        Field("pay_channel", 1, required=False),
        Field("ts", 2, epoch_time),
    ),
)


@cache
def access_log(zone: str) -> LineFormat:
    """Describe a web access log whose times are on the clock of `zone`.

    The log's own zone token, like the one before the time, is not read.
    """
    return LineFormat(
        " ",
        (
            Field("ip", 0),
            Field("user_id", 1),
            Field("ts", 3, partial(log_time, zone=zone)),
            Field("method", 5),
            Field("url", 6),
        ),
    )


ACCESS_LOG = access_log("UTC")

LINE_FORMATS = {
    "behavior_lines": BEHAVIOR,
    "access_lines": ACCESS_LOG,
    "ad_click_lines": AD_CLICKS,
    "login_lines": LOGINS,
    "order_lines": ORDERS,
}


def format_behavior_line() -> Column:
    """Write a behaviour record as a line, or give null if the format cannot carry it."""
    epoch_s = F.unix_seconds("ts")
    behavior = F.coalesce("behavior", F.lit(""))
    fits = epoch_s.between(0, MAX_EPOCH_SECONDS) & ~behavior.rlike("[,\r\n]")
    ids = ["user_id", "item_id", "category_id"]
    for name in ids:
        fits &= F.col(name).isNotNull()
    return F.when(fits, F.concat_ws(BEHAVIOR.separator, *ids, behavior, epoch_s))
