"""Helpers for building test inputs and checking results. All datetimes are timezone-aware UTC."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.operators.joins import BROADCAST_LIMIT_SETTING
from footfall.sources.tables import LINES_SCHEMA, SCHEMAS, stream_parquet

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)

# Force small test tables through the code paths used for large tables.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def table(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_feeds(output_dir, **rows_by_feed):
    """Write each feed as three Parquet files. Omitted feeds are written as empty tables."""
    for name, schema in SCHEMAS.items():
        feed_path = Path(output_dir, f"{name}.parquet")
        feed_path.mkdir()
        for part in range(3):
            part_table = arrow_table(schema, rows_by_feed.get(name, [])[part::3])
            pq.write_table(part_table, feed_path / f"{part}.parquet")
    return str(output_dir)


def read_feed(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def records(df):
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def to_multiset(df):
    """Return the DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def assert_rows(df, expected):
    assert to_multiset(df) == Counter(expected)


def list_intermediate_tables(spark):
    """Return the names of the intermediate tables in the session's checkpoint directory."""
    return {
        path.name
        for path in Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*")
    }


def group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def sort_by_time(rows):
    return sorted(rows, key=lambda row: (row.ts, row.seq))


def drop_nulls(rows, *columns):
    return [
        row for row in rows if all(getattr(row, name) is not None for name in columns)
    ]


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    actual_table = df.toArrow()
    naive_utc_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in actual_table.schema
    ]
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            feed_path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(feed_path / "*" if feed_path.is_dir() else feed_path)
            ).create_view(name)
        conn.register("actual", actual_table.cast(pa.schema(naive_utc_fields)))
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = conn.sql("FROM actual"), conn.sql("FROM expected")
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        assert conn.sql("FROM actual EXCEPT ALL FROM expected LIMIT 5").fetchall() == []
        assert conn.sql("FROM expected EXCEPT ALL FROM actual LIMIT 5").fetchall() == []
    return actual_table.num_rows


class JobHarness:
    """Runs a streaming job batch by batch, rebuilding it on every run to simulate a restart."""

    def __init__(self, spark, base_dir, job_factory, schema=LINES_SCHEMA, **options):
        self.folder = Path(base_dir)
        self._inbox = self.folder / "inbox"
        self._inbox.mkdir(parents=True)
        self._spark = spark
        self._build = job_factory
        self._schema = schema
        self._options = options
        self._seq = count()

    def job(self):
        source_df = stream_parquet(self._spark, str(self._inbox), self._schema)
        job_dirs = str(self.folder / "output"), str(self.folder / "checkpoint")
        return self._build(source_df, *job_dirs, **self._options)

    def deliver(self, *rows):
        """Write raw lines or typed rows to a new input file, prepending `seq` to each."""
        sequenced_rows = [
            (next(self._seq), *(row if isinstance(row, tuple) else [row]))
            for row in rows
        ]
        filename = f"{next(self._seq)}.parquet"
        pq.write_table(
            arrow_table(self._schema, sequenced_rows), self.folder / filename
        )
        (self.folder / filename).rename(self._inbox / filename)

    def feed(self, *rows):
        self.deliver(*rows)
        job = self.job()
        job.catch_up()
        return job

    def finish(self, *rows):
        self.deliver(*rows)
        job = self.job()
        job.finish(throttled=False)
        return job


def line(*fields):
    """Format a CSV line, converting the last field from seconds since `MIDNIGHT` to Unix time."""
    return ",".join(map(str, (*fields[:-1], int(at(fields[-1]).timestamp()))))
