"""Run footfall's streaming jobs, predefined queries and loads from the command line."""

import dataclasses
import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from footfall.jobs.catalog import JOBS, JobEntry
from footfall.jobs.hourly_traffic import HourlyTraffic
from footfall.jobs.publishing import publish_files
from footfall.plans.catalog import QUERIES
from footfall.session import build_session
from footfall.sources.tables import LINES_SCHEMA, SCHEMAS, read_table, stream_parquet
from footfall.sources.text import stream_text
from footfall.sources.topics import BEHAVIOR_TOPIC, Topic
from footfall.streaming.job import await_all

_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_DEFAULT_HELP = "default: %(default)s"
_RECORDS_HELP = "records:FOLDER for Parquet files of typed records"
_SOURCE_HELP = (
    f"a folder of text files; lines:FOLDER for Parquet files of (seq, line); {_RECORDS_HELP}; "
    "topic:FOLDER/NAME or topic:kafka://HOST:PORT/NAME"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    given = _build_parser().parse_args(argv)
    given.run(build_session(), given)


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as `500ms`, `3s`, `15m`, `-5h` or `1d`."""
    match = re.fullmatch(r"([+-]?\d+)(ms|s|m|h|d)", text)
    if not match:
        raise ArgumentTypeError(
            f"{text!r} is not a whole number of {', '.join(_UNITS)}"
        )
    return int(match[1]) * _UNITS[match[2]]


def _format_duration(span: timedelta) -> str:
    unit = next(name for name, length in reversed(_UNITS.items()) if not span % length)
    return f"{span // _UNITS[unit]}{unit}" if span else "0s"


def _records(address: str) -> str:
    if not address.startswith("records:"):
        raise ArgumentTypeError(f"this job reads only {_RECORDS_HELP}")
    return address


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> ArgumentParser:
        text = inspect.getdoc(doc_source or handler)
        subparser = subparsers.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument("--data", required=True, help="the folder of stored feeds")
    query.add_argument("--output", help="a new folder for the result, as Parquet")

    publish = add_command("publish", _publish)
    publish.add_argument(
        "--source", required=True, help="a text file or a folder of them"
    )
    publish.add_argument(
        "--destination", required=True, help="kafka://HOST:PORT or a folder"
    )
    publish.add_argument("--topic", default=BEHAVIOR_TOPIC)

    load = add_command("load-traffic", _load_traffic)
    load.add_argument("--data", required=True, help="the folder of stored feeds")
    load.add_argument(
        "--table", required=True, help="the folder of the hourly traffic table"
    )
    load.add_argument(
        "--day", type=date.fromisoformat, help="a UTC day of arrival; default: all"
    )

    for name, entry in JOBS.items():
        _add_job_arguments(add_command(name, _run_job, entry.build), entry)
    return parser


def _run_query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query over stored feeds, and write its result or show the first rows."""
    result = QUERIES[given.name](spark, given.data)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=False)


def _publish(spark: SparkSession, given: Namespace) -> None:
    """Publish text files to a topic, one keyless record per line."""
    publish_files(spark, given.source, Topic(given.destination, given.topic))


def _load_traffic(spark: SparkSession, given: Namespace) -> None:
    """Incrementally load the hourly traffic table by arrival date."""
    table = HourlyTraffic(spark, given.table)
    behavior = read_table(spark, given.data, "behavior_log")
    if given.day:
        table.load(behavior, given.day)
    else:
        table.load_all(behavior)


def _add_job_arguments(parser: ArgumentParser, entry: JobEntry) -> None:
    parser.set_defaults(entry=entry)
    for name in _get_input_feeds(entry):
        if entry.takes_lines:
            parser.add_argument(f"--{name}", required=True, help=_SOURCE_HELP)
        else:
            parser.add_argument(
                f"--{name}", required=True, type=_records, help=_RECORDS_HELP
            )
    parser.add_argument(
        "--output", required=True, help="the folder for the job's outputs"
    )
    parser.add_argument("--checkpoint", required=True, help="the folder to resume from")
    parser.add_argument(
        "--mode",
        choices=("follow", "catch-up", "finish"),
        default="follow",
        help="keep running; or stop at the end of the input; or also close all that is open there",
    )
    parser.add_argument(
        "--every", type=parse_duration, default="10s", help="time between batches"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most files or Kafka records in a batch"
    )
    parser.add_argument(
        "--show", action="store_true", help="print the outputs' first rows"
    )

    for name, default in _settings(entry).items():
        for option, value in _options(name, default).items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(value, bool):
                parser.add_argument(flag, action="store_true")
            elif isinstance(value, timedelta):
                text = _format_duration(value)
                parser.add_argument(
                    flag, type=parse_duration, default=text, help=_DEFAULT_HELP
                )
            else:
                parser.add_argument(
                    flag, type=type(value), default=value, help=_DEFAULT_HELP
                )


def _run_job(spark: SparkSession, given: Namespace) -> None:
    entry = given.entry
    streams = [
        _open_source(spark, getattr(given, name), feed, given.batch_limit)
        for name, feed in _get_input_feeds(entry).items()
    ]
    settings = {
        name: _resolve_setting(name, default, given)
        for name, default in _settings(entry).items()
    }
    job = entry.build(*streams, given.output, given.checkpoint, **settings)
    if given.mode == "follow":
        await_all(
            job.start(given.every) + (job.echo(given.every) if given.show else [])
        )
        return
    if given.mode == "catch-up":
        job.catch_up()
    else:
        job.finish(throttled=given.batch_limit is not None)
    for name in job.outputs if given.show else ():
        print(f"{name}>")
        job.read(name).show(truncate=False)


def _open_source(
    spark: SparkSession, address: str, feed: str, batch_limit: int | None
) -> DataFrame:
    source_type, _, path = address.partition(":")
    if source_type == "topic":
        location, _, name = path.rpartition("/")
        return Topic(location, name).stream_lines(spark, batch_limit)
    if source_type in ("lines", "records"):
        schema = LINES_SCHEMA if source_type == "lines" else SCHEMAS[feed]
        return stream_parquet(spark, path, schema, batch_limit)
    return stream_text(spark, address, batch_limit)


def _get_input_feeds(entry: JobEntry) -> dict[str, str]:
    """Map the job function's leading parameters to their input feeds."""
    return dict(zip(inspect.signature(entry.build).parameters, entry.feeds))


def _settings(entry: JobEntry) -> dict[str, object]:
    """Return the job function's optional parameters and their defaults."""
    parameters = inspect.signature(entry.build).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _options(name: str, default: object) -> dict[str, object]:
    """Return a setting's CLI options; dataclasses get one per field, such as `window_size`."""
    if not dataclasses.is_dataclass(default):
        return {name: default}
    fields = dataclasses.asdict(default).items()
    return {
        f"{name}_{field}": value
        for field, value in fields
        if not isinstance(value, tuple)
    }


def _resolve_setting(name: str, default: object, given: Namespace) -> object:
    if not dataclasses.is_dataclass(default):
        return getattr(given, name)
    values = {
        o.removeprefix(f"{name}_"): getattr(given, o) for o in _options(name, default)
    }
    return dataclasses.replace(default, **values)
