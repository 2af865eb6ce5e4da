"""Helpers for running vectorised Python code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.rows import flatten_struct, make_unique_column_name
from footfall.session import get_unset_defaults
from footfall.storage import create_work_folder

_PACKAGE_NAME = __name__.partition(".")[0]
_SLICE_BYTES = 1 << 20
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    kernel: Callable[..., dict],
    inputs: list[Column],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `kernel` takes one Arrow array per input and returns a dict of arrays keyed by column name. The
    first input must contain non-null strings or lists. Each call receives at most `slice_bytes` of
    their bytes or elements, or a single oversized row. All other columns stay in the JVM.
    """

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                kernel(*(column[row_slice] for column in columns))
            ).to_struct_array()
            for row_slice in _iter_slices(columns[0], slice_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    _prepare_session(df.sparkSession)
    name = make_unique_column_name(df, "computed")
    return flatten_struct(
        df.withColumn(name, F.arrow_udf(apply_kernel, schema)(*inputs)), name
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches; it yields column dicts matching `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(result, schema=arrow_schema) for result in func(batches)
        ),
        schema,
    )


def map_slices(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], size_col: str, schema: str
) -> DataFrame:
    """Like `map_batches`, but call `kernel` on slices containing about 1 MiB of `size_col`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_slice in _iter_slices(batch[size_col], _SLICE_BYTES):
                yield kernel(batch[row_slice])

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Repartition by the integer `key` and call `kernel` on sorted batches of complete groups.

    A batch has up to `batch_size` rows plus the rest of its last group, so the caller must limit
    group sizes. This lets a few vectorised calls process millions of small groups.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while len(buffer) > batch_size:
                keys = buffer[key].to_numpy()
                end = int(np.searchsorted(keys, keys[batch_size - 1], side="right"))
                if end == len(buffer):
                    break
                yield kernel(buffer[:end])
                buffer = buffer[end:]
        if buffer is not None:
            yield kernel(buffer)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def _iter_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(values):
        max_end = max_size + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield slice(start, stop)
        start = stop


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, and ship the package to executors once."""
    for key, value in get_unset_defaults(spark, _BATCH_SETTINGS).items():
        spark.conf.set(key, value)
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(_PACKAGE_NAME), _PACKAGE_NAME)
    folder = create_work_folder(spark, "code")
    name = f"{_PACKAGE_NAME}-sources.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(
        folder.files.makeQualified((folder / name).location).toString()
    )
    _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
