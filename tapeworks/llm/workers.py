"""Run Python code on executors in Arrow batches, with a bounded number of live objects."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tapeworks
from tapeworks.sources.folders import new_folder

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 4 * 1024 * 1024
_MAX_CACHE_KEY_LENGTH = 64

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


class BoundedCache(dict):
    """A memoization cache of at most ``limit`` entries. Long keys are not cached.

    When full, it evicts the newest half, since frequent words tend to appear early.
    """

    def __init__(self, func: Callable, limit: int):
        super().__init__()
        self._function, self._limit = func, limit

    def __missing__(self, key: Sized):
        if len(key) > _MAX_CACHE_KEY_LENGTH:
            return self._function(key)
        if len(self) >= self._limit:
            for _ in range(len(self) // 2):
                self.popitem()
        result = self[key] = self._function(key)
        return result


class WorkerResource:
    """An expensive object that a worker caches across tasks and releases after an idle timeout.

    Spark reuses its Python workers, so the object would otherwise hold memory in every later job.
    """

    def __init__(self, load: Callable[[str], object], idle_seconds: float = 3):
        self._load = lru_cache(maxsize=1)(load)
        self._idle_seconds = idle_seconds
        self._expiry = threading.Timer(idle_seconds, self._load.cache_clear)

    @contextmanager
    def use(self, path: str) -> Iterator:
        self._expiry.cancel()
        try:
            yield self._load(path)
        finally:
            self._expiry = threading.Timer(self._idle_seconds, self._load.cache_clear)
            self._expiry.daemon = True
            self._expiry.start()


def apply_to_batches(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to Arrow array slices of ``columns``, returning a ``return_type`` column."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(*chunk) for chunk in _iter_slices(arrays)])

    _distribute_library(SparkSession.active())
    return F.arrow_udf(apply, return_type)(*columns)


def apply_to_values(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` to ``columns`` row by row, returning a ``return_type`` column."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_to_batches(apply, return_type, *columns)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, preserving their order.

    Numeric arrays are passed as NumPy arrays.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _iter_slices(batch.columns))
        results = iter(
            func(row for chunk in chunks for row in zip(*map(_to_python_list, chunk)))
        )
        while batch_rows := list(islice(results, _MAX_BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=arrow_schema
            )

    _distribute_library(df.sparkSession)
    return df.mapInArrow(apply, schema)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return str(Path(folder, name))


def _iter_slices(
    arrays: Sequence[pa.Array], max_rows: int = _MAX_BATCH_ROWS
) -> Iterator[list[pa.Array]]:
    """Yield slices of at most ``max_rows`` rows, splitting those that exceed the byte limit."""
    for start in range(0, max(len(arrays[0]), 1), max_rows):
        chunk = [array.slice(start, max_rows) for array in arrays]
        if max_rows > 1 and sum(array.nbytes for array in chunk) > _MAX_BATCH_BYTES:
            yield from _iter_slices(chunk, max_rows // 2)
        else:
            yield chunk


def _to_python_list(array: pa.Array) -> list:
    if pa.types.is_list(array.type):
        return [item.values.to_numpy() for item in array]
    if array.null_count:
        return array.to_pylist()
    return array.to_numpy(zero_copy_only=False).tolist()


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application, unless imported from an archive."""
    package = Path(tapeworks.__file__).parent
    with _shipping_lock:
        if spark.sparkContext.applicationId in _shipped_to or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = new_folder(spark, "library").create()
        folder.publish_bytes("tapeworks-workers.zip", content.getvalue())
        spark.sparkContext.addPyFile((folder / "tapeworks-workers.zip").path)
        _shipped_to.add(spark.sparkContext.applicationId)
