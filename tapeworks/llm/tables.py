"""Read corpus tables and manage the intermediate tables that operators write between passes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tapeworks.session import session_defaults
from tapeworks.sources.folders import scratch_folder
from tapeworks.sources.inputs import table_path

Store = Callable[[DataFrame], DataFrame]

# Clean up shuffle files once a pass is materialized, limiting disk usage to one pass at a time.
_PASS_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in shared storage until the block exits.

    A materialized table truncates lineage and survives executor loss. It also enables Spark's skew
    join optimization, which only applies when each side reads directly from its own shuffle.
    """
    table_ids = count()
    with scratch_folder(spark) as folder, session_defaults(spark, _PASS_DEFAULTS):

        def store(df: DataFrame) -> DataFrame:
            table = folder / f"table-{next(table_ids)}"
            table.write(df)
            return spark.read.schema(df.schema).parquet(table.path)

        yield store
