"""Entry points that run each job and report against a folder of landed tables.

Each query is a function of ``(spark, folder)`` that returns a DataFrame. Streaming queries process
all available input and then stop. Outputs are written to a new path in the shared work folder and
read back, so results reflect what the job actually persisted.

Queries that can be expressed in SQL have a DuckDB query of the same name in their package. The
tests use it as an independent reference implementation to validate the Spark results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from moodwire.plans.lineage import work_folder
from moodwire.streaming.live_view import LiveView
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run

Query = Callable[[SparkSession, str], DataFrame]


def create_one_shot_run(spark: SparkSession) -> Run:
    """Create a run config that uses a new checkpoint and stops once all input is processed."""
    return Run(work_folder(spark, "checkpoint"))


def run_view_to_completion(
    view: LiveView, stream: DataFrame, dedup_key: RecordKey | None = None
) -> DataFrame:
    """Stream all available input into a live view and return the view's contents."""
    view.follow(
        stream, create_one_shot_run(stream.sparkSession), dedup_key
    ).awaitTermination()
    return view.read()


def cast_records_to_text(records: DataFrame) -> DataFrame:
    """Cast the key and value of topic records to valid UTF-8 strings."""
    columns = {
        name: make_valid_utf8(col(name).cast("string")) for name in ("key", "value")
    }
    return records.withColumns(columns)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all subpackages, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, if any. It expects views named after the tables."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (files(__name__) / "shared_tables.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
