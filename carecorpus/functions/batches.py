"""Run Python on Arrow batches inside tasks, for the work that Spark has no function for."""

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carecorpus.functions.sql import Sql

T = TypeVar("T")

DEFAULT_BATCH_ROWS = 1024


def map_batches(
    compute: Callable[..., pa.Array],
    return_type: str,
    *inputs: Sql,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    deterministic: bool = True,
) -> Column:
    """The column that `compute` makes of Arrow arrays of the inputs, `batch_rows` at a time."""

    def in_batches(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), batch_rows)
        return pa.concat_arrays(
            [
                compute(*(column.slice(start, batch_rows) for column in columns))
                for start in starts
            ]
        )

    in_batches.__name__ = compute.__name__
    function = F.arrow_udf(in_batches, return_type)
    if not deterministic:
        function = function.asNondeterministic()
    return function(*map(F.expr, inputs))


def cache_per_worker(factory: Callable[[], T]) -> Callable[[], T]:
    """A function for use in tasks that calls `factory` once per Python worker process.

    The factory is broadcast. A worker keeps its copy of a broadcast between tasks, and with it
    the model stored there.
    """
    shared = SparkSession.active().sparkContext.broadcast(
        {"factory": cloudpickle.dumps(factory)}
    )

    def load() -> T:
        slot = shared.value
        if "product" not in slot:
            slot["product"] = cloudpickle.loads(slot["factory"])()
            del slot["factory"]
        return slot["product"]

    return load
