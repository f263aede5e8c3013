"""Global running totals that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql
from carecorpus.storage import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[str], output_col: str, size: Sql = "1"
) -> DataFrame:
    """Add the cumulative sum of `size` over all preceding rows (by default, a 0-based row number).

    The `order_by` columns must form a unique key. Rows are range-partitioned on that key and
    materialized, so keep the input narrow. The sum is then computed within each partition.
    """
    partitioned_df = derive(
        df.repartitionByRange(*order_by), _range="spark_partition_id()"
    )
    materialized_df = materialize(partitioned_df, "ranges")
    # One row per shuffle partition.
    totals_df = aggregate(materialized_df, ["_range"], _total=f"sum({size})")
    offsets_df = totals_df.selectExpr(
        "_range", "sum(_total) OVER (ORDER BY _range) - _total AS _start"
    )
    local_offset = f"sum({size}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)}) - ({size})"
    joined_df = materialized_df.join(F.broadcast(offsets_df), "_range")
    return derive(joined_df, **{output_col: f"_start + {local_offset}"}).drop(
        "_range", "_start"
    )
