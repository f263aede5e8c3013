"""Exact splits for any number of strata, keeping sizes, quotas and thresholds in DataFrames."""

from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql
from carecorpus.operators.numbering import with_offsets
from carecorpus.storage import materialize

_BUCKET_KEY = ["_stratum", "_bucket"]


def stratum_key(name: Sql) -> Sql:
    """Wrap the stratum name in a struct to make a null-safe join key."""
    return f"struct({name} AS name)"


class StratumRanking:
    """Ranks the output rows of `RandomOrder.place` within their strata.

    `sizes` is a DataFrame with the row count (`size`) of each `_stratum`.
    """

    def __init__(self, bucketed_df: DataFrame, by: Sql):
        self._placed = derive(bucketed_df, _stratum=stratum_key(by))
        histogram = aggregate(self._placed, _BUCKET_KEY, _rows="count(*)")
        offset_expr = "sum(_rows) OVER (PARTITION BY _stratum ORDER BY _bucket) - _rows"
        self._cells = materialize(
            derive(histogram, _earlier=offset_expr), "stratum-buckets"
        )
        self.sizes = aggregate(self._cells, ["_stratum"], size="sum(_rows)")

    def cut_at(self, cuts: DataFrame) -> DataFrame:
        """Add `_segment`, the number of the stratum's `cuts` at or below the row's 0-based rank.

        Only the keys of buckets containing a cut are sorted. Rows are then joined to a materialized
        table with one row of thresholds per stratum, which Spark broadcasts if it is small enough.
        """
        ranks = "filter(transform(cuts, cut -> cut - _earlier), at -> at BETWEEN 0 AND _rows - 1)"
        buckets = self._cells.join(cuts, "_stratum").selectExpr(
            *_BUCKET_KEY, f"{ranks} AS _ranks"
        )
        cut_buckets = materialize(buckets.filter("size(_ranks) > 0"), "cut-buckets")
        ranked_df = derive(
            self._placed.select(*_BUCKET_KEY, "_place").join(cut_buckets, _BUCKET_KEY),
            _rank="row_number() OVER (PARTITION BY _stratum, _bucket ORDER BY _place) - 1",
        )
        boundary_rows = derive(
            ranked_df, _cut="explode(filter(_ranks, rank -> rank = _rank))"
        )
        thresholds = aggregate(
            boundary_rows, ["_stratum"], _thresholds="collect_list(_place)"
        )
        joined_df = self._placed.join(
            materialize(thresholds, "thresholds"), "_stratum", "left"
        )
        segment_expr = (
            "nvl2(_thresholds, size(filter(_thresholds, first -> _place >= first)), 0)"
        )
        return derive(joined_df, _segment=segment_expr).drop(
            *_BUCKET_KEY, "_place", "_thresholds"
        )


def apportion_table(
    sizes: DataFrame, share: Fraction, size: Sql, output: str
) -> DataFrame:
    """Allocate `share` of all rows across strata by largest remainder, breaking ties by name."""
    total = sizes.selectExpr(f"coalesce(sum({size}), 0)").first()[0]
    target_rows = floor(share * total)
    divisor = max(total, 1)
    numerator = f"(CAST({size} AS decimal(19)) * {target_rows})"
    remainders_df = derive(
        sizes,
        _floor=f"{numerator} div {divisor}",
        _claim=f"struct(-bigint({numerator} % {divisor}), coalesce(string(_stratum.name), 'None'))",
    )
    ranked_df = with_offsets(remainders_df, ["_claim", "_stratum"], "_rank")
    unallocated = (
        target_rows - ranked_df.selectExpr("coalesce(sum(_floor), 0)").first()[0]
    )
    quota_expr = f"_floor + int(_rank < {unallocated})"
    return derive(ranked_df, **{output: quota_expr}).drop("_floor", "_claim", "_rank")
