"""Exact, reproducible splitting, class balancing and shuffling.

Rows are ordered by a seeded hash of their key. Ranking them with a window per source would sort
each source in a single task, so the hash range is divided into buckets instead. A bucket histogram
locates the bucket containing a given rank, and only that bucket is sorted. Splitting and balancing
then compare each row against a few thresholds in its own partition; text is never shuffled.

With few strata, the thresholds are inlined in the query plan. With many, `strata.StratumRanking`
keeps them in tables. Both paths produce the same result for every row.

The input is scanned up to three times, so materialize it first if it is expensive to compute.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import floor
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecorpus.constants import DEFAULT_SEED, DOMAINS, PAIR_KEY, SPLITS
from carecorpus.frames import aggregate, derive
from carecorpus.functions.draws import random_bits
from carecorpus.functions.sql import Sql, is_in, literal
from carecorpus.operators.strata import StratumRanking, apportion_table
from carecorpus.storage import materialize

Group = str | int | None

# The histogram is collected to the driver only within these limits.
FEW_STRATA = 16
MAX_HISTOGRAM_CELLS = 2**20


@dataclass(frozen=True)
class RandomOrder:
    """A pseudo-random row ordering determined only by the seed and the `key` columns.

    `key` and `tiebreak` are string or integer columns that together uniquely identify a row. Each
    bucket holds 1 / 2**bucket_bits of its group and is sorted in a single task.
    """

    key: Sequence[str]
    seed: int = DEFAULT_SEED
    tiebreak: Sequence[str] = ()
    bucket_bits: int = 12

    def place(self, df: DataFrame, purpose: str) -> DataFrame:
        """Add the sort key `_place` and a `_bucket` that increases monotonically with it."""
        hash_expr = random_bits(self.key, self.seed, purpose)
        return derive(
            df,
            _place=f"struct({hash_expr} AS _bits, {', '.join([*self.key, *self.tiebreak])})",
            _bucket=f"shiftright({hash_expr}, {64 - self.bucket_bits})",
        )


@dataclass(frozen=True)
class SplitRatios:
    """Train and validation fractions; the remaining rows form the test set."""

    train: float = 0.8
    validation: float = 0.1

    def __post_init__(self):
        if not (0 < self.train < 1 and 0 <= self._of_rest() <= 1):
            raise ValueError(f"Not a valid way to split: {self}")

    def cuts(self, sizes: Mapping[Group, int]) -> dict[Group, tuple[int, int]]:
        """Return the starting ranks of the validation and test sets for each stratum."""
        train = apportion(Fraction(str(self.train)), sizes)
        remaining = {stratum: size - train[stratum] for stratum, size in sizes.items()}
        validation = apportion(self._of_rest(), remaining)
        return {name: (train[name], train[name] + validation[name]) for name in sizes}

    def cut_table(self, sizes: DataFrame) -> DataFrame:
        """Compute the same boundaries as `cuts` from a DataFrame of stratum sizes."""
        train_df = apportion_table(sizes, Fraction(str(self.train)), "size", "train")
        quotas_df = apportion_table(
            train_df, self._of_rest(), "size - train", "validation"
        )
        return quotas_df.selectExpr(
            "_stratum", "array(train, train + validation) AS cuts"
        )

    def targets(self, sizes: Mapping[Group, int]) -> dict[Group, tuple[int, int, int]]:
        """Return the target train, validation and test row counts for each stratum."""
        return {
            name: (
                validation_start,
                test_start - validation_start,
                sizes[name] - test_start,
            )
            for name, (validation_start, test_start) in self.cuts(sizes).items()
        }

    def _of_rest(self) -> Fraction:
        return Fraction(str(self.validation)) / (1 - Fraction(str(self.train)))


def apportion(share: Fraction, sizes: Mapping[Group, int]) -> dict[Group, int]:
    """Allocate `share` of all rows across groups by largest remainder, breaking ties by name."""
    total = sum(sizes.values())
    target_rows = floor(share * total)
    exact = {
        group: Fraction(size * target_rows, total or 1) for group, size in sizes.items()
    }
    quotas = {group: floor(exact_quota) for group, exact_quota in exact.items()}
    by_remainder = sorted(
        sizes, key=lambda group: (quotas[group] - exact[group], str(group))
    )
    for group in by_remainder[: target_rows - sum(quotas.values())]:
        quotas[group] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    by: str = "source",
    order: RandomOrder = RandomOrder(PAIR_KEY),
    shares: SplitRatios = SplitRatios(),
) -> DataFrame:
    """Add a `split` column with exact sizes, preserving proportions for any number of strata."""
    bucketed_df = order.place(df, "split")
    if ranking := _GroupRanking.of_few(bucketed_df, by, order.bucket_bits):
        segmented_df = ranking.cut_at(shares.cuts(ranking.sizes))
    else:
        strata = StratumRanking(bucketed_df, by)
        segmented_df = strata.cut_at(shares.cut_table(strata.sizes))
    return derive(segmented_df, split=f"{literal(SPLITS)}[_segment]").drop("_segment")


def balance_classes(
    df: DataFrame,
    order: RandomOrder,
    by: str = "domain",
    classes: Sequence[Group] | None = DOMAINS,
    cap: int | None = None,
) -> DataFrame:
    """Flag `quota` rows per class as `chosen`; `quota` is the smallest class size, up to `cap`.

    If `classes` is None, every value of `by` is a class, including null. Any number of classes is
    supported.
    """
    bucketed_df = order.place(df, "balance")
    limits = [] if cap is None else [cap]
    if ranking := _GroupRanking.of_few(bucketed_df, by, order.bucket_bits):
        targets = ranking.sizes if classes is None else classes
        quota = min(
            [*limits, *(ranking.sizes.get(name, 0) for name in targets)], default=0
        )
        segmented = ranking.cut_at(
            {name: [quota * (name in targets)] for name in ranking.sizes}
        )
    else:
        strata = StratumRanking(bucketed_df, by)
        is_target = "true"
        if classes is not None:
            in_classes = f"coalesce({is_in('_stratum.name', classes)}, false)"
            is_target = f"nvl2(_stratum.name, {in_classes}, {None in classes})"
        min_size, count = (
            strata.sizes.filter(is_target).selectExpr("min(size)", "count(*)").first()
        )
        quota = (
            min([*limits, min_size])
            if count and count >= len(set(classes or ()))
            else 0
        )
        segmented = strata.cut_at(
            derive(strata.sizes, cuts=f"array(if({is_target}, {quota}L, 0))")
        )
    return derive(segmented, quota=f"{quota}L", chosen="_segment = 0").drop("_segment")


def shuffle_rows(df: DataFrame, order: RandomOrder) -> DataFrame:
    """Add `position`, a 1-based row number in pseudo-random order."""
    bucketed_df = order.place(df, "shuffle")
    # One row per bucket, so the global sort and broadcast cover at most 2**bucket_bits rows.
    sizes = aggregate(bucketed_df, ["_bucket"], size="count(*)")
    offsets = sizes.selectExpr(
        "_bucket", "sum(size) OVER (ORDER BY _bucket) - size AS _offset"
    )
    numbered_df = derive(
        bucketed_df.join(F.broadcast(offsets), "_bucket"),
        position="_offset + row_number() OVER (PARTITION BY _bucket ORDER BY _place)",
    )
    return numbered_df.drop("_place", "_bucket", "_offset")


def take_first(df: DataFrame, order: str, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows, overall or per group, with a 0-based `sample_index`.

    `order` must be unique within a group. Only the keys are range-partitioned and sorted, then
    joined back to select the rows, so no single task receives all rows, however large `n` is.
    """
    keyed_df = derive(df, _key=f"struct({', '.join([*by, order])})")
    partitioned = keyed_df.select("_key").repartitionByRange("_key")
    group = f"struct({', '.join(['0 AS _all', *(f'_key.{name}' for name in by)])})"
    keys = materialize(
        derive(partitioned, _group=group, _range="spark_partition_id()"), "keys"
    )
    sizes = aggregate(keys, ["_group", "_range"], size="count(*)")
    offset_expr = "sum(size) OVER (PARTITION BY _group ORDER BY _range) - size"
    offsets = derive(sizes, _offset=offset_expr).filter(f"_offset < {n}")
    rank = "_offset + row_number() OVER (PARTITION BY _group, _range ORDER BY _key) - 1"
    ranked = derive(keys.join(offsets, ["_group", "_range"]), _rank=rank).filter(
        f"_rank < {n}"
    )
    first_keys = materialize(
        ranked.selectExpr("_key", "int(_rank) AS sample_index"), "first-keys"
    )
    return keyed_df.join(first_keys, "_key").drop("_key")


class _GroupRanking:
    """Ranks bucketed rows within their groups using a bucket histogram held on the driver."""

    def __init__(
        self, bucketed_df: DataFrame, buckets: Mapping[Group, Sequence[tuple[int, int]]]
    ):
        self._placed, self._buckets = bucketed_df, buckets
        self.sizes = {
            group: sum(count for _, count in buckets)
            for group, buckets in self._buckets.items()
        }

    @classmethod
    def of_few(cls, bucketed_df: DataFrame, by: str, bucket_bits: int) -> Self | None:
        """Build the ranking, or return None if there are too many groups to collect."""
        if not (max_groups := min(FEW_STRATA, MAX_HISTOGRAM_CELLS >> bucket_bits)):
            return None
        bucketed_df = derive(bucketed_df, _group=by)
        histogram = aggregate(bucketed_df, ["_bucket", "_group"], size="count(*)")
        per_group = aggregate(
            histogram, ["_group"], buckets="collect_list(array(_bucket, size))"
        )
        groups = {
            group: sorted(buckets) for group, buckets in per_group.take(max_groups + 1)
        }
        return cls(bucketed_df, groups) if len(groups) <= max_groups else None

    def cut_at(self, cuts: Mapping[Group, Sequence[int]]) -> DataFrame:
        """Add `_segment`, the number of the group's cuts at or below the row's 0-based rank."""
        locations = [
            (group, *self._locate(group, rank))
            for group, ranks in cuts.items()
            for rank in ranks
            if rank < self.sizes[group]
        ]
        thresholds = self._places_at(locations) if locations else {}
        terms = defaultdict(list)
        for location in locations:
            terms[location[0]].append(f"int(_place >= {thresholds[location]})")
        cases = [
            f"WHEN {_in_group(group)} THEN {' + '.join(terms[group])}"
            for group in terms
        ]
        segment_expr = f"CASE {' '.join(cases)} ELSE 0 END" if cases else "0"
        return derive(self._placed, _segment=segment_expr).drop(
            "_place", "_bucket", "_group"
        )

    def _places_at(
        self, locations: Sequence[tuple[Group, int, int]]
    ) -> dict[tuple, Sql]:
        """Look up the sort key at each (group, bucket, rank), sorting only those buckets."""
        bucket_filters, rank_filters = [], []
        for group, bucket, rank in locations:
            bucket_filters.append(f"{_in_group(group)} AND _bucket = {bucket}")
            rank_filters.append(f"{bucket_filters[-1]} AND _rank = {rank}")
        ranked_df = self._placed.filter(" OR ".join(bucket_filters)).selectExpr(
            "_group",
            "_bucket",
            "row_number() OVER (PARTITION BY _group, _bucket ORDER BY _place) - 1 AS _rank",
            "_place",
        )
        key_type = ranked_df.schema["_place"].dataType.simpleString()
        return {
            tuple(
                location
            ): f"CAST(struct({', '.join(map(literal, sort_key))}) AS {key_type})"
            for *location, sort_key in ranked_df.filter(
                " OR ".join(rank_filters)
            ).collect()
        }

    def _locate(self, group: Group, rank: int) -> tuple[int, int]:
        """Return the bucket containing `rank` and the relative rank within that bucket."""
        for bucket, row_count in self._buckets[group]:
            if rank < row_count:
                return bucket, rank
            rank -= row_count
        raise IndexError(f"Group {group!r} is too small for the cut")


def _in_group(group: Group) -> Sql:
    return f"_group <=> {literal(group)}"
