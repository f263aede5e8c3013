"""Assign identical questions to the same split so that no test question leaks into training."""

import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame

from carecorpus.constants import DEFAULT_SEED, SPLITS
from carecorpus.frames import aggregate, collect_bounded, derive, create_local_df
from carecorpus.functions.draws import bernoulli_trial, random_bits
from carecorpus.functions.quotas import GroupShape, plan_quotas
from carecorpus.functions.sql import identifier, literal
from carecorpus.operators.sampling import RandomOrder, SplitRatios
from carecorpus.operators.skew import salted_join
from carecorpus.operators.strata import StratumRanking, stratum_key
from carecorpus.storage import materialize

MAX_PLANNED_SHAPES = 20_000
MAX_STRATA = 100_000
ROWS_PER_SALT = 250_000


def split_by_group(
    df: DataFrame,
    group_col: str = "question",
    by: str = "source",
    seed: int = DEFAULT_SEED,
    shares: SplitRatios = SplitRatios(),
    planned_shapes: int = MAX_PLANNED_SHAPES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add `split` and `group_rows`, assigning all rows with the same `group_col` to one split.

    Grouping uses exact equality, and nulls form one group. A group may span strata; its shape is
    its row count per stratum. Split sizes in each stratum match those of `stratified_split` as
    closely as `plan_quotas` allows, and exactly if there are enough single-row groups. Within a
    shape, assignment depends only on the seed and the group value.

    Quotas are planned for the top `planned_shapes` shapes by row count. All other groups are
    assigned at random, and the quotas compensate for them. The input is read twice, and large
    groups are salted to spread their rows across tasks.
    """
    keyed = derive(
        df, _group=f"coalesce(sha2(string({identifier(group_col)}), 256), '')"
    )
    with_stratum = derive(keyed, _name=f"string({identifier(by)})")
    stratum_counts = aggregate(with_stratum, ["_group", "_name"], rows="count(*)")
    shape = "to_json(sort_array(collect_list(struct(_name AS name, rows))))"
    groups = aggregate(stratum_counts, ["_group"], _shape=shape, group_rows="sum(rows)")
    groups = materialize(groups, "groups")

    bits = random_bits(["_group"], seed, "unplanned")
    thresholds = shares.train, shares.train + shares.validation
    with_random_split = derive(
        groups,
        _drawn=" + ".join(f"int(NOT {bernoulli_trial(bits, p)})" for p in thresholds),
    )
    boundaries = _plan_split_boundaries(with_random_split, shares, planned_shapes)
    ranking = StratumRanking(
        RandomOrder(["_group"], seed).place(with_random_split, "split"), "_shape"
    )
    segmented = ranking.cut_at(
        boundaries.selectExpr(f"{stratum_key('_shape')} AS _stratum", "cuts")
    )
    split_expr = f"{literal(SPLITS)}[nvl2(cuts, _segment, _drawn)] AS split"
    assignments = segmented.join(boundaries, "_shape", "left").selectExpr(
        "_group", "group_rows", split_expr
    )

    rows = keyed.drop("group_rows", "split")
    group_sizes = groups.selectExpr("_group", "group_rows AS _rows")
    joined = salted_join(
        rows, assignments, ["_group"], "string(struct(*))", rows_per_salt, group_sizes
    )
    return joined.drop("_group")


def split_sizes(
    df: DataFrame, by: str = "source", shares: SplitRatios = SplitRatios()
) -> DataFrame:
    """Return the `target` and `actual` row counts and their `difference` per stratum and split."""
    split_counts = aggregate(df, [by, "split"], rows="count(*)")
    actual = _collect_split_counts(split_counts)
    stratum_sizes = Counter()
    for (stratum, _), row_count in actual.items():
        stratum_sizes[stratum] += row_count
    report = [
        (stratum, name, target, actual[stratum, name], actual[stratum, name] - target)
        for stratum, targets in shares.targets(stratum_sizes).items()
        for name, target in zip(SPLITS, targets)
    ]
    count_exprs = (f"rows AS {name}" for name in ("target", "actual", "difference"))
    schema = split_counts.selectExpr(identifier(by), "split", *count_exprs).schema
    return create_local_df(df.sparkSession, report, schema)


def _plan_split_boundaries(
    groups: DataFrame, shares: SplitRatios, planned_shapes: int
) -> DataFrame:
    """Return each planned `_shape` with the ranks at which its validation and test groups start."""
    spark = groups.sparkSession
    histogram = aggregate(groups, ["_shape"], groups="count(*)", rows="sum(group_rows)")
    top_shapes = histogram.orderBy(histogram.rows.desc(), "_shape").take(planned_shapes)
    shape_counts = {_parse_shape(row._shape): row.groups for row in top_shapes}

    unplanned_counts = Counter()
    if len(top_shapes) == planned_shapes:
        planned = create_local_df(
            spark, [row[:1] for row in top_shapes], "_shape string"
        )
        unplanned = groups.join(planned, "_shape", "anti").selectExpr(
            "inline(from_json(_shape, 'array<struct<name: string, rows: bigint>>'))",
            "_drawn",
        )
        unplanned_counts = _collect_split_counts(
            aggregate(unplanned, ["name", "_drawn"], rows="sum(rows)")
        )
    quotas = plan_quotas(
        shape_counts, _compute_remaining_targets(shape_counts, unplanned_counts, shares)
    )
    shape_quotas = [
        (row._shape, quotas[_parse_shape(row._shape)]) for row in top_shapes
    ]
    boundaries = [
        (shape, [train, train + validation])
        for shape, (train, validation, _) in shape_quotas
    ]
    return create_local_df(spark, boundaries, "_shape string, cuts array<bigint>")


def _compute_remaining_targets(
    shape_counts: Mapping[GroupShape, int],
    unplanned_counts: Counter,
    shares: SplitRatios,
) -> dict:
    """Return the row counts that the planned groups must contribute per stratum and split."""
    stratum_sizes = Counter()
    for (stratum, _), row_count in unplanned_counts.items():
        stratum_sizes[stratum] += row_count
    for shape, group_count in shape_counts.items():
        stratum_sizes.update(
            {stratum: row_count * group_count for stratum, row_count in shape}
        )
    return {
        stratum: [
            target - unplanned_counts[stratum, split_index]
            for split_index, target in enumerate(targets)
        ]
        for stratum, targets in shares.targets(stratum_sizes).items()
    }


def _parse_shape(shape: str) -> GroupShape:
    return tuple((entry.get("name"), entry["rows"]) for entry in json.loads(shape))


def _collect_split_counts(split_counts: DataFrame) -> Counter:
    rows = collect_bounded(
        split_counts, MAX_STRATA * len(SPLITS), "The table of strata and splits"
    )
    return Counter({(stratum, split): row_count for stratum, split, row_count in rows})
