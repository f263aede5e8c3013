"""Row counts and text length statistics for a corpus. Each report scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import DOMAINS, SOURCES, TEXT_FIELDS
from carecorpus.frames import aggregate, derive, create_local_df
from carecorpus.functions.sql import Sql, literal
from carecorpus.functions.text import digest
from carecorpus.operators.cleaning import (
    IS_COMPLETE,
    LengthBounds,
    drop_incomplete,
    aggregate_duplicates,
    validate_pairs,
)
from carecorpus.operators.records import label_domain
from carecorpus.operators.redaction import (
    DEFAULT_RULES,
    RedactionRules,
    build_field_map,
    deidentify,
)

ALL_SOURCES = "all"
PERMILLES = (1, 10, 500, 900, 990, 999)

_LENGTH_AGG_FUNCTIONS = {
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}
_TEXT_AGGS = {
    f"{field}_length_{name}": f"{function}({field}_length)"
    for field in TEXT_FIELDS
    for name, function in _LENGTH_AGG_FUNCTIONS.items()
} | {f"unique_{field}s": f"count(DISTINCT {field}_digest)" for field in TEXT_FIELDS}


def compute_corpus_stats(
    pairs: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Summarize the complete pairs in one row of record counts, lengths and distinct counts."""
    source_counts = {
        f"{name}_records": f"count_if(source = {literal(name)})" for name in sources
    }
    measures_df = _with_lengths_and_digests(drop_incomplete(pairs))
    return aggregate(
        measures_df, total_records="count(*)", **source_counts, **_TEXT_AGGS
    )


def compute_group_stats(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's `loaded` row count and the statistics of its complete pairs.

    The text statistics match those of `compute_corpus_stats`. Distinct counts aggregate by group
    and digest first, which spreads a skewed group across partitions.
    """
    count_aggs = {"loaded": "count(*)", "records": "count(question_length)"}
    return aggregate(_with_lengths_and_digests(pairs), by, **count_aggs, **_TEXT_AGGS)


def summarize_cleaned_pairs(cleaned_pairs: DataFrame) -> DataFrame:
    """Compute per-source counts, text lengths and redaction totals for valid redacted pairs."""
    return aggregate(
        cleaned_pairs.filter("valid"),
        by=["source"],
        pairs="count(*)",
        question_length_mean="avg(question_length)",
        question_length_max="max(question_length)",
        answer_length_mean="avg(answer_length)",
        answer_length_max="max(answer_length)",
        identifiers_removed="sum(redactions)",
        pairs_redacted="count_if(redactions > 0)",
    )


def compute_cleaning_funnel(
    pairs: DataFrame,
    sources: Sequence[str] = SOURCES,
    rules: RedactionRules = DEFAULT_RULES,
    bounds: LengthBounds = LengthBounds(),
) -> DataFrame:
    """Count loaded, incomplete, duplicate, rejected and kept rows, per source and overall.

    Rejected rows are those that fail validation after redaction.
    """
    # Null out incomplete rows so that they form one group and are counted in the same pass.
    nullified_df = _nullify_incomplete(pairs)
    source_counts = ", ".join(
        f"{name}, count_if(source = {name})" for name in map(literal, sources)
    )
    deduplicated_df = aggregate_duplicates(
        nullified_df, sources, copies=f"map({source_counts})"
    )
    outcomes_df = validate_pairs(deidentify(deduplicated_df, rules), bounds).selectExpr(
        "question IS NOT NULL AS complete",
        "valid",
        "source AS first_source",
        "explode(copies) AS (source, copies)",
    )
    per_source_df = aggregate(
        outcomes_df,
        by=["source"],
        loaded="sum(copies)",
        incomplete="sum(copies) FILTER (WHERE NOT complete)",
        duplicate="sum(copies - int(source = first_source)) FILTER (WHERE complete)",
        rejected="count_if(complete AND source = first_source AND NOT valid)",
        kept="count_if(complete AND source = first_source AND valid)",
    )
    total_aggs = {
        name: f"coalesce(sum({name}), 0)" for name in per_source_df.columns[1:]
    }
    return _rollup_sources(per_source_df, sources, total_aggs)


def count_loaded_rows(df: DataFrame, is_complete: Sql = IS_COMPLETE) -> DataFrame:
    """Count the `loaded` and `complete` rows per source."""
    return aggregate(
        df, ["source"], loaded="count(*)", complete=f"count_if({is_complete})"
    )


def compute_cleaning_counts(
    loaded_counts: DataFrame, cleaned_pairs: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Derive the `compute_cleaning_funnel` counts from `count_loaded_rows` and cleaned pairs."""
    cleaned_counts = aggregate(
        cleaned_pairs, ["source"], firsts="count(*)", valid="count_if(valid)"
    )
    count_cols = "loaded", "complete", "firsts", "valid"
    loaded, complete, deduplicated, valid = (
        f"coalesce(sum({name}), 0)" for name in count_cols
    )
    funnel_aggs = {
        "loaded": loaded,
        "incomplete": f"{loaded} - {complete}",
        "duplicate": f"{complete} - {deduplicated}",
        "rejected": f"{deduplicated} - {valid}",
        "kept": valid,
    }
    return _rollup_sources(
        loaded_counts.unionByName(cleaned_counts, allowMissingColumns=True),
        sources,
        funnel_aggs,
    )


def approx_distinct_texts(
    pairs: DataFrame, sources: Sequence[str] = SOURCES, sketch_bits: int = 15
) -> DataFrame:
    """Estimate distinct question, answer and complete pair counts, per source and overall.

    Only fixed-size HyperLogLog sketches are shuffled. At 15 bits the standard error is about 0.6%.
    """
    hash_inputs = {
        "questions": "question",
        "answers": "answer",
        "pairs": "question, answer",
    }
    sketch_aggs = {
        name: f"hll_sketch_agg(xxhash64({columns}), {sketch_bits:d})"
        for name, columns in hash_inputs.items()
    }
    per_source_df = aggregate(
        drop_incomplete(pairs), ["source"], records="count(*)", **sketch_aggs
    )
    estimate_aggs = {
        f"unique_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in hash_inputs
    }
    return _rollup_sources(
        per_source_df,
        sources,
        {"records": "coalesce(sum(records), 0)", **estimate_aggs},
    )


def approx_length_quantiles(
    pairs: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate text length quantiles per source and field, with rank error at most 1/accuracy."""
    lengths_df = drop_incomplete(pairs).selectExpr(
        "source",
        f"explode({build_field_map(lambda field: f'length({field})')}) AS (field, size)",
    )
    probabilities = literal(permille / 1000 for permille in permilles)
    quantile_map = f"map_from_arrays({literal(permilles)}, percentile_approx(size, {probabilities}, {accuracy}))"
    quantiles_df = aggregate(
        lengths_df, ["source", "field"], records="count(*)", sizes=quantile_map
    )
    exploded_df = quantiles_df.selectExpr(
        "*", "explode(sizes) AS (permille, text_length)"
    )
    return exploded_df.select("source", "field", "permille", "records", "text_length")


def count_by_split(records: DataFrame) -> DataFrame:
    """Count records per split and source, per split and overall, each with a domain breakdown."""
    count_aggs = {"records": "count(*)"} | {
        name: f"count_if(domain = '{name}')" for name in DOMAINS
    }
    per_source_df = aggregate(label_domain(records), ["split", "source"], **count_aggs)
    levels_df = per_source_df.selectExpr(
        "stack(3, 'source', split, source, 'split', split, NULL, 'total', NULL, NULL)"
        " AS (level, split, source)",
        *count_aggs,
    )
    # Add an explicit zero row because a rollup would omit the grand total for empty input.
    zero_total_df = create_local_df(
        records.sparkSession, [("total", None, None, 0, 0, 0)], levels_df.schema
    )
    total_aggs = {name: f"sum({name})" for name in count_aggs}
    return aggregate(
        levels_df.union(zero_total_df), ["level", "split", "source"], **total_aggs
    )


def _with_lengths_and_digests(pairs: DataFrame) -> DataFrame:
    """Add length and digest columns for both text fields; all are null for incomplete pairs."""
    measures = {f"{field}_length": f"length({field})" for field in TEXT_FIELDS}
    measures |= {f"{field}_digest": digest(field) for field in TEXT_FIELDS}
    return derive(_nullify_incomplete(pairs), **measures)


def _nullify_incomplete(pairs: DataFrame) -> DataFrame:
    return derive(
        pairs, **{field: f"if({IS_COMPLETE}, {field}, NULL)" for field in TEXT_FIELDS}
    )


def _rollup_sources(
    per_source_df: DataFrame, sources: Sequence[str], merge_aggs: dict[str, str]
) -> DataFrame:
    """Merge partial aggregates into one row per source, including empty sources, plus a total."""
    source_rows = [(name,) for name in sources]
    sources_df = create_local_df(
        per_source_df.sparkSession, source_rows, per_source_df.select("source").schema
    )
    padded_df = per_source_df.unionByName(sources_df, allowMissingColumns=True)
    exploded_df = derive(
        padded_df, source=f"explode(array(source, {literal(ALL_SOURCES)}))"
    )
    return aggregate(exploded_df, ["source"], **merge_aggs)
