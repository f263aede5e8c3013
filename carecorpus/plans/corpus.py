"""Turn raw pairs into a deduplicated, de-identified, validated and split corpus."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import DEFAULT_SEED, PAIR_KEY, SOURCES, TEXT_FIELDS
from carecorpus.frames import derive
from carecorpus.functions.sql import literal
from carecorpus.operators.audit import build_redaction_audit
from carecorpus.operators.cleaning import (
    LengthBounds,
    dedup_keep_first,
    first_copies,
    get_rejected_pairs,
    validate_pairs,
)
from carecorpus.operators.grouped_split import split_by_group, split_sizes
from carecorpus.operators.mentions import StoredMentions
from carecorpus.operators.profiling import (
    compute_cleaning_counts,
    compute_corpus_stats,
    count_loaded_rows,
)
from carecorpus.operators.records import to_finetune_records
from carecorpus.operators.redaction import (
    DEFAULT_RULES,
    RedactionRules,
    apply_redactions,
    plan_redactions,
    filter_valid_patterns,
)
from carecorpus.operators.sampling import RandomOrder, SplitRatios, stratified_split
from carecorpus.session import run_concurrently, temporary_setting
from carecorpus.sources.sinks import Run, current_timestamp, new_run
from carecorpus.stages import Inputs, StageCache
from carecorpus.storage import local_tables, materialize

EntitySource = Callable[[DataFrame], DataFrame]
"""A transform that adds `entities` to pairs using a mention table, a gazetteer or a tagger."""

# Without this, a cached table keeps the session's shuffle partition count regardless of its size.
_SIZE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class CorpusSettings:
    """Corpus preparation settings. `sources` is listed in deduplication priority order.

    With `by_question`, pairs with the same redacted question are assigned to the same split, at
    the cost of a shuffle.
    """

    sources: Sequence[str] = SOURCES
    rules: RedactionRules = DEFAULT_RULES
    bounds: LengthBounds = LengthBounds()
    shares: SplitRatios = SplitRatios()
    seed: int = DEFAULT_SEED
    by_question: bool = False


def clean_pairs(
    pairs: DataFrame,
    entities: EntitySource | None = None,
    settings: CorpusSettings = CorpusSettings(),
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and redact the complete pairs, adding a `valid` flag and the redacted `spans`.

    Deduplication runs first so that each text is redacted once. Lengths are validated last, on the
    text that will be released. Passing materialized `first_copies` as `firsts` can save a scan.
    """
    if isinstance(entities, StoredMentions):
        if firsts is None:
            firsts = materialize(first_copies(pairs, settings.sources), "first-copies")
        tagged_df = entities.on_first_copies(pairs, firsts)
    else:
        deduplicated_df = _deduplicate_pairs(pairs, settings.sources)
        tagged_df = entities(deduplicated_df) if entities else deduplicated_df
    redacted_df = apply_redactions(plan_redactions(tagged_df, settings.rules))
    return validate_pairs(redacted_df, settings.bounds)


def prepare_corpus(
    pairs: DataFrame,
    output: str,
    entities: EntitySource | None = None,
    settings: CorpusSettings = CorpusSettings(),
    timestamp: str | None = None,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Write `records`, `csv`, `statistics`, `counts`, `rejected` and `audit`; return the split.

    Invalid identifier patterns are reported and skipped; the job fails if no valid pattern remains
    or any pattern is unsafe. Only redacted text is ever written, including to the shared directory.

    If `inputs` describes the origin of `pairs` and `entities`, the redacted pairs are checkpointed
    in the output directory. Later runs resume from them if inputs, rules and bounds are unchanged.
    """
    spark = pairs.sparkSession
    job = CorpusJob.start(spark, output, settings, inputs)
    cleaned, input_counts = run_concurrently(
        spark,
        lambda: job.stages.table(
            "cleaned", lambda: clean_pairs(pairs, entities, job.settings)
        ),
        lambda: job.stages.table("arrivals", lambda: count_loaded_rows(pairs)),
    )
    with new_run(spark, output) as run:
        split_df, _ = job.write(cleaned, input_counts, run, run, timestamp)
    return split_df


@contextmanager
def shared_intake(
    pairs: DataFrame, sources: Sequence[str] = SOURCES
) -> Iterator[DataFrame]:
    """Yield `pairs`, caching deduplication and row counts across `prepare_corpus` runs.

    Neither step depends on the redaction rules. The first run caches both results on executor disk
    until the context exits, and Spark reuses them wherever a later query plan matches. A run with
    different `sources` or with stored mentions performs its own deduplication.
    """
    with local_tables() as cache:
        with temporary_setting(pairs.sparkSession, _SIZE_CACHED_PARTITIONS, "true"):
            cache(_deduplicate_pairs(pairs, sources))
            cache(count_loaded_rows(pairs))
        yield pairs


@dataclass(frozen=True)
class CorpusJob:
    """Corpus settings with invalid patterns removed, and the stage cache for those settings."""

    settings: CorpusSettings
    invalid_patterns: Sequence[str]
    stages: StageCache

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        output: str,
        settings: CorpusSettings,
        inputs: Inputs | None,
    ) -> Self:
        """Validate the patterns and open the stage cache, whose key excludes split settings."""
        patterns = filter_valid_patterns(spark, settings.rules.patterns)
        if not patterns:
            raise ValueError("None of the identifier patterns is valid")
        invalid_patterns = [
            label for label in settings.rules.patterns if label not in patterns
        ]
        rules = replace(settings.rules, patterns=patterns)
        cleaning_inputs = Inputs(
            choices=[list(settings.sources), rules, settings.bounds]
        )
        stages = StageCache.of(spark, output, inputs and inputs + cleaning_inputs)
        return cls(replace(settings, rules=rules), invalid_patterns, stages)

    def write(
        self,
        cleaned: DataFrame,
        input_counts: DataFrame,
        run: Run,
        export: Run,
        timestamp: str | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Split the valid pairs, write exports and reports, and return split and rejected pairs."""
        settings = self.settings
        sources = self.settings.sources
        timestamp = timestamp or current_timestamp()
        valid_df = cleaned.filter("valid").select(*PAIR_KEY, *TEXT_FIELDS)

        def split_and_export() -> DataFrame:
            if settings.by_question:
                grouped_df = split_by_group(
                    valid_df, seed=settings.seed, shares=settings.shares
                )
                split_df = materialize(grouped_df.drop("group_rows"), "split-pairs")
                run.write_report(
                    "split_sizes", split_sizes(split_df, shares=settings.shares)
                )
            else:
                order = RandomOrder(PAIR_KEY, settings.seed)
                split_df = stratified_split(valid_df, "source", order, settings.shares)
            run_concurrently(
                run.spark,
                lambda: export.write_records(to_finetune_records(split_df, timestamp)),
                lambda: export.write_csv(split_df),
            )
            return split_df

        split_df, rejected_df, *_ = run_concurrently(
            run.spark,
            split_and_export,
            lambda: run.write_report("rejected", get_rejected_pairs(cleaned)),
            lambda: write_statistics(
                run, valid_df, timestamp, sources, self.invalid_patterns
            ),
            lambda: run.write_report(
                "counts", compute_cleaning_counts(input_counts, cleaned, sources)
            ),
            lambda: run.write_table("audit", build_redaction_audit(cleaned)),
        )
        return split_df, rejected_df


def write_statistics(
    run: Run,
    pairs: DataFrame,
    timestamp: str,
    sources: Sequence[str] = SOURCES,
    invalid_patterns: Sequence[str] = (),
) -> DataFrame:
    """Write corpus statistics with the run timestamp and regex errors; return the statistics."""
    error_counts = literal(dict.fromkeys(invalid_patterns, 1))
    run_metadata = {
        "processing_timestamp": literal(timestamp),
        "regex_error_summary": f"CAST({error_counts} AS map<string, bigint>)",
    }
    report_df = derive(compute_corpus_stats(pairs, sources), **run_metadata)
    return run.write_report("statistics", report_df).drop(*run_metadata)


def _deduplicate_pairs(pairs: DataFrame, sources: Sequence[str]) -> DataFrame:
    return dedup_keep_first(pairs, sources).drop("copies")
