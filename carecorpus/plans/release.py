"""Build and publish a corpus from source files in a single resumable run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carecorpus.operators import ledger
from carecorpus.operators.profiling import count_loaded_rows
from carecorpus.plans.corpus import CorpusJob, CorpusSettings, EntitySource, clean_pairs
from carecorpus.sources.corpus_files import CorpusFiles, read_sources
from carecorpus.sources.exports import publish_export
from carecorpus.sources.sinks import Run, new_run
from carecorpus.stages import Inputs
from carecorpus.storage import EXPORT_DIR, local_tables


def release_corpus(
    spark: SparkSession,
    datasets: Sequence[CorpusFiles],
    output: str,
    entities: EntitySource | None = None,
    settings: CorpusSettings = CorpusSettings(),
    timestamp: str | None = None,
    entity_inputs: Inputs | None = None,
    resume: bool = True,
) -> DataFrame:
    """Prepare the corpus as in `prepare_corpus`, publish it, and record each source row's outcome.

    Writes and returns the `rows` table (see `ledger.build_row_outcomes`). The two exports are
    published to `current/records` and `current/csv` under `output` and remain there until the next
    release. The job fails on a missing field, a malformed row or a duplicate row ID.

    A rerun with the same files, rules and bounds resumes from the checkpointed redacted pairs
    unless `resume` is False. If `entities` is set, resuming also requires `entity_inputs` to
    identify their source.
    """
    pairs = read_sources(spark, datasets)
    inputs = Inputs([files.path for files in datasets], datasets) + (
        entity_inputs or Inputs()
    )
    all_inputs_declared = entities is None or entity_inputs is not None
    job = CorpusJob.start(
        spark, output, settings, inputs if resume and all_inputs_declared else None
    )
    with local_tables() as cache:
        parsed_df = cache(pairs)

        def build_ledger() -> DataFrame:
            partitioned_df = cache(ledger.partition_by_salted_pair(parsed_df))
            # This check populates both caches, so the files are parsed and hashed only once.
            ledger.require_unique_keys(partitioned_df)
            return ledger.trace_duplicates(parsed_df, settings.sources, partitioned_df)

        def build_cleaned_pairs() -> DataFrame:
            return clean_pairs(
                parsed_df,
                entities,
                job.settings,
                ledger_df.filter(ledger.IS_FIRST_OCCURRENCE),
            )

        ledger_df = job.stages.table("ledger", build_ledger)
        cleaned_df = job.stages.table("cleaned", build_cleaned_pairs)
    with new_run(spark, output) as run:
        loaded_counts = count_loaded_rows(ledger_df, ledger.HAS_FIRST_OCCURRENCE)
        split_df, rejected_df = job.write(
            cleaned_df, loaded_counts, run, Run(spark, run.path(EXPORT_DIR)), timestamp
        )
        outcomes_df = run.write_table(
            "rows", ledger.build_row_outcomes(ledger_df, rejected_df, split_df)
        )
        publish_export(run, output)
    return outcomes_df
