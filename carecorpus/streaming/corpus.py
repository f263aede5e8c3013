"""Maintain a deduplicated, redacted and validated corpus table as source files arrive."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carecorpus.constants import PAIR_KEY
from carecorpus.frames import aggregate, derive, create_local_df
from carecorpus.operators.cleaning import (
    IS_COMPLETE,
    dedup_keep_first,
    pair_digest,
    source_rank,
    validate_pairs,
)
from carecorpus.operators.redaction import deidentify
from carecorpus.plans.corpus import CorpusSettings
from carecorpus.session import run_concurrently
from carecorpus.sources.corpus_files import (
    CorpusFiles,
    read_file_batch,
    stream_source_files,
)
from carecorpus.storage import local_tables, read_or_create_file
from carecorpus.streaming.feeds import FILES_PER_BATCH, Schedule
from carecorpus.streaming.keyed_table import KeyedTable

SECRET_FILE = "pair-key-secret"

_KEY_COLUMNS_SCHEMA = "pair_key binary, source_rank int, source string, row_id bigint"
_EARLIEST_ROW_VERSION_EXPR = "struct(-source_rank, ~row_id)"


def get_corpus_table(output: str) -> KeyedTable:
    """Return the table of valid, redacted pairs."""
    schema = f"{_KEY_COLUMNS_SCHEMA}, question string, answer string"
    return KeyedTable(
        f"{output}/corpus", schema, ["pair_key"], _EARLIEST_ROW_VERSION_EXPR
    )


def get_rejected_table(output: str) -> KeyedTable:
    """Return the table of invalid pairs, which stores rejection reasons but no text."""
    schema = f"{_KEY_COLUMNS_SCHEMA}, reason string"
    return KeyedTable(
        f"{output}/rejected", schema, ["pair_key"], _EARLIEST_ROW_VERSION_EXPR
    )


def get_ingested_rows_table(output: str) -> KeyedTable:
    """Return the table that records every ingested row and whether it is a complete pair."""
    schema = "source string, row_id bigint, complete boolean"
    return KeyedTable(f"{output}/arrivals", schema, PAIR_KEY, "complete")


def get_malformed_table(output: str) -> KeyedTable:
    """Return the table of malformed line counts by file and error type. No content is stored."""
    schema = "source string, file string, problem string, lines bigint"
    return KeyedTable(
        f"{output}/malformed", schema, ["source", "file", "problem"], "lines"
    )


def start_corpus_ingest(
    spark: SparkSession,
    datasets: Sequence[CorpusFiles],
    output: str,
    config: Schedule,
    settings: CorpusSettings = CorpusSettings(),
    secret: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Upsert each micro-batch into the four tables above, using pattern-based redaction only.

    Pairs are keyed by a hash of a secret and their raw text. This keeps the stream stateless and
    prevents table readers from verifying guesses at a redacted value. If `secret` is omitted, a
    random one is stored with the checkpoint, which must then be inaccessible to those readers.
    The secret must never change, or previously ingested pairs will no longer be matched.
    """
    if secret is None:
        secret_path = f"{config.checkpoint}/{SECRET_FILE}"
        secret = read_or_create_file(spark, secret_path, secrets.token_hex())
    if not secret:
        raise ValueError("The secret for the pair keys is empty")
    key_exprs = {
        "pair_key": pair_digest("_secret"),
        "source_rank": source_rank(settings.sources),
    }

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        # Pass the secret as data, not as a literal, because Spark displays and logs query plans.
        secret_col = create_local_df(
            batch_df.sparkSession, [(secret,)], "secret string"
        ).scalar()
        deduped_df = dedup_keep_first(batch_df, settings.sources).withColumn(
            "_secret", secret_col
        )
        keyed_df = derive(deduped_df, **key_exprs).drop("_secret")
        return validate_pairs(deidentify(keyed_df, settings.rules), settings.bounds)

    def ingest_batch(files_df: DataFrame) -> None:
        with local_tables() as persist:
            batch_df = read_file_batch(files_df, datasets, persist)
            cleaned_df = persist(clean_batch(batch_df))
            ingested_df = derive(batch_df, complete=IS_COMPLETE).drop(
                "question", "answer"
            )
            counts_df = aggregate(
                ingested_df, get_malformed_table(output).key, lines="count(*)"
            )
            # This write populates the caches. A concurrent write would parse and redact again.
            get_corpus_table(output).upsert(cleaned_df.filter("valid"))
            run_concurrently(
                batch_df.sparkSession,
                lambda: get_rejected_table(output).upsert(
                    cleaned_df.filter("NOT valid")
                ),
                lambda: get_ingested_rows_table(output).upsert(
                    ingested_df.filter("problem IS NULL")
                ),
                lambda: get_malformed_table(output).upsert(
                    counts_df.filter("problem IS NOT NULL")
                ),
            )

    return config.update(
        stream_source_files(spark, datasets, files_per_batch), ingest_batch
    )


def get_row_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Return the status of each ingested row and malformed line, with redacted text if kept.

    `status` is `malformed`, `incomplete`, `duplicate`, `rejected` or `kept`.
    """
    valid_df = (
        get_corpus_table(output).read(spark).select(*PAIR_KEY, "question", "answer")
    )
    rejected_df = get_rejected_table(output).read(spark).select(*PAIR_KEY, "reason")
    status_expr = """CASE
        WHEN NOT complete THEN 'incomplete'
        WHEN question IS NOT NULL THEN 'kept'
        ELSE nvl2(reason, 'rejected', 'duplicate')
    END"""
    statuses_df = (
        get_ingested_rows_table(output)
        .read(spark)
        .join(
            valid_df.unionByName(rejected_df, allowMissingColumns=True),
            list(PAIR_KEY),
            "left",
        )
        .selectExpr(*PAIR_KEY, f"{status_expr} AS status", "question", "answer")
    )
    explode_lines_expr = "explode(array_repeat('malformed', int(lines))) AS status"
    malformed_df = (
        get_malformed_table(output).read(spark).selectExpr("source", explode_lines_expr)
    )
    return statuses_df.unionByName(malformed_df, allowMissingColumns=True)
