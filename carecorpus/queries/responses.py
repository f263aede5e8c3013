"""Queries for the guardrailed response pipeline: individual steps, full runs and reports."""

from pyspark.sql import DataFrame, SparkSession

from carecorpus.frames import derive
from carecorpus.functions import cleanup
from carecorpus.functions.sql import Sql
from carecorpus.functions.templates import reply_of
from carecorpus.functions.text import strip
from carecorpus.lexicons import STRICT_CRISIS_PHRASES
from carecorpus.models import ECHO_MODEL, LanguageModel, Model
from carecorpus.operators import completions, guardrails, monitoring
from carecorpus.operators.guardrails import Guardrails
from carecorpus.operators.routing import route
from carecorpus.plans import generation, responses
from carecorpus.queries.routing import train_and_reload_router
from carecorpus.sources.attempts import AttemptStore
from carecorpus.sources.tables import Tables
from carecorpus.storage import new_work_folder


def load_stored_completions(
    tables: Tables, origin: str = "chat"
) -> completions.CompletionSource:
    """Load the latest stored attempt for each request from the given origin."""
    latest_attempts_df = completions.get_latest_attempts(
        tables.read("completions"), origin
    )
    return completions.source_from_attempts(latest_attempts_df)


def respond_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged response to each answerable query, after cleanup and guardrails."""
    return _log_and_read_responses(Tables(spark, data_dir), basic=False)


def respond_batch_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `respond_batch` with the basic guardrails, which skip reply cleanup."""
    return _log_and_read_responses(Tables(spark, data_dir), basic=True)


def respond_with_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `respond_batch` with a trained router selecting each query's prompt and notice."""
    tables = Tables(spark, data_dir)
    log_df = responses.respond_batch(
        tables.read("chat_queries"),
        load_stored_completions(tables),
        Guardrails(tables.policy(), train_and_reload_router(tables)),
        new_work_folder(spark, "responses"),
    )
    domain_column, confidence_column, *outcome_columns = responses.RESPONSE_COLUMNS
    return log_df.select(
        "query_id", domain_column, confidence_column, "prompt", *outcome_columns
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each answerable query's prompt, with and without the no-links instruction."""
    tables = Tables(spark, data_dir)
    policy = tables.policy()
    return (
        route(_load_distinct_queries(tables))
        .transform(guardrails.build_prompts, policy)
        .transform(
            guardrails.build_prompts, policy, no_links=False, output="basic_prompt"
        )
        .select("query_id", "domain", "prompt", "basic_prompt")
    )


def attach_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each answerable query to the reply or error from the model's latest attempt."""
    tables = Tables(spark, data_dir)
    joined_df = completions.attach_completions(
        _load_distinct_queries(tables), load_stored_completions(tables)
    )
    return joined_df.select(
        "query_id", "attempts", "completion_id", "status", "reply", "error"
    )


def generate_completions(
    spark: SparkSession, data_dir: str, model: Model[LanguageModel] = ECHO_MODEL
) -> DataFrame:
    """Generate and store a completion or error for each query. The default model is a stub."""
    tables = Tables(spark, data_dir)
    return responses.generate_completions(
        tables.read("chat_queries"),
        model,
        Guardrails(tables.policy()),
        new_work_folder(spark, "completions"),
    )


def resume_generation(
    spark: SparkSession, data_dir: str, model: Model[LanguageModel] = ECHO_MODEL
) -> DataFrame:
    """Resume the stored generation run for all chat queries and test questions.

    Existing attempts are imported into a new attempt store. The default model is a stub.
    """
    tables = Tables(spark, data_dir)
    store = AttemptStore(spark, new_work_folder(spark, "attempts"))
    store.append(tables.read("completions"))
    input_dfs = tables.read("chat_queries"), tables.lines()
    requests_df = generation.build_requests(Guardrails(tables.policy()), *input_dfs)
    return generation.resume_generation(requests_df, model, store).selectExpr(
        "* EXCEPT (completion, error)",
        "if(status_before = 'ok', completion, NULL) AS reused_completion",
        "if(status_before = 'ok', NULL, completion) AS new_completion",
    )


def flag_crisis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag queries that contain crisis language, using both the default and strict phrase lists."""
    flagged_df = guardrails.flag_crisis(
        Tables(spark, data_dir).read("chat_queries", spread=True)
    )
    strict_crisis_expr = guardrails.is_crisis("query_text", STRICT_CRISIS_PHRASES)
    flags_df = flagged_df.selectExpr(
        "query_id", "crisis", "crisis_type", f"{strict_crisis_expr} AS crisis_strict"
    )
    return flags_df.distinct()


def override_crisis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answerable query's raw reply, or the crisis message for crisis queries.

    The body is null for unanswered queries.
    """
    tables = Tables(spark, data_dir)
    return (
        guardrails.flag_crisis(_load_distinct_queries(tables))
        .transform(completions.attach_completions, load_stored_completions(tables))
        .transform(guardrails.override_crisis, tables.policy())
        .select("query_id", "crisis", "status", "body")
    )


def add_safety_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a helpline or disclaimer to each generated evaluation response that lacks one."""
    tables = Tables(spark, data_dir)
    generated_df = tables.read("eval_samples").filter("generated_response IS NOT NULL")
    with_notice_df = guardrails.add_safety_notice(
        generated_df, tables.policy(), body="generated_response", key=["sample_id"]
    )
    return with_notice_df.select("sample_id", "notice_added", "notice", "response")


def strip_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentences with advertising or links from each completion."""
    return _derive_completion_columns(
        spark, data_dir, cleaned=cleanup.strip_promotions("completion")
    )


def dedup_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sentences in each completion and count the duplicates removed."""
    sentences = cleanup.split_sentences("completion")
    return _derive_completion_columns(
        spark,
        data_dir,
        cleaned=cleanup.dedup_sentences("completion"),
        repeats_removed=f"size({sentences}) - size(array_distinct({sentences}))",
    )


def repair_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """End each completion with terminal punctuation and report any repair (`cut` or `appended`)."""
    text = strip("completion")
    return _derive_completion_columns(
        spark,
        data_dir,
        cleaned=cleanup.repair_ending(text),
        repair=cleanup.classify_ending_repair(text),
    )


def format_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the inline list items in each completion onto separate lines."""
    return _derive_completion_columns(
        spark, data_dir, cleaned=cleanup.format_lists("completion")
    )


def clean_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleanup steps to each attempt's reply and flag whether it changed."""
    cleaned_df = derive(
        Tables(spark, data_dir).read("completions", spread=True),
        reply=reply_of("completion"),
        cleaned=cleanup.clean_reply("reply"),
    )
    return cleaned_df.selectExpr(
        "completion_id", "cleaned", "cleaned != reply AS changed"
    )


def guardrail_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each guardrail's activations and the unanswered crisis queries per domain."""
    tables = Tables(spark, data_dir)
    responses_df = guardrails.respond(
        _load_distinct_queries(tables),
        load_stored_completions(tables),
        Guardrails(tables.policy()),
    )
    return monitoring.summarize_guardrail_activity(responses_df)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's domains, crisis query count and first crisis timestamp."""
    return monitoring.summarize_sessions(
        Tables(spark, data_dir).read("chat_queries", spread=True)
    )


def _load_distinct_queries(tables: Tables) -> DataFrame:
    return guardrails.deduplicate_queries(tables.read("chat_queries"))


def _log_and_read_responses(tables: Tables, basic: bool) -> DataFrame:
    log_df = responses.respond_batch(
        tables.read("chat_queries"),
        load_stored_completions(tables),
        Guardrails(tables.policy(), basic=basic),
        new_work_folder(tables.spark, "responses"),
    )
    return log_df.select("query_id", *responses.RESPONSE_COLUMNS)


def _derive_completion_columns(
    spark: SparkSession, data_dir: str, **columns: Sql
) -> DataFrame:
    attempts_df = Tables(spark, data_dir).read("completions", spread=True)
    generated_df = attempts_df.filter("completion IS NOT NULL")
    return derive(generated_df, **columns).select("completion_id", *columns)
