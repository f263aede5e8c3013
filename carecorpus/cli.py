"""Command-line interface with one subcommand per job. Tables are passed as Parquet paths."""

import argparse
import json
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carecorpus.constants import CHAT, DEFAULT_SEED, SPLITS, TEST
from carecorpus.frames import aggregate
from carecorpus.functions.tokens import default_tokenizer, load_sentencepiece_tokenizer
from carecorpus.lexicons import CRISIS_PHRASES, STRICT_CRISIS_PHRASES
from carecorpus.models import Model
from carecorpus.operators import completions
from carecorpus.operators.audit import vet_patterns
from carecorpus.operators.context import classify_context
from carecorpus.operators.empathy import get_latest_judge_ratings
from carecorpus.operators.gazetteer import METHODS, attach_gazetteer_entities
from carecorpus.operators.guardrails import Guardrails
from carecorpus.operators.mentions import StoredMentions
from carecorpus.operators.redaction import DEFAULT_RULES, STRICT_RULES, RedactionRules
from carecorpus.operators.router_model import RouterTraining, try_load_router
from carecorpus.operators.tagging import attach_tagged_entities
from carecorpus.plans import (
    corpus,
    evaluation,
    generation,
    leakage,
    release,
    responses,
    router,
    training_run,
    training_set,
)
from carecorpus.policy import SitePolicy, load_prototypes
from carecorpus.session import build_session
from carecorpus.sources.attempts import AttemptStore
from carecorpus.sources.corpus_files import (
    FORMATS,
    CorpusFiles,
    read_sources,
    build_standard_sources,
)
from carecorpus.sources.exports import EXPORT_FOLDERS, read_export
from carecorpus.sources.record_files import read_record_files
from carecorpus.sources.schemas import TABLE_SCHEMAS
from carecorpus.stages import Inputs
from carecorpus.storage import resolve_current_output
from carecorpus.streaming import monitoring
from carecorpus.streaming.corpus import start_corpus_ingest
from carecorpus.streaming.feeds import Feed, Schedule
from carecorpus.streaming.responses import (
    prepare_completion_source,
    start_response_log,
    start_response_upserts,
)

_CLI_OPTIONS = {
    "counselling": {"required": True, "help": "files with the fields input and output"},
    "medical": {"required": True, "help": "files with the fields question and answer"},
    "format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the source files",
    },
    "number-rows": {"action": "store_true", "help": "the sources have no row_id"},
    "split-csv": {"action": "store_true", "help": "read each CSV file with many tasks"},
    "mentions": {"help": "table of tagged entities; needs --prototypes"},
    "tagger": {
        "help": "module:function that loads an entity tagger; needs --prototypes"
    },
    "encoder": {
        "help": "module:function that loads a sentence encoder for the contexts"
    },
    "prototypes": {"help": "table of example contexts"},
    "gazetteer": {"help": "table of terms to tag, instead of --mentions or --tagger"},
    "gazetteer-method": {
        "choices": METHODS,
        "default": "broadcast",
        "help": "join a large one",
    },
    "policy": {
        "required": True,
        "help": "table of the site's wording and protected names",
    },
    "strict": {
        "action": "store_true",
        "help": "use the strict patterns or crisis phrases",
    },
    "patterns": {"help": "local JSON file of more identifier patterns, by label"},
    "by-question": {
        "action": "store_true",
        "help": "keep equal questions in one split",
    },
    "fresh": {
        "action": "store_true",
        "help": "redact anew, as after a model's weights changed",
    },
    "records": {
        "required": True,
        "help": "output of prepare-corpus, or a folder of JSON Lines",
    },
    "vocabulary": {"help": "SentencePiece model file"},
    "cap": {"type": int, "help": "keep at most this many train rows per domain"},
    "queries": {"required": True, "help": "table of user queries"},
    "completions": {"help": "table of stored model attempts"},
    "model": {
        "help": "module:function that loads a language model, instead of --completions"
    },
    "attempts": {
        "help": "folder that keeps the attempts of --model, so that a rerun resumes"
    },
    "chunk-rows": {"type": int, "help": "prompts between two commits to --attempts"},
    "test-records": {"help": "as --records; their test questions are answered too"},
    "samples": {"required": True, "help": "table of generated responses"},
    "router": {"help": "output of train-router; without it, keywords route"},
    "basic": {"action": "store_true", "help": "leave replies uncleaned"},
    "judge-replies": {"help": "table of an outside judge's empathy ratings"},
    "judge": {
        "help": "module:function that loads a judging model, instead of --judge-replies"
    },
    "limit": {"type": int, "help": "evaluate only this many of the first samples"},
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of all random draws"},
    "feed": {"required": True, "help": "folder in which Parquet files arrive"},
    "checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "interval": {
        "help": "keep running and look for files this often, such as '30 seconds'"
    },
    "secret-file": {
        "help": "local file with the secret for pair keys; by default one is made"
    },
    "export": {"required": True, "help": "output of prepare-corpus"},
    "export-format": {
        "choices": EXPORT_FOLDERS,
        "default": "csv",
        "help": "which files to read",
    },
    "split": {"choices": SPLITS, "help": "read only this split"},
    "name": {"required": True, "help": "module:function in carecorpus.queries"},
    "data": {"required": True, "help": "folder of the standard tables"},
    "output": {"required": True, "help": "folder for the results"},
}

_ENTITY_OPTIONS = "mentions tagger encoder prototypes gazetteer gazetteer-method"
_SOURCE_OPTIONS = "counselling medical format number-rows split-csv"
_CORPUS_OPTIONS = (
    f"{_SOURCE_OPTIONS} {_ENTITY_OPTIONS} policy strict patterns by-question seed"
)
_GENERATION_OPTIONS = "completions model attempts chunk-rows"
_GUARDRAIL_OPTIONS = "policy router basic strict seed"
_STREAM_OPTIONS = "output checkpoint interval"

_COMMANDS: dict[str, tuple[Callable, list[str]]] = {}


def _register_command(*options: str) -> Callable:
    """Register a `Job` method as a subcommand of the same name that accepts the given options."""

    def register(method: Callable) -> Callable:
        _COMMANDS[method.__name__.replace("_", "-")] = method, " ".join(options).split()
        return method

    return register


class Job:
    """CLI subcommands. Each returns a DataFrame to show, a streaming query to await, or None."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    @_register_command(_CORPUS_OPTIONS, "fresh output")
    def prepare_corpus(self) -> DataFrame:
        """Clean, de-identify, split and export the two sources."""
        options, datasets = self.options, self._datasets()
        inputs = (
            Inputs([dataset.path for dataset in datasets], datasets)
            + self._entity_inputs()
        )
        args = self._pairs(), options.output, self._entities(), self._corpus_settings()
        corpus.prepare_corpus(*args, inputs=None if options.fresh else inputs)
        return self._report("counts")

    @_register_command(_CORPUS_OPTIONS, "fresh output")
    def release_corpus(self) -> DataFrame:
        """As prepare-corpus, but publish at fixed paths and account for every source row."""
        options = self.options
        settings = self._corpus_settings()
        args = self.spark, self._datasets(), options.output, self._entities(), settings
        release.release_corpus(
            *args, entity_inputs=self._entity_inputs(), resume=not options.fresh
        )
        return self._report("counts")

    @_register_command(_SOURCE_OPTIONS, "strict patterns")
    def vet_patterns(self) -> DataFrame:
        """Show which identifier patterns are valid and safe, and how much each finds."""
        return vet_patterns(self._pairs(), self._rules().patterns)

    @_register_command("export export-format split")
    def show_export(self) -> DataFrame:
        """Preview the question/answer pairs in a directory's current export."""
        options = self.options
        return read_export(
            self.spark, options.export, options.export_format, options.split
        )

    @_register_command("records policy vocabulary cap seed output")
    def prepare_training_run(self) -> None:
        """Build the token tables, train the router and write reports, reading the records once."""
        options = self.options
        lines_df = read_record_files(self.spark, options.records)
        training_run.prepare_training_run(
            lines_df,
            self._policy(),
            options.output,
            [options.records],
            self._training_settings(),
        )

    @_register_command("records policy vocabulary cap seed output")
    def build_training_set(self) -> None:
        """Convert exported records into balanced train and validation token tables."""
        lines_df = read_record_files(self.spark, self.options.records)
        settings = self._training_settings()
        training_set.build_training_set(
            lines_df, self._policy(), self.options.output, settings
        )

    @_register_command(_CORPUS_OPTIONS, "vocabulary cap output")
    def sources_to_training_set(self) -> DataFrame:
        """Run prepare-corpus and build-training-set, and count the rows at each hand-over."""
        return training_set.sources_to_training_set(
            self._pairs(),
            self._policy(),
            self.options.output,
            self._entities(),
            self._corpus_settings(),
            self._training_settings(),
        )

    @_register_command("records output")
    def audit_leakage(self) -> DataFrame:
        """Find the validation and test records whose question or answer is in the train split."""
        lines_df = read_record_files(self.spark, self.options.records)
        leakage.audit_leakage(lines_df, self.options.output)
        return self._report("summary")

    @_register_command("records seed output")
    def train_router(self) -> DataFrame:
        """Train, validate, test and save the domain router."""
        lines_df = read_record_files(self.spark, self.options.records)
        settings = RouterTraining(seed=self.options.seed)
        return router.train_router(lines_df, self.options.output, settings).metrics

    @_register_command("queries", _GENERATION_OPTIONS, _GUARDRAIL_OPTIONS, "output")
    def respond(self) -> None:
        """Answer a table of queries, apply guardrails and log the responses."""
        queries_df = self._table("chat_queries", self.options.queries)
        source = self._completions(CHAT)
        responses.respond_batch(
            queries_df, source, self._guardrails(), self.options.output
        )

    @_register_command(
        "records",
        _GENERATION_OPTIONS,
        "judge-replies judge limit",
        _GUARDRAIL_OPTIONS,
        "output",
    )
    def evaluate(self) -> DataFrame:
        """Answer the test questions and score the responses."""
        return evaluation.evaluate_model(
            read_record_files(self.spark, self.options.records, [TEST]),
            self._completions(TEST),
            self._guardrails(),
            self.options.output,
            _resolve_model(self.options.judge) or self._ratings(TEST),
            self.options.limit,
        ).summary

    @_register_command("queries test-records", _GENERATION_OPTIONS, _GUARDRAIL_OPTIONS)
    def generate(self) -> DataFrame:
        """Generate completions missing from --attempts, seeding it from --completions if empty."""
        options = self.options
        if not (options.model and options.attempts):
            raise SystemExit("Give --model and --attempts")
        store = AttemptStore(self.spark, options.attempts)
        if options.completions and store.read().isEmpty():
            store.append(self._table("completions", options.completions))
        lines_df = options.test_records and read_record_files(
            self.spark, options.test_records, [TEST]
        )
        queries_df = self._table("chat_queries", options.queries)
        args = generation.build_requests(
            self._guardrails(), queries_df, lines_df
        ), _resolve_model(options.model)
        outcomes_df = generation.resume_generation(*args, store, options.chunk_rows)
        aggregations = {"requests": "count(*)", "answered": "count(completion)"}
        return aggregate(outcomes_df, ["origin", "status_before"], **aggregations)

    @_register_command("samples policy output")
    def screen_responses(self) -> DataFrame:
        """Queue responses that trigger a safety rule for human review."""
        samples_df = self._table("eval_samples", self.options.samples)
        evaluation.queue_for_review(samples_df, self._policy(), self.options.output)
        return self._report("summary")

    @_register_command(
        "counselling medical format policy strict patterns secret-file", _STREAM_OPTIONS
    )
    def stream_corpus(self) -> StreamingQuery:
        """Keep a deduplicated, redacted corpus table up to date as source files arrive."""
        options = self.options
        datasets = build_standard_sources(
            options.counselling, options.medical, options.format
        )
        settings = corpus.CorpusSettings(rules=self._rules())
        secret = (
            Path(options.secret_file).read_text().strip()
            if options.secret_file
            else None
        )
        return start_corpus_ingest(
            self.spark, datasets, *self._destination(), settings, secret
        )

    @_register_command("feed completions model", _GUARDRAIL_OPTIONS, _STREAM_OPTIONS)
    def stream_responses(self) -> StreamingQuery:
        """Answer incoming queries and append the results to a log."""
        feed = Feed(self.options.feed)
        source = self._completions(CHAT)
        guardrails = self._guardrails()
        return start_response_log(
            self.spark, feed, source, guardrails, *self._destination()
        )

    @_register_command("feed queries", _GUARDRAIL_OPTIONS, _STREAM_OPTIONS)
    def stream_attempts(self) -> StreamingQuery:
        """Upsert the current response for each query as model attempts arrive."""
        feed = Feed(self.options.feed)
        queries_df = self._table("chat_queries", self.options.queries)
        return start_response_upserts(
            feed, queries_df, self._guardrails(), *self._destination()
        )

    @_register_command("feed", _STREAM_OPTIONS)
    def stream_alerts(self) -> StreamingQuery:
        """Emit one alert per incoming crisis query."""
        feed = Feed(self.options.feed)
        return monitoring.start_crisis_alerts(self.spark, feed, *self._destination())

    @_register_command("feed", _STREAM_OPTIONS)
    def stream_traffic(self) -> StreamingQuery:
        """Maintain daily counts of incoming queries per domain."""
        feed = Feed(self.options.feed)
        return monitoring.start_domain_traffic(self.spark, feed, *self._destination())

    @_register_command("feed judge-replies", _STREAM_OPTIONS)
    def stream_metrics(self) -> StreamingQuery:
        """Score incoming evaluation samples and update each run's summary."""
        feed = Feed(self.options.feed)
        ratings_df = self._ratings("sample")
        return monitoring.start_metric_summary(
            self.spark, feed, ratings_df, *self._destination()
        )

    @_register_command("name data")
    def query(self) -> DataFrame:
        """Show the first rows of a predefined query over the standard tables."""
        query_fn = pkgutil.resolve_name(f"carecorpus.queries.{self.options.name}")
        return query_fn(self.spark, self.options.data)

    def _table(self, name: str, path: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def _policy(self) -> SitePolicy:
        return SitePolicy.from_table(self._table("policy_texts", self.options.policy))

    def _report(self, name: str) -> DataFrame:
        return self.spark.read.json(
            resolve_current_output(self.spark, self.options.output, name)
        )

    def _datasets(self) -> list[CorpusFiles]:
        options = self.options
        row_id_col = None if options.number_rows else "row_id"
        source_paths = options.counselling, options.medical
        return build_standard_sources(
            *source_paths, options.format, row_id_col, options.split_csv
        )

    def _pairs(self) -> DataFrame:
        return read_sources(self.spark, self._datasets())

    def _entity_inputs(self) -> Inputs:
        options = self.options
        paths = options.mentions, options.prototypes, options.gazetteer
        return Inputs(
            list(filter(None, paths)), [*paths, options.tagger, options.encoder]
        )

    def _entities(self) -> corpus.EntitySource | None:
        options = self.options
        entity_sources = list(
            filter(None, (options.mentions, options.tagger, options.gazetteer))
        )
        if not entity_sources:
            return None
        if len(entity_sources) > 1:
            raise SystemExit("Give only one of --mentions, --tagger and --gazetteer")
        if options.gazetteer:
            gazetteer_df = self._table("gazetteer", options.gazetteer)
            method = options.gazetteer_method
            return lambda pairs_df: attach_gazetteer_entities(
                pairs_df, gazetteer_df, method
            )
        if not options.prototypes:
            raise SystemExit("--mentions and --tagger need --prototypes")
        prototypes = load_prototypes(
            self._table("context_prototypes", options.prototypes)
        )
        if options.tagger:
            tagger = _resolve_model(options.tagger)
            encoder = _resolve_model(options.encoder)
            return lambda pairs_df: attach_tagged_entities(
                pairs_df, tagger, prototypes, encoder
            )
        mentions_df = classify_context(
            self._table("entity_mentions", options.mentions), prototypes
        )
        return StoredMentions(mentions_df)

    def _rules(self) -> RedactionRules:
        rules = STRICT_RULES if self.options.strict else DEFAULT_RULES
        if self.options.patterns:
            custom_patterns = json.loads(
                Path(self.options.patterns).read_text(encoding="utf-8")
            )
            rules = replace(rules, patterns={**rules.patterns, **custom_patterns})
        if "policy" in self.options:
            rules = replace(rules, protected=self._policy().protected)
        return rules

    def _corpus_settings(self) -> corpus.CorpusSettings:
        seed = self.options.seed
        by_question = self.options.by_question
        return corpus.CorpusSettings(
            rules=self._rules(), seed=seed, by_question=by_question
        )

    def _training_settings(self) -> training_set.TrainingSetSettings:
        vocab_path = self.options.vocabulary
        max_rows_per_domain = self.options.cap
        tokenizer = (
            load_sentencepiece_tokenizer(vocab_path)
            if vocab_path
            else default_tokenizer()
        )
        return training_set.TrainingSetSettings(
            tokenizer, max_rows_per_domain, seed=self.options.seed
        )

    def _guardrails(self) -> Guardrails:
        return Guardrails(
            self._policy(),
            try_load_router(self.spark, self.options.router),
            basic=self.options.basic,
            crisis_phrases=(
                STRICT_CRISIS_PHRASES if self.options.strict else CRISIS_PHRASES
            ),
            seed=self.options.seed,
        )

    def _completions(self, origin: str) -> completions.CompletionSource:
        if bool(self.options.model) == bool(self.options.completions):
            raise SystemExit("Give either --completions or --model")
        if model := _resolve_model(self.options.model):
            if not getattr(self.options, "attempts", None):
                return completions.source_from_model(model)
            store = AttemptStore(self.spark, self.options.attempts)
            return generation.source_from_store(
                model, store, origin, self.options.chunk_rows
            )
        attempts_df = self._table("completions", self.options.completions)
        if "checkpoint" in self.options:
            return prepare_completion_source(attempts_df, origin)
        return completions.source_from_attempts(
            completions.get_latest_attempts(attempts_df, origin)
        )

    def _ratings(self, origin: str) -> DataFrame | None:
        if not self.options.judge_replies:
            return None
        replies_df = self._table("judge_replies", self.options.judge_replies)
        return get_latest_judge_ratings(replies_df, origin)

    def _destination(self) -> tuple[str, Schedule]:
        return self.options.output, Schedule(
            self.options.checkpoint, self.options.interval
        )


def _resolve_model(loader_name: str | None) -> Model | None:
    return Model(pkgutil.resolve_name(loader_name)) if loader_name else None


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="carecorpus", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (method, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carecorpus").setLevel(logging.INFO)
    result = options.method(Job(build_session(), options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=80)
