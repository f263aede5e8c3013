"""Queries that turn exported record lines into training tables, per stage and end to end."""

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import TRAIN, VALIDATION
from carecorpus.functions.tokens import default_tokenizer
from carecorpus.operators import (
    augmentation,
    model_metrics,
    profiling,
    records,
    sampling,
    tokenization,
)
from carecorpus.plans import leakage, training_run, training_set
from carecorpus.plans.corpus import CorpusSettings
from carecorpus.queries.deidentification import build_site_rules, load_stored_entities
from carecorpus.sources.tables import Tables
from carecorpus.storage import materialize, new_work_folder

# Training rows per domain for a small fine-tune. The jobs themselves have no cap by default.
SMALL_FINETUNE_ROWS = 7_500

_LINE_ORDER = sampling.RandomOrder(["line_id"])
_TOKEN_COLUMNS = ("input_ids", "attention_mask", "labels")


def build_training_set(
    spark: SparkSession, data_dir: str, cap: int | None = SMALL_FINETUNE_ROWS
) -> DataFrame:
    """Return all usable train and validation pairs and write the selected ones as token tables."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder(spark, "training")
    settings = training_set.TrainingSetSettings(cap=cap)
    pairs = training_set.build_training_set(
        tables.lines(), tables.policy(), output_dir, settings
    )
    pair_columns = "line_id", "split", "domain", "label", "question", "body", "opener"
    return pairs.select(*pair_columns, "chosen", "position", "text", *_TOKEN_COLUMNS)


def prepare_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token tables, router and report; return each record with its tokens and routing."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder(spark, "training-run")
    input_paths = [tables.path("finetune_lines")]
    return training_run.prepare_training_run(
        tables.lines(), tables.policy(), output_dir, input_paths
    )


def sources_to_training_set(
    spark: SparkSession, data_dir: str, cap: int | None = SMALL_FINETUNE_ROWS
) -> DataFrame:
    """Run the full pipeline from raw sources to token tables and return row counts per stage."""
    tables = Tables(spark, data_dir)
    policy = tables.policy()
    return training_set.sources_to_training_set(
        tables.pairs(),
        policy,
        new_work_folder(spark, "flow"),
        load_stored_entities(tables),
        CorpusSettings(rules=build_site_rules(policy)),
        training_set.TrainingSetSettings(cap=cap),
    )


def read_finetune_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored line into a typed record, with a status that explains any failure."""
    return Tables(spark, data_dir).lines().drop("row_id")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per split and source, with subtotals."""
    return profiling.count_by_split(
        records.filter_valid_records(Tables(spark, data_dir).lines())
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each validation or test record's pair, question or answer occurs in train."""
    return leakage.audit_leakage(
        Tables(spark, data_dir).lines(), new_work_folder(spark, "leakage")
    )


def recover_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records into question-answer pairs labelled with their domain."""
    pairs = records.recover_pairs(Tables(spark, data_dir).lines())
    return pairs.select(
        "line_id", "split", "source", "question", "answer", "domain", "label"
    )


def balance_domains(
    spark: SparkSession, data_dir: str, cap: int | None = SMALL_FINETUNE_ROWS
) -> DataFrame:
    """Sample an equal number of training pairs from each domain."""
    return sampling.balance_classes(
        _load_train_keys(Tables(spark, data_dir)), _LINE_ORDER, cap=cap
    )


def shuffle_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training pair a position in a reproducible random order."""
    return sampling.shuffle_rows(_load_train_keys(Tables(spark, data_dir)), _LINE_ORDER)


def add_style_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix each train and validation answer with an opener sampled for its domain."""
    tables = Tables(spark, data_dir)
    prefixed = augmentation.add_style_prefix(
        _pairs(tables, TRAIN, VALIDATION), tables.policy()
    )
    return prefixed.select("line_id", "domain", "answer", "opener", "output")


def append_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a referral or reminder to the train and validation answers that require one."""
    tables = Tables(spark, data_dir)
    with_guidance = augmentation.append_guidance(
        _pairs(tables, TRAIN, VALIDATION), tables.policy()
    )
    return with_guidance.select("line_id", "domain", "guidance", "guided_answer")


def render_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each pair as an instruction record using the chat template."""
    chats = _render_chats(Tables(spark, data_dir))
    chat_columns = "instruction", "question AS input", "answer AS output", "text"
    return chats.selectExpr("line_id", "split", "domain", "label", *chat_columns)


def tokenize_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize train and validation chats into 1,024-token rows with attention masks and labels."""
    chats = records.filter_splits(
        _render_chats(Tables(spark, data_dir)), TRAIN, VALIDATION
    )
    tokenized = tokenization.tokenize_causal(chats, default_tokenizer())
    return tokenized.selectExpr(
        "line_id", "split", *_TOKEN_COLUMNS, "label AS domain_label"
    )


def tokenize_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the router's labelled questions, padding to the longest sequence in each split."""
    examples = records.build_routing_examples(Tables(spark, data_dir).lines())
    tokenized = tokenization.tokenize_labeled(examples, default_tokenizer())
    return tokenized.select("line_id", "split", "input_ids", "attention_mask", "label")


def token_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation and padding at the 1,024-token limit per split and domain."""
    return tokenization.compute_token_budget(
        _render_chats(Tables(spark, data_dir)), default_tokenizer()
    )


def domain_weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the language model's validation loss per epoch, upweighting mental-health examples."""
    return model_metrics.compute_domain_weighted_loss(
        Tables(spark, data_dir).read("validation_outputs")
    )


def _pairs(tables: Tables, *splits: str) -> DataFrame:
    return records.recover_pairs(records.filter_splits(tables.lines(), *splits))


def _load_train_keys(tables: Tables) -> DataFrame:
    """Materialize the training keys so that sampling's repeated scans do not re-parse the lines."""
    return materialize(_pairs(tables, TRAIN).select("line_id", "domain"), "train-keys")


def _render_chats(tables: Tables) -> DataFrame:
    return augmentation.render_chat(
        records.recover_pairs(tables.lines()), tables.policy()
    )
