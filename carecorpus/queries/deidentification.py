"""De-identification queries for the two sources: individual steps, full pipelines and audits."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import PAIR_KEY, TEXT_FIELDS
from carecorpus.frames import derive
from carecorpus.lexicons import IDENTIFIER_PATTERNS
from carecorpus.models import CUE_TAGGER, Encoder, Model, Tagger
from carecorpus.operators import audit, context, mentions, redaction
from carecorpus.operators.audit import SPAN_COLUMNS
from carecorpus.operators.gazetteer import attach_gazetteer_entities, get_clinical_terms
from carecorpus.operators.tagging import attach_tagged_entities, tag_entities
from carecorpus.plans.corpus import EntitySource
from carecorpus.policy import SitePolicy
from carecorpus.protected_names import ProtectedNamesTable
from carecorpus.sources.sinks import new_run
from carecorpus.sources.tables import Tables
from carecorpus.storage import new_work_folder

# The default patterns plus a malformed one, to show how invalid regexes are reported.
CANDIDATE_PATTERNS = IDENTIFIER_PATTERNS | {"BROKEN": r"(\d{3}"}
# Two regexes for long runs of digit groups: one risks catastrophic backtracking, the other is safe.
PATTERNS_TO_VALIDATE = CANDIDATE_PATTERNS | {
    "LOOSE_NUMBER": r"\b(?:\d+-?){3,}\b",
    "GROUPED_NUMBER": r"\b\d+(?:-\d+){2,}\b",
}


def build_site_rules(policy: SitePolicy) -> redaction.RedactionRules:
    """Return the default redaction rules with the site's protected names."""
    return redaction.RedactionRules(protected=policy.protected)


def load_stored_entities(tables: Tables) -> EntitySource:
    """Return an entity source of stored mentions, with contexts classified from stored vectors."""
    return mentions.StoredMentions(_classify_stored_mentions(tables))


def pattern_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every identifier pattern match with its offsets and text."""
    matches_df = redaction.detect_pattern_spans(
        Tables(spark, data_dir).pairs(spread=True)
    )
    return redaction.extract_span_texts(matches_df, "matches")


def pattern_coverage(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = CANDIDATE_PATTERNS
) -> DataFrame:
    """Report each pattern's validity and match counts in the corpus."""
    return audit.compute_pattern_coverage(
        Tables(spark, data_dir).pairs(spread=True), patterns
    )


def vet_patterns(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, str] = PATTERNS_TO_VALIDATE,
) -> DataFrame:
    """Extend `pattern_coverage` with whether each pattern is safe to run, and the reason if not."""
    return audit.vet_patterns(Tables(spark, data_dir).pairs(spread=True), patterns)


def gazetteer_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a gazetteer term with its offsets and text."""
    return redaction.extract_span_texts(
        _tag_pairs_with_gazetteer(Tables(spark, data_dir)), "entities"
    )


def tag_entities_with_model(
    spark: SparkSession,
    data_dir: str,
    tagger: Model[Tagger] = CUE_TAGGER,
    encoder: Model[Encoder] | None = None,
) -> DataFrame:
    """Return the entities found by `tagger` with their contexts. The default tagger is a stub."""
    tables = Tables(spark, data_dir)
    return tag_entities(tables.pairs(spread=True), tagger, tables.prototypes(), encoder)


def resolve_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each text's mentions and pattern matches into non-overlapping spans."""
    tables = Tables(spark, data_dir)
    neutral_mentions = derive(tables.read("entity_mentions"), context="'neutral'")
    tagged_df = mentions.attach_mentions(tables.pairs(spread=True), neutral_mentions)
    resolved_df = redaction.resolve_spans(redaction.detect_pattern_spans(tagged_df))
    return redaction.explode_spans(resolved_df, "spans").select(
        *SPAN_COLUMNS, "mention_id"
    )


def mention_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid mention with 200 characters of context on either side."""
    windows = _build_mention_windows(Tables(spark, data_dir))
    return windows.select(
        "mention_id", "label", "span_text", "window_start", "window_text"
    )


def embed_windows(
    spark: SparkSession, data_dir: str, encoder: Model[Encoder] | None = None
) -> DataFrame:
    """Embed each mention's context window, using hashed word counts if no encoder is given."""
    embedded_df = context.embed_text(
        _build_mention_windows(Tables(spark, data_dir)), "window_text", encoder=encoder
    )
    return embedded_df.select("mention_id", "words", "vector")


def classify_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mention's context by vector similarity to the prototypes."""
    classified_df = _classify_stored_mentions(Tables(spark, data_dir))
    return classified_df.select(
        "mention_id", "medical_similarity", "personal_similarity", "context"
    )


def classify_context_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid mention's context by its window's word overlap with the prototypes."""
    tables = Tables(spark, data_dir)
    classified_df = context.classify_context_by_words(
        _build_mention_windows(tables), tables.prototypes()
    )
    return classified_df.select(
        "mention_id", "medical_similarity", "personal_similarity", "context"
    )


def flag_protected_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid mention is a medical term, medical organisation or care facility."""
    flag_columns = "protected_term", "protected_org", "protected_place"
    return _flag_stored_mentions(Tables(spark, data_dir)).select(
        "mention_id", "context", *flag_columns
    )


def flag_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid mention is a private person's name."""
    return _flag_stored_mentions(Tables(spark, data_dir)).select(
        "mention_id", "context", "is_name"
    )


def decide_redactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redaction decision and placeholder for each resolved span."""
    spans = redaction.explode_spans(
        _build_redaction_plan(Tables(spark, data_dir)), "spans"
    )
    return spans.selectExpr(
        *SPAN_COLUMNS, "placeholder IS NOT NULL AS redact", "placeholder"
    )


def deidentify_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact all source rows using patterns, stored mentions and their contexts."""
    return _select_redacted_pairs(
        redaction.apply_redactions(_build_redaction_plan(Tables(spark, data_dir)))
    )


def deidentify_pairs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact all source rows using strict patterns and stored mentions, leaving no match exposed."""
    tables = Tables(spark, data_dir)
    rules = replace(redaction.STRICT_RULES, protected=tables.policy().protected)
    tagged_df = tables.pairs(spread=True).transform(load_stored_entities(tables))
    return _select_redacted_pairs(redaction.deidentify(tagged_df, rules))


def deidentify_with_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact as in `deidentify_pairs`, also allowlisting all gazetteer diseases and chemicals."""
    tables = Tables(spark, data_dir)
    policy_df = tables.read("policy_texts").select("kind", "content")
    glossary = ProtectedNamesTable.of(
        policy_df.union(get_clinical_terms(tables.read("gazetteer")))
    )
    tagged_df = tables.pairs(spread=True).transform(load_stored_entities(tables))
    rules = redaction.RedactionRules(protected=glossary)
    return _select_redacted_pairs(redaction.deidentify(tagged_df, rules))


def redact_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact all source rows using patterns only."""
    return _select_redacted_pairs(
        redaction.deidentify(Tables(spark, data_dir).pairs(spread=True))
    )


def redact_identifiers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact all source rows using the strict patterns, leaving no match partially exposed."""
    pairs = Tables(spark, data_dir).pairs(spread=True)
    return _select_redacted_pairs(redaction.deidentify(pairs, redaction.STRICT_RULES))


def deidentify_by_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact all source rows using patterns and gazetteer terms, treating contexts as neutral."""
    tables = Tables(spark, data_dir)
    tagged_df = _tag_pairs_with_gazetteer(tables)
    return _select_redacted_pairs(
        redaction.deidentify(tagged_df, build_site_rules(tables.policy()))
    )


def deidentify_with_model(
    spark: SparkSession,
    data_dir: str,
    tagger: Model[Tagger] = CUE_TAGGER,
    encoder: Model[Encoder] | None = None,
) -> DataFrame:
    """Redact all source rows using patterns and `tagger`. The default tagger is a stub."""
    tables = Tables(spark, data_dir)
    pairs = tables.pairs(spread=True)
    tagged_df = attach_tagged_entities(pairs, tagger, tables.prototypes(), encoder)
    return _select_redacted_pairs(
        redaction.deidentify(tagged_df, build_site_rules(tables.policy()))
    )


def redaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spans that `deidentify_pairs` redacts to the audit table and read it back."""
    with new_run(spark, new_work_folder(spark, "audit")) as run:
        return run.write_table(
            "audit",
            audit.build_redaction_audit(_build_redaction_plan(Tables(spark, data_dir))),
        )


def redaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans detected, retained after overlap resolution and redacted, by source and label."""
    tables = Tables(spark, data_dir)
    valid_mentions = mentions.filter_valid_mentions(
        tables.read("entity_mentions"), tables.pairs()
    )
    return audit.summarize_redactions(_build_redaction_plan(tables), valid_mentions)


def exposed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pattern matches that `deidentify_pairs` leaves fully or partially unredacted."""
    return audit.find_exposed_identifiers(
        _build_redaction_plan(Tables(spark, data_dir))
    )


def _classify_stored_mentions(tables: Tables) -> DataFrame:
    return context.classify_context(tables.read("entity_mentions"), tables.prototypes())


def _build_mention_windows(tables: Tables) -> DataFrame:
    return mentions.build_mention_windows(
        tables.read("entity_mentions"), tables.pairs(spread=True)
    )


def _flag_stored_mentions(tables: Tables) -> DataFrame:
    windows = mentions.build_mention_windows(
        _classify_stored_mentions(tables), tables.pairs(spread=True)
    )
    return mentions.flag_mentions(windows, tables.policy().protected)


def _tag_pairs_with_gazetteer(tables: Tables) -> DataFrame:
    return attach_gazetteer_entities(
        tables.pairs(spread=True), tables.read("gazetteer")
    )


def _build_redaction_plan(tables: Tables) -> DataFrame:
    tagged_df = tables.pairs(spread=True).transform(load_stored_entities(tables))
    return redaction.plan_redactions(tagged_df, build_site_rules(tables.policy()))


def _select_redacted_pairs(redacted_df: DataFrame) -> DataFrame:
    return redacted_df.select(*PAIR_KEY, *TEXT_FIELDS, "redactions")
