"""Schemas for the standard tables and export files."""

TABLE_SCHEMAS = {
    "counsel_pairs": "row_id bigint, instruction string, input string, output string",
    "medical_pairs": (
        "row_id bigint, document_id bigint, document_source string, document_url string,"
        " question_focus string, question_type string, question string, answer string"
    ),
    "entity_mentions": (
        "mention_id bigint, source string, row_id bigint, field string, tagger string,"
        " start_char int, end_char int, label string, context_vector array<float>"
    ),
    "context_prototypes": (
        "prototype_id bigint, context_class string, sentence string, embedding array<float>"
    ),
    "gazetteer": "term string, label string",
    "policy_texts": "entry_name string, kind string, content string",
    "finetune_lines": "line_id bigint, split string, line string",
    "chat_queries": "query_id bigint, session_id bigint, asked_at timestamp_ntz, query_text string",
    "completions": (
        "completion_id bigint, origin string, request_id bigint, finished_at timestamp_ntz,"
        " completion string, error string"
    ),
    "eval_samples": (
        "sample_id bigint, run_name string, question string, generated_response string,"
        " reference_answer string, domain string"
    ),
    "judge_replies": "reply_id bigint, origin string, request_id bigint, reply string",
    "validation_outputs": (
        "example_id bigint, epoch int, domain_label int, router_logits array<float>,"
        " token_loss array<float>"
    ),
}

FINETUNE_RECORD_SCHEMA = (
    "row_id bigint, text string, source string, timestamp string,"
    " metadata struct<question_length:int, answer_length:int>, split string"
)

SPLIT_CSV_SCHEMA = "question string, answer string, source string, split string"
