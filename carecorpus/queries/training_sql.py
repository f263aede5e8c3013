"""DuckDB SQL equivalents of the training-data queries."""

from carecorpus.lexicons import PROFESSIONAL_CUES, REFERRAL_CUES
from carecorpus.queries.shared_sql import (
    RECORDS_CTES,
    SPACE_PATTERN,
    contains_any,
    to_lowercase,
    lookup_policy_text,
)


def _metadata(field_name: str) -> str:
    return f"""
    CASE
        WHEN json_type(records.object, '$.metadata.{field_name}') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(records.object ->> '$.metadata.{field_name}' AS INT)
    END AS {field_name}"""


READ_FINETUNE_LINES = f"""
WITH {RECORDS_CTES}
SELECT line_id, split, status, text, source,
    CASE
        WHEN json_type(records.object, '$.timestamp') = 'VARCHAR'
            THEN records.object ->> '$.timestamp'
    END AS timestamp,
    {_metadata("question_length")}, {_metadata("answer_length")}
FROM classified_lines LEFT JOIN records USING (line_id, split)"""

SPLIT_COUNTS = f"""
WITH {RECORDS_CTES}
SELECT CASE grouping(split, source) WHEN 0 THEN 'source' WHEN 1 THEN 'split' ELSE 'total' END
        AS level,
    split, source, count(*) AS records,
    count(*) FILTER (label = 0) AS mental_health, count(*) FILTER (label = 1) AS medical
FROM records
GROUP BY ROLLUP (split, source)"""

SPLIT_LEAKAGE = f"""
WITH {RECORDS_CTES},
worded AS (
    SELECT *,
        nullif(regexp_replace({to_lowercase("question")}, '{SPACE_PATTERN}+', ' ', 'g'), '') AS asked,
        nullif(regexp_replace({to_lowercase("answer")}, '{SPACE_PATTERN}+', ' ', 'g'), '') AS answered
    FROM records
),
keys AS (
    SELECT line_id, split, 1 AS grade, [question, answer] AS texts FROM recovered
    UNION ALL SELECT line_id, split, 2, [asked] FROM worded WHERE asked IS NOT NULL
    UNION ALL SELECT line_id, split, 3, [answered] FROM worded WHERE answered IS NOT NULL
),
matches AS (
    SELECT held.line_id, grade, count(*) AS copies, min(trained.line_id) AS train_line_id
    FROM keys held JOIN keys trained USING (grade, texts)
    WHERE trained.split = 'train' AND held.split != 'train'
    GROUP BY ALL
)
SELECT line_id, split, source, coalesce(['pair', 'question', 'answer'][grade], 'none') AS leak,
    coalesce(copies, 0) AS train_copies, train_line_id
FROM records LEFT JOIN matches USING (line_id)
WHERE split IN ('validation', 'test')
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY grade) = 1"""

RECOVER_PAIRS = f"""
WITH {RECORDS_CTES} SELECT line_id, split, source, question, answer, domain, label FROM recovered"""

APPEND_GUIDANCE = f"""
WITH {RECORDS_CTES},
guided AS (
    SELECT *,
        CASE
            WHEN label = 0 AND {contains_any(to_lowercase("question"), REFERRAL_CUES)} THEN 'referral'
            WHEN label = 1 AND NOT {contains_any(to_lowercase("answer"), PROFESSIONAL_CUES)}
                THEN 'reminder'
        END AS guidance
    FROM recovered
    WHERE split IN ('train', 'validation')
)
SELECT line_id, domain, guidance,
    concat_ws(' ', answer, {lookup_policy_text("guidance")}) AS guided_answer
FROM guided"""

RENDER_CHAT = f"""
WITH {RECORDS_CTES}
SELECT line_id, split, domain, label, content AS instruction, question AS input, answer AS output,
    '<s>[INST] ' || content || '\n\nQuery: ' || question || ' [/INST] ' || answer || '</s>' AS text
FROM recovered JOIN policy_texts ON entry_name = 'instruction_' || domain"""

DOMAIN_WEIGHTED_LOSS = """
SELECT epoch, count(*) AS examples, sum(len(token_loss))::BIGINT AS positions,
    sum(if(domain_label = 0, 1.2, 1.0) * loss) / nullif(positions, 0) AS weighted_loss,
    sum(loss) / nullif(positions, 0) AS plain_loss
FROM (
    SELECT DISTINCT ON (example_id, epoch) *, coalesce(list_sum(token_loss::DOUBLE[]), 0) AS loss
    FROM validation_outputs
    WHERE len(list_filter(token_loss, lambda x: NOT isfinite(x))) = 0
)
GROUP BY epoch"""
