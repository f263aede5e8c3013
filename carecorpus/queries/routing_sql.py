"""DuckDB SQL implementations of the routing queries."""

from carecorpus.lexicons import MEDICAL_KEYWORDS, MENTAL_HEALTH_KEYWORDS
from carecorpus.queries.shared_sql import RECORDS_CTES, count_contained, to_lowercase

_LOWERCASE_QUERY = to_lowercase("coalesce(query_text, '')")

# Defines `routed` from `queries`, which must have a `query_text` column.
ROUTING_CTE = f"""
routed AS MATERIALIZED (
    SELECT *,
        {count_contained(_LOWERCASE_QUERY, MENTAL_HEALTH_KEYWORDS)}::INT AS mental_score,
        {count_contained(_LOWERCASE_QUERY, MEDICAL_KEYWORDS)}::INT AS medical_score,
        if(mental_score > medical_score, 'mental_health', 'medical') AS domain,
        if(mental_score = medical_score, 0.5, 0.7)::DOUBLE AS confidence
    FROM queries
)"""


def _build_metrics_cte(group_column: str) -> str:
    """Build the CTEs that define `metrics` from `label` and `predicted` in `predictions`."""
    return f"""
classes AS (
    SELECT {group_column}, count(*) FILTER (label = class) AS actual,
        count(*) FILTER (label = class AND predicted = class) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(correct / nullif(actual, 0), 0) AS r
    FROM predictions, (VALUES (0), (1)) AS known(class)
    GROUP BY {group_column}, class
),
metrics AS (
    SELECT {group_column}, sum(actual)::BIGINT AS examples, sum(correct) / examples AS accuracy,
        sum(actual * p) / examples AS precision, sum(actual * r) / examples AS recall,
        sum(actual * coalesce(2 * p * r / nullif(p + r, 0), 0)) / examples AS f1
    FROM classes
    GROUP BY {group_column}
)"""


_MARGINS_CTE = """
margins AS (
    SELECT DISTINCT example_id, epoch, domain_label AS label,
        CASE
            WHEN len(router_logits) = 2
                AND isfinite(router_logits[1]) AND isfinite(router_logits[2])
                THEN router_logits[2]::DOUBLE - router_logits[1]::DOUBLE
        END AS margin
    FROM validation_outputs
)"""

ROUTING_EXAMPLES = (
    f"WITH {RECORDS_CTES} SELECT line_id, split, question, label FROM records"
)

ROUTE_BY_KEYWORDS = f"""
WITH queries AS (SELECT DISTINCT * FROM chat_queries), {ROUTING_CTE}
SELECT query_id, mental_score, medical_score, domain, confidence FROM routed"""

KEYWORD_ROUTER_METRICS = f"""
WITH {RECORDS_CTES},
queries AS (SELECT split, label, question AS query_text FROM records), {ROUTING_CTE},
predictions AS (SELECT *, (domain = 'medical')::INT AS predicted FROM routed), {_build_metrics_cte("split")},
mistakes AS (
    SELECT split, count(*) FILTER (mental_score = medical_score) AS ties,
        count(*) FILTER (label < predicted) AS mental_as_medical,
        count(*) FILTER (label > predicted) AS medical_as_mental
    FROM predictions
    GROUP BY split
)
SELECT split, examples, ties, mental_as_medical, medical_as_mental, accuracy, precision, recall, f1
FROM metrics JOIN mistakes USING (split)"""

ROUTE_FROM_LOGITS = f"""
WITH {_MARGINS_CTE}
SELECT example_id, epoch,
    CASE WHEN margin > 0 THEN 'medical' WHEN margin <= 0 THEN 'mental_health' END AS domain,
    1 / (1 + exp(-abs(margin))) AS confidence
FROM margins"""

ROUTER_EPOCH_METRICS = f"""
WITH {_MARGINS_CTE},
predictions AS (SELECT *, (margin > 0)::INT AS predicted FROM margins WHERE margin IS NOT NULL),
{_build_metrics_cte("epoch")}
SELECT *, row_number() OVER (ORDER BY accuracy DESC, epoch) = 1 AS is_best FROM metrics"""
