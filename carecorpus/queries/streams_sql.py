"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from carecorpus.lexicons import STRICT_CRISIS_PHRASES
from carecorpus.queries.corpus_sql import CLEANED_PAIRS
from carecorpus.queries.deidentification_sql import STRICT_REDACTION_CTES
from carecorpus.queries.responses_sql import (
    ANSWERABLE_QUERIES_CTE,
    CRISIS_FLAG_CTES,
    contains_whole_phrase,
)
from carecorpus.queries.routing_sql import ROUTING_CTE
from carecorpus.queries.scoring_sql import METRIC_SUMMARY

INGEST_CORPUS_STREAM = CLEANED_PAIRS

METRIC_SUMMARY_STREAM = METRIC_SUMMARY

CRISIS_ALERT_STREAM = f"""
WITH queries AS (
    SELECT DISTINCT * FROM chat_queries WHERE {contains_whole_phrase(STRICT_CRISIS_PHRASES)}
), {ROUTING_CTE},
pairs AS (
    SELECT 'chat' AS source, query_id AS row_id, query_text AS question, '' AS answer FROM queries
), {STRICT_REDACTION_CTES}
SELECT query_id, session_id, asked_at, domain, question AS redacted_text
FROM routed JOIN redacted ON row_id = query_id"""

DOMAIN_TRAFFIC_STREAM = f"""
WITH {ANSWERABLE_QUERIES_CTE}, {CRISIS_FLAG_CTES}
SELECT asked_at::DATE AS asked_on, domain, count(*) AS queries,
    count(*) FILTER (confidence = 0.5) AS undecided, count(*) FILTER (crisis) AS crisis_queries
FROM flagged_queries
GROUP BY ALL"""
