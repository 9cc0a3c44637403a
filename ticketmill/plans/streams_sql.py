"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from ticketmill.plans.cleaning_sql import (
    CLEANED_CTE,
    DATES_REVERSED,
    fences_ctes,
    parsed_rows_ctes,
    unparsable,
)
from ticketmill.plans.exports_sql import INGEST_CSV_EXPORTS
from ticketmill.plans.retrieval_sql import RETRIEVAL_CTES
from ticketmill.plans.sql_terms import (
    DISTINCT_COMPLAINTS,
    join_fragments,
    finite,
    missing,
)
from ticketmill.plans.text_sql import JUNK_DETECTION_CTES
from ticketmill.schema import DATE_FIELDS, NUMERIC_FIELDS, TICKET_FIELDS


def _sum_conditional_counts(conditions) -> str:
    return join_fragments(conditions, "count(*) FILTER ({})".format, " + ")


STREAM_CSV_INGEST = INGEST_CSV_EXPORTS

STREAM_DEDUPE_TICKETS = f"""
    WITH {parsed_rows_ctes()}
    SELECT v_ticket_id AS ticket_id, row_no, received_at, customer_email, status, issue_description, copies
    FROM kept JOIN (SELECT v_ticket_id, count(*) AS copies FROM parsed GROUP BY ALL) USING (v_ticket_id)
"""

STREAM_CLEAN_TICKETS = f"""
    WITH {parsed_rows_ctes()}, {fences_ctes("ticket_history", finite("{0}"))}, {CLEANED_CTE} SELECT * FROM cleaned
"""

STREAM_QUALITY_COUNTERS = f"""
    WITH {parsed_rows_ctes()}
    SELECT received_at::DATE AS arrival_day, count(*) AS rows_read, {_sum_conditional_counts([missing("ticket_id")])} AS null_ids,
        {_sum_conditional_counts([unparsable("ticket_id")])} AS invalid_ids, {_sum_conditional_counts(map(missing, TICKET_FIELDS))} AS missing_cells,
        {_sum_conditional_counts(map(unparsable, NUMERIC_FIELDS))} AS type_mismatches,
        {_sum_conditional_counts([*map(unparsable, DATE_FIELDS), DATES_REVERSED])} AS invalid_dates,
        count(*) - count(v_customer_email) AS invalid_emails
    FROM parsed GROUP BY arrival_day
"""

STREAM_UPSERT_STATUS = f"""
    WITH {parsed_rows_ctes()},
    winners AS (
        SELECT v_ticket_id AS ticket_id, v_status AS status, v_priority AS priority, row_no AS last_row_no,
            received_at AS last_received_at
        FROM parsed WHERE v_ticket_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY v_ticket_id ORDER BY received_at DESC, row_no DESC) = 1
    )
    SELECT * FROM winners
    UNION ALL SELECT ticket_id, status, priority, NULL, NULL FROM ticket_history ANTI JOIN winners USING (ticket_id)
"""

STREAM_JUNK_RATE = f"""
    WITH {JUNK_DETECTION_CTES}
    SELECT date_trunc('hour', submitted_at) AS hour_start, count(*) AS complaints,
        count(*) FILTER (verdict = 'empty') AS empty_complaints,
        count(*) FILTER (verdict NOT IN ('empty', 'ok')) AS junk_complaints,
        avg((verdict <> 'ok')::INT) AS rejected_share
    FROM judged GROUP BY hour_start
"""

STREAM_SUGGEST_RESOLUTIONS = (
    f"WITH {RETRIEVAL_CTES} SELECT complaint_id, case_ids, context FROM sourced"
)

STREAM_REPLY_LATENCY = f"""
    SELECT sent.complaint_id, submitted_at, count(reply_id) AS replies,
        first(reply_id ORDER BY received_at, reply_id) AS first_reply_id,
        (epoch_us(min(received_at)) - epoch_us(submitted_at)) / 1e6 AS wait_seconds
    FROM ({DISTINCT_COMPLAINTS}) sent
    LEFT JOIN assistant_replies reply ON reply.complaint_id = sent.complaint_id AND received_at >= submitted_at
    GROUP BY sent.complaint_id, submitted_at
"""
