"""DuckDB reference queries for the reply jobs."""

from ticketmill.operators.knowledge import PROMPT_OPENING, QUESTION_HEADING
from ticketmill.plans.retrieval_sql import RETRIEVAL_CTES
from ticketmill.plans.sql_terms import trimmed
from ticketmill.rules import NO_SOLUTION

UNWRAP_REPLIES = rf"""
    SELECT reply_id, complaint_id,
        CASE WHEN content IS NULL THEN 'none' WHEN blocks IS NULL THEN 'plain' ELSE 'list' END AS form,
        CASE WHEN blocks IS NULL THEN content
            WHEN json_type(blocks, '$[0].text') = 'VARCHAR' THEN blocks ->> '$[0].text' END AS answer,
        coalesce({trimmed("answer")} = '{NO_SOLUTION}', false) AS no_solution
    FROM (
        SELECT *, if(regexp_matches(content, '^[ \t\r\n]*\[') AND json_valid(content), content, NULL) AS blocks
        FROM assistant_replies
    )
"""

SUGGEST_RESOLUTIONS = f"""
    WITH {RETRIEVAL_CTES}
    SELECT complaint_id, complaint_text AS question, sources, context,
        $${PROMPT_OPENING}$$ || context || $${QUESTION_HEADING}$$ || complaint_text AS prompt,
        if(sources = [], '{NO_SOLUTION}', NULL) AS fallback_answer
    FROM sourced
"""

ASSEMBLE_RESPONSES = f"""
    WITH {RETRIEVAL_CTES},
    answered AS (
        SELECT complaint_id, count(*) AS reply_count,
            first(reply_id ORDER BY received_at DESC, reply_id DESC) FILTER (answer <> '') AS last_reply_id,
            first(answer ORDER BY received_at DESC, reply_id DESC) FILTER (answer <> '') AS last_answer
        FROM ({UNWRAP_REPLIES}) JOIN assistant_replies USING (reply_id, complaint_id) GROUP BY complaint_id
    )
    SELECT complaint_id, coalesce(reply_count, 0) AS replies, last_reply_id AS reply_id, last_answer AS answer, sources
    FROM sourced LEFT JOIN answered USING (complaint_id)
"""
