"""DuckDB reference queries for the retrieval jobs, using brute-force search over all complaint-case pairs."""

from ticketmill.plans.sql_terms import DISTINCT_COMPLAINTS, document_expr, has_content
from ticketmill.plans.text_sql import tokens_sql, normalized_tfidf_sql

_IS_VALID_EMBEDDING = "coalesce(len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384, false)"

_HITS_CTES = f"""
    questions AS (SELECT *, {_IS_VALID_EMBEDDING} AS usable FROM ({DISTINCT_COMPLAINTS}) WHERE {has_content("complaint_text")}),
    cases AS (SELECT *, {_IS_VALID_EMBEDDING} AS usable, {document_expr()} AS page_content FROM kb_cases),
    distances AS (
        SELECT complaint_id, case_id, list_sum(list_transform(
            list_zip(questions.embedding, cases.embedding), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ^ 2
        )) AS distance
        FROM questions JOIN cases ON questions.usable AND cases.usable
    ),
    hits AS (
        SELECT complaint_id, row_number() OVER (PARTITION BY complaint_id ORDER BY distance, case_id)::INT AS hit_rank,
            case_id, distance
        FROM distances QUALIFY hit_rank <= 3
    )"""

RETRIEVAL_CTES = f"""
    {_HITS_CTES},
    found AS (
        SELECT complaint_id, list(case_id ORDER BY hit_rank) AS ids, list(page_content ORDER BY hit_rank) AS pages
        FROM hits JOIN cases USING (case_id) GROUP BY complaint_id
    ),
    sourced AS (
        SELECT complaint_id, complaint_text, coalesce(ids, []) AS case_ids, coalesce(pages, []) AS sources,
            coalesce(array_to_string(pages, repeat(chr(10), 2)), '') AS context
        FROM questions LEFT JOIN found USING (complaint_id)
    )"""

BUILD_KNOWLEDGE_INDEX = f"""
    SELECT case_id, {document_expr()} AS page_content, 'customer_support_ticket' AS source,
        if({_IS_VALID_EMBEDDING}, embedding, NULL) AS embedding, {_IS_VALID_EMBEDDING} AS searchable
    FROM kb_cases
"""

RETRIEVE_SIMILAR_CASES = f"WITH {_HITS_CTES} SELECT * FROM hits"

RETRIEVE_CASES_BY_TEXT = f"""
    WITH stored AS MATERIALIZED ({tokens_sql("kb_cases", "case_id", document_expr())}),
    asked AS ({tokens_sql(f"({DISTINCT_COMPLAINTS})", "complaint_id", "complaint_text")}),
    vocabulary AS (
        SELECT term, ln((1 + (SELECT count(*) FROM kb_cases)) / (1 + count(DISTINCT id))) + 1 AS idf
        FROM stored GROUP BY term
    ),
    scores AS (
        SELECT question.id AS complaint_id, answer.id AS case_id, sum(question.weight * answer.weight) AS similarity
        FROM ({normalized_tfidf_sql("asked")}) question JOIN ({normalized_tfidf_sql("stored")}) answer USING (term) GROUP BY ALL
    )
    SELECT complaint_id,
        row_number() OVER (PARTITION BY complaint_id ORDER BY round(similarity, 9) DESC, case_id)::INT AS hit_rank,
        case_id, similarity
    FROM scores QUALIFY hit_rank <= 3
"""

REFRESH_KNOWLEDGE_BASE = f"""
    WITH from_cases AS (
        SELECT {document_expr()} AS page_content, min(case_id) AS case_id, count(*) AS case_count,
            bool_or({_IS_VALID_EMBEDDING}) AS has_vector
        FROM kb_cases GROUP BY page_content
    ),
    from_tickets AS (
        SELECT {document_expr()} AS page_content, min(ticket_id) AS ticket_id, count(*) AS ticket_count FROM ticket_history
        WHERE status IN ('Closed', 'Resolved')
            AND {has_content("issue_description")} AND {has_content("resolution_notes")}
        GROUP BY page_content
    )
    SELECT if(case_id IS NULL, 'ticket', 'case') AS origin, coalesce(case_id, ticket_id) AS source_id, page_content,
        coalesce(case_count, 0) AS cases, coalesce(ticket_count, 0) AS tickets,
        NOT coalesce(has_vector, false) AS needs_embedding
    FROM from_cases FULL JOIN from_tickets USING (page_content)
"""
