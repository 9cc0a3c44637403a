"""DuckDB reference queries for the text processing jobs."""

from ticketmill.plans.sql_terms import (
    DISTINCT_COMPLAINTS,
    LABELLED_TICKETS,
    WHITESPACE_CHARS,
    has_content,
)

NORMALIZED_TEXT = (
    rf"trim(regexp_replace(regexp_replace(lower(issue_description), '(http|www\.)[^{WHITESPACE_CHARS}]+', '', 'g'),"
    " '[^a-z0-9]+', ' ', 'g'))"
)


def tokens_sql(source: str, key: str, text_expr: str) -> str:
    """Build a query that tokenizes `text_expr` into (id, place, term) rows, excluding stop words."""
    return rf"""
        SELECT * FROM (
            SELECT id, generate_subscripts(found, 1) AS place, unnest(found) AS term
            FROM (SELECT {key} AS id, regexp_extract_all(lower({text_expr}), '[\pL\pN_]{{2,}}') AS found FROM {source})
        ) WHERE term NOT IN (SELECT word FROM stop_words)"""


def _ngrams_sql(source: str, key: str, text_expr: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT id, unnest([term, term || ' ' || lead(term) OVER (PARTITION BY id ORDER BY place)]) AS term
            FROM ({tokens_sql(source, key, text_expr)})
        ) WHERE term IS NOT NULL"""


def normalized_tfidf_sql(terms_table: str) -> str:
    """Build a query that returns L2-normalized TF-IDF weights as (id, term, term_count, weight) rows.

    `terms_table` must have (id, term) columns, and a `vocabulary` table must be in scope.
    """
    return f"""
        SELECT id, term, count(*)::INT AS term_count,
            count(*) * idf / sqrt(sum((count(*) * idf) ^ 2) OVER (PARTITION BY id)) AS weight
        FROM {terms_table} JOIN vocabulary USING (term) GROUP BY id, term, idf"""


JUNK_DETECTION_CTES = f"""
    worded AS (
        SELECT *, coalesce(regexp_extract_all(lower(complaint_text), '[a-z'']+'), []) AS words
        FROM ({DISTINCT_COMPLAINTS})
    ),
    uses AS (SELECT complaint_id, unnest(words) AS word FROM worded),
    looked_up AS (
        SELECT complaint_id, count(DISTINCT word) FILTER (word NOT IN (SELECT word FROM english_words)) AS strange,
            bool_or(word IN (SELECT word FROM support_keywords)) AS on_topic
        FROM uses GROUP BY complaint_id
    ),
    judged AS (
        SELECT complaint_id, submitted_at, len(words)::INT AS word_count, coalesce(strange, 0)::INT AS unknown_count,
            1 - unknown_count / nullif(word_count, 0) AS known_ratio, coalesce(on_topic, false) AS has_keyword,
            CASE WHEN NOT {has_content("complaint_text")} THEN 'empty' WHEN word_count = 0 THEN 'no_words'
                WHEN 2 * unknown_count > word_count THEN 'gibberish' WHEN NOT has_keyword THEN 'off_topic'
                ELSE 'ok' END AS verdict
        FROM worded LEFT JOIN looked_up USING (complaint_id)
    )"""

_VOCABULARY_CTES = f"""
    labelled AS ({LABELLED_TICKETS}),
    terms AS MATERIALIZED ({_ngrams_sql("labelled", "ticket_id", "issue_description")}),
    commonest AS (
        SELECT term, count(DISTINCT id) AS doc_count, count(*) AS total_count FROM terms
        GROUP BY term HAVING doc_count >= 2 ORDER BY total_count DESC, term LIMIT 5000
    ),
    vocabulary AS MATERIALIZED (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_count, total_count,
            ln((1 + (SELECT count(*) FROM labelled)) / (1 + doc_count)) + 1 AS idf
        FROM commonest
    )"""

NORMALIZE_ISSUE_TEXT = f"""
    SELECT ticket_id, {NORMALIZED_TEXT} AS clean_text,
        if(clean_text = '', 0, len(string_split(clean_text, ' ')))::INT AS word_count
    FROM ticket_history
"""

JUNK_COMPLAINTS = (
    f"WITH {JUNK_DETECTION_CTES} SELECT * EXCLUDE (submitted_at) FROM judged"
)

UNKNOWN_WORDS = f"""
    WITH {JUNK_DETECTION_CTES}
    SELECT word, count(*) AS occurrences, count(DISTINCT complaint_id) AS complaints,
        count(DISTINCT complaint_id) FILTER (verdict = 'ok') AS accepted_complaints
    FROM uses JOIN judged USING (complaint_id) ANTI JOIN english_words USING (word) GROUP BY word
"""

TFIDF_VOCABULARY = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"WITH {_VOCABULARY_CTES} SELECT id AS ticket_id, term, term_count, weight FROM ({normalized_tfidf_sql('terms')})"

VECTORIZE_COMPLAINTS = f"""
    WITH {_VOCABULARY_CTES}, asked AS ({_ngrams_sql(f"({DISTINCT_COMPLAINTS})", "complaint_id", "complaint_text")})
    SELECT id AS complaint_id, term, term_index, weight FROM ({normalized_tfidf_sql("asked")}) JOIN vocabulary USING (term)
"""

TOP_TERMS_BY_CATEGORY = f"""
    WITH {_VOCABULARY_CTES},
    sized AS (SELECT ticket_id AS id, category, count(*) OVER (PARTITION BY category) AS size FROM labelled),
    means AS (
        SELECT category, term, count(*) AS tickets, sum(weight) / size AS mean_weight
        FROM ({normalized_tfidf_sql("terms")}) JOIN sized USING (id) GROUP BY category, term, size
    )
    SELECT category,
        row_number() OVER (PARTITION BY category ORDER BY round(mean_weight, 9) DESC, term)::INT AS term_rank,
        term, tickets, mean_weight
    FROM means QUALIFY term_rank <= 10
"""
