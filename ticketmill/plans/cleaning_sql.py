"""DuckDB SQL equivalents of the cleaning jobs.

In the `parsed` CTE, `t_<field>` is a field's trimmed text and `v_<field>` is its parsed value.
"""

from ticketmill import rules
from ticketmill.plans.sql_terms import (
    join_fragments,
    missing,
    field_names_where,
    parsed_value_expr,
    present,
    quote_literals,
    text,
)
from ticketmill.schema import (
    CREATED,
    DATE_FIELDS,
    EMAIL,
    FLAG_FIELDS,
    NUMERIC_FIELDS,
    RESOLVED,
    TICKET_FIELDS,
)

DATES_REVERSED = f"coalesce(v_{RESOLVED} < v_{CREATED}, false)"
RANGE_VALUES = join_fragments(
    rules.NUMBER_RANGES.items(),
    lambda rule: f"('{rule[0]}', {rule[1][0]}, {rule[1][1]})",
)


def unparsable(field: str) -> str:
    """Return a SQL predicate that is true when a field is present but fails to parse."""
    return f"(t_{field} IS NOT NULL AND v_{field} IS NULL)"


def _is_recoded(field: str) -> str:
    return f"coalesce(lower(t_{field}) NOT IN ('yes', 'no'), false)"


def _unknown(field: str) -> str:
    return f"coalesce(lower(t_{field}) NOT IN ({quote_literals(rules.get_spelling_map(field))}), false)"


def parsed_rows_ctes(source: str = "tickets_raw") -> str:
    """Build the CTEs `parsed` (all raw rows) and `kept` (the first row for each valid ticket ID)."""
    return f"""
        texts AS MATERIALIZED (SELECT *, {join_fragments(TICKET_FIELDS, lambda f: f"{text(f)} AS t_{f}")} FROM {source}),
        parsed AS MATERIALIZED (SELECT *, {join_fragments(TICKET_FIELDS, lambda f: f"{parsed_value_expr(f)} AS v_{f}")} FROM texts),
        kept AS (
            SELECT * FROM parsed WHERE v_ticket_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY v_ticket_id ORDER BY row_no) = 1
        )"""


def fences_ctes(source: str, value_template: str = "v_{0}") -> str:
    """Build the CTEs `numbers` (unpivoted numeric fields) and `fences` (their IQR clipping bounds).

    `value_template` is formatted with each field name to produce its SQL expression.
    """
    unpivot_sql = join_fragments(
        NUMERIC_FIELDS,
        lambda f: f"SELECT '{f}' AS column_name, {value_template.format(f)} AS x FROM {source}",
        " UNION ALL ",
    )
    return f"""
        numbers AS ({unpivot_sql}),
        quartiles AS (
            SELECT column_name, low, high, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
                greatest(q1 - 1.5 * (q3 - q1), low) AS one_end, least(q3 + 1.5 * (q3 - q1), high) AS other_end
            FROM (VALUES {RANGE_VALUES}) ranges(column_name, low, high) LEFT JOIN numbers USING (column_name)
            GROUP BY column_name, low, high
        ),
        fences AS MATERIALIZED (
            SELECT *, if(n > 0, least(one_end, other_end), NULL) AS lower_bound,
                if(n > 0, greatest(one_end, other_end), NULL) AS upper_bound
            FROM quartiles
        )"""


def _bound_expr(field: str, side: str) -> str:
    fallback = {"lower": "low", "upper": "high"}[side]
    return f"(SELECT coalesce({side}_bound, {fallback}) FROM fences WHERE column_name = '{field}')"


def _cleaned_expr(field: str) -> str:
    if field in NUMERIC_FIELDS:
        clipped = f"least(greatest(v_{field}, {_bound_expr(field, 'lower')}), {_bound_expr(field, 'upper')})"
        return f"if(v_{field} IS NULL, NULL, {clipped}) AS {field}"
    return (
        f"if({DATES_REVERSED}, NULL, v_{field}) AS {field}"
        if field == RESOLVED
        else f"v_{field} AS {field}"
    )


def _is_outlier(field: str) -> str:
    return f"v_{field} < {_bound_expr(field, 'lower')} - 1e-9 OR v_{field} > {_bound_expr(field, 'upper')} + 1e-9"


def _parsed_columns(fields) -> str:
    return join_fragments(fields, lambda field: f"v_{field} AS {field}")


def _violations_sql(rule: str, fields, condition) -> str:
    return join_fragments(
        fields,
        lambda f: f"SELECT row_no, '{f}', '{rule}', {f} FROM kept WHERE {condition(f)}",
        " UNION ALL ",
    )


def _field_violation_counts_sql(metric: str, rule: str, fields) -> str:
    return join_fragments(
        fields,
        lambda f: f"SELECT '{metric}', '{f}', count(*) FROM violations WHERE rule = '{rule}' AND field = '{f}'",
        " UNION ALL ",
    )


def _missing_count_sql(field: str) -> str:
    return f"SELECT 'missing_values', '{field}', count(*) FROM tickets_raw WHERE {missing(field)}"


def _total_violations_sql(metric: str, *rule_names: str) -> str:
    return f"SELECT '{metric}', '*', count(*) FROM violations WHERE rule IN ({quote_literals(rule_names)})"


def _chunk_clip_expr(field: str) -> str:
    low, high = rules.NUMBER_RANGES[field]
    q1, q3 = (
        f"quantile_cont(v_{field}, {quantile}) OVER (PARTITION BY chunk_no)"
        for quantile in (0.25, 0.75)
    )
    bounds = f"greatest({q1} - 1.5 * ({q3} - {q1}), {low}), least({q3} + 1.5 * ({q3} - {q1}), {high})"
    return f"if(v_{field} IS NULL, NULL, list_median([v_{field}, {bounds}])) AS {field}"


CLEANED_CTE = (
    f"cleaned AS (SELECT {join_fragments(TICKET_FIELDS, _cleaned_expr)} FROM kept)"
)
CLEANING_CTES = f"{parsed_rows_ctes()}, {fences_ctes('kept')}, {CLEANED_CTE}"

_ID_STATUS_CTE = """
    verdicts AS (
        SELECT row_no, ticket_id AS raw_id, v_ticket_id AS id,
            if(id IS NULL, NULL, min(row_no) OVER (PARTITION BY v_ticket_id)) AS kept_row_no,
            CASE WHEN t_ticket_id IS NULL THEN 'null_id' WHEN id IS NULL THEN 'invalid_id'
                WHEN row_no = kept_row_no THEN 'kept' ELSE 'duplicate' END AS verdict
        FROM parsed
    )"""
_VIOLATIONS_CTE = f"""
    violations(row_no, field, rule, raw_value) AS MATERIALIZED (
        SELECT row_no, 'ticket_id', verdict, raw_id FROM verdicts WHERE verdict <> 'kept'
        UNION ALL {_violations_sql("type_mismatch", NUMERIC_FIELDS, unparsable)}
        UNION ALL {_violations_sql("outlier", NUMERIC_FIELDS, _is_outlier)}
        UNION ALL {_violations_sql("bad_date", DATE_FIELDS, unparsable)}
        UNION ALL {_violations_sql("reversed_dates", [RESOLVED], lambda _: DATES_REVERSED)}
        UNION ALL {_violations_sql("invalid_email", [EMAIL], lambda f: f"v_{f} IS NULL")}
        UNION ALL {_violations_sql("boolean_recoded", FLAG_FIELDS, _is_recoded)}
        UNION ALL {_violations_sql("invalid_category", rules.STANDARDIZED_FIELDS, _unknown)}
    )"""
_CHUNKS_CTE = f"""
    chunks AS (
        SELECT row_no, (row_number() OVER (ORDER BY row_no) - 1) // {rules.CHUNK_ROWS} + 1 AS chunk_no
        FROM tickets_raw
    )"""

CLEAN_TICKETS = f"WITH {CLEANING_CTES} SELECT * FROM cleaned"

RULE_VIOLATIONS = f"WITH {CLEANING_CTES}, {_ID_STATUS_CTE}, {_VIOLATIONS_CTE} SELECT * FROM violations"

QUALITY_REPORT = f"""
    WITH {CLEANING_CTES}, {_ID_STATUS_CTE}, {_VIOLATIONS_CTE}
    SELECT 'rows_read' AS metric, '*' AS column_name, count(*) AS value FROM tickets_raw
    UNION ALL SELECT 'rows_retained', '*', count(*) FROM kept
    UNION ALL SELECT 'emails_validated', '*', count(*) FROM kept
    UNION ALL {_total_violations_sql("null_ids", "null_id")}
    UNION ALL {_total_violations_sql("invalid_ids", "invalid_id")}
    UNION ALL {_total_violations_sql("duplicates_removed", "duplicate")}
    UNION ALL {_total_violations_sql("rows_removed", "null_id", "invalid_id", "duplicate")}
    UNION ALL {_total_violations_sql("invalid_emails", "invalid_email")}
    UNION ALL {_total_violations_sql("invalid_dates", "bad_date", "reversed_dates")}
    UNION ALL {_total_violations_sql("dates_corrected", "reversed_dates")}
    UNION ALL {_field_violation_counts_sql("type_mismatches", "type_mismatch", NUMERIC_FIELDS)}
    UNION ALL {_field_violation_counts_sql("outliers_clipped", "outlier", NUMERIC_FIELDS)}
    UNION ALL {_field_violation_counts_sql("invalid_categories", "invalid_category", rules.STANDARDIZED_FIELDS)}
    UNION ALL {_field_violation_counts_sql("booleans_standardized", "boolean_recoded", FLAG_FIELDS)}
    UNION ALL {join_fragments(TICKET_FIELDS, _missing_count_sql, " UNION ALL ")}
"""

TICKET_ID_VERDICTS = f"""
    WITH {parsed_rows_ctes()}, {_ID_STATUS_CTE} SELECT row_no, verdict, id AS ticket_id, kept_row_no FROM verdicts
"""

DUPLICATE_ID_CONFLICTS = f"""
    WITH {parsed_rows_ctes()}
    SELECT v_ticket_id AS ticket_id, count(*) AS copies, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
        count(DISTINCT [{join_fragments(TICKET_FIELDS[1:], present)}]) AS versions,
        {field_names_where(TICKET_FIELDS[1:], lambda f: f"count(DISTINCT [{present(f)}]) > 1")} AS differing_fields
    FROM parsed WHERE v_ticket_id IS NOT NULL GROUP BY v_ticket_id HAVING count(*) > 1
"""

DROP_IDENTICAL_ROWS = f"""
    SELECT min(row_no) AS row_no, count(*) AS copies, {", ".join(TICKET_FIELDS)}
    FROM (SELECT row_no, {join_fragments(TICKET_FIELDS, lambda f: f"{present(f)} AS {f}")} FROM tickets_raw)
    GROUP BY ALL
"""

CHUNK_PROGRESS = f"""
    WITH {parsed_rows_ctes()}, {_ID_STATUS_CTE}, {_CHUNKS_CTE}
    SELECT own.chunk_no, min(own.row_no) AS first_row_no, max(own.row_no) AS last_row_no, count(*) AS rows_read,
        count(*) FILTER (id IS NULL) AS bad_ids,
        count(*) FILTER (verdict = 'duplicate' AND own.chunk_no = original.chunk_no) AS repeats_within,
        count(*) FILTER (verdict = 'duplicate' AND own.chunk_no > original.chunk_no) AS repeats_earlier,
        count(*) FILTER (verdict = 'kept') AS rows_retained,
        (sum(rows_retained) OVER (ORDER BY own.chunk_no))::BIGINT AS retained_so_far
    FROM verdicts JOIN chunks own USING (row_no) LEFT JOIN chunks original ON original.row_no = kept_row_no
    GROUP BY own.chunk_no
"""

COERCE_NUMBERS = f"""
    WITH {parsed_rows_ctes()}
    SELECT row_no, {_parsed_columns(NUMERIC_FIELDS)}, {field_names_where(NUMERIC_FIELDS, unparsable)} AS mismatched_fields FROM parsed
"""

REPAIR_DATES = f"""
    WITH {parsed_rows_ctes()}
    SELECT row_no, {join_fragments(DATE_FIELDS, _cleaned_expr)},
        {unparsable(CREATED)}::INT + {unparsable(RESOLVED)}::INT AS unparsable_dates, {DATES_REVERSED} AS corrected
    FROM parsed
"""

VALIDATE_EMAILS = f"""
    WITH {parsed_rows_ctes()}
    SELECT row_no, {_parsed_columns([EMAIL])},
        CASE WHEN t_{EMAIL} IS NULL THEN 'missing' WHEN v_{EMAIL} IS NULL THEN 'malformed' ELSE 'valid' END AS verdict
    FROM parsed
"""

STANDARDIZE_FLAGS = f"""
    WITH {parsed_rows_ctes()}
    SELECT row_no, {_parsed_columns(FLAG_FIELDS)}, {join_fragments(FLAG_FIELDS, lambda f: f"{_is_recoded(f)} AS {f}_recoded")} FROM parsed
"""

STANDARDIZE_CATEGORIES = f"""
    WITH {parsed_rows_ctes()}
    SELECT row_no, {_parsed_columns(rules.STANDARDIZED_FIELDS)},
        {field_names_where(rules.STANDARDIZED_FIELDS, _unknown)} AS invalid_fields
    FROM parsed
"""

OUTLIER_FENCES = f"""
    WITH {CLEANING_CTES}
    SELECT column_name, n, q1, q3, lower_bound, upper_bound,
        count(*) FILTER (x < lower_bound - 1e-9) AS below, count(*) FILTER (x > upper_bound + 1e-9) AS above
    FROM fences LEFT JOIN numbers USING (column_name) GROUP BY ALL
"""

CLIP_OUTLIERS_BY_CHUNK = f"""
    WITH {parsed_rows_ctes()}, {_CHUNKS_CTE}
    SELECT v_ticket_id AS ticket_id, chunk_no, {join_fragments(NUMERIC_FIELDS, _chunk_clip_expr)}
    FROM kept JOIN chunks USING (row_no)
"""
