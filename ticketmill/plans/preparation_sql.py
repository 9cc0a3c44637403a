"""DuckDB reference queries for the data preparation jobs."""

from collections.abc import Sequence

from ticketmill.plans.cleaning_sql import parsed_rows_ctes
from ticketmill.plans.sql_terms import LABELLED_TICKETS, join_fragments, finite
from ticketmill.plans.text_sql import NORMALIZED_TEXT, normalized_tfidf_sql
from ticketmill.schema import (
    CATEGORICAL_FIELDS,
    IDENTIFIER_FIELDS,
    NUMERIC_FIELDS,
    OUTCOME_FIELDS,
    TARGETS,
)

_INTAKE_CATEGORIES = [
    field for field in CATEGORICAL_FIELDS if field not in OUTCOME_FIELDS
]
INTAKE_NUMBERS = [field for field in NUMERIC_FIELDS if field not in OUTCOME_FIELDS]


def _unpivot_sql(
    source: str,
    fields: Sequence[str],
    value_template: str = "{0}",
    key: str = "ticket_id",
) -> str:
    """Build a query that unpivots `fields` into (ticket_id, place, column_name, level) rows.

    `value_template` is formatted with each field name to produce the `level` expression.
    """
    return join_fragments(
        fields,
        lambda field: f"""
            SELECT {key} AS ticket_id, {fields.index(field)} AS place, '{field}' AS column_name,
                {value_template.format(field)} AS level
            FROM {source}""",
        " UNION ALL ",
    )


def _imputed_count_expr(fields: Sequence[str], to_expr=str) -> str:
    return (
        join_fragments(fields, lambda field: f"({to_expr(field)} IS NULL)::INT", " + ")
        + " AS imputed_fields"
    )


def _impute_median(field: str) -> str:
    return f"coalesce({finite(field)}, median({finite(field)}) OVER ())"


def _scale_expr(field: str) -> str:
    z_score = f"({field} - avg({field}) OVER ()) / stddev_pop({field}) OVER ()"
    return f"if(min({field}) OVER () = max({field}) OVER (), 0, {z_score}) AS {field}"


def _impute_mode(field: str) -> str:
    mode = f"SELECT {field} FROM ticket_history WHERE {field} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({field}, ({mode})) AS {field}"


def _numeric_feature_sql(field: str) -> str:
    return f"SELECT ticket_id, 'number', '{field}', coalesce({_impute_median(field)}, 0) FROM labelled"


_FILL_MISSING_TEMPLATE = "coalesce({0}, 'missing')"
_DUMMY_CTES = f"""
    labelled AS ({LABELLED_TICKETS}),
    cells AS ({_unpivot_sql("labelled", _INTAKE_CATEGORIES)}),
    dummies AS (
        SELECT place, column_name, level, count(*) AS tickets FROM cells WHERE level IS NOT NULL
        GROUP BY place, column_name, level
        QUALIFY count(*) OVER (PARTITION BY column_name) < 100 AND level > min(level) OVER (PARTITION BY column_name)
    )"""

TRAINING_ROWS = f"SELECT * EXCLUDE ({', '.join((*OUTCOME_FIELDS, *IDENTIFIER_FIELDS))}) FROM ({LABELLED_TICKETS})"

LABEL_CODES = f"""
    WITH labelled AS ({LABELLED_TICKETS})
    SELECT column_name AS target, level AS label,
        (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS code,
        count(*) AS tickets, count(*) / (SELECT count(*) FROM labelled) AS ticket_share
    FROM ({_unpivot_sql("labelled", TARGETS)}) GROUP BY column_name, level
"""

IMPUTE_AND_SCALE_NUMBERS = f"""
    WITH filled AS (
        SELECT ticket_id, {_imputed_count_expr(NUMERIC_FIELDS, finite)}, {join_fragments(NUMERIC_FIELDS, lambda f: f"{_impute_median(f)} AS {f}")}
        FROM ticket_history
    )
    SELECT ticket_id, {join_fragments(NUMERIC_FIELDS, _scale_expr)}, imputed_fields FROM filled
"""

IMPUTE_CATEGORIES_BY_MODE = f"""
    SELECT ticket_id, {join_fragments(CATEGORICAL_FIELDS, _impute_mode)}, {_imputed_count_expr(CATEGORICAL_FIELDS)} FROM ticket_history
"""

ONE_HOT_NEW_TICKETS = f"""
    WITH {parsed_rows_ctes()},
    levels AS (
        SELECT place, level, (row_number() OVER (ORDER BY place, level) - 1)::INT AS level_index
        FROM ({_unpivot_sql("ticket_history", CATEGORICAL_FIELDS, _FILL_MISSING_TEMPLATE)}) GROUP BY place, level
    )
    SELECT ticket_id, (SELECT count(*) FROM levels)::INT AS width,
        coalesce(list(level_index ORDER BY level_index) FILTER (level_index IS NOT NULL), []) AS hot_indices,
        (count(*) - count(level_index))::INT AS unseen_fields
    FROM ({_unpivot_sql("kept", CATEGORICAL_FIELDS, _FILL_MISSING_TEMPLATE.format("v_{0}"), "v_ticket_id")})
    LEFT JOIN levels USING (place, level) GROUP BY ticket_id
"""

DUMMY_COLUMNS = f"""
    WITH {_DUMMY_CTES}
    SELECT column_name, level, (row_number() OVER (ORDER BY place, level) - 1)::INT AS dummy_index, tickets FROM dummies
"""

COMPARISON_FEATURES = f"""
    WITH {_DUMMY_CTES},
    words AS MATERIALIZED (
        SELECT * FROM (SELECT ticket_id AS id, unnest(string_split({NORMALIZED_TEXT}, ' ')) AS term FROM labelled)
        WHERE length(term) >= 2
    ),
    vocabulary AS (
        SELECT term, ln((1 + (SELECT count(*) FROM labelled)) / (1 + count(DISTINCT id))) + 1 AS idf
        FROM words GROUP BY term ORDER BY count(*) DESC, term LIMIT 3000
    ),
    features(ticket_id, block, feature, value) AS (
        SELECT id, 'text', term, weight FROM ({normalized_tfidf_sql("words")})
        UNION ALL
        SELECT ticket_id, 'dummy', column_name || '=' || level, 1 FROM cells JOIN dummies USING (column_name, level)
        UNION ALL {join_fragments(INTAKE_NUMBERS, _numeric_feature_sql, " UNION ALL ")}
    )
    SELECT * FROM features WHERE value <> 0
"""
