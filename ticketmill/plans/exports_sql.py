"""DuckDB SQL equivalents of the CSV jobs, run against the archived records."""

from ticketmill.plans.cleaning_sql import CLEANED_CTE, fences_ctes, parsed_rows_ctes
from ticketmill.plans.sql_terms import join_fragments, present, quote_literals
from ticketmill.rules import CHUNK_ROWS
from ticketmill.schema import TICKET_FIELDS


def _field_by_header(field: str) -> str:
    return present(f"fields[list_position(names, '{field}')]") + f" AS {field}"


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_RECORDS_CTES = rf"""
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY record_id) AS place,
            if(place = 1, regexp_replace(record_text, '^\x{{FEFF}}', ''), record_text) || ',' AS terminated
        FROM ticket_csv_records WHERE record_text <> ''
    ),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(terminated, '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN list_transform(
            regexp_extract_all(terminated, '({_CSV_FIELD_PATTERN}),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
        FROM numbered
    ),
    headers AS (SELECT file_name, coalesce(fields, []) AS names FROM split WHERE place = 1),
    judged AS (
        SELECT *, CASE WHEN NOT list_contains(names, 'ticket_id') THEN 'no_key' WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
        FROM split JOIN headers USING (file_name) WHERE place > 1
    ),
    accepted AS (
        SELECT row_number() OVER (ORDER BY file_name, record_id) AS row_no, file_name,
            {join_fragments(TICKET_FIELDS, _field_by_header)}
        FROM judged WHERE reason IS NULL
    )"""

INGEST_CSV_EXPORTS = f"WITH {_RECORDS_CTES} SELECT * EXCLUDE (row_no) FROM accepted"

CSV_QUARANTINE = f"WITH {_RECORDS_CTES} SELECT file_name, record_text, reason FROM judged WHERE reason IS NOT NULL"

CLEAN_CSV_EXPORTS = f"""
    WITH {_RECORDS_CTES}, {parsed_rows_ctes("accepted")}, {fences_ctes("kept")}, {CLEANED_CTE} SELECT * FROM cleaned
"""

CSV_FILE_CHECKS = f"""
    WITH {_RECORDS_CTES},
    sizes AS (
        SELECT file_name, greatest(count(*) FILTER (record_text <> '') - 1, 0) AS data_records
        FROM ticket_csv_records GROUP BY file_name
    ),
    described AS (
        SELECT *, coalesce(names, []) AS found, [{quote_literals(TICKET_FIELDS)}] AS wanted
        FROM sizes LEFT JOIN headers USING (file_name)
    )
    SELECT file_name,
        CASE WHEN names IS NULL THEN 'empty' WHEN NOT list_contains(names, 'ticket_id') THEN 'no_key'
            WHEN data_records = 0 THEN 'no_rows' ELSE 'ok' END AS verdict,
        len(found)::INT AS header_columns, data_records,
        list_filter(wanted, lambda name: NOT list_contains(found, name)) AS absent_columns,
        list_filter(found, lambda name: NOT list_contains(wanted, name)) AS unknown_columns
    FROM described
"""

RECONCILE_CSV_RUN = f"""
    WITH {_RECORDS_CTES}, {parsed_rows_ctes("accepted")},
    taken AS (
        SELECT file_name, count(*) AS rows_in, count(*) FILTER (row_no IN (SELECT row_no FROM kept)) AS rows_out
        FROM accepted GROUP BY file_name
    )
    SELECT file_name, header_columns AS total_columns, data_records,
        data_records - coalesce(rows_in, 0) AS corrupt_rows, coalesce(rows_in, 0) AS rows_read,
        ceil(rows_read / {CHUNK_ROWS})::BIGINT AS chunks, coalesce(rows_in - rows_out, 0) AS rows_removed,
        coalesce(rows_out, 0) AS rows_retained
    FROM ({CSV_FILE_CHECKS}) LEFT JOIN taken USING (file_name)
"""
