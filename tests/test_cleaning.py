"""Tests for cleaning and profiling behaviour not covered by the reference SQL: chunking, approximations and errors."""

import math
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_matches_sql, run_sql, read_table_rows
from ticketmill.errors import SchemaError
from ticketmill.operators.cleaning import CleaningRun
from ticketmill.operators.report import QualityReport
from ticketmill.plans import audits, cleaning, cleaning_sql
from ticketmill.rules import CHUNK_ROWS, MISSING_MARKERS
from ticketmill.schema import NUMERIC_FIELDS, TICKET_FIELDS


def test_missing_key_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="lacks ticket_id"):
        CleaningRun(spark.range(1).toDF("row_no"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            cleaning.chunk_progress, cleaning_sql.CHUNK_PROGRESS, id="progress"
        ),
        pytest.param(
            cleaning.clip_outliers_by_chunk,
            cleaning_sql.CLIP_OUTLIERS_BY_CHUNK,
            id="clipping",
        ),
    ],
)
def test_many_small_chunks_match_sql(spark, awkward_dir, as_if_large, job, statement):
    assert_matches_sql(
        job(spark, awkward_dir, 70),
        statement.replace(f"// {CHUNK_ROWS}", "// 70"),
        awkward_dir,
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, mixed_dir):
    statement = f"""
        WITH {cleaning_sql.CLEANING_CTES} SELECT column_name, list(x ORDER BY x) FROM numbers WHERE x IS NOT NULL GROUP BY 1
    """
    values_by_column = dict(run_sql(statement, mixed_dir)[1])
    fences = cleaning.outlier_fences_approx(spark, mixed_dir).collect()
    assert sorted(row.column_name for row in fences) == sorted(NUMERIC_FIELDS)
    for row in fences:
        values = values_by_column[row.column_name]
        assert row.n == len(values) and row.lower_bound <= row.upper_bound
        for estimate, probability in ((row.q1, 0.25), (row.q3, 0.75)):
            rank = probability * (row.n - 1)
            tolerance = row.n / 1000 + 1
            assert (
                values[math.floor(rank - tolerance)]
                <= estimate
                <= values[math.ceil(rank + tolerance)]
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_values = defaultdict(list)
    for row in read_table_rows(data_dir, "tickets_raw"):
        for field in TICKET_FIELDS:
            for period in ("all", f"{row['received_at']:%Y-%m}"):
                exact_values[field, period] += (
                    [] if row[field] in (None, *MISSING_MARKERS) else [row[field]]
                )
    estimates = audits.column_profile_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact_values)
    for field, period, non_missing_count, estimate in estimates:
        assert non_missing_count == len(exact_values[field, period]) and bool(
            estimate
        ) == bool(non_missing_count)
        assert estimate == pytest.approx(
            len(set(exact_values[field, period])), rel=0.05, abs=2
        )


def test_report_lists_columns_with_most_missing_values_first():
    missing_counts = dict.fromkeys(TICKET_FIELDS, 0) | {"region": 1, "browser": 2}
    report = QualityReport(
        8,
        7,
        5,
        missing_counts,
        Counter({("reversed_dates", "ticket_resolved_date"): 3}),
    )
    lines = [" ".join(line.split()) for line in report.render().splitlines()]
    assert {
        "Missing cells 1.25%",
        "Retention 62.5%",
        "Duplicates removed 2",
        "Dates corrected 3",
    } <= set(lines)
    assert lines[lines.index("Missing values 3") + 1 :][:3] == [
        "browser 2",
        "region 1",
        "Type mismatches 0",
    ]
