"""Data quality report for a cleaning run."""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

from ticketmill.operators.values import VALUE_RULES
from ticketmill.rules import CHUNK_ROWS
from ticketmill.schema import KEY, NUMERIC_FIELDS

ALL_COLUMNS = "*"
COUNTER_SCHEMA = "metric string, column_name string, value bigint"
TOP_MISSING_COUNT = 8


@dataclass(frozen=True)
class QualityReport:
    """Metrics for one run. `missing` covers all rows; `faults` counts violations in retained rows by (rule, field)."""

    rows_read: int
    valid_ids: int
    rows_retained: int
    missing: dict[str, int]
    faults: Counter[tuple[str, str]]
    records_quarantined: int | None = None

    def counters(self) -> list[tuple[str, str, int]]:
        """Return all counters as (metric, column, value) tuples, including zero counts."""

        def count_violations(rule: str) -> int:
            return sum(self.faults[rule, field] for field in VALUE_RULES[rule])

        overall_metrics = {
            "records_quarantined": self.records_quarantined,
            "rows_read": self.rows_read,
            "null_ids": self.missing[KEY],
            "invalid_ids": self.rows_read - self.valid_ids - self.missing[KEY],
            "duplicates_removed": self.valid_ids - self.rows_retained,
            "rows_removed": self.rows_read - self.rows_retained,
            "rows_retained": self.rows_retained,
            "emails_validated": self.rows_retained,
            "invalid_emails": count_violations("invalid_email"),
            "invalid_dates": count_violations("bad_date")
            + count_violations("reversed_dates"),
            "dates_corrected": count_violations("reversed_dates"),
        }
        column_metric_rules = {
            "type_mismatches": "type_mismatch",
            "outliers_clipped": "outlier",
            "invalid_categories": "invalid_category",
            "booleans_standardized": "boolean_recoded",
        }
        fields_by_rule = VALUE_RULES | {"outlier": NUMERIC_FIELDS}
        return [
            *[
                (metric, ALL_COLUMNS, value)
                for metric, value in overall_metrics.items()
                if value is not None
            ],
            *[
                ("missing_values", field, value)
                for field, value in self.missing.items()
            ],
            *[
                (metric, field, self.faults[rule, field])
                for metric, rule in column_metric_rules.items()
                for field in fields_by_rule[rule]
            ],
        ]

    def render(self) -> str:
        """Render the missing rate, retention and input size as text, then each metric with its top columns by count."""
        total_cells = self.rows_read * len(self.missing)
        lines = [
            (
                "Missing cells",
                _format_percentage(sum(self.missing.values()), total_cells, 3),
            ),
            ("Retention", _format_percentage(self.rows_retained, self.rows_read, 2)),
            ("Columns", f"{len(self.missing)}"),
            (
                f"Chunks of {CHUNK_ROWS:,} rows",
                f"{math.ceil(self.rows_read / CHUNK_ROWS):,}",
            ),
        ]
        for metric, rows in groupby(self.counters(), key=lambda counter: counter[0]):
            column_counts = Counter({column: value for _, column, value in rows})
            lines.append(
                (metric.replace("_", " ").capitalize(), f"{column_counts.total():,}")
            )
            lines += [
                (f"    {column}", f"{value:,}")
                for column, value in column_counts.most_common(TOP_MISSING_COUNT)
                if value and column != ALL_COLUMNS
            ]
        return render_section("Ticket data quality", lines)


def render_section(title: str, lines: list[tuple[str, str]]) -> str:
    """Format (name, value) pairs as two aligned columns under a title."""
    return f"{title}\n\n" + "".join(f"{name:<36}{value:>18}\n" for name, value in lines)


def _format_percentage(numerator: int, denominator: int, decimals: int) -> str:
    return (
        f"{float(round(Fraction(100 * numerator, denominator), decimals))}%"
        if denominator
        else "n/a"
    )
