"""Ticket cleaning and deduplication, with data quality metrics and an audit trail of changes."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from ticketmill.functions.literals import matching_condition_names
from ticketmill.functions.numbers import clip
from ticketmill.functions.parsing import is_missing
from ticketmill.operators.identity import (
    PARSED_ID,
    deduplicate_by_id,
    classify_rows_by_id,
    with_parsed_id,
)
from ticketmill.operators.outliers import Bounds, fit_bounds, is_outlier
from ticketmill.operators.report import QualityReport
from ticketmill.operators.values import (
    VALUE_RULES,
    breaks,
    cleaned,
    parsed,
    with_parsed_values,
)
from ticketmill.rules import CHUNK_ROWS
from ticketmill.schema import KEY, NUMERIC_FIELDS, TICKET_FIELDS
from ticketmill.workspace import checkpoint, concurrently


def cleaned_columns(bounds: Mapping[str, Bounds]) -> list[Column]:
    """Return expressions that clean and clip all ticket fields in the output of `with_parsed_values`."""
    return [
        (
            clip(cleaned(field), *bounds[field]) if field in bounds else cleaned(field)
        ).alias(field)
        for field in TICKET_FIELDS
    ]


def select_deduplicated_values(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate tickets and select the ID and cleaned `fields`, without clipping. No other fields are read."""
    return with_parsed_values(deduplicate_by_id(raw_df), fields).select(
        *[cleaned(field).alias(field) for field in (KEY, *fields)]
    )


def reconcile_file_counts(
    file_checks: DataFrame,
    accepted: DataFrame,
    quarantine: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Count the corrupt, read, removed and retained records for each checked export file."""
    file_counts = file_checks.selectExpr(
        "file_name", "header_columns AS total_columns", "data_records"
    )
    dfs_by_metric = {
        "corrupt_rows": quarantine,
        "rows_read": accepted,
        "rows_retained": deduplicate_by_id(accepted, order_by),
    }
    for metric, df in dfs_by_metric.items():
        file_counts = file_counts.join(
            df.groupBy("file_name").agg(F.count("*").alias(metric)), "file_name", "left"
        )
    return file_counts.fillna(0).selectExpr(
        "* EXCEPT (rows_retained)",
        f"ceil(rows_read / {CHUNK_ROWS}) AS chunks",
        "rows_read - rows_retained AS rows_removed",
        "rows_retained",
    )


class CleaningRun:
    """A cleaning run over one raw table, using the `order_by` columns to order rows for deduplication.

    Outlier bounds and metrics come from a narrow checkpoint of numeric fields and rule violations. The long
    text fields are therefore shuffled only once, when computing `tickets`, and never cached.
    """

    def __init__(self, raw_df: DataFrame, order_by: Sequence[str] = ("row_no",)):
        self._raw = raw_df
        self._kept = with_parsed_values(
            deduplicate_by_id(raw_df, order_by), TICKET_FIELDS[1:]
        )

    @cached_property
    def _value_faults(self) -> dict[tuple[str, str], Column]:
        return {
            (rule, field): breaks(rule, field)
            for rule, fields in VALUE_RULES.items()
            for field in fields
        }

    @cached_property
    def _ledger(self) -> DataFrame:
        violations = matching_condition_names(
            {
                f"{rule}:{field}": is_violated
                for (rule, field), is_violated in self._value_faults.items()
            }
        )
        numeric_cols = [parsed(field).alias(field) for field in NUMERIC_FIELDS]
        return checkpoint(self._kept.select(*numeric_cols, violations.alias("faults")))

    @cached_property
    def bounds(self) -> dict[str, Bounds]:
        """Clipping bounds, fitted on all deduplicated rows."""
        return fit_bounds(self._ledger)

    def tickets(self) -> DataFrame:
        """Return the cleaned tickets."""
        return self._kept.select(cleaned_columns(self.bounds))

    def report(self) -> QualityReport:
        """Build a data quality report of rows read, rows removed and values repaired.

        Counts use aggregations because accumulators would double-count when a stage is retried.
        """
        present_fields = [
            field for field in TICKET_FIELDS if field in self._raw.columns
        ]
        totals = with_parsed_id(self._raw).agg(
            F.count("*"),
            F.count(PARSED_ID),
            *[count_if(is_missing(name)) for name in present_fields],
        )
        (rows_read, valid_ids, *missing_counts), violation_counts = concurrently(
            totals.sparkSession, totals.first, self._count_faults
        )
        return QualityReport(
            rows_read=rows_read,
            valid_ids=valid_ids,
            rows_retained=violation_counts.pop(("kept", "*"), 0),
            missing=dict.fromkeys(TICKET_FIELDS, rows_read)
            | dict(zip(present_fields, missing_counts, strict=True)),
            faults=violation_counts,
        )

    def _count_faults(self) -> Counter[tuple[str, str]]:
        outlier_conditions = {
            f"outlier:{field}": is_outlier(col(field), self.bounds[field])
            for field in NUMERIC_FIELDS
        }
        events = concat(
            array(lit("kept:*")), "faults", matching_condition_names(outlier_conditions)
        )
        event_counts = (
            self._ledger.select(explode(events).alias("event"))
            .groupBy("event")
            .count()
            .collect()
        )
        return Counter(
            {tuple(event.split(":")): count for event, count in event_counts}
        )

    def violations(self) -> DataFrame:
        """Return one audit record per removed row and per repaired value, with its `row_no` and raw value."""
        outlier_conditions = {
            ("outlier", field): is_outlier(parsed(field), self.bounds[field])
            for field in NUMERIC_FIELDS
        }
        entries = [
            when(
                is_violated,
                expr(
                    f"struct('{field}' AS field, '{rule}' AS rule, {field} AS raw_value)"
                ),
            )
            for (rule, field), is_violated in (
                self._value_faults | outlier_conditions
            ).items()
        ]
        repaired = (
            self._kept.select("row_no", explode(array(*entries)).alias("entry"))
            .where(isnotnull("entry"))
            .select("row_no", "entry.*")
        )
        removed = (
            classify_rows_by_id(self._raw)
            .where("verdict != 'kept'")
            .selectExpr(
                "row_no", f"'{KEY}' AS field", "verdict AS rule", "raw_id AS raw_value"
            )
        )
        return removed.unionByName(repaired)
