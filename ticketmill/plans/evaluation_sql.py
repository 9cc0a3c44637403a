"""DuckDB SQL equivalents of the evaluation jobs."""

from ticketmill.plans.evaluation import DEFAULT_EXPERIMENT, SEGMENT_COLUMNS
from ticketmill.plans.sql_terms import join_fragments, label_nulls


def _class_metrics_ctes(group_by: str = "model_name, target") -> str:
    """Build the CTEs `entries` and `classes`.

    `entries` holds the latest prediction per group and ticket, excluding those with a null label or prediction.
    `classes` holds the per-class metrics.
    """
    return f"""
        latest AS (
            SELECT * FROM (SELECT *, logged_at::DATE AS run_day FROM prediction_log)
            QUALIFY row_number() OVER (PARTITION BY {group_by}, ticket_id ORDER BY logged_at DESC, entry_id DESC) = 1
        ),
        entries AS (SELECT * FROM latest WHERE label IS NOT NULL AND prediction IS NOT NULL),
        classes AS (
            SELECT {group_by}, class, count(*) FILTER (label = class) AS support,
                count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (label = prediction) AS correct,
                correct / greatest(predicted, 1) AS exactness, correct / greatest(support, 1) AS recall,
                2 * correct / (support + predicted) AS f1
            FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM entries) GROUP BY {group_by}, class
        )"""


def _segment_metrics_sql(dimension: str) -> str:
    return f"""
        SELECT model_name, target, '{dimension}' AS dimension, {label_nulls(dimension)} AS segment, count(*) AS tickets,
            count(*) FILTER (label = prediction) AS correct, correct / tickets AS accuracy
        FROM entries LEFT JOIN ticket_history USING (ticket_id) GROUP BY model_name, target, segment"""


CLASSIFICATION_REPORT = f"""
    WITH {_class_metrics_ctes()}
    SELECT model_name, target, 'class' AS row_kind, class AS label, exactness AS "precision", recall, f1, support
    FROM classes
    UNION ALL
    SELECT model_name, target, 'macro', '*', avg(exactness), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model_name, target
    UNION ALL
    SELECT model_name, target, 'weighted', '*', weighted_avg(exactness, support), weighted_avg(recall, support),
        weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes GROUP BY model_name, target
"""

CONFUSION_MATRIX = f"""
    WITH {_class_metrics_ctes()}
    SELECT model_name, target, label, prediction, count(*) AS tickets,
        count(*) / sum(count(*)) OVER (PARTITION BY model_name, target, label) AS label_share,
        label = prediction AS is_correct
    FROM entries GROUP BY model_name, target, label, prediction
"""

MODEL_LEADERBOARD = f"""
    WITH {_class_metrics_ctes()}
    SELECT target, model_name, sum(support)::BIGINT AS tickets, sum(correct) / tickets AS accuracy,
        max(support) / tickets AS baseline_accuracy, avg(f1) AS macro_f1,
        row_number() OVER (PARTITION BY target ORDER BY round(avg(f1), 9) DESC, model_name)::INT AS model_rank
    FROM classes GROUP BY target, model_name
"""

MODEL_SCORES_BY_SEGMENT = f"""
    WITH {_class_metrics_ctes()},
    overall AS (SELECT model_name, target, avg((label = prediction)::INT) AS overall_accuracy FROM entries GROUP BY ALL)
    SELECT * FROM ({join_fragments(SEGMENT_COLUMNS, _segment_metrics_sql, " UNION ALL ")}) JOIN overall USING (model_name, target)
"""

RECORD_RUN_METRICS = f"""
    WITH {_class_metrics_ctes("model_name, target, run_day")}
    UNPIVOT (
        SELECT '{DEFAULT_EXPERIMENT}' AS experiment, model_name, target, run_day, sum(support)::DOUBLE AS tickets,
            sum(correct) / sum(support) AS accuracy, avg(f1) AS macro_f1
        FROM classes GROUP BY model_name, target, run_day
    ) ON tickets, accuracy, macro_f1 INTO NAME metric VALUE value
"""
