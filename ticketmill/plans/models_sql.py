"""DuckDB SQL equivalent of k-NN priority imputation, using a brute-force pairwise search.

This is the only model job with an exact result.
"""

from ticketmill.plans.preparation_sql import INTAKE_NUMBERS
from ticketmill.plans.sql_terms import join_fragments

_DISTANCE = join_fragments(
    INTAKE_NUMBERS, lambda field: f"(asking.{field} - voter.{field}) ^ 2", " + "
)

KNN_FILL_PRIORITY = f"""
    WITH measured AS (SELECT * FROM ticket_history WHERE {join_fragments(INTAKE_NUMBERS, "isfinite({})".format, " AND ")}),
    ballots AS (
        SELECT asking.ticket_id, voter.ticket_id AS voter_id, voter.priority,
            row_number() OVER (PARTITION BY asking.ticket_id ORDER BY {_DISTANCE}, voter.ticket_id) AS place
        FROM measured asking JOIN measured voter ON asking.priority IS NULL AND voter.priority IS NOT NULL
        QUALIFY place <= 5
    ),
    counted AS (SELECT *, count(*) OVER (PARTITION BY ticket_id, priority)::INT AS votes FROM ballots)
    SELECT ticket_id, list(voter_id ORDER BY place) AS neighbour_ids,
        first(priority ORDER BY votes DESC, priority) AS predicted_priority, max(votes) AS votes
    FROM counted GROUP BY ticket_id
"""
