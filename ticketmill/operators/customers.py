"""Customer ticket history statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, lower

from ticketmill.functions.numbers import hours_between
from ticketmill.functions.text import trim
from ticketmill.operators.joins import salt_column
from ticketmill.operators.ranking import with_running_total
from ticketmill.schema import CREATED, EMAIL, KEY
from ticketmill.workspace import checkpoint


def _select_customer_tickets(tickets: DataFrame, *columns: str) -> DataFrame:
    customer = lower(trim(EMAIL)).alias("customer")
    return tickets.dropna(subset=[EMAIL, CREATED]).select(
        KEY, customer, CREATED, *columns
    )


def get_prior_ticket_stats(new_tickets: DataFrame, history: DataFrame) -> DataFrame:
    """For each new ticket, return the customer's prior ticket count and the hours since their previous ticket.

    One relay email address can cover a whole company, so to handle skew no customer is sorted in a single task.
    Tickets are counted per customer and timestamp, and the counts feed a distributed running total. The join
    back to the tickets is salted, since date-only values make individual timestamps hot keys too.
    """
    new_df = checkpoint(
        _select_customer_tickets(new_tickets, "previous_tickets").withColumn(
            "salt", salt_column(new_tickets, KEY)
        )
    )
    history_df = _select_customer_tickets(history).join(
        new_df.select(KEY), KEY, "left_anti"
    )
    group_keys = ["customer", CREATED]
    ticket_counts = (
        new_df.unionByName(history_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(count("*").alias("tickets"), collect_set("salt").alias("salts"))
    )
    running_totals = with_running_total(
        ticket_counts,
        ["customer"],
        [CREATED],
        col("tickets"),
        {"last_created": CREATED},
    )
    return new_df.join(
        running_totals.withColumn("salt", explode("salts")), [*group_keys, "salt"]
    ).select(
        KEY,
        "customer",
        col("previous_tickets").alias("stated_previous"),
        col("weight_before").alias("earlier_tickets"),
        hours_between("last_created", CREATED).alias("hours_since_last"),
    )
