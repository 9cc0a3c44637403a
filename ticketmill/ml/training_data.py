"""Training data selection and train/test splitting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, shiftright, when, xxhash64

from ticketmill.errors import SchemaError
from ticketmill.operators.joins import broadcast_if_small
from ticketmill.schema import IDENTIFIER_FIELDS, KEY, OUTCOME_FIELDS, TEXT
from ticketmill.workspace import checkpoint

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "split = 'train'", "split = 'test'"

# Column names that other ticket systems use for the text and labels; the first one present is used.
ROLE_CANDIDATES = {
    TEXT: (
        "clean_text",
        "issue_description",
        "ticket_description",
        "description",
        "text",
        "ticket_text",
    ),
    "category": ("category", "ticket_type", "Category"),
    "priority": ("priority", "ticket_priority", "Priority"),
}

_BUCKET_BITS = 16


def select_labelled_tickets(tickets: DataFrame) -> DataFrame:
    """Select tickets with text and both labels, keeping only fields available when a ticket is created.

    The text and label columns are renamed to their canonical names.
    """
    columns = tickets.columns
    matches = {
        role: [name for name in names if name in columns]
        for role, names in ROLE_CANDIDATES.items()
    }
    missing_roles = [
        f"{role} (one of {', '.join(ROLE_CANDIDATES[role])})"
        for role, names in matches.items()
        if not names
    ]
    if missing_roles:
        raise SchemaError(f"No column found for {'; '.join(missing_roles)}")
    conflicting_cols = [role for role, names in matches.items() if role in names[1:]]
    return (
        tickets.drop(*OUTCOME_FIELDS, *IDENTIFIER_FIELDS, *conflicting_cols)
        .withColumnsRenamed({names[0]: role for role, names in matches.items()})
        .dropna(subset=list(ROLE_CANDIDATES))
    )


def _split_hash(seed: int) -> Column:
    """Hash the ticket ID. For a fixed seed the hash permutes the 64-bit integers, so there are no collisions."""
    return xxhash64(lit(seed), col(KEY))


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def with_random_split(tickets: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a `split` column, holding out about 20%. The assignment depends only on the ticket ID and the seed."""
    return tickets.withColumn(
        "split", _split_label(_split_hash(seed) < int((TEST_FRACTION - 0.5) * 2**64))
    )


def with_stratified_split(
    tickets: DataFrame, label: str, seed: int = SEED
) -> DataFrame:
    """Add `split`, holding out exactly 20% of each label, and the counts `label_rows` and `label_test_rows`.

    Tickets with the lowest hashes form the test set. Hashes are uniform, so a histogram of their leading bits
    locates the bucket containing the cutoff. Only that bucket is ranked, which avoids a full sort per label.
    """
    hashed = tickets.select(label, _split_hash(seed).alias("lot")).withColumn(
        "bucket", shiftright("lot", 64 - _BUCKET_BITS)
    )
    label_window = Window.partitionBy(label)
    cutoff_buckets = (
        hashed.groupBy(label, "bucket")
        .count()
        .withColumn("label_rows", F.sum("count").over(label_window))
        .withColumn(
            "label_test_rows", F.round(col("label_rows") * TEST_FRACTION).cast("bigint")
        )
        .withColumn(
            "beyond_cut",
            F.sum("count").over(label_window.orderBy("bucket"))
            - col("label_test_rows"),
        )
        .where("beyond_cut BETWEEN 1 AND count")
    )
    cutoffs = (
        hashed.join(broadcast_if_small(checkpoint(cutoff_buckets)), [label, "bucket"])
        .withColumn(
            "from_top",
            row_number().over(Window.partitionBy(label, "bucket").orderBy(desc("lot"))),
        )
        .where("from_top = beyond_cut")
        .select(
            label, "label_rows", "label_test_rows", col("lot").alias("first_train_lot")
        )
    )
    return tickets.join(broadcast_if_small(checkpoint(cutoffs)), label).select(
        *tickets.columns,
        "label_rows",
        "label_test_rows",
        _split_label(_split_hash(seed) < col("first_train_lot")).alias("split"),
    )
