"""Join and repartitioning helpers that handle skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from ticketmill.workspace import checkpoint

BROADCAST_SETTING = "spark.ticketmill.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size by serializing its rows as JSON, which tends to overestimate."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is within the limit.

    Larger tables use a shuffle join, where adaptive query execution handles skew. The DataFrame is
    evaluated here and again in the join, so pass a stored or checkpointed one.
    """
    return broadcast(df) if estimate_size_bytes(df) <= get_broadcast_limit(df) else df


def without_repeats(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a wide, stored table by `key`. Reading the result requires no shuffle.

    Duplicates are detected using only the key column. If their keys can be broadcast, only their rows are shuffled.
    """
    duplicate_keys_df = checkpoint(
        df.groupBy(col(key).alias("_repeated")).count().where("count > 1").drop("count")
    )
    if estimate_size_bytes(duplicate_keys_df) > get_broadcast_limit(df):
        return checkpoint(df.dropDuplicates([key]))
    duplicate_keys_df = broadcast(duplicate_keys_df)
    is_duplicate = equal_null(key, "_repeated")
    deduplicated_df = checkpoint(
        df.join(duplicate_keys_df, is_duplicate, "left_semi").dropDuplicates([key])
    )
    return df.join(duplicate_keys_df, is_duplicate, "left_anti").unionByName(
        deduplicated_df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(df: DataFrame, unique_column: str) -> Column:
    """Return a deterministic salt that spreads the rows of a join key across all shuffle partitions."""
    return pmod(xxhash64(unique_column), lit(4 * get_shuffle_partitions(df)))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, unique_column: str
) -> DataFrame:
    """Inner join on a salted key to reduce skew, replicating each lookup row once per salt used by its key.

    `df` is evaluated twice, so pass a stored or checkpointed DataFrame.
    """
    salted_df = df.withColumn("_salt", salt_column(df, unique_column))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


class LookupTable:
    """A lookup table with one row per `key`, for joins with skewed data. Its size is estimated once."""

    def __init__(self, lookup_df: DataFrame, key: str):
        self._table, self._key = lookup_df, key
        self.is_small = estimate_size_bytes(lookup_df) <= get_broadcast_limit(lookup_df)

    def attach_to(
        self, df: DataFrame, unique_column: str, is_stored: bool = False
    ) -> DataFrame:
        """Inner join to `df`, using a broadcast join if the lookup table is small and a salted join otherwise.

        A salted join reads `df` twice, so it is checkpointed first unless `is_stored` is true.
        """
        if self.is_small:
            return df.join(broadcast(self._table), self._key)
        return salted_join(
            df if is_stored else checkpoint(df), self._table, self._key, unique_column
        )

    def attach_wide(
        self, df: DataFrame, unique_column: str, is_stored: bool = False
    ) -> DataFrame:
        """Like `attach_to`, for lookups much wider than `df`. Only hot keys are salted, so the rest shuffle once."""
        if self.is_small:
            return self.attach_to(df, unique_column)
        df = df if is_stored else checkpoint(df)
        key = self._key
        key_counts_df = df.groupBy(key).count()
        # At most four keys per partition can exceed this threshold, regardless of the row count.
        skew_threshold = key_counts_df.agg(
            F.sum("count") / (4 * get_shuffle_partitions(df))
        ).scalar()
        hot_keys_df = broadcast(
            checkpoint(key_counts_df.where(col("count") > skew_threshold).select(key))
        )
        hot_joined_df = salted_join(
            df.join(hot_keys_df, key),
            self._table.join(hot_keys_df, key),
            key,
            unique_column,
        )
        return hot_joined_df.unionByName(
            df.join(hot_keys_df, key, "left_anti").join(self._table, key)
        )


def with_group_minimum(
    df: DataFrame, key: str, value_column: str, output_column: str, unique_column: str
) -> DataFrame:
    """Add the minimum of `value_column` per `key` as `output_column`, or null where the key is null.

    The key is salted with a hash of `unique_column`, so a hot key's rows are spread across all partitions
    and the final aggregation only processes one partial minimum per salt.
    """
    salted_df = df.withColumn("_salt", salt_column(df, unique_column))
    minima_df = (
        salted_df.where(isnotnull(key))
        .groupBy(key, "_salt")
        .agg(F.min(value_column).alias(output_column))
        .withColumn(output_column, F.min(output_column).over(Window.partitionBy(key)))
    )
    return salted_df.join(minima_df, [key, "_salt"], "left").select(
        *df.columns, output_column
    )
