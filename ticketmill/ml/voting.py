"""K-nearest neighbours (k-NN) classification by majority vote of labelled tickets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from ticketmill.functions.numbers import finite_or_null
from ticketmill.operators.joins import LookupTable
from ticketmill.schema import KEY
from ticketmill.search.vectors import VectorIndex
from ticketmill.workspace import checkpoint

NUM_NEIGHBOURS = 5


def predict_by_majority_vote(
    neighbours: DataFrame, labelled: DataFrame, label_col: str
) -> DataFrame:
    """Return each query's ranked `neighbour_ids`, their most frequent label as `prediction`, and its `votes`.

    Ties are broken by the lowest label.
    """
    label_lookup = LookupTable(
        labelled.select(col(KEY).alias("member_id"), col(label_col).alias("choice")),
        "member_id",
    )
    neighbour_labels = (
        label_lookup.attach_to(neighbours, "query_id")
        .groupBy(col("query_id").alias(KEY))
        .agg(
            sort_array(collect_list(struct("hit_rank", "member_id", "choice"))).alias(
                "voters"
            )
        )
    )

    def vote_sort_key(label: Column) -> Column:
        return struct(
            size(array_remove("voters.choice", label)).alias("against"),
            label.alias("choice"),
        )

    return neighbour_labels.withColumn(
        "winner", array_min(F.transform("voters.choice", vote_sort_key))
    ).selectExpr(
        KEY,
        "voters.member_id AS neighbour_ids",
        "winner.choice AS prediction",
        "size(voters) - winner.against AS votes",
    )


def suggest_missing_labels(
    tickets: DataFrame, numeric_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Predict missing labels by exact k-NN over `numeric_cols`, skipping tickets with null or non-finite features."""
    features = tickets.select(
        KEY, label_col, *[finite_or_null(name).alias(name) for name in numeric_cols]
    ).dropna(subset=numeric_cols)
    labelled = features.where(isnotnull(label_col))
    unlabelled = features.where(isnull(label_col))
    point_cols = [col(KEY).alias("id"), array(*numeric_cols).alias("vector")]
    return predict_by_majority_vote(
        VectorIndex(labelled.select(point_cols), NUM_NEIGHBOURS).nearest(
            unlabelled.select(point_cols)
        ),
        labelled,
        label_col,
    )


@dataclass(frozen=True)
class NeighbourVote:
    """A k-NN estimator for a fixed train/test split. Neighbours are computed once and reused for every target."""

    hits: DataFrame
    labelled: DataFrame | None = None

    @classmethod
    def between(
        cls, train_df: DataFrame, test_df: DataFrame, dense_indices: range
    ) -> "NeighbourVote":
        """Find each test row's nearest training rows by Euclidean distance over `indices` and `values`.

        `dense_indices` are the trailing features, whose high variance lets the search prune most rows.
        """

        def to_points(df: DataFrame) -> DataFrame:
            feature_map = map_from_arrays("indices", "values")
            sparse_count = size(
                F.filter("indices", lambda index: index < dense_indices.start)
            )
            return df.withColumns(
                {"lookup": feature_map, "sparse_count": sparse_count}
            ).select(
                col(KEY).alias("id"),
                array(
                    lit(0.0), *[zeroifnull(col("lookup")[i]) for i in dense_indices]
                ).alias("vector"),
                *[
                    F.slice(name, 1, col("sparse_count")).alias(name)
                    for name in ("indices", "values")
                ],
            )

        return cls(
            checkpoint(
                VectorIndex(to_points(train_df), NUM_NEIGHBOURS).nearest(
                    to_points(test_df)
                )
            )
        )

    def fit(self, train_df: DataFrame, class_sizes: Sequence[int]) -> "NeighbourVote":
        """Return a copy that stores the training rows and their class `code`."""
        return replace(self, labelled=train_df)

    def transform(self, test_df: DataFrame) -> DataFrame:
        """Add the majority-vote class code to the test rows as `prediction`."""
        return test_df.join(
            predict_by_majority_vote(self.hits, self.labelled, "code").select(
                KEY, "prediction"
            ),
            KEY,
        )
