"""Model preprocessing steps for the ticket history, each exposed as a job so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.literals import create_local_df
from ticketmill.ml import encoding
from ticketmill.ml.comparison import IntakeFeatures, attributes
from ticketmill.ml.imputing import MedianFill, ModeFill, Standardizer
from ticketmill.ml.training_data import (
    select_labelled_tickets,
    with_random_split,
    with_stratified_split,
)
from ticketmill.operators.cleaning import select_deduplicated_values
from ticketmill.schema import CATEGORICAL_FIELDS, KEY, NUMERIC_FIELDS, TARGETS
from ticketmill.sources.stored import save_artifacts
from ticketmill.sources.tables import (
    read_table,
    repartition_for_parallelism,
    write_table,
)
from ticketmill.workspace import resolve_output_dir


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled tickets, excluding identifying columns and post-intake columns that would cause leakage."""
    return select_labelled_tickets(read_table(spark, data_dir, "ticket_history"))


def read_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `training_rows`, repartitioned for jobs that tokenize the text."""
    return repartition_for_parallelism(training_rows(spark, data_dir), KEY)


def label_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode categories and priorities in sorted order, and save the mapping for decoding."""
    return write_table(
        encoding.sorted_codes(training_rows(spark, data_dir), TARGETS),
        output_dir,
        "label_codes",
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out exactly 20% of each category as the test set."""
    return with_stratified_split(training_rows(spark, data_dir), "category").selectExpr(
        KEY,
        "category",
        "label_rows AS category_rows",
        "label_test_rows AS category_test_rows",
        "split",
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of tickets based only on ID, so split assignments stay stable as the history grows."""
    return with_random_split(read_table(spark, data_dir, "ticket_history")).select(
        KEY, "split"
    )


def impute_and_scale_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Median-impute and standardize the numeric columns, saving the fitted parameters for new data."""
    numeric_df = read_table(spark, data_dir, "ticket_history").select(
        KEY, *NUMERIC_FIELDS
    )
    imputer = MedianFill.fit(numeric_df, NUMERIC_FIELDS)
    imputed_df = imputer.apply(numeric_df)
    scaler = Standardizer.fit(imputed_df, NUMERIC_FIELDS)
    artifacts = {"medians": imputer.to_frame(spark), "scales": scaler.to_frame(spark)}
    save_artifacts(
        spark, f"{resolve_output_dir(spark, output_dir)}/number_scaling", artifacts
    )
    return scaler.apply(imputed_df)


def impute_categories_by_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing categorical values with each column's mode, saving the modes for new data."""
    categorical_df = read_table(spark, data_dir, "ticket_history").select(
        KEY, *CATEGORICAL_FIELDS
    )
    imputer = ModeFill.fit(categorical_df, CATEGORICAL_FIELDS)
    save_artifacts(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/category_modes",
        {"modes": imputer.to_frame(spark)},
    )
    return imputer.apply(categorical_df)


def one_hot_new_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the cleaned export using levels fitted on the ticket history, and count unseen values."""
    levels = encoding.fit_levels(
        read_table(spark, data_dir, "ticket_history"), CATEGORICAL_FIELDS
    )
    tickets_df = select_deduplicated_values(
        read_table(spark, data_dir, "tickets_raw"), CATEGORICAL_FIELDS
    )
    return encoding.one_hot(tickets_df, CATEGORICAL_FIELDS, levels)


def dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dummy variables for model comparison: all but the first level of each low-cardinality attribute."""
    training_df = training_rows(spark, data_dir)
    return create_local_df(
        spark,
        encoding.fit_dummies(training_df, attributes(training_df, "string")),
        encoding.DUMMY_SCHEMA,
    )


def comparison_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled ticket and non-zero feature (term weight, dummy variable or numeric value)."""
    training_df = read_training_texts(spark, data_dir)
    return IntakeFeatures.fit(training_df, training_df).explode(training_df)


JOBS = (
    training_rows,
    label_codes,
    stratified_split,
    random_split,
    impute_and_scale_numbers,
    impute_categories_by_mode,
    one_hot_new_tickets,
    dummy_columns,
    comparison_features,
)
