"""Jobs that build samples, cross-validation folds, and training and scoring datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from creditcue.functions.outcomes import is_purchase
from creditcue.jobs.inputs import read_labelled, create_dataset_builder
from creditcue.operators.imputation import fill_constants, fill_means
from creditcue.operators.joins import join_lookup
from creditcue.operators.sampling import SEED, Sampling, assign_folds, sample_negatives
from creditcue.plans.features import FeatureConfig, build_product_features
from creditcue.plans.run import PropensityRun
from creditcue.schema import ACCOUNT_KEY, CORE_PRODUCT_FLAGS, CUSTOMER_KEY
from creditcue.sources.extracts import ParquetExtracts
from creditcue.sources.scratch import materialize, resolve_output_dir
from creditcue.sources.tables import read_table
from creditcue.timeline import FeatureWindow, RunMonths


def label_snapshot(
    spark: SparkSession, data_dir: str, *, month: str = RunMonths.label
) -> DataFrame:
    """Return one month's accounts with their training labels, which are null if unknown."""
    snapshot = read_labelled(spark, data_dir).where(col("period") == month)
    return snapshot.select("row_id", *ACCOUNT_KEY, "label")


def negative_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = RunMonths.label,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Rebalance the label month: keep all positives and sample negatives with replacement.

    Raises ``MissingClassError`` if the month lacks either class.
    """
    sample = sample_negatives(label_snapshot(spark, data_dir, month=month), sampling)
    return sample.select("row_id", "copy_no", *ACCOUNT_KEY, "label")


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign all labelled rows to shuffled folds, stratified by label."""
    return assign_folds(
        read_table(spark, data_dir, "train_label"), ["row_id"], n_folds, seed
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    months: RunMonths = RunMonths(),
    sampling: Sampling = Sampling(),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Build the training set from the resampled label month, with one column per feature.

    Each one-hot group stores its active slot index, or null. Missing numeric values become 0.
    """
    output_dir = resolve_output_dir(spark, out_dir, "training_set")
    builder = create_dataset_builder(spark, data_dir, output_dir, features)
    return builder.training_set(months.training_horizon, months.label, sampling).rows


def scoring_set(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    months: RunMonths = RunMonths(),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Build features for every test row as of the scoring month, in the training set's layout."""
    output_dir = resolve_output_dir(spark, out_dir, "scoring_set")
    builder = PropensityRun(
        ParquetExtracts(spark, data_dir), output_dir, months, features=features
    ).datasets
    return builder.scoring_set(months, builder.layout(months.training_horizon))


def mean_filled_features(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Return the cutoff month's rows with mean-imputed purchase rate and product holdings.

    Unlike zero-filling, mean imputation does not penalise customers with no history.
    """
    rates = (
        read_labelled(spark, data_dir)
        .where(horizon.before_cutoff())
        .groupBy("customer_id")
        .agg(avg(is_purchase().cast("int")).alias("purchase_rate"))
    )
    log = read_table(spark, data_dir, "train_log").where(horizon.before_cutoff())
    customer_features = rates.join(
        build_product_features(log, horizon.cutoff), "customer_id", "full"
    )

    profile = read_table(spark, data_dir, "train_profile")
    snapshot = profile.where(horizon.at_cutoff()).select("row_id", "customer_id")
    feature_columns = ["purchase_rate", *CORE_PRODUCT_FLAGS]
    joined = materialize(
        join_lookup(snapshot, customer_features, CUSTOMER_KEY).select(
            *snapshot.columns, *feature_columns
        )
    )
    return fill_constants(
        fill_means(joined, feature_columns), dict.fromkeys(feature_columns, 0)
    )
