"""Input readers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from creditcue.operators.panel import join_labels, join_purchases, union_splits
from creditcue.plans.datasets import Datasets
from creditcue.plans.features import FeatureConfig
from creditcue.plans.ingest import TRAINING_TABLES, ingest
from creditcue.schema import PROFILE_TABLES
from creditcue.sources.extracts import ParquetExtracts
from creditcue.sources.store import SnapshotStore
from creditcue.sources.tables import read_table


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test profiles and union them on their shared columns."""
    return union_splits(*[read_table(spark, data_dir, name) for name in PROFILE_TABLES])


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training profile and join each row's ``label``, which is null if missing."""
    profile = read_table(spark, data_dir, "train_profile")
    return join_labels(profile, read_table(spark, data_dir, "train_label"))


def read_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training profile with ``label`` set to 1 for purchases and null otherwise."""
    profile = read_table(spark, data_dir, "train_profile")
    return join_purchases(profile, read_table(spark, data_dir, "train_label"))


def create_dataset_builder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    features: FeatureConfig = FeatureConfig(),
) -> Datasets:
    """Create a training and evaluation set builder over cleaned tables stored in ``output_dir``."""
    source = ParquetExtracts(spark, data_dir)
    store = SnapshotStore(spark, output_dir)
    tables = ingest(source, store, TRAINING_TABLES, bin_counts=features.bin_counts)
    return Datasets(tables, store, features.products)
