"""Account, customer and product feature blocks as of a cutoff month, and their model input layout.

Feature blocks store each one-hot group as its category value, and encoded datasets store that
value's slot index. Indicators are expanded only in the model's sparse input vector, so tables and
shuffles keep the same few columns regardless of cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, count, count_if, lit, xxhash64

from creditcue.errors import DataError
from creditcue.functions.months import RECENCY_BUCKETS, months_since, recency_bucket
from creditcue.functions.outcomes import is_purchase, divide_or_zero
from creditcue.functions.text import recode
from creditcue.operators.counting import count_categories
from creditcue.operators.encoding import as_one_hot, vocabulary, with_slots
from creditcue.operators.joins import join_categories
from creditcue.operators.recency import last_held
from creditcue.plans.cleaning import BIN_COUNTS, STAFF_SYNONYMS
from creditcue.schema import ACCOUNT_KEY, CORE_PRODUCTS, RATE_COLUMNS, flag_of
from creditcue.sources.scratch import materialize
from creditcue.sources.store import StoredTable, digest

ONE_HOT_GROUPS = (
    "age_bin",
    "gender",
    "new_customer_index",
    "account_age_bin",
    "customer_level",
    "customer_type",
    "residence",
    "birthplace",
    "relation_type",
    "internal_rating",
    "segment",
    "staff_flag",
    "activity_index",
)
RATE_FEATURES = tuple(f"{name}_rate" for name in RATE_COLUMNS)
CUSTOMER_FEATURES = ("is_new", "purchase_rate")


@dataclass(frozen=True)
class FeatureConfig:
    """The number of bins per age column, and the products whose ``has_`` flags the model uses."""

    bin_counts: Mapping[str, int] = field(default_factory=BIN_COUNTS.copy)
    products: Sequence[str] = CORE_PRODUCTS


def get_feature_groups(products: Sequence[str] = CORE_PRODUCTS) -> dict[str, list[str]]:
    """Return the feature names of each block, in model input order."""
    return {
        "account": [*ONE_HOT_GROUPS, *RATE_FEATURES],
        "customer": list(CUSTOMER_FEATURES),
        "product": [*map(flag_of, products), *map(_recency_column_name, products)],
    }


def build_account_features(latest_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return each account's latest snapshot attributes with its channel and area purchase rates."""
    return (
        join_categories(latest_df, materialize(rates_df), RATE_COLUMNS, "rate")
        .withColumn("staff_flag", recode(col("staff_flag"), STAFF_SYNONYMS))
        .select(
            *ACCOUNT_KEY,
            col("row_id").alias("source_row_id"),
            *ONE_HOT_GROUPS,
            *RATE_FEATURES,
        )
    )


def build_customer_features(outcomes_df: DataFrame, cutoff: str) -> DataFrame:
    """Compute each customer's ``is_new`` (no prior rows) and ``purchase_rate`` as of the cutoff."""
    is_before_cutoff = col("period") < cutoff
    purchase_count = count_if(is_before_cutoff & is_purchase())
    labelled_count = count_if(is_before_cutoff & col("label").isNotNull())
    return outcomes_df.groupBy("customer_id").agg(
        (count_if(is_before_cutoff) == 0).cast("int").alias("is_new"),
        divide_or_zero(purchase_count, labelled_count).alias("purchase_rate"),
    )


def build_product_features(
    log_df: DataFrame, cutoff: str, products: Sequence[str] = CORE_PRODUCTS
) -> DataFrame:
    """Compute ever-held flags and recency buckets for each customer logged before the cutoff."""
    flags = [flag_of(product) for product in products]
    if missing_columns := sorted(set(flags).difference(log_df.columns)):
        raise DataError(
            f"the product logs do not all have the columns {missing_columns}"
        )
    last_held_df = last_held(log_df.where(col("period") < cutoff), flags)
    return last_held_df.select(
        "customer_id",
        *[col(flag).isNotNull().cast("int").alias(flag) for flag in flags],
        *[
            recency_bucket(months_since(col(flag), cutoff)).alias(
                _recency_column_name(product)
            )
            for flag, product in zip(flags, products)
        ],
    )


def build_product_indicators(products: Sequence[str] = CORE_PRODUCTS) -> list[Column]:
    """Return the product flags and a 0/1 indicator for every recency bucket, observed or not."""
    return [col(flag_of(product)) for product in products] + [
        (col(name) == bucket).cast("int").alias(f"{name}_{bucket}")
        for name in map(_recency_column_name, products)
        for bucket in RECENCY_BUCKETS
    ]


def build_account_vocabulary(accounts_df: DataFrame) -> DataFrame:
    """Assign an ``indicator`` name and ``slot`` to each category in the account one-hot groups."""
    return with_slots(
        vocabulary(count_categories(accounts_df, ONE_HOT_GROUPS)), ONE_HOT_GROUPS
    )


@dataclass(frozen=True)
class Layout:
    """The ordered model inputs. All datasets for a model must be encoded with the same layout.

    ``vocabulary`` is the stored output of ``build_account_vocabulary``, ``sizes`` is its number of
    categories per group, and ``version`` is a digest of its content.
    """

    vocabulary: DataFrame
    sizes: dict[str, int]
    version: str
    products: Sequence[str]

    @classmethod
    def of(
        cls, vocabulary_df: DataFrame, products: Sequence[str] = CORE_PRODUCTS
    ) -> "Layout":
        """Create a layout from a stored vocabulary."""
        checksum = bit_xor(xxhash64("category", "slot"))
        group_stats = sorted(
            vocabulary_df.groupBy("column_name").agg(count("*"), checksum).collect()
        )
        sizes = dict.fromkeys(ONE_HOT_GROUPS, 0) | {
            name: size for name, size, _ in group_stats
        }
        return cls(vocabulary_df, sizes, digest(group_stats), list(products))

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> "Layout":
        """Load a layout written by ``save``."""
        return cls(StoredTable(spark, f"{path}/vocabulary").read(), **metadata)

    def save(self, path: str) -> dict[str, Any]:
        """Write the vocabulary under ``path`` and return the metadata required by ``load``."""
        StoredTable(self.vocabulary.sparkSession, f"{path}/vocabulary").write(
            self.vocabulary
        )
        return {"sizes": self.sizes, "version": self.version, "products": self.products}

    def names(self, block: str | None = None) -> list[str]:
        """Return the ordered feature names, optionally limited to one block."""
        selected_groups = [
            names
            for group, names in get_feature_groups(self.products).items()
            if block in (None, group)
        ]
        return [name for names in selected_groups for name in names]

    @property
    def slots(self) -> dict[str, range]:
        """The slot range of each one-hot encoded feature."""
        boundaries = pairwise(accumulate(self.sizes.values(), initial=0))
        recency_slots = dict.fromkeys(
            map(_recency_column_name, self.products), range(len(RECENCY_BUCKETS))
        )
        return {
            name: range(*bounds) for name, bounds in zip(self.sizes, boundaries)
        } | recency_slots

    def encode(
        self, df: DataFrame, id_columns: Sequence[str], block: str | None = None
    ) -> DataFrame:
        """Select ``id_columns``, which uniquely identify a row, followed by the encoded features.

        One-hot groups are encoded as slot indexes, with null for missing or unseen categories.
        Missing numeric features are filled with 0.
        """
        slots = self.slots

        def encode_feature(name: str) -> Column:
            if name not in slots:
                return coalesce(name, lit(0)).alias(name)
            slot = col(f"{name}_slot" if name in self.sizes else name)
            return as_one_hot(slot, name, slots[name], self.version)

        joined_df = join_categories(
            df, self.vocabulary, ONE_HOT_GROUPS, "slot", spread_by=id_columns
        )
        return joined_df.select(*id_columns, *map(encode_feature, self.names(block)))


def _recency_column_name(product: str) -> str:
    return f"{product}_recency"
