"""Cleaning rules for the bank's data. Train and test are cleaned together, without labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from creditcue.functions.text import shorten_number, strip_space, to_number
from creditcue.operators.binning import Bins, fit_bins, build_histograms
from creditcue.operators.counting import count_categories, merge_numeric_counts
from creditcue.operators.imputation import GroupModes, fill_constants, fit_group_modes
from creditcue.operators.joins import HotKeys, hot_keys_from_counts
from creditcue.operators.panel import union_splits, strip_columns
from creditcue.schema import AGE_COLUMNS, CODE_COLUMNS, CUSTOMER_KEY, get_flag_columns
from creditcue.session import run_concurrently
from creditcue.sources.scratch import materialize
from creditcue.timeline import RunMonths

BIN_COUNTS = {"age": 5, "account_age": 4}
BIN_COLUMNS = tuple(f"{name}_bin" for name in AGE_COLUMNS)
# Defaults for nulls in the numeric index columns: not new, basic level, inactive.
INDEX_DEFAULTS = {"new_customer_index": 0, "customer_level": 1, "activity_index": 0}
# Code columns that mix numbers with letters.
NUMERIC_CODES = ["customer_type"]
# Maps staff code synonyms to their canonical code.
STAFF_SYNONYMS = {"S": "A"}
UNDATED_MONTH = RunMonths().last_logged

ROW_KEYS = ("row_id", "customer_id", "open_date", "period")

# Sampling one in this many rows is enough to detect customers with too many rows for one task.
_ROWS_PER_SAMPLED_ROW = 50


def clean_logs(
    train_df: DataFrame, test_df: DataFrame, default_month: str = UNDATED_MONTH
) -> DataFrame:
    """Union both logs on their shared columns and fill missing values.

    Null flags become 0, and null test periods become ``default_month``. Requires no shuffle and
    supports streaming inputs.
    """
    return clean_stacked_logs(union_splits(train_df, test_df), default_month)


def clean_stacked_logs(
    logs_df: DataFrame, default_month: str = UNDATED_MONTH
) -> DataFrame:
    """Apply the ``clean_logs`` rules to logs with a ``split`` column and any product flags."""
    period = coalesce("period", when(col("split") == "test", default_month))
    dated_df = strip_columns(logs_df.withColumn("period", period), ["period"])
    return fill_constants(dated_df, dict.fromkeys(get_flag_columns(logs_df.columns), 0))


def tidy_code(column_name: Column, code: Column) -> Column:
    """Remove whitespace from a code, and normalise number formatting for ``NUMERIC_CODES``."""
    stripped = strip_space(code)
    return when(column_name.isin(NUMERIC_CODES), shorten_number(stripped)).otherwise(
        stripped
    )


def normalise_category() -> Column:
    """Apply ``tidy_code`` to category counts, using their ``column_name`` and ``category``."""
    return tidy_code(col("column_name"), col("category"))


def fit_age_bins(
    counts_df: DataFrame, bin_counts: Mapping[str, int] = BIN_COUNTS
) -> dict[str, Bins]:
    """Fit k-means bins for each age column from the output of ``count_numbers``."""
    histograms = build_histograms(counts_df, bin_counts)
    return {name: fit_bins(histograms[name], k) for name, k in bin_counts.items()}


class ProfileCensus:
    """Counts of ages and sampled customer keys, from one pass over the combined raw profiles."""

    def __init__(self, profiles_df: DataFrame, seed: int = 0) -> None:
        is_sampled = pmod(xxhash64(lit(seed), "row_id"), _ROWS_PER_SAMPLED_ROW) == 0
        hashed_df = profiles_df.withColumn(
            "key_hash", when(is_sampled, xxhash64(*CUSTOMER_KEY))
        )
        self._counts = materialize(
            count_categories(hashed_df, [*AGE_COLUMNS, "key_hash"])
        )

    def ages(self) -> DataFrame:
        """Return value counts for both age columns, in the format of ``count_numbers``."""
        return merge_numeric_counts(
            self._counts.where(col("column_name").isin(*AGE_COLUMNS))
        )

    def hot_customers(self) -> HotKeys:
        """Return the skewed customer keys whose rows must be split across multiple tasks."""
        sample_df = self._counts.where(col("column_name") == "key_hash")
        hash_counts_df = sample_df.withColumn(
            "key_hash", col("category").cast("bigint")
        )
        return hot_keys_from_counts(hash_counts_df, CUSTOMER_KEY)


@dataclass(frozen=True)
class ProfileCleaner:
    """Age bins and modes fitted on all snapshots, used to clean each row independently."""

    bins: Mapping[str, Bins]
    modes: GroupModes

    @classmethod
    def fit(
        cls, profiles_df: DataFrame, bin_counts: Mapping[str, int] = BIN_COUNTS
    ) -> "ProfileCleaner":
        """Fit the age bins and modes on the combined raw profiles, in two passes."""
        profile_stats = ProfileCensus(profiles_df)
        bins, hot_keys = run_concurrently(
            profiles_df.sparkSession,
            lambda: fit_age_bins(profile_stats.ages(), bin_counts),
            profile_stats.hot_customers,
        )
        return cls.fit_modes(profiles_df, bins, hot_keys)

    @classmethod
    def fit_modes(
        cls,
        profiles_df: DataFrame,
        bins: Mapping[str, Bins],
        hot_keys: HotKeys | None = None,
        codes: Sequence[str] = CODE_COLUMNS,
    ) -> "ProfileCleaner":
        """Fit the modes of ``codes`` and the age bin columns, using already fitted ``bins``."""
        binned_df = _with_bins(profiles_df, bins)
        columns = [*BIN_COLUMNS, *codes]
        return cls(
            bins,
            fit_group_modes(
                binned_df,
                CUSTOMER_KEY,
                columns,
                tidy=normalise_category(),
                hot=hot_keys,
            ),
        )

    def clean(
        self, profiles_df: DataFrame, keep: Sequence[str] = ("split",)
    ) -> DataFrame:
        """Return one cleaned row per raw row, passing through the extra columns in ``keep``.

        Ages are parsed and binned. Null bins and codes are imputed from the customer's other
        snapshots, and null indexes are filled with defaults. ``UNUSED_COLUMNS`` are dropped.
        """
        binned_df = _with_bins(fill_constants(profiles_df, INDEX_DEFAULTS), self.bins)
        columns = [
            *keep,
            *ROW_KEYS,
            *AGE_COLUMNS,
            *BIN_COLUMNS,
            *CODE_COLUMNS,
            *INDEX_DEFAULTS,
        ]
        return self.clean_codes(
            binned_df.select(columns), sources=[*CODE_COLUMNS, *AGE_COLUMNS]
        )

    def clean_codes(self, df: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
        """Impute the codes and bins in ``df`` and normalise the codes; see ``GroupModes.fill``."""
        codes = [name for name in CODE_COLUMNS if name in df.columns]
        # Impute first: nulls are cheaper to find in raw codes, and normalising neither introduces
        # nulls nor changes a mode.
        normalised_codes = {
            name: self.modes.tidied(name, partial(tidy_code, lit(name)))
            for name in codes
        }
        return self.modes.fill(df, sources).withColumns(normalised_codes)


def _with_bins(profiles_df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    parsed_df = profiles_df.withColumns({name: to_number(name) for name in AGE_COLUMNS})
    return parsed_df.withColumns(
        {f"{name}_bin": bins[name].assign(col(name)) for name in bins}
    )
