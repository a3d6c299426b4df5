"""One-hot and target (purchase rate) encoding of profile columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from creditcue.functions.months import period_start_date, months_after, date_to_period
from creditcue.functions.outcomes import is_purchase
from creditcue.functions.text import to_number
from creditcue.jobs.inputs import read_profiles, read_with_purchases
from creditcue.operators.counting import CATEGORY_KEYS, count_codes, target_rates
from creditcue.operators.encoding import interval_indicators, vocabulary, with_slots
from creditcue.operators.joins import join_categories
from creditcue.operators.panel import strip_columns
from creditcue.schema import RATE_COLUMNS
from creditcue.sources.scratch import materialize, resolve_output_dir
from creditcue.sources.store import StoredTable
from creditcue.sources.tables import read_table
from creditcue.timeline import FeatureWindow, RunMonths

ONE_HOT_COLUMNS = (
    "gender",
    "relation_type",
    "segment",
    "staff_flag",
    "join_channel",
    "area_name",
)
AGE_INTERVALS = ((0, 18), (18, 30), (25, 45), (45, 65), (70, 100))
_SCORING_HORIZON = RunMonths().scoring_horizon


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    columns: Sequence[str] = ONE_HOT_COLUMNS,
) -> DataFrame:
    """Fit and store a vocabulary on the training extract, and encode both extracts with it.

    The encoding is sparse, so the vocabulary can be any size: ``<column>_slot`` is the index of
    the active indicator, or null for a null or unseen value.
    """
    counts = count_codes(read_table(spark, data_dir, "train_profile"), columns)
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'one_hot_encode')}/vocabulary"
    )
    slots = table.write(with_slots(vocabulary(counts), columns))

    profiles = strip_columns(read_profiles(spark, data_dir), columns)
    return join_categories(profiles, slots, columns, "slot").select(
        "split",
        "row_id",
        *[f"{name}_slot" for name in columns],
        slots.select(count("*").cast("int")).scalar().alias("n_slots"),
    )


def interval_one_hot(
    spark: SparkSession,
    data_dir: str,
    *,
    intervals: Sequence[tuple[float, float]] = AGE_INTERVALS,
) -> DataFrame:
    """Encode age as one indicator per interval; intervals may overlap or leave gaps."""
    ages = read_table(spark, data_dir, "train_profile").withColumn(
        "age", to_number("age")
    )
    return ages.select("row_id", *interval_indicators(col("age"), "age", intervals))


def target_rate_encode(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = _SCORING_HORIZON
) -> DataFrame:
    """Target-encode each test row's channel and area with purchase rates from before the cutoff."""
    history = read_with_purchases(spark, data_dir).where(horizon.before_cutoff())
    rates = materialize(target_rates(history, RATE_COLUMNS, raw=True))
    profiles = read_table(spark, data_dir, "test_profile").select(
        "row_id", *RATE_COLUMNS
    )
    return join_categories(
        strip_columns(profiles, RATE_COLUMNS), rates, RATE_COLUMNS, "rate"
    )


def target_rates_backfill(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = _SCORING_HORIZON
) -> DataFrame:
    """Backfill channel and area purchase rates, using each month of the horizon as a cutoff.

    Rows are aggregated by month first, so only the counts are exploded across later cutoffs.
    """
    history = read_with_purchases(spark, data_dir).where(horizon.before_cutoff())
    monthly_counts = count_codes(
        history, RATE_COLUMNS, ["period"], where={"purchases": is_purchase()}
    )
    cutoffs = months_after(
        period_start_date(col("period")), period_start_date(lit(horizon.cutoff))
    )
    return (
        monthly_counts.withColumn("month", explode(cutoffs))
        .groupBy(date_to_period(col("month")).alias("cutoff"), *CATEGORY_KEYS)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("purchases").alias("purchases"))
        .withColumn("rate", col("purchases") / col("n_rows"))
    )
