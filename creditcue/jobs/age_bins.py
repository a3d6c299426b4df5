"""Binning jobs for age and account age, fitted on the combined train and test snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from creditcue.functions.text import to_number
from creditcue.jobs.inputs import read_profiles
from creditcue.operators.binning import Bins, fit_bins, build_histograms, refit_bins
from creditcue.operators.counting import count_numbers
from creditcue.operators.sketches import approx_quantiles
from creditcue.plans.cleaning import (
    BIN_COLUMNS,
    BIN_COUNTS,
    ProfileCensus,
    ProfileCleaner,
    fit_age_bins,
)
from creditcue.plans.ingest import bins_to_json
from creditcue.schema import AGE_COLUMNS
from creditcue.sources.scratch import materialize, resolve_output_dir
from creditcue.sources.store import VersionedFolder

EARLIER_AGE_CENTRES = (20.0, 35.0, 50.0, 65.0, 80.0)


def kmeans_age_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    bin_counts: Mapping[str, int] = BIN_COUNTS,
) -> DataFrame:
    """Fit k-means bins for age and account age, and save them for later extracts.

    Returns each distinct value with its row count, bin and bin centre.
    """
    counts = materialize(
        count_numbers(read_profiles(spark, data_dir), list(bin_counts))
    )
    fitted_bins = fit_age_bins(counts, bin_counts)
    output_dir = resolve_output_dir(spark, out_dir, "kmeans_age_bins")
    VersionedFolder(spark, f"{output_dir}/age_bins").record(
        bins=bins_to_json(fitted_bins)
    )

    bin_exprs = {name: bins.assign(col("number")) for name, bins in fitted_bins.items()}
    centre_exprs = {name: bins.centre(col("bin")) for name, bins in fitted_bins.items()}
    return counts.withColumn("bin", _select_by_column_name(bin_exprs)).withColumn(
        "centre", _select_by_column_name(centre_exprs)
    )


def kmeans_bin_count_sweep(
    spark: SparkSession, data_dir: str, *, max_bins: int = 8
) -> DataFrame:
    """Compute each age column's squared error for 1 to ``max_bins`` clusters, to help choose k."""
    counts = materialize(count_numbers(read_profiles(spark, data_dir), AGE_COLUMNS))
    return _compute_squared_errors(counts, _fit_bins_up_to(counts, max_bins))


def choose_and_apply_age_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    error_share: float = 0.05,
    max_bins: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Select a cluster count k for each age column and apply the resulting bins.

    Uses the smallest k whose squared error is at most ``error_share`` of the k=1 error, or the
    largest fitted k if none up to ``max_bins`` qualifies. Returns every snapshot with the selected
    counts and its bins, with nulls imputed as in cleaning. The counts and centres are saved; pass
    the counts as ``bin_counts`` to cleaning or to a run. Fitting is deterministic, so ``seed`` only
    affects the sample used to detect hot customer keys.
    """
    raw = read_profiles(spark, data_dir)
    profile_stats = ProfileCensus(raw, seed)
    candidate_bins = _fit_bins_up_to(profile_stats.ages(), max_bins)
    error_rows = _compute_squared_errors(profile_stats.ages(), candidate_bins).collect()
    errors = {
        (row["column_name"], row["k"]): row["squared_error"] for row in error_rows
    }

    def select_bins(name: str) -> Bins:
        for k, bins in enumerate(candidate_bins[name], start=1):
            if errors[name, k] <= error_share * errors[name, 1] or k == len(
                candidate_bins[name]
            ):
                return bins
        return Bins([], [])

    selected_bins = {name: select_bins(name) for name in AGE_COLUMNS}
    bin_counts = {
        name: len(bins.centres) or None for name, bins in selected_bins.items()
    }
    output_dir = resolve_output_dir(spark, out_dir, "choose_and_apply_age_bins")
    bin_store = VersionedFolder(spark, f"{output_dir}/chosen_age_bins")
    bin_store.record(bin_counts=bin_counts, bins=bins_to_json(selected_bins))

    cleaner = ProfileCleaner.fit_modes(
        raw, selected_bins, profile_stats.hot_customers(), codes=()
    )
    k_columns = [
        lit(k).cast("int").alias(f"{name}_k") for name, k in bin_counts.items()
    ]
    columns = ["split", "row_id", "customer_id", *AGE_COLUMNS, *k_columns, *BIN_COLUMNS]
    return cleaner.clean(raw).select(columns)


def kmeans_refit_from_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    centres: Sequence[float] = EARLIER_AGE_CENTRES,
) -> DataFrame:
    """Refit the age bins, warm-starting from previous centres to keep bin indices stable."""
    counts = materialize(count_numbers(read_profiles(spark, data_dir), ["age"]))
    bins = refit_bins(counts, "age", centres)
    # Add a placeholder row per bin so that empty bins appear in the output.
    all_bins = spark.range(len(centres)).select(col("id").cast("int").alias("bin"))
    return (
        counts.withColumn("bin", bins.assign(col("number")))
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("bin")
        .agg(
            bins.centre(col("bin")).alias("centre"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
        )
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of both age columns, as boundaries for the interval encoder."""
    ages = [to_number(name).alias(name) for name in AGE_COLUMNS]
    age_values = read_profiles(spark, data_dir).unpivot(
        [], ages, "column_name", "number"
    )
    probabilities = {percent: percent / 100 for percent in range(10, 100, 10)}
    deciles = approx_quantiles(
        age_values, ["column_name"], "number", probabilities, rank_error=1e-3
    )
    return deciles.withColumnsRenamed({"point": "percentile", "quantile": "border"})


def _fit_bins_up_to(counts: DataFrame, max_bins: int) -> dict[str, list[Bins]]:
    """Fit 1 to ``max_bins`` bins per age column, capped at its number of distinct values."""
    return {
        name: [
            fit_bins(histogram, k + 1)
            for k in range(min(max_bins, len(histogram.n_rows)))
        ]
        for name, histogram in build_histograms(
            counts, dict.fromkeys(AGE_COLUMNS, max_bins)
        ).items()
    }


def _compute_squared_errors(
    counts: DataFrame, candidate_bins: Mapping[str, Sequence[Bins]]
) -> DataFrame:
    distances = {
        name: array(*[bins.squared_distance(col("number")) for bins in candidates])
        for name, candidates in candidate_bins.items()
    }
    exploded_distances = posexplode(
        _select_by_column_name(distances).cast("array<double>")
    ).alias("index", "distance")
    return (
        counts.select("column_name", "n_rows", exploded_distances)
        .groupBy("column_name", (col("index") + 1).alias("k"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") * col("distance")).alias("squared_error"),
        )
    )


def _select_by_column_name(choices: dict[str, Column]) -> Column:
    """Select the expression in ``choices`` that matches each row's ``column_name``."""
    column = col("column_name")
    return coalesce(*[when(column == name, value) for name, value in choices.items()])
