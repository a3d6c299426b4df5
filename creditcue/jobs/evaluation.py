"""Jobs that export and evaluate the scorecard scores in ``campaign_scores``.

Scores that are null, NaN or outside [0, 1] indicate a scorecard failure and are always excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from creditcue.functions.outcomes import has_valid_score
from creditcue.operators import metrics
from creditcue.operators.joins import join_lookup
from creditcue.operators.panel import get_latest_rows, strip_columns
from creditcue.operators.sketches import approx_quantiles, sketched_auc
from creditcue.schema import ACCOUNT_MONTH_KEY
from creditcue.sources.score_files import ScoreFiles
from creditcue.sources.scratch import resolve_output_dir
from creditcue.sources.tables import read_table


def export_customer_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each customer's highest score as CSV partitioned by month, and return the output.

    Reruns are idempotent. If the scores have changed, the new export fully supersedes the old one.
    """
    best_scores = metrics.best_per_customer(
        _read_scores(spark, data_dir), by=["period"]
    )
    files = ScoreFiles(
        spark, f"{resolve_output_dir(spark, out_dir, 'export_customer_scores')}/scores"
    )
    files.write(best_scores, folders_by=["period"])
    return files.read()


def top_scored_customers(
    spark: SparkSession, data_dir: str, *, k: int = 50_000
) -> DataFrame:
    """Build a campaign list from the top ``k`` account rows by score, aggregated per customer."""
    scores = _read_scores(spark, data_dir).select("score_id", "customer_id", "score")
    return (
        metrics.top_scores(scores, k, tie_break="score_id")
        .groupBy("customer_id")
        .agg(
            F.max("score").alias("score"),
            F.min("rank").alias("best_rank"),
            count("*").alias("n_rows"),
        )
    )


def fold_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each hold-out fold and the cross-validated mean."""
    return metrics.fold_losses(_read_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC across all months, as a single row."""
    return metrics.roc_auc(_read_scores(spark, data_dir))


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per month and customer segment, to find where ranking is poor.

    Each score's segment comes from the most recently delivered snapshot for its account and month.
    """
    profile = read_table(spark, data_dir, "train_profile")
    snapshots = profile.select(*ACCOUNT_MONTH_KEY, "row_id", "segment")
    segments = get_latest_rows(snapshots, ACCOUNT_MONTH_KEY, ["row_id"])
    scores = metrics.judged(_read_scores(spark, data_dir))
    joined = join_lookup(scores, segments, ACCOUNT_MONTH_KEY, spread_by=["score_id"])
    return metrics.roc_auc(strip_columns(joined, ["segment"]), by=["period", "segment"])


def customer_level_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per month on each customer's highest score, as exported."""
    customers = (
        metrics.judged(_read_scores(spark, data_dir))
        .groupBy("period", "customer_id")
        .agg(F.max("score").alias("score"), F.max("label").alias("label"))
    )
    return metrics.roc_auc(customers, by=["period"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive counts and rates with each distinct score as a threshold."""
    return metrics.roc_points(_read_scores(spark, data_dir)).select(
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        try_divide("true_positives", "n_positive").alias("tpr"),
        try_divide("false_positives", "n_negative").alias("fpr"),
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and actual purchase rates and gains per month and score decile."""
    return metrics.decile_gains(
        _read_scores(spark, data_dir), tie_break="score_id", by=["period"]
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, *, error: float = 0.01
) -> DataFrame:
    """Estimate each month's ROC AUC to within ``error`` in a single pass over the scores."""
    return sketched_auc(_read_scores(spark, data_dir), ["period"], error)


def approx_score_cutoffs(
    spark: SparkSession, data_dir: str, *, top_percents: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Estimate the monthly score thresholds that select the given top percentages of accounts."""
    probabilities = {percent: 1 - percent / 100 for percent in top_percents}
    cutoffs = approx_quantiles(
        _read_scores(spark, data_dir).where(has_valid_score()),
        ["period"],
        "score",
        probabilities,
    )
    return cutoffs.withColumnsRenamed({"point": "top_percent", "quantile": "threshold"})


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_scores")
