"""Out-of-time experiments: train on one month and evaluate on the next, whose labels are known.

Each variant trains one model, with early stopping on its first fold. Variants are fitted
concurrently and share the same cleaned tables and feature tables.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from creditcue.jobs.inputs import create_dataset_builder
from creditcue.operators.boosting import QUICK, Boosting, fit_ensemble
from creditcue.operators.metrics import roc_auc
from creditcue.operators.sampling import Sampling
from creditcue.plans.datasets import Datasets
from creditcue.plans.features import FeatureConfig, get_feature_groups
from creditcue.session import map_concurrently
from creditcue.sources.scratch import materialize, resolve_output_dir
from creditcue.timeline import FeatureWindow, add_months


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
    n_periods: int = 3,
    boosting: Boosting = QUICK,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Score each of the last ``n_periods`` months with a model trained on the previous month."""
    output_dir = resolve_output_dir(spark, out_dir, "rolling_backtest")
    horizons = [_shift_horizon_back(horizon, offset) for offset in range(n_periods + 1)]
    datasets = _prepare_datasets(spark, data_dir, output_dir, features, horizons)

    def backtest_period(eval_horizon: FeatureWindow) -> DataFrame:
        trial = _Trial(
            datasets,
            eval_horizon,
            Sampling(seed=boosting.seed),
            _cases(datasets, eval_horizon),
        )
        scores = trial.scores(boosting).withColumn("period", lit(eval_horizon.cutoff))
        return scores.select("row_id", "period", "label", "score")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, backtest_period, horizons[:-1])
    )


def negative_ratio_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
    ratios: Sequence[int] = (3, 6, 8),
    boosting: Boosting = QUICK,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Compare negative sampling ratios (non-purchases per purchase) by out-of-time AUC."""
    output_dir = resolve_output_dir(spark, out_dir, "negative_ratio_sweep")
    datasets = _prepare_datasets(
        spark,
        data_dir,
        output_dir,
        features,
        [horizon, _shift_horizon_back(horizon, 1)],
    )
    eval_df = materialize(_cases(datasets, horizon))

    def score_ratio(ratio: int) -> DataFrame:
        trial = _Trial(datasets, horizon, Sampling(ratio, boosting.seed), eval_df)
        return materialize(trial.scores(boosting).withColumn("ratio", lit(ratio)))

    scores = reduce(DataFrame.unionByName, map_concurrently(spark, score_ratio, ratios))
    mean_scores = scores.groupBy("ratio").agg(avg("score").alias("mean_score"))
    return _evaluate_auc(scores, "ratio").join(mean_scores, "ratio")


def feature_block_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
    boosting: Boosting = QUICK,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Compare the out-of-time AUC of each feature block alone with that of the full feature set."""
    output_dir = resolve_output_dir(spark, out_dir, "feature_block_ablation")
    datasets = _prepare_datasets(
        spark,
        data_dir,
        output_dir,
        features,
        [horizon, _shift_horizon_back(horizon, 1)],
    )
    eval_df = materialize(_cases(datasets, horizon))
    trial = _Trial(datasets, horizon, Sampling(seed=boosting.seed), eval_df)

    def score_block(block: str | None) -> DataFrame:
        return materialize(
            trial.scores(boosting, block).withColumn("block", lit(block or "all"))
        )

    scores = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, score_block, [*get_feature_groups(), None]),
    )
    return _evaluate_auc(scores, "block")


class _Trial:
    """A training sample from the month before a cutoff and an evaluation set from the cutoff month.

    Both use the same feature layout.
    """

    def __init__(
        self,
        datasets: Datasets,
        eval_horizon: FeatureWindow,
        sampling: Sampling,
        eval_df: DataFrame,
    ) -> None:
        train_horizon = _shift_horizon_back(eval_horizon, 1)
        self._training = datasets.training_set(
            train_horizon, train_horizon.cutoff, sampling
        )
        self._cases = eval_df

    def scores(self, boosting: Boosting, block: str | None = None) -> DataFrame:
        """Fit a model on one feature block (all blocks if None) and score the evaluation set."""
        train_df = self._training.rows
        features = self._training.layout.names(block)
        model = fit_ensemble(train_df, features, boosting, folds=[0])
        n_train = train_df.select(F.count("*")).scalar().alias("n_train")
        return model.score(self._cases).select("row_id", "label", "score", n_train)


def _cases(datasets: Datasets, eval_horizon: FeatureWindow) -> DataFrame:
    """Build the cutoff month's evaluation set using the previous month's feature layout.

    The layout does not depend on sampling.
    """
    return datasets.evaluation_set(
        eval_horizon, datasets.layout(_shift_horizon_back(eval_horizon, 1))
    )


def _shift_horizon_back(horizon: FeatureWindow, count: int) -> FeatureWindow:
    return replace(horizon, cutoff=add_months(horizon.cutoff, -count))


def _prepare_datasets(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    features: FeatureConfig,
    horizons: Sequence[FeatureWindow],
) -> Datasets:
    """Precompute each horizon's feature tables once so that trials can share them."""
    datasets = create_dataset_builder(spark, data_dir, folder, features)
    datasets.prepare(horizons)
    return datasets


def _evaluate_auc(scores: DataFrame, variant_column: str) -> DataFrame:
    n_eval = col("n_positive") + col("n_negative")
    auc_df = roc_auc(scores, by=[variant_column, "n_train"])
    return auc_df.select(variant_column, "n_train", n_eval.alias("n_eval"), "auc")
