"""Score incoming accounts with a pretrained model and precomputed features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditcue.plans.datasets import encode_anchors
from creditcue.plans.model import PropensityModel
from creditcue.plans.run import PropensityRun
from creditcue.schema import ACCOUNT_KEY
from creditcue.session import run_concurrently
from creditcue.sources.store import StoredTable, VersionedFolder


@dataclass(frozen=True)
class AccountScorer:
    """A trained model and a stored feature table with one row per account."""

    model: PropensityModel
    features: DataFrame

    def score(self, requests: DataFrame) -> DataFrame:
        """Return ``row_id``, the account key and ``score`` for each request.

        Features default to zero for unknown accounts.
        """
        anchors = requests.select("row_id", *ACCOUNT_KEY)
        encoded_df = encode_anchors(anchors, self.features, self.model.layout)
        return self.model.score(encoded_df).select(*anchors.columns, "score")


def prepare_scorer(run: PropensityRun, folder: VersionedFolder) -> AccountScorer:
    """Load the scorer recorded in ``folder``, or train and save one if none exists.

    New files change the run's input version, but must not trigger retraining.
    """
    spark = folder.spark
    feature_table = StoredTable(spark, f"{folder.root}/features")
    if version := folder.current():
        model = PropensityModel.load(VersionedFolder(spark, version.manifest["model"]))
        return AccountScorer(model, feature_table.read())

    model_dir = run.model_folder.root
    model, features_df = run_concurrently(
        spark,
        run.train,
        lambda: feature_table.write(run.datasets.scoring_features(run.months).joined()),
    )
    folder.record(model=model_dir)
    return AccountScorer(model, features_df)
