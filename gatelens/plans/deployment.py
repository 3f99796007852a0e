"""Jobs that train and publish versioned models from a statistics export, and batch-score later exports."""

import json
import re
import uuid
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gatelens.models.gaussian import (
    OUTLIER_DENSITY,
    Gaussian,
    fit_gaussian,
    score_density,
)
from gatelens.models.kmeans import Centres, fit_kmeans
from gatelens.models.mixture import Mixture, fit_detector, with_log_likelihood
from gatelens.models.regression import expected_failures
from gatelens.operators.points import service_points, unusable_rows
from gatelens.runtime import cached, run_concurrently
from gatelens.sources import files
from gatelens.sources.exports import load_statistics, cast_statistics
from gatelens.sources.warehouse import Warehouse

_VERSION_FILE_PATTERN = re.compile(r"models-(\d+)\.json")


@dataclass(frozen=True)
class ModelBundle:
    """The fitted models used for scoring. ``gaussian`` defines both the density detector and the regression line."""

    gaussian: Gaussian
    threshold: float = OUTLIER_DENSITY
    centres: Centres = Centres()
    mixture: Mixture | None = None

    def score(self, points: DataFrame) -> DataFrame:
        """Score each point independently with every model in the bundle."""
        scored = score_density(
            self.centres.assign(points), self.gaussian, self.threshold
        ).selectExpr(
            "service",
            "q",
            "s",
            "log_density",
            "is_outlier",
            f"{expected_failures(self.gaussian)} AS expected_s",
            "cluster",
        )
        return with_log_likelihood(scored, self.mixture, "mixture_log_likelihood")

    def save(self, spark: SparkSession, model_dir: str) -> int:
        """Publish the bundle as the next version in ``model_dir`` and return the version number.

        Writes to a temporary file and renames it, so readers never see a partial write.
        """
        version = _latest_version(spark, model_dir) + 1
        temp_path = f"{model_dir}/_draft-{uuid.uuid4().hex}"
        files.write_text(spark, temp_path, json.dumps(asdict(self), indent=2))
        files.move(spark, temp_path, f"{model_dir}/models-{version}.json")
        return version

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> Self:
        """Load a published version (the latest by default) without loss of numeric precision."""
        version = version or _latest_version(spark, model_dir)
        if not version:
            raise FileNotFoundError(f"no models have been published in {model_dir}")
        payload = json.loads(
            files.read_text(spark, f"{model_dir}/models-{version}.json")
        )
        centres, mixture = payload["centres"], payload["mixture"]
        if mixture:
            components = tuple(
                Gaussian(**component) for component in mixture["components"]
            )
            mixture = Mixture(
                tuple(mixture["weights"]), components, mixture["mean_log_likelihood"]
            )
        centres = Centres(tuple(map(tuple, centres["positions"])), centres["inertia"])
        return cls(
            Gaussian(**payload["gaussian"]), payload["threshold"], centres, mixture
        )


def train_models(
    export: DataFrame, model_dir: str, threshold: float = OUTLIER_DENSITY
) -> ModelBundle:
    """Fit the density, regression, k-means and mixture models to stored service statistics, and publish them."""
    if not threshold > 0:
        raise ValueError("the density threshold must be positive")
    spark = export.sparkSession
    with cached(service_points(load_statistics(export))) as points:
        gaussian = fit_gaussian(points)
        centres, mixture = run_concurrently(
            spark, lambda: fit_kmeans(points), lambda: fit_detector(points)
        )
    bundle = ModelBundle(gaussian, threshold, centres, mixture)
    bundle.save(spark, model_dir)
    return bundle


def predict_services(
    export: DataFrame, model_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Score stored service statistics with the latest models; overwrite ``predictions`` and ``unscored_rows``."""
    bundle = ModelBundle.load(warehouse.spark, model_dir)
    warehouse.replace("unscored_rows", unusable_rows(cast_statistics(export)))
    return warehouse.replace(
        "predictions", bundle.score(service_points(load_statistics(export)))
    )


def _latest_version(spark: SparkSession, model_dir: str) -> int:
    matches = map(_VERSION_FILE_PATTERN.fullmatch, files.list_folder(spark, model_dir))
    return max((int(match[1]) for match in matches if match), default=0)
