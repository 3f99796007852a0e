"""Clustering evaluation metrics. The input has a ``cluster`` per point, and all noise is treated as one group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import log_factorial
from gatelens.models.dbscan import NOISE
from gatelens.runtime import checkpoint, create_small_df


class ClusterAgreement:
    """Measures agreement between clusters and the rule-based ``label`` using their contingency table."""

    def __init__(self, clustered: DataFrame) -> None:
        self._spark = clustered.sparkSession
        grouping_set = "CASE WHEN label IS NULL THEN 'cluster' WHEN cluster IS NULL THEN 'label' ELSE 'joint' END"
        self._parts = checkpoint(
            clustered.groupingSets(
                [("label", "cluster"), ("label",), ("cluster",)], "label", "cluster"
            )
            .agg(F.expr("count(*) AS size"))
            .selectExpr(f"{grouping_set} AS split", "cluster", "size")
        )
        grouping_stats = self._parts.groupBy("split").agg(
            F.expr("count(*) AS parts"),
            F.expr("sum(size) AS points"),
            F.expr(
                "IF(count(*) = 1, 0, ln(sum(size)) - sum(size * ln(size)) / sum(size)) AS entropy"
            ),
            F.expr("sum(CAST(size AS decimal(19, 0)) * (size - 1)) AS pairs"),
            F.expr(f"coalesce(sum(size) FILTER (WHERE cluster = {NOISE}), 0) AS noise"),
        )
        self._splits = {row.split: row for row in grouping_stats.collect()}

    def quality_scores(self) -> DataFrame:
        """Return point, cluster and noise counts, homogeneity, completeness, V-measure and adjusted Rand index.

        Empty input returns an empty result.
        """
        schema = """points bigint, clusters bigint, noise_points bigint,
                    homogeneity double, completeness double, v_measure double, adjusted_rand double"""
        if not self._splits:
            return create_small_df(self._spark, [], schema)
        labels = self._splits["label"]
        groups = self._splits["cluster"]
        homogeneity = (
            self._mutual_information() / labels.entropy if labels.entropy else 1.0
        )
        completeness = (
            self._mutual_information() / groups.entropy if groups.entropy else 1.0
        )
        v_measure = 2 * homogeneity * completeness / (homogeneity + completeness or 1.0)
        num_clusters = groups.parts - bool(groups.noise)
        row = (
            groups.points,
            num_clusters,
            groups.noise,
            homogeneity,
            completeness,
            v_measure,
            self._adjusted_rand(),
        )
        return create_small_df(self._spark, [row], schema)

    def adjusted_mutual_information(self) -> DataFrame:
        """Return the label and cluster entropies and the raw and chance-adjusted mutual information.

        Empty input returns an empty result.
        """
        schema = """label_entropy double, group_entropy double, mutual_information double,
                    adjusted_mutual_information double"""
        if not self._splits:
            return create_small_df(self._spark, [], schema)
        entropies = self._splits["label"].entropy, self._splits["cluster"].entropy
        adjusted_mi = 1.0
        if not self._identical():
            expected_mi = self._expected_mutual_information()
            adjusted_mi = (self._mutual_information() - expected_mi) / (
                sum(entropies) / 2 - expected_mi
            )
        return create_small_df(
            self._spark, [(*entropies, self._mutual_information(), adjusted_mi)], schema
        )

    def _identical(self) -> bool:
        return len({stats.parts for stats in self._splits.values()}) == 1

    def _mutual_information(self) -> float:
        label, cluster, joint = (
            self._splits[name].entropy for name in ("label", "cluster", "joint")
        )
        return min(max(label + cluster - joint, 0.0), label, cluster)

    def _adjusted_rand(self) -> float:
        if self._identical():
            return 1.0
        label, cluster, joint = (
            int(self._splits[name].pairs) for name in ("label", "cluster", "joint")
        )
        total_pairs = math.perm(self._splits["joint"].points, 2)
        return (
            2
            * (joint * total_pairs - label * cluster)
            / ((label + cluster) * total_pairs - 2 * label * cluster)
        )

    def _expected_mutual_information(self) -> float:
        """Compute the expected mutual information under the hypergeometric model (Vinh et al., 2010).

        Sums over the overlaps of each label of size a with each cluster of size b. Overlaps more than twelve
        standard deviations plus a margin from the mean are negligible at double precision and can be skipped.
        """
        n = self._splits["joint"].points
        label_sizes = ", ".join(
            f"{row.size}L" for row in self._parts.filter("split = 'label'").collect()
        )

        def unnormalised_log_prob(overlap: str) -> str:
            cells = (
                overlap,
                f"a - {overlap}",
                f"b - {overlap}",
                f"{n} - a - b + {overlap}",
            )
            return f"-({' + '.join(map(log_factorial, cells))})"

        return (
            self._parts.filter("split = 'cluster'")
            .groupBy(F.expr("size AS b"))
            .agg(F.expr("count(*) AS groups"))
            .selectExpr("*", f"posexplode(array({label_sizes})) AS (label, a)")
            .selectExpr(
                "*",
                f"double(a) * b / {n} AS mean",
                f"greatest(a + b - {n}, 0) AS fewest",
            )
            .selectExpr(
                "*",
                "greatest(fewest, floor(mean)) AS usual",
                "ceil(12 * sqrt(mean)) + 50 AS margin",
            )
            .selectExpr(
                "*",
                "explode(sequence(greatest(fewest, usual - margin), least(a, b, usual + margin))) AS x",
            )
            .selectExpr(
                "*",
                f"exp({unnormalised_log_prob('x')} - {unnormalised_log_prob('usual')}) AS odds",
            )
            .groupBy("label", "b", "groups")
            .agg(
                F.expr(f"sum(odds * x / {n} * ln(x / mean)) / sum(odds) AS information")
            )
            .selectExpr("sum(groups * information)")
            .first()[0]
        )
