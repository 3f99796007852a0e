"""Local outlier factor (Breunig, Kriegel, Ng and Sander, 2000) using exact nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.tiles import nearest_neighbours, pack_tiles
from gatelens.runtime import checkpoint


def local_outlier_factors(
    points: DataFrame, num_neighbours: int = 20, tile_size: int = 512
) -> DataFrame:
    """Add ``outlier_factor``: the ratio of the neighbours' mean local density to the point's own, about 1 for inliers.

    Points are deduplicated by location, since duplicates could otherwise have infinite density. The factor is null
    if there is only one location. In two dimensions, a location can be a nearest neighbour of only a bounded number
    of others, so the joins below have no hot keys.
    """
    tiling = pack_tiles(points, tile_size)
    edges = checkpoint(nearest_neighbours(tiling, num_neighbours))
    k_distances = edges.groupBy(F.expr("id AS neighbour")).agg(
        F.expr("max(distance) AS radius")
    )
    densities = checkpoint(
        edges.join(k_distances, "neighbour")
        .groupBy("id")
        .agg(F.expr("1 / avg(greatest(distance, radius)) AS density"))
    )
    neighbour_densities = (
        edges.join(densities.withColumnRenamed("id", "neighbour"), "neighbour")
        .groupBy("id")
        .agg(F.expr("avg(density) AS density_around"))
    )
    joined = tiling.locations().join(densities, "id").join(neighbour_densities, "id")
    factors = joined.selectExpr("q", "s", "density_around / density AS outlier_factor")
    return tiling.to_points(points, factors, "outlier_factor")
