"""Customer segmentation by k-means clustering instead of fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from tillbook.operators.customers.segments import customer_totals
from tillbook.sources.scratch import materialize

_MEASURES = ("orders", "spend")


def customer_clusters(
    lines: DataFrame, menu: DataFrame, k: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster customers by orders and spend, numbering clusters from 1 by ascending mean spend.

    Both features are log-transformed and standardised, so that a few outliers do not form their
    own k-means clusters. Fewer than ``k`` distinct points produce fewer clusters.
    """
    customers = materialize(customer_totals(lines, menu), "customers")
    if customers.isEmpty():
        return customers.withColumn("cluster", lit(1))
    features = _standardise_features(customers)

    # Bin customers into weighted points on a grid of 0.01 standard deviations, so the cost of the
    # k-means iterations does not grow with the number of customers.
    grid = customers.groupBy(
        *(F.round(x, 2).alias(name) for name, x in features.items())
    ).count()
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        grid
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k, seed=seed, weightCol="count", tol=1e-3, maxIter=200, solver="row"
    )
    model = k_means.fit(vectors)

    distances = array(
        *(
            sum(
                (x - float(coord)) ** 2 for x, coord in zip(features.values(), centroid)
            )
            for centroid in model.clusterCenters()
        )
    )
    nearest_cluster = array_position(distances, array_min(distances))
    clustered_df = customers.withColumn("cluster", nearest_cluster)
    mean_spend = dict(clustered_df.groupBy("cluster").agg(avg("spend")).collect())
    spend_rank = array_position(
        lit(sorted(mean_spend, key=mean_spend.get)), col("cluster")
    )
    return clustered_df.withColumn("cluster", spend_rank.cast("int"))


def _standardise_features(customers: DataFrame) -> dict[str, Column]:
    """Return the z-score of each log-transformed feature, or 0 if the feature is constant."""
    log_cols = {name: log1p(name) for name in _MEASURES}
    moments = customers.agg(
        *(array(avg(x), stddev_pop(x)) for x in log_cols.values())
    ).first()
    return {
        name: (x - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for (name, x), (mean, stddev) in zip(log_cols.items(), moments)
    }
