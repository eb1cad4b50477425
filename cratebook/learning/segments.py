"""Cluster companies by the mix of crate types they order."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, get, lit

from cratebook.learning.features import feature_vector
from cratebook.operators.filters import has_known_crate_type
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.workspace import materialize
from cratebook.schemas import CRATE_TYPES

# Effectively unlimited: each k-means iteration reduces within-cluster variance, so it converges.
_MAX_ITERATIONS = 2**31 - 1


def segment_companies(
    orders: DataFrame, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each company's share of every known crate type and its k-means `segment`.

    Segments are numbered from 0 by descending plastic share. Small companies have few possible
    mixes, so k-means runs on the distinct mixes, each weighted by its number of companies.
    """
    shares = {
        f"{name.lower()}_share": count_if(col("crate_type") == name) / count("*")
        for name in CRATE_TYPES
    }
    companies = materialize(
        filter_not_null(orders, "company_id")
        .where(has_known_crate_type())
        .groupBy("company_id")
        .agg(*[share.alias(name) for name, share in shares.items()])
    )
    features = feature_vector(map(col, shares))
    mixes = companies.groupBy(*shares).count().select(features, "count")
    if mixes.count() < 2:
        return companies.withColumn("segment", lit(0))

    k_means = KMeans(
        k=segments, weightCol="count", maxIter=_MAX_ITERATIONS, tol=1e-6, seed=seed
    )
    model = k_means.fit(mixes)
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = [sorted(centers, reverse=True).index(center) for center in centers]
    segment = get(lit(segment_ids), col("prediction")).alias("segment")
    return model.transform(companies.select("*", features)).select(
        *companies.columns, segment
    )
