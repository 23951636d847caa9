"""K-means segmentation of products by visibility, rank and price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit, ln, stddev_pop, struct

from rankshelf.model import PRODUCT_KEY
from rankshelf.sources.scratch import materialize

FEATURES = {
    "impressions": "count(*)",
    "avg_position": "avg(position)",
    "avg_price": "avg(price)",
}


def segment_products(
    positions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each product's features and its zero-based `segment`.

    Features are log-transformed and standardized to zero mean and unit variance before clustering.
    """
    products = materialize(
        positions.dropna(subset=PRODUCT_KEY)
        .where("position >= 1 and price >= 1")
        .groupBy(*PRODUCT_KEY)
        .agg(*[expr(agg_expr).alias(feature) for feature, agg_expr in FEATURES.items()])
    )
    feature_stats = products.select(
        [struct(avg(ln(feature)), stddev_pop(ln(feature))) for feature in FEATURES]
    ).first()
    scaled_features = [
        (ln(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return products.withColumn("segment", lit(0))

    features_df = products.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
