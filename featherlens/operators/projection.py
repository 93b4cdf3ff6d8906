"""Principal component projection of record embeddings with Spark ML.

The covariance is accumulated across the cluster (a dim x dim matrix, 384 x 384 for the default
encoder), and only that matrix is decomposed on the driver, so the cost grows with the number of
rows only through distributed passes. Vectors are centred first because ML's PCA model does not centre.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from featherlens.operators.search import unique_records
from featherlens.session import stored

MIN_ROWS = 10
MAX_COMPONENTS = 50


def pca_embeddings(records: DataFrame, dim: int = 384, max_components: int = MAX_COMPONENTS,
                   min_rows: int = MIN_ROWS, column: str = "embedding") -> DataFrame:
    """Project distinct valid embeddings of length `dim` on their top principal components.

    Empty with fewer than `min_rows` rows; otherwise c = min(max_components, rows, dim) components,
    each fixed up to sign.
    """
    spark = records.sparkSession
    # The vectors are read by several passes (count, mean, covariance, projection): store them once.
    uniq = stored(unique_records(records, dim, column), "pca-vectors")
    n = uniq.count()
    if n < min_rows:
        return spark.createDataFrame([], "path string, detection_id int, projection array<double>")
    c = min(max_components, n, dim)
    vec = uniq.select("path", "detection_id", array_to_vector(column).alias("_v"))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="_v", outputCol="_c").fit(vec).transform(vec)
    model = PCA(k=c, inputCol="_c", outputCol="_p").fit(centred)
    return model.transform(centred).select("path", "detection_id", vector_to_array("_p").alias("projection"))
