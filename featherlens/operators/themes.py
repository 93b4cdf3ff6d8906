"""Themes: clusters of records whose texts mean similar things."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.vectors import unit_vector
from featherlens.operators.search import KEY, unique_records
from featherlens.session import stored

#: The clusters are final when no larger share of records would change sides.
UNSETTLED_SHARE = 0.005
MOST_ROUNDS = 200


def _nearest(centres: np.ndarray, own: np.ndarray | None = None):
    """Column function: the nearest centre of each vector and, given the centres that `own` clusters have, more of it."""

    @F.pandas_udf("cluster int, next int, distance double")
    def found(vectors: pd.Series) -> pd.DataFrame:
        rows = np.stack(vectors.to_numpy()).astype(np.float64)
        gaps = lambda to: np.maximum((to * to).sum(axis=1) - 2 * rows @ to.T, -1)  # ordered like distances
        cluster = gaps(centres).argmin(axis=1)
        to = centres if own is None else own
        return pd.DataFrame({"cluster": cluster.astype(np.int32), "next": gaps(to).argmin(axis=1).astype(np.int32),
                             "distance": np.linalg.norm(rows - to[cluster], axis=1)})

    return found


def _means(vectors: DataFrame, centres: np.ndarray) -> dict[int, np.ndarray]:
    """The mean of the records nearest to each centre; k small rows reach the driver."""
    placed = vectors.select(_nearest(centres)("unit").alias("to"), array_to_vector("unit").alias("vector"))
    rows = placed.groupBy("to.cluster").agg(Summarizer.mean(F.col("vector")).alias("mean")).collect()
    return {row["cluster"]: row["mean"].toArray() for row in rows}


def theme_clusters(records: DataFrame, k: int = 20, dim: int = 384, seed: int = 7) -> DataFrame:
    """Every usable record with its theme: path, detection_id, cluster, distance to the cluster's centre.

    Vectors are scaled to length one and clustered by k-means over all records. Rounds go on until hardly any record would
    change its cluster. A centre that loses all its records moves to the record farthest from its own centre. With k or
    fewer different vectors, each is a cluster of its own.
    """
    units = unique_records(records, dim)
    vectors = stored(units.select(*KEY, unit_vector("embedding").alias("unit")), "unit-vectors")
    different = vectors.select("unit").distinct().limit(k + 1).collect()
    if not different:
        return vectors.select(*KEY, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    if len(different) <= k:
        centres = np.array([row.unit for row in different])
        return _clustered(vectors, centres, centres)
    fitted = KMeans(k=k, seed=seed, maxIter=30, featuresCol="vector").fit(
        vectors.select(array_to_vector("unit").alias("vector")))
    centres = np.array(fitted.clusterCenters())
    for _ in range(MOST_ROUNDS):
        means = _means(vectors, centres)
        if len(means) == k:
            own = np.array([means[cluster] for cluster in range(k)])
            places = vectors.select(_nearest(centres, own)("unit").alias("to"))
            if places.agg(F.avg((F.col("to.cluster") != F.col("to.next")).cast("double"))).first()[0] <= UNSETTLED_SHARE:
                return _clustered(vectors, centres, own)
            centres = own
        else:
            full = np.array(list(means.values()))
            far = (vectors.groupBy("unit").agg(F.count("*")).select("unit", _nearest(full)("unit").distance.alias("distance"))
                   .orderBy(F.desc("distance"), "unit").limit(k - len(means)).collect())
            centres = np.concatenate([full, np.array([row.unit for row in far])])
    raise RuntimeError(f"themes did not settle in {MOST_ROUNDS} rounds")


def _clustered(vectors: DataFrame, centres: np.ndarray, own: np.ndarray) -> DataFrame:
    return (vectors.select(*KEY, _nearest(centres, own)("unit").alias("to"))
            .select(*KEY, "to.cluster", "to.distance"))
