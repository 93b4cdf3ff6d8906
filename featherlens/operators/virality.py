"""What makes a post successful: features ranked by their tie with the score, and a model that predicts success."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlens.operators.posts import EMBEDDING_SIZE
from featherlens.operators.ranking import mean_ranks
from featherlens.operators.selection import exact_median
from featherlens.session import stored

log = logging.getLogger(__name__)

FACTORS = ("posted_hour", "detections", "persons", "faces", "h_mean", "s_mean", "v_mean", "text_length")
#: Directions that a mean text vector is reduced to, so that its many values do not drown the other features.
MEANINGS = 8
#: Strength of the penalty on the model's weights.
PENALTY = 0.001
#: Files whose name's MD5 starts with one of these are kept for testing, about a quarter.
TEST_DIGITS = ("0", "1", "2", "3")


def score_factors(posts: DataFrame) -> DataFrame:
    """Spearman's rank correlation of each feature with the score, strongest first.

    Returns feature, posts (rows that have the feature), correlation and strength_rank. Values are compared at six decimal
    places. Without two rows, or with a single value on either side, the correlation is null.
    """
    numbers = [F.struct(F.lit(name).alias("feature"), F.round(F.col(name).cast("double"), 6).alias("x")) for name in FACTORS]
    values = stored(posts.select(F.round("score", 6).alias("y"), F.inline(F.array(*numbers))).filter("x is not null")
                    .groupBy("feature", "x", "y").agg(F.count("*").alias("n")), "factor-values")
    ranked = (values.join(mean_ranks(values, "feature", "x").withColumnRenamed("rank", "x_rank"), ["feature", "x"])
              .join(mean_ranks(values, "feature", "y").withColumnRenamed("rank", "y_rank"), ["feature", "y"]))
    middle = (values.groupBy("feature").agg(F.sum("n").alias("posts"))
              .withColumn("middle", (F.col("posts") + 1) / 2))  # the mean of all ranks
    x, y, n = F.col("x_rank") - F.col("middle"), F.col("y_rank") - F.col("middle"), F.col("n")
    sums = (ranked.join(F.broadcast(middle), "feature").groupBy("feature")  # eight rows
            .agg(F.first("posts").alias("posts"), F.sum(n * x * y).alias("xy"), F.sum(n * x * x).alias("xx"),
                 F.sum(n * y * y).alias("yy")))
    names = posts.sparkSession.createDataFrame([(name,) for name in FACTORS], "feature string")
    found = names.join(sums, "feature", "left").select(
        "feature", F.coalesce("posts", F.lit(0)).alias("posts"),
        F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy")).alias("correlation"))
    strongest = Window.orderBy(F.desc_nulls_last(F.round(F.abs("correlation"), 9)), "feature")
    return found.withColumn("strength_rank", F.row_number().over(strongest))


def is_test_post(filename: Column | str = "filename") -> Column:
    """Whether a post is kept for testing; copies and cross-posts of a file share their side."""
    return F.left(F.md5(F.col(filename) if isinstance(filename, str) else filename), F.lit(1)).isin(*TEST_DIGITS)


def _model_input(posts: DataFrame) -> DataFrame:
    """Features without gaps: a missing number is 0 beside a mark that it is missing, a missing vector is all zeros."""
    zeros = F.array_repeat(F.lit(0.0), EMBEDDING_SIZE)
    filled = {f"{name}_filled": F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in FACTORS}
    missing = {f"{name}_missing": F.col(name).isNull().cast("double") for name in FACTORS}
    return posts.withColumns(filled | missing | {"meaning": array_to_vector(F.coalesce("embedding", zeros))})


@dataclass
class ViralityModel:
    """A fitted model with the score above which a training post counted as viral."""

    model: PipelineModel
    viral_above: float | None
    area_under_curve: float | None

    def probabilities(self, posts: DataFrame) -> DataFrame:
        """`posts` with the predicted chance of going viral as `probability`."""
        return score_posts(self.model, posts)


def score_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """`posts` with the chance of going viral that a fitted, perhaps reloaded, model predicts."""
    scored = model.transform(_model_input(posts)).withColumn("chance", vector_to_array("probability")[1])
    return scored.select(*posts.columns, F.col("chance").alias("probability"))


def fit_virality(posts: DataFrame, path: str) -> ViralityModel:
    """Train on the posts that are not test posts, save the model at `path`, and measure it on the test posts.

    A post is viral if its score is above the median of the training posts that have one.
    """
    train = posts.filter(~is_test_post())
    above = exact_median(train, "score")
    viral = F.coalesce(F.col("score") > F.lit(above), F.lit(False))
    names = [f"{name}_{kind}" for name in FACTORS for kind in ("filled", "missing")]
    steps = Pipeline(stages=[
        PCA(k=MEANINGS, inputCol="meaning", outputCol="meanings"),
        VectorAssembler(inputCols=[*names, "meanings"], outputCol="features"),
        LogisticRegression(labelCol="viral", regParam=PENALTY, maxIter=200)])
    model = steps.fit(_model_input(train).withColumn("viral", viral.cast("double")))
    model.write().overwrite().save(path)
    tested = score_posts(model, posts.filter(is_test_post())).withColumn("viral", viral.cast("double"))
    sides = tested.agg(F.count_distinct("viral")).first()[0]
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="viral",
                                         numBins=0).evaluate(tested) if sides == 2 else None
    log.info("area under the ROC curve on test posts: %s", area)
    return ViralityModel(model, above, area)
