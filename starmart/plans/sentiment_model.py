"""A learned sentiment classifier: trained on rated reviews, applied to tips.

Reviews rated 4 or 5 are positive examples and 1 or 2 negative; 3 and
unrated or text-less reviews are not used. Reviews whose id ends in A to F are
held out for evaluation. The pipeline (letter-run tokens, hashed term
frequencies, IDF weights, logistic regression) is Spark ML, so training is a
distributed job and scoring is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_PATTERN = "[A-F]$"
NUM_FEATURES = 1 << 18


@dataclass
class ModelReport:
    accuracy: float
    roc_auc: float
    train_rows: int
    holdout_rows: int


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Rated review texts with label 1.0 (4-5 stars) or 0.0 (1-2 stars) and a holdout flag."""
    rated = reviews.where(F.col("text").isNotNull() & F.col("stars").isin(1, 2, 4, 5))
    return rated.select(
        "text",
        F.when(F.col("stars") >= 4, 1.0).otherwise(0.0).alias("label"),
        F.col("review_id").rlike(HOLDOUT_PATTERN).alias("holdout"),
    )


def sentiment_estimator(reg_param: float = 0.02, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])


def train(reviews: DataFrame) -> tuple[PipelineModel, ModelReport]:
    """Fit on the training reviews and evaluate on the held-out ones."""
    data = labelled_reviews(reviews)
    training = data.where(~F.col("holdout"))
    holdout = data.where(F.col("holdout"))
    model = sentiment_estimator().fit(training)
    scored = model.transform(holdout)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    report = ModelReport(accuracy, auc, training.count(), holdout.count())
    return model, report


def score_tips(model: PipelineModel, tips: DataFrame) -> DataFrame:
    """Positive probability and label of every distinct tip with text."""
    distinct_tips = tips.where(F.col("text").isNotNull()).dropDuplicates(["tip_id"])
    scored = model.transform(distinct_tips.select("tip_id", "text"))
    p = vector_to_array("probability")[1]
    return scored.select(
        "tip_id", p.alias("p_positive"),
        F.when(p >= 0.5, F.lit("positive")).otherwise(F.lit("negative")).alias("label"),
    )
