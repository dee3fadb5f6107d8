"""Linear models over hashed word features, trained with Spark ML and saved as self-contained pipelines.

Feature hashing keeps the model size fixed regardless of vocabulary size. Texts are lowercased and never truncated,
and a null text is treated as empty.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, greatest, least, lit

from reviewsieve.functions.columns import MAX_RATING, MIN_RATING
from reviewsieve.sources.storage import ScratchSpace

_NUM_FEATURES = 2**15
_REG_PARAM = 0.002
_MAX_ITERATIONS = 25
_WORD = r"[\p{L}\p{N}$+?\[\]]+"


def train_rating_model(
    examples: DataFrame,
    path: str,
    text_column: str = "text",
    label_column: str = "rating",
) -> None:
    """Fit a ridge regression of the rating on term frequencies and save it to ``path``, which must not exist."""
    feature_stages = [
        _build_tokenizer(),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=_NUM_FEATURES),
        Normalizer(inputCol="_counts", outputCol="features"),
    ]
    regression = LinearRegression(
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        solver="l-bfgs",
    )
    _fit_and_save(
        feature_stages,
        regression,
        _build_training_set(
            examples, text_column, label_column, [(MIN_RATING + MAX_RATING) / 2]
        ),
        path,
    )


def predict_ratings(df: DataFrame, path: str, text_column: str = "text") -> DataFrame:
    """Add ``predicted_rating``, clamped to the rating scale, using the model saved at ``path``."""
    clamped_rating = greatest(
        least("prediction", lit(float(MAX_RATING))), lit(float(MIN_RATING))
    )
    return _apply_model(df, path, text_column).select(
        *df.columns, clamped_rating.alias("predicted_rating")
    )


def train_offence_model(
    examples: DataFrame,
    path: str,
    text_column: str = "text",
    label_column: str = "offensive",
) -> None:
    """Fit a logistic regression of the verdict on word presence and save it to ``path``, which must not exist.

    Features are binary rather than term frequencies because one insult makes a text offensive regardless of length.
    """
    feature_stages = [
        _build_tokenizer(),
        HashingTF(
            inputCol="_words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
    ]
    regression = LogisticRegression(
        regParam=_REG_PARAM, standardization=False, maxIter=_MAX_ITERATIONS
    )
    _fit_and_save(
        feature_stages,
        regression,
        _build_training_set(examples, text_column, label_column, [0.0, 1.0]),
        path,
    )


def score_offence(df: DataFrame, path: str, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that moderators would find the text offensive, using the model at ``path``."""
    return _apply_model(df, path, text_column).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def _build_tokenizer() -> RegexTokenizer:
    return RegexTokenizer(
        inputCol="_text", outputCol="_words", pattern=_WORD, gaps=False
    )


def _build_training_set(
    examples: DataFrame, text_column: str, label_column: str, prior_labels: list[float]
) -> DataFrame:
    """Return the examples plus one empty text per prior label, so that empty input yields a neutral model."""
    labelled = examples.select(
        coalesce(text_column, lit("")).alias("_text"),
        col(label_column).cast("double").alias("label"),
    )
    prior_rows = examples.sparkSession.range(1, numPartitions=1).select(
        lit(""), explode(lit(prior_labels))
    )
    return labelled.union(prior_rows)


def _fit_and_save(
    feature_stages: list[Transformer],
    estimator: Estimator,
    examples: DataFrame,
    path: str,
) -> None:
    """Fit and save the pipeline. Feature vectors are materialised first because fitting makes several passes."""
    with ScratchSpace(examples.sparkSession) as scratch:
        model = estimator.fit(
            scratch.save(
                PipelineModel(feature_stages)
                .transform(examples)
                .select("features", "label")
            )
        )
        PipelineModel([*feature_stages, model]).save(path)


def _apply_model(df: DataFrame, path: str, text_column: str) -> DataFrame:
    return PipelineModel.load(path).transform(
        df.withColumn("_text", coalesce(text_column, lit("")))
    )
