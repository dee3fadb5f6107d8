"""Machine learning queries. Rows whose ID is divisible by five are held out for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reviewsieve.feed import REVIEW_ROLES
from reviewsieve.functions.columns import any_null, valid_rating_or_null
from reviewsieve.learning import text_models
from reviewsieve.learning.suggestions import suggest_terms
from reviewsieve.operators.versions import latest_per_key
from reviewsieve.queries.tables import banned_words, load, load_uploaded_reviews
from reviewsieve.sources.storage import ScratchSpace

HOLD_OUT_EVERY = 5


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating from the text of each review whose rating is missing, out of range or held out."""
    scratch = ScratchSpace(spark, "ratings")
    valid_df = load_uploaded_reviews(spark, data_dir).filter(
        ~any_null(REVIEW_ROLES.key) & (col("text") != "")
    )
    reviews_df = scratch.save(latest_per_key(valid_df))
    has_valid_rating = valid_rating_or_null("rating").isNotNull()
    is_training = has_valid_rating & (col("review_id") % HOLD_OUT_EVERY != 0)
    text_models.train_rating_model(
        reviews_df.filter(is_training), scratch.path("model")
    )
    return text_models.predict_ratings(
        reviews_df.filter(~is_training), scratch.path("model")
    ).select(
        *REVIEW_ROLES.key,
        when(has_valid_rating, "holdout").otherwise("missing").alias("row_role"),
        "predicted_rating",
    )


def classify_offensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an offensiveness classifier on moderator labels and score each unlabelled or held-out text."""
    model_path = ScratchSpace(spark, "offence").path("model")
    reviews_df = load(spark, data_dir, "judged_reviews")
    has_label = col("offensive").isNotNull()
    is_training = has_label & (col("judged_id") % HOLD_OUT_EVERY != 0)
    text_models.train_offence_model(reviews_df.filter(is_training), model_path)
    return text_models.score_offence(
        reviews_df.filter(~is_training), model_path
    ).select(
        "judged_id",
        when(has_label, "holdout").otherwise("unjudged").alias("row_role"),
        "score",
    )


def suggest_banned_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new banned words, with supporting evidence, from contexts shared with banned words and moderator labels."""
    reviews_df = load(spark, data_dir, "reviews")
    labels_df = load(spark, data_dir, "judged_reviews")
    return suggest_terms(reviews_df, labels_df, banned_words(spark, data_dir))
