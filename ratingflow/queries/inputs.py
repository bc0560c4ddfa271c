"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.models.features import FeatureSet, text_inputs
from ratingflow.models.network import Network
from ratingflow.models.storage import PRODUCTION, networks_in
from ratingflow.operators.ratings import (
    PAIR_COLUMNS,
    deduplicate_reviews,
    drop_null_ids,
)
from ratingflow.operators.vector_tables import Factors
from ratingflow.plans.promotion import ServedModel
from ratingflow.session import run_concurrently
from ratingflow.sources.tables import read_table


def rated_pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated reviews with non-null user and business IDs."""
    return deduplicate_reviews(
        drop_null_ids(read_table(spark, data_dir, "reviews")), *PAIR_COLUMNS, *columns
    )


def read_rating_file(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    """Read the ``rating_files`` table, filtered to the given file name."""
    return read_table(spark, data_dir, "rating_files").filter(
        F.col("file_name") == file_name
    )


def load_vector_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the unparsed user and business vector exports."""
    user_vectors = read_table(spark, data_dir, "user_vectors").select(
        "row_no", "user_id", "features"
    )
    return user_vectors, read_table(spark, data_dir, "item_vectors").select(
        "business_id", "features"
    )


def load_stored_factors(spark: SparkSession, data_dir: str) -> Factors:
    """Load the stored latent factors used for serving."""
    return Factors.from_exports(*load_vector_exports(spark, data_dir))


def load_training_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Load the features for training a new network: category flags for the current vocabulary and stored vectors."""
    return FeatureSet.from_exports(
        read_table(spark, data_dir, "businesses"), *load_vector_exports(spark, data_dir)
    )


def load_features_with_text(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Load the training features and append the mean user and business review embeddings."""
    embeddings = read_table(spark, data_dir, "review_embeddings")
    base_features, text_features = run_concurrently(
        spark,
        lambda: load_training_features(spark, data_dir),
        lambda: text_inputs(embeddings),
    )
    return base_features.followed_by(text_features)


def load_production_network(spark: SparkSession, data_dir: str) -> Network | None:
    """Load the production network, or return ``None`` if it does not exist."""
    return networks_in(
        read_table(spark, data_dir, "mlp_models").filter(
            F.col("model_id") == PRODUCTION
        )
    ).get(PRODUCTION)


def load_served_model(spark: SparkSession, data_dir: str) -> ServedModel | None:
    """Load the production network with the stored factors, or return ``None`` if the network does not exist."""
    network = load_production_network(spark, data_dir)
    businesses = read_table(spark, data_dir, "businesses")
    return (
        ServedModel(
            PRODUCTION, network, load_stored_factors(spark, data_dir), businesses
        )
        if network
        else None
    )
