"""Features for users who searched in the last 30 days: aggregates, embeddings and PCA."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import embedding, features
from aislewise.operators.pca import NUM_COMPONENTS, Projection, component_names
from aislewise.operators.scaling import Scaler
from aislewise.operators.searches import get_distinct_queries
from aislewise.operators.transformer import TransformerEncoder
from aislewise.operators.vector_format import VectorFormat
from aislewise.operators.word_vectors import word_encoder
from aislewise.queries import AS_OF
from aislewise.queries.search_log import last_30_days
from aislewise.sources import csv_exports
from aislewise.sources.journal import Journal
from aislewise.sources.scratch import materialize, scratch_folder
from aislewise.sources.tables import ShopData


def stored_behaviour(shop: ShopData, as_of: datetime) -> DataFrame:
    """Materialize each user's three behaviour features for jobs that read them repeatedly."""
    users = features.user_behaviour(last_30_days(shop, as_of))
    return materialize(users.select("user_id", *features.BEHAVIOUR_FEATURES))


def stored_features(shop: ShopData, as_of: datetime) -> tuple[DataFrame, VectorFormat]:
    """Materialize all user features and return them with their vector format."""
    encoder = word_encoder(shop.token_vectors)
    users = encoder.pack_users(last_30_days(shop, as_of))
    return materialize(users), encoder.format


def projected_features(shop: ShopData, as_of: datetime) -> tuple[DataFrame, Projection]:
    """Replace embeddings with principal components; return the features and fitted projection."""
    users, vector_format = stored_features(shop, as_of)
    projection = Projection.fit(users, "query_embedding", vector_format)
    return projection.apply(users, "query_embedding", vector_format), projection


def user_search_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's search count, click count and click ratio."""
    return features.user_totals(last_30_days(ShopData(spark, data_dir), as_of))


def user_category_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's search counts by category and their most searched category."""
    profiles = features.category_profiles(
        last_30_days(ShopData(spark, data_dir), as_of)
    )
    return profiles.select("user_id", "category_counts", "main_category")


def embed_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Embed each distinct query once as the mean vector of its in-vocabulary words."""
    shop = ShopData(spark, data_dir)
    return word_encoder(shop.token_vectors).encode(
        get_distinct_queries(last_30_days(shop, as_of))
    )


def embed_queries_transformer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Embed each distinct query once by mean-pooling the transformer's last hidden state."""
    shop = ShopData(spark, data_dir)
    encoder = TransformerEncoder.from_tables(shop.encoder_vocab, shop.encoder_weights)
    return encoder.encode(get_distinct_queries(last_30_days(shop, as_of)))


def attach_embeddings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's distinct queries with their search counts and embeddings."""
    query_embeddings = embed_queries(spark, data_dir, as_of)
    return embedding.attach_embeddings(
        last_30_days(ShopData(spark, data_dir), as_of), query_embeddings
    )


def user_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return totals, click ratio, main category and mean query embedding per user who searched."""
    shop = ShopData(spark, data_dir)
    return word_encoder(shop.token_vectors).encode_users(last_30_days(shop, as_of))


def export_features_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export user features, including category counts and embeddings, to CSV and read them back."""
    shop = ShopData(spark, data_dir)
    journal = Journal(spark, scratch_folder(spark, "export"))
    encoder = word_encoder(shop.token_vectors)
    users = encoder.encode_users(last_30_days(shop, as_of), category_counts=True)
    with journal.step("export features") as step:
        csv_exports.export_features(step, users)
    return csv_exports.read_exported_features(journal)


def standardize_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Standardize each user's three behaviour features to z-scores."""
    users = stored_behaviour(ShopData(spark, data_dir), as_of)
    scaler = Scaler.fit(users, features.BEHAVIOUR_FEATURES)
    z_scores = users.select(
        "user_id", *map(scaler.z_score, features.BEHAVIOUR_FEATURES)
    )
    return z_scores.toDF("user_id", "z_searches", "z_clicks", "z_ratio")


def pca_project(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Project each user's mean query embedding onto five principal components.

    Components that cannot be fitted because there are too few users are null.
    """
    users, projection = projected_features(ShopData(spark, data_dir), as_of)
    missing_components = component_names(NUM_COMPONENTS)[len(projection.names) :]
    null_columns = (
        F.lit(None).cast("double").alias(name) for name in missing_components
    )
    return users.select("user_id", *projection.names, *null_columns)


def pca_explained_variance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the variance in users' mean query embeddings explained by each of five components."""
    _, projection = projected_features(ShopData(spark, data_dir), as_of)
    return projection.explained_variance(spark)
