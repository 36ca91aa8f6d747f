"""Categorical feature encoding for the regression models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, lit, upper

# Number of hash buckets. No category is dropped regardless of cardinality, but collisions share a coefficient.
N_HASH_FEATURES = 1 << 15


def traits(**categories: Column) -> Column:
    """Encode categorical columns as tokens such as `style=CAPE`. Values are uppercased and null is its own category."""
    normalized = {
        name: upper(value.cast("string")) for name, value in categories.items()
    }
    return array(
        *[concat_ws("=", lit(name), value) for name, value in normalized.items()]
    )


def hash_features(df: DataFrame) -> DataFrame:
    """Hash the `traits` column into `trait_vector`. Categories unseen in training usually map to a zero coefficient."""
    return HashingTF(
        numFeatures=N_HASH_FEATURES, inputCol="traits", outputCol="trait_vector"
    ).transform(df)
