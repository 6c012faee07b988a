"""Model features from registry attributes. Categoricals are hashed, so there is no vocabulary to fit, store or leak."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.scoring import score_terms

_NUM_HASHED_FEATURES = 2**10
_MAX_AGE_YEARS = 50.0


def score_term_array() -> Column:
    """Return the eight score terms, in order, as an array column."""
    return F.array(*score_terms().values())


def lead_attributes() -> Column:
    """Return a struct of a lead's size, age, office type, contacts, location and legal form, without IDs or status."""
    numeric_features = {
        **score_terms(),
        "capital_digits": F.log10(F.greatest("capital_social", F.lit(1000.0))),
        "decades": F.least(F.greatest("idade_anos", F.lit(0.0)), F.lit(_MAX_AGE_YEARS))
        / 10,
    }
    categorical_columns = (
        "bucket_capital",
        "bucket_idade",
        "porte",
        "natureza_juridica",
        "parece_spe",
        "regiao",
    )
    return F.struct(
        *(value.alias(name) for name, value in numeric_features.items()),
        *categorical_columns
    )


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Replace the ``attributes`` struct with a hashed ``features`` vector."""
    input_columns = df.schema["attributes"].dataType.names
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df.select("*", "attributes.*")).drop(
        "attributes", *input_columns
    )
