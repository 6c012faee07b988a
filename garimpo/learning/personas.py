"""Cluster leads by their score terms into personas that suggest new sales segments."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import ScoreWeights
from garimpo.learning.attributes import score_term_array
from garimpo.plans.scratch import materialize_with_count
from garimpo.sources.formats import write_parquet
from garimpo.sources.versions import VersionedFolder

NUM_PERSONAS = 8

_LEADS_PER_TASK = 250_000


def cluster_personas(
    leads: DataFrame, output_dir: str, num_personas: int = NUM_PERSONAS, seed: int = 0
) -> DataFrame:
    """Return each lead's ``terms`` and k-means ``persona``, and write cluster sizes and centroids to ``personas``.

    Leads with identical terms are clustered as one weighted point. The points are partitioned and sorted by value,
    so the seeded initialisation does not depend on how the input was ordered or partitioned.
    """
    lead_terms, lead_count = materialize_with_count(
        leads.select("cnpj", score_term_array().alias("terms"))
    )
    features = array_to_vector(F.col("terms"))
    if lead_count:
        points = (
            lead_terms.groupBy("terms")
            .count()
            .repartition(math.ceil(lead_count / _LEADS_PER_TASK), "terms")
        )
        points = points.sortWithinPartitions("terms").withColumn("features", features)
        model = KMeans(k=num_personas, seed=seed, weightCol="count").fit(points)
        lead_terms = model.transform(lead_terms.withColumn("features", features))
    else:
        lead_terms = lead_terms.withColumn("prediction", F.lit(0))

    assignments = lead_terms.select(
        "cnpj", "terms", F.col("prediction").cast("long").alias("persona")
    )
    centroid_cols = (
        F.avg(F.col("terms")[index]).alias(term)
        for index, term in enumerate(ScoreWeights._fields)
    )
    with VersionedFolder(
        leads.sparkSession, f"{output_dir}/personas"
    ).new_version() as version:
        write_parquet(
            assignments.groupBy("persona").agg(
                F.count("*").alias("leads"), *centroid_cols
            ),
            version,
        )
    return assignments
