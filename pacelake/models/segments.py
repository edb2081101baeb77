"""Cluster athletes by their mix of sports using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit

from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import Warehouse, create_scratch_warehouse
from pacelake.workspace import checkpoint

SPORTS = ("Run", "Ride", "Walk", "Hike", "Swim")
SHARE_COLUMNS = [f"{sport.lower()}_share" for sport in (*SPORTS, "other")]
SEGMENT_PROFILES = "segment_profiles"


def compute_sport_shares(activities: DataFrame) -> DataFrame:
    """Compute the fraction of each athlete's activities in each main sport and in all others combined."""
    counts = [count_if(col("activity_type") == sport) for sport in SPORTS]
    counts.append(F.count("*") - count_if(col("activity_type").isin(*SPORTS)))
    shares = [
        (count / F.count("*")).alias(name)
        for name, count in zip(SHARE_COLUMNS, counts, strict=True)
    ]
    return activities.groupBy("athlete_id").agg(*shares)


def segment_athletes(
    warehouse: Warehouse,
    activities: DataFrame,
    num_segments: int = 6,
    num_runs: int = 3,
) -> DataFrame:
    """Return each athlete's sport shares and `segment`, and write segment sizes and mean shares to `segment_profiles`.

    K-means can converge to a poor local optimum, so the run with the lowest training cost is used.
    """
    athletes = checkpoint(
        compute_sport_shares(activities).withColumn(
            "features", array_to_vector(array(*SHARE_COLUMNS))
        )
    )
    if athletes.limit(2).count() < 2:
        segmented = athletes.withColumn("segment", lit(0)).drop("features")
    else:
        k_means = KMeans(k=num_segments, tol=1e-2, predictionCol="segment")
        models = [k_means.setSeed(seed).fit(athletes) for seed in range(num_runs)]
        segmented = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(athletes)
            .drop("features")
        )
    profiles = segmented.groupBy("segment").agg(
        F.count("*").alias("athletes"), *[avg(c).alias(c) for c in SHARE_COLUMNS]
    )
    warehouse.replace(SEGMENT_PROFILES, profiles)
    return segmented


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each athlete to one of six segments based on their mix of sports."""
    return segment_athletes(
        create_scratch_warehouse(spark),
        read_table(spark, data_dir, "stored_activities"),
    )
