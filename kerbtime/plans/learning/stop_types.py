"""K-means clustering of stops by arrival punctuality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from kerbtime.functions.punctuality import is_early, is_late, is_on_time
from kerbtime.operators.kmeans import kmeans
from kerbtime.plans.warehouse.observations import observations
from kerbtime.sinks.scratch import materialize


def cluster_stops_by_punctuality(
    trip_updates: DataFrame, num_clusters: int = 4, min_observations: int = 20
) -> DataFrame:
    """Cluster stops by their early, on-time and late shares; cluster 0 has the lowest late share."""
    share_conditions = {
        "early_share": is_early(),
        "on_time_share": is_on_time(),
        "late_share": is_late(),
    }
    stop_features = (
        observations(trip_updates)
        .groupBy("stop_id")
        .agg(
            count("*").alias("observations"),
            *(
                avg(condition.cast("int")).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
        .where(col("observations") >= min_observations)
        .drop("observations")
    )
    return kmeans(
        materialize(stop_features, "stop-profiles"),
        list(share_conditions),
        num_clusters,
    )
