"""Store the warehouse's route mapping and track superseded route IDs that remain in the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from kerbtime.session import create_literal_df
from kerbtime.sinks import folders
from kerbtime.sinks.drafts import replace_table

_ROUTE_ID_SCHEMA = "route_id string"


def find_superseded_routes(old_mapping: DataFrame, new_mapping: DataFrame) -> DataFrame:
    """Return the old ``route_id`` of each feed route that the new mapping resolves differently."""
    joined_df = old_mapping.toDF("alias", "old").join(
        new_mapping.toDF("alias", "new"), "alias", "full"
    )
    old_id = coalesce("old", "alias")
    new_id = coalesce("new", "alias")
    return joined_df.where(old_id != new_id).select(old_id.alias("route_id"))


class RouteMappingTracker:
    """Tracks route IDs superseded by mapping changes until the stored days are restated."""

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        self._spark = spark
        self._mapping_path = f"{warehouse}/route_id_mapping"
        self._outdated_path = f"{warehouse}/outdated_routes"

    def adopt(self, mapping: DataFrame) -> DataFrame:
        """Save ``mapping`` as the warehouse's current route mapping and return the stored copy.

        Superseded route IDs are written first, so a crash between the two writes loses nothing.
        """
        if folders.exists(self._spark, self._mapping_path):
            stored_mapping = self._spark.read.schema(mapping.schema).parquet(
                self._mapping_path
            )
            superseded_df = find_superseded_routes(stored_mapping, mapping)
            if not superseded_df.isEmpty():
                superseded_df.write.mode("append").parquet(self._outdated_path)
        return replace_table(mapping, self._mapping_path)

    def outdated(self) -> DataFrame:
        """Return the superseded route IDs that may still appear in the stored mart."""
        if folders.exists(self._spark, self._outdated_path):
            return self._spark.read.schema(_ROUTE_ID_SCHEMA).parquet(
                self._outdated_path
            )
        return create_literal_df(self._spark, [], _ROUTE_ID_SCHEMA)

    def settle(self) -> None:
        """Clear the superseded route IDs. Call once all stored days use the current mapping."""
        if not self.outdated().isEmpty():
            replace_table(
                create_literal_df(self._spark, [], _ROUTE_ID_SCHEMA),
                self._outdated_path,
            )
