"""Register Parquet data as external tables in the session catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kerbtime.sinks import folders
from kerbtime.sinks.partitioned import PartitionedTable


def register_external_table(name: str, table: PartitionedTable) -> None:
    """Register the table's current files and schema as ``name``; no files are copied or deleted."""
    register_files(table.spark, name, table.path, table.schema)


def register_files(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Register a Parquet path as an external table, using ``schema`` only if it has no files."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{name} is a managed table; dropping it would delete its files."
        )
    location = folders.qualify_path(spark, path)
    has_files = folders.exists(spark, path) and folders.count_listed_files(
        spark.read.schema(schema).parquet(path)
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    if has_files:
        spark.catalog.createTable(name, location, "parquet")
        if folders.list_child_names(spark, path, "*=*"):
            spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.createTable(name, location, "parquet", StructType.fromDDL(schema))
