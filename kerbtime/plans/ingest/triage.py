"""Pre-load validation and profiling of raw files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    lower,
    md5,
    nullif,
    parse_json,
    sha2,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from kerbtime.operators.joins import splittable_join, union_all
from kerbtime.session import settings
from kerbtime.sinks.scratch import Scratch, materialize
from kerbtime.sources.csv_tables import parse_archived_records
from kerbtime.sources.schemas import TIMETABLE_TABLES
from kerbtime.sources.snapshots import SNAPSHOT_SCHEMA, parse_bodies

# Levels of nested objects and arrays expanded per pass; enough to cover the snapshot schema.
LEVELS_PER_PASS = 8
_FILE_KEY = ("file_path", "feed", "dt")


def classify_files(feed_files: DataFrame) -> DataFrame:
    """Classify each snapshot file as unreadable, duplicate, missing a timestamp, empty or ok.

    File bodies are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    is_readable = col("snapshot").isNotNull()
    file_metadata = parse_bodies(feed_files).select(
        "file_path",
        "feed",
        unhex(sha2("body", 256)).alias("digest"),
        col("snapshot.Header.Timestamp").alias("feed_timestamp"),
        when(is_readable, zeroifnull(array_size("snapshot.Entities"))).alias(
            "entity_count"
        ),
    )
    file_metadata = materialize(file_metadata, "file-facts")
    duplicates = (
        file_metadata.where(col("entity_count").isNotNull())
        .groupBy("feed", "digest")
        .agg(F.min("file_path").alias("original"), count("*").alias("files"))
        .where(col("files") > 1)
    )
    copy_of = nullif("original", "file_path")
    status = (
        when(col("entity_count").isNull(), "unreadable")
        .when(copy_of.isNotNull(), "copy")
        .when(col("feed_timestamp").isNull(), "no_timestamp")
        .when(col("entity_count") == 0, "empty")
        .otherwise("ok")
    )
    return splittable_join(
        file_metadata, duplicates, ["feed", "digest"], "left"
    ).select(
        "file_path",
        status.alias("status"),
        "feed_timestamp",
        "entity_count",
        copy_of.alias("copy_of"),
    )


def member_census(feed_files: DataFrame) -> DataFrame:
    """Profile each case-sensitive JSON key path: file count, date range and presence in the schema."""
    known_paths = list(
        _iter_schema_paths(DataType.fromDDL(f"struct<{SNAPSHOT_SCHEMA.lower()}>"))
    )
    spark, passes = feed_files.sparkSession, []
    variant_conf = {"spark.sql.variant.allowDuplicateKeys": "true"}
    with settings(spark, variant_conf), Scratch(spark, "members") as scratch:
        json_values = _parse_json_objects(feed_files)
        while not passes or passes[-1].metrics["unopened"]:
            passes.append(
                scratch.save(_expand_json_paths(json_values), unopened=count("rest"))
            )
            json_values = (
                passes[-1]
                .rows.dropna(subset="rest")
                .withColumn("value", parse_json("rest"))
            )
        key_paths = transform(
            "names", lambda _, i: array_join(F.slice("names", 1, i + 1), ".")
        )
        path_stats = (
            union_all(saved.rows for saved in passes)
            .select(*_FILE_KEY, explode(key_paths).alias("key_path"))
            .groupBy("feed", "key_path")
            .agg(
                count_distinct("file_path").alias("file_count"),
                F.min("dt").alias("first_dt"),
                F.max("dt").alias("last_dt"),
            )
            .withColumn("known", lower("key_path").isin(known_paths))
        )
        return materialize(path_stats, "member-census")


def find_invalid_timetable_lines(static_files: DataFrame) -> DataFrame:
    """Return the archived lines that would fail a timetable load, with the reason for each."""
    return union_all(
        parse_archived_records(static_files, table)
        .where(col("fault").isNotNull())
        .select(
            "archive_year",
            "file_name",
            "line_no",
            col("fault").alias("reason"),
            "field_count",
            col("fault_column").alias("column_name"),
        )
        for table in TIMETABLE_TABLES
    )


def _iter_schema_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type.fields:
            yield prefix + field.name
            yield from _iter_schema_paths(field.dataType, f"{prefix}{field.name}.")


def _parse_json_objects(feed_files: DataFrame) -> DataFrame:
    """Parse bodies that are a single JSON object into ``value``, with an empty ``names`` path.

    The parser ignores trailing content. To detect it, the body is wrapped in an array followed by
    its own digest, which is the second element only if the body is exactly one complete value.
    """
    wrapped = try_parse_json(format_string('[%s,"%s"]', "body", md5("body")))
    return (
        feed_files.where(col("body").rlike(r"\A\s*\{"))
        .select(
            *_FILE_KEY,
            md5("body").alias("digest"),
            explode(array(wrapped)).alias("listed"),
        )
        .where(try_variant_get("listed", "$[1]", "string") == col("digest"))
        .withColumn("value", variant_get("listed", "$[0]", "variant"))
        .withColumn("names", array().cast("array<string>"))
    )


def _expand_json_paths(json_values: DataFrame) -> DataFrame:
    """Return each file's distinct key paths, with any unexpanded nested JSON in ``rest``."""
    explode_variant = json_values.sparkSession.tvf.variant_explode_outer
    df = json_values.select(*_FILE_KEY, "names", "value")
    key_cols = []
    for level in range(LEVELS_PER_PASS):
        df = df.withColumnRenamed("value", "parent")
        df = df.lateralJoin(explode_variant(col("parent").outer())).select(
            *_FILE_KEY, "names", *key_cols, col("key").alias(f"name_{level}"), "value"
        )
        key_cols.append(f"name_{level}")
    path_keys = concat("names", array_compact(array(*key_cols)))
    value_json = to_json("value")
    nested_json = when(value_json.rlike(r"\A[\[{]"), value_json)
    return df.select(
        *_FILE_KEY, path_keys.alias("names"), nested_json.alias("rest")
    ).distinct()
