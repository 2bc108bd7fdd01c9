"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its host labels reversed, a rule is a prefix of the sort key of every URL it matches, so it
defines an interval of the sorted keys. These intervals are either nested or disjoint. The keys are
range-partitioned evenly, each rule is replicated to the partitions it overlaps, and a single sweep
over each sorted partition maintains a stack of active rules. The full rule set is never broadcast
or held in memory, so it can be as large as the crawl itself.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    translate,
    xxhash64,
)

from kerbtime.llm.corpus import draw
from kerbtime.llm.tasks import Columns, make_arrow_udf, map_partitions
from kerbtime.operators.joins import splittable_join
from kerbtime.sinks.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
SAMPLES_PER_RANGE = 32


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``.

    ``rules`` has a ``rule`` column, e.g. ``example.com/en/``, and a ``verdict`` of allow or block;
    invalid rows are ignored. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule takes precedence, with ties broken by the longer host and then
    by block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Duplicate rows are preserved, empty input gives empty output, and existing output columns are
    overwritten.
    """
    rules = _parse_rules(rules)
    depths = sorted(depth for (depth,) in rules.select("depth").distinct().collect())
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(""))
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)),
            "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        }
    )
    probes = _build_probe_keys(parsed_pages.select("host", "path").distinct(), depths)
    precedence = struct(
        length("rule"), length(substring_index("rule", "/", 1)), "rule", "verdict"
    )
    with Scratch(pages.sparkSession, "url-keys") as scratch:
        entries = scratch.save(
            probes.unionByName(rules.drop("depth"), allowMissingColumns=True)
        )
        matches = _range_join(entries.rows, entries.row_count).groupBy("host", "path")
        best_matches = materialize(
            matches.agg(F.max(precedence).alias("winner")), "url-rules"
        )
    keyed_pages = parsed_pages.select("host", "path", struct("*").alias("page"))
    return splittable_join(keyed_pages, best_matches, ["host", "path"], "left").select(
        "page.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reversed_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _build_sort_key(labels: Column, path: Column) -> Column:
    """Build a key like ``com.example?/en/``; the ``?`` separator cannot occur in a host or path."""
    return concat(array_join(labels, "."), lit("?"), path)


def _parse_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_replace("rule", "^[^/]*", "")
    return (
        rules.where(
            col("verdict").isin(ALLOW, BLOCK) & col("rule").rlike("^[^/?#][^?#]*$")
        )
        .groupBy(
            _build_sort_key(_reversed_labels(host), path).alias("key"),
            size(_reversed_labels(host)).alias("depth"),
            concat(host, path).alias("rule"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _build_probe_keys(host_paths: DataFrame, depths: list[int]) -> DataFrame:
    """Build one probe key per domain suffix of a host whose label count matches some rule's.

    Appending the host makes each key unique, so the many home page URLs can be split across
    partitions instead of forming a hot key.
    """
    labels = _reversed_labels(col("host"))
    key = _build_sort_key(F.slice(labels, 1, "depth"), concat_ws("#", "path", "host"))
    return (
        host_paths.withColumn("depth", explode(lit(depths).cast("array<int>")))
        .where(col("depth") <= size(labels))
        .select(key.alias("key"), "host", "path")
    )


def _range_join(entries: DataFrame, n_entries: int) -> DataFrame:
    """Inner-join probes to their longest-prefix rule; ``entries`` holds both probes and rules."""
    spark = entries.sparkSession
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample_size = n_ranges * SAMPLES_PER_RANGE
    sample = draw(
        entries.select("key"), xxhash64("key"), sample_size, n_entries
    ).collect()
    boundaries = sorted(key for (key,) in sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    range_ids_udf = make_arrow_udf(
        spark, partial(_find_overlapping_ranges, boundaries), "array<int>"
    )
    sorted_entries = (
        entries.withColumn("range", explode(range_ids_udf("key")))
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("range", "key")
    )
    return map_partitions(
        sorted_entries,
        _sweep_prefix_matches,
        "host string, path string, rule string, verdict string",
    )


def _find_overlapping_ranges(cuts: list[str], prefixes: pa.Array) -> list[list[int]]:
    """For each prefix, return the range partitions that may contain a key starting with it."""

    def get_range_ids(prefix: str) -> list[int]:
        last_range = bisect_right(
            cuts, prefix, key=lambda boundary: boundary[: len(prefix)]
        )
        return list(range(bisect_right(cuts, prefix), last_range + 1))

    return [get_range_ids(prefix) for prefix in prefixes.to_pylist()]


def _sweep_prefix_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    active_rules: list[dict] = []
    for batch in batches:
        matches = []
        for entry in batch.to_pylist():
            while active_rules and not entry["key"].startswith(active_rules[-1]["key"]):
                active_rules.pop()
            if entry["rule"] is not None:
                active_rules.append(entry)
            elif active_rules:
                matches.append((entry, active_rules[-1]))
        yield {
            "host": [probe["host"] for probe, _ in matches],
            "path": [probe["path"] for probe, _ in matches],
            "rule": [rule["rule"] for _, rule in matches],
            "verdict": [rule["verdict"] for _, rule in matches],
        }
