"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes a session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input schema, so
extra columns pass through and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from kerbtime.llm.corpus import read_table
from kerbtime.llm.decontamination import drop_contaminated
from kerbtime.llm.mixing import filter_selected_docs
from kerbtime.llm.near_duplicates import drop_near_duplicates
from kerbtime.llm.quality import filter_by_quality
from kerbtime.llm.queries import (
    QUALITY_THRESHOLD,
    balanced_mixture,
    quality_model,
    written_tokens,
)
from kerbtime.session import start_session
from kerbtime.sinks.scratch import (
    Scratch,
    materialize,
    new_scratch_path,
    temporary_tables,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows the quality classifier accepts, including duplicates. Drop null and blank texts."""
    return filter_by_quality(
        docs,
        quality_model(docs, read_table(spark, sf_dir, "labels")),
        QUALITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Drop rows with a null id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per id whose text shares no window with a benchmark item. Null texts pass."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows selected for the balanced mixture.

    Null counts as its own source, and duplicate rows are kept or dropped together.
    """
    return filter_selected_docs(docs, balanced_mixture(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write token files and return each id's location and checksum. Null text counts as empty."""
    return written_tokens(docs, token_folder or new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Token files are written to ``token_folder``, which must not exist yet. It defaults to a new
    path in the scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_stage_name, final_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for name, stage in upstream_stages:
            with temporary_tables(spark, name):
                docs = scratch.save(stage(spark, docs, sf_dir)).rows
        return materialize(
            final_stage(spark, docs, sf_dir, token_folder), final_stage_name
        )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("tokens", help="a new folder for the token files")
    options = parser.parse_args()
    print(
        run(start_session(), options.tables, options.tokens).count(),
        "documents written",
    )
