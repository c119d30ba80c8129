"""Pipeline that converts raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with the schema unchanged, regardless of column names. Every stage
returns an empty result for empty input. Long texts are never truncated, and take time and memory
linear in their length.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.decontamination import drop_contaminated
from estate_analytics.llm.language_filter import drop_unknown_languages
from estate_analytics.llm.mixing import apply_mix, plan_mix
from estate_analytics.llm.near_duplicates import drop_near_duplicates
from estate_analytics.llm.queries import (
    SOURCE_WEIGHTS,
    export_tokens,
    is_held_out,
    read_benchmark,
    read_corpus,
)
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.llm.token_files import validate_output_folder
from estate_analytics.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    If no row is labelled there is no training data, so every text containing a letter is kept.
    """
    return drop_unknown_languages(docs, docs.filter(~is_held_out()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group.

    Rows with no id or no words are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap benchmark items. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights, emitting each row zero to three times.

    Null is treated as a separate source, and repeated rows keep their original id.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files and return each row's position in them.

    A null text is encoded as just the end-of-document token.
    """
    return export_tokens(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write the token files to ``output``.

    Each stage's result is materialized as Parquet and deleted once the next one is written.
    ``output`` defaults to a new folder under ``spark.checkpoint.dir``. An invalid output folder
    fails the run before any work is done.
    """
    if output:
        validate_output_folder(spark, output)
    *transform_stages, (_, export_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with ExitStack() as stack:
        for _, stage in transform_stages:
            with stack.pop_all():
                docs = stack.enter_context(Workspace(spark)).keep(
                    stage(spark, docs, sf_dir)
                )
        return materialize(export_stage(spark, docs, sf_dir, output))


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    index_df = run(build_session(), args.source, args.output)
    index_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
