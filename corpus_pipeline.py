"""Preprocess raw documents into token IDs for training.

Run with ``spark-submit corpus_pipeline.py <data dir> <output dir>``. The data directory must contain
``documents.parquet`` and ``benchmark.parquet``. Each stage is materialized as Parquet and read back by the next, which
avoids recomputation after an executor is lost and lets you inspect the intermediate results.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.llm.byte_bpe import with_round_trip
from hailgrid.llm.decontamination import drop_contaminated
from hailgrid.llm.language_id import fit_language_model, filter_by_language_score
from hailgrid.llm.pii import redact_pii
from hailgrid.llm.plumbing import sanitized_text
from hailgrid.llm.queries import read_corpus_table
from hailgrid.llm.simhash import drop_near_duplicates
from hailgrid.session import build_session
from hailgrid.sources.tables import new_run, write_results
from hailgrid.workspace import new_scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the language labels, then drop texts with no letters or no language probability above 0.5."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. Rows without PII are unchanged."""
    return redact_pii(docs, length="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its IDs decode back to the text. Null text yields no tokens."""
    round_trip = (col("decoded") == sanitized_text().cast("binary")).alias("round_trip")
    return with_round_trip(docs).select("doc_id", "n_tokens", "ids", round_trip)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("byte_bpe", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages, writing their tables to a new run under ``output_dir`` (default: a shared scratch directory)."""
    docs = read_corpus_table(spark, sf_dir)
    with new_run(spark, output_dir or new_scratch_dir(spark)) as run_dir:
        for name, stage in STAGES:
            docs = write_results(stage(spark, docs, sf_dir), run_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir, arguments.output)
