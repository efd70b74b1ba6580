"""Five-stage pipeline that turns raw documents into token files.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the full
output of the previous one, and all but the last preserve their input columns, including extras.
Text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.decontamination import drop_contaminated, split_questions_and_answers
from tallymill.llm.jaccard_join import drop_near_duplicates
from tallymill.llm.mixing import assign_round_robin_weights, mix_sources
from tallymill.llm.plans import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    export_tokens,
    read_training_labels,
)
from tallymill.llm.quality_classifier import drop_low_quality
from tallymill.session import build_session
from tallymill.sources.tables import read_table
from tallymill.storage import materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    labels = read_training_labels(spark, sf_dir, "quality")
    return drop_low_quality(docs, labels, threshold=QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows with a null ID are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows with null text are kept."""
    return drop_contaminated(
        docs, split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source by its weight, treating null as a source.

    Upsampled rows keep their `doc_id`.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a manifest of their contents."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return one row per document in the token files.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor
    recomputes at most part of one stage.
    """
    *cleaning_stages, (_, export_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_output
    manifest = export_stage(spark, docs, sf_dir, output_dir)
    release_materialized(docs)
    return manifest


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the token files")
    args = parser.parse_args()
    manifest = run(build_session(), args.data_dir, args.output_dir)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
