"""Run the training-data operators on a directory of Parquet tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from tallymill.errors import SettingsError
from tallymill.functions.columns import zero_if_null
from tallymill.llm.chat_format import format_conversations, extract_masked_texts
from tallymill.llm.chat_template import INSTRUCTION_TEMPLATE
from tallymill.llm.decontamination import find_leaks, split_questions_and_answers
from tallymill.llm.frames import empty_if_null
from tallymill.llm.html_extraction import extract_main_text
from tallymill.llm.jaccard_join import find_similar_documents
from tallymill.llm.mixing import assign_round_robin_weights, plan_mix
from tallymill.llm.quality_classifier import score_quality
from tallymill.llm.quality_rules import BASE_RULES, apply_quality_rules
from tallymill.llm.substring_dedup import remove_repeated_passages
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.toxicity import score_toxicity
from tallymill.sources.tables import read_table
from tallymill.storage import new_work_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on the labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_quality(documents, read_training_labels(spark, data_dir, "quality"))
    return _with_predictions(scores, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_toxicity(documents, read_training_labels(spark, data_dir, "toxic"))
    return _with_predictions(scores, TOXICITY_THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and list the rules it fails."""
    base_measures = lit([rule.measure for rule in BASE_RULES])
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", base_measures).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    ).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "row.source",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_similar_documents(documents, shingle_words=3, threshold=0.9).drop(
        "text_hash", "leads"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated passage of at least 35 words and hash the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report its highest-scoring leak."""
    items = split_questions_and_answers(read_table(spark, data_dir, "benchmark"))
    document_leaks = find_leaks(read_table(spark, data_dir, "documents"), items)
    scored_leaks = transform(
        "leaks", lambda leak: struct(leak["score"], leak.alias("leak"))
    )
    return document_leaks.withColumn(
        "clearest", array_max(scored_leaks)["leak"]
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        "clearest.item_id",
        *(
            zero_if_null(f"clearest.{name}").alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def run_token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token files and return a manifest of their contents."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    `output_dir` defaults to a new directory in shared storage, and `tokenizer_dir` defaults to
    the `TOKENIZER_DIR` environment variable.
    """
    spark = documents.sparkSession
    export_dir = output_dir or new_work_folder(spark, "tokens")
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    tokenizer_file = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    write_token_files(documents, export_dir, tokenizer_file, end_id=END_OF_DOCUMENT)
    return read_token_files(spark, export_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss mask."""
    formatted = col("formatted")
    newline = lit("\n")
    parsed_chats = format_conversations(turns).select(
        "conv_id",
        INSTRUCTION_TEMPLATE.parse(formatted).alias("turns"),
        concat_ws("", extract_masked_texts(formatted, col("loss_mask"))).alias(
            "trained"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
        "n_escaped",
    )
    serialized_turns = transform(
        "turns",
        lambda turn: concat(
            empty_if_null(turn["role"]), newline, turn["text"], newline
        ),
    )
    return parsed_chats.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read one label column, excluding the 20% of ids held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
