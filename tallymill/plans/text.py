"""Word counts and other text processing jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import words
from tallymill.sinks.text_export import export_lines
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import read_lines
from tallymill.storage import new_work_folder


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word in the documents using Unicode-aware tokenization."""
    documents = read_table(spark, data_dir, "documents")
    return words.count_words(documents, words.Words.UNICODE, "text")


def word_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose normalized and raw counts differ."""
    return words.compare_word_counts(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent words (heavy hitters) in bounded memory."""
    return words.find_heavy_hitters(read_table(spark, data_dir, "text_lines"), share)


def upper_lines_preview(
    spark: SparkSession, data_dir: str, first: int = 5
) -> DataFrame:
    """Uppercase the text once and return its first lines with the total line count."""
    return words.preview_uppercase(read_table(spark, data_dir, "text_lines"), first)


def text_folder_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the lines to a new directory of text files and read them back."""
    export_dir = output_dir or new_work_folder(spark, "lines")
    export_lines(read_table(spark, data_dir, "text_lines"), export_dir)
    return read_lines(spark, export_dir)
