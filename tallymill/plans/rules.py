"""Jobs that apply user-defined Python rules. The default rules serve as examples."""

import re
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.functions.coercion import TRUE_TOKENS
from tallymill.operators.rules import apply_rule, run_rule_chain
from tallymill.sources.tables import read_table

# Python treats U+001C to U+001F as whitespace; Unicode does not.
_PADDED_WORD = re.compile(r"[^\S\x1c-\x1f]*(\S+)[^\S\x1c-\x1f]*")


def customers_custom_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[Any], Any] | None = None,
    result_type: str = "boolean",
    column: str = "is_active",
) -> DataFrame:
    """Clean one customer column with a Python rule. By default, parse the active flag."""

    def is_true_token(text: str | None) -> bool:
        match = _PADDED_WORD.fullmatch(text or "")
        return match is not None and match[1].lower() in TRUE_TOKENS

    customers = read_table(spark, data_dir, "customer_records")
    return apply_rule(customers, column, rule or is_true_token, result_type)


def custom_rule_chain(
    spark: SparkSession,
    data_dir: str,
    expand: Callable[[str], Iterable[Any]] = lambda line: line.split(" "),
    transform: Callable[[Any], int] = len,
    keep: Callable[[int], bool] = lambda length: length > 5,
    key: Callable[[int], int] = lambda length: length % 2,
    key_name: str = "parity",
) -> DataFrame:
    """Apply flat-map, map, filter and key rules to the text, then count and sum by key.

    The defaults split lines on spaces, map tokens to their lengths, keep lengths above 5 and group
    by parity.
    """
    elements = run_rule_chain(
        read_table(spark, data_dir, "text_lines"),
        "value",
        expand=expand,
        transform=transform,
        keep=keep,
        key=key,
        value_type="bigint",
        key_type="int",
    )
    return elements.groupBy(col("key").alias(key_name)).agg(
        count("*").alias("element_count"), F.sum("value").alias("total")
    )
