"""SCD Type 2 history of each customer's city and active flag, built from the uploaded files.

Consecutive files are compared with a self-join on row number rather than a window. This avoids
skew: even a customer who appears in every file is distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from tallymill import schemas
from tallymill.functions.coercion import parse_flag
from tallymill.operators.ranking import with_group_row_number
from tallymill.sources.csv_files import parse_csv_uploads
from tallymill.storage import materialize, materialized


def build_customer_history(uploads: DataFrame) -> DataFrame:
    """Return one `version` per run of a customer's consecutive files with the same attributes.

    Files are ordered by name, and the customer's last row in each file is used. A version starts
    at `from_file` (inclusive), ends at `until_file` (exclusive) and covers `file_count` files.
    Files with a missing column and rows with a null ID are skipped.
    """
    state = struct("city", parse_flag("is_active").alias("is_active"))
    states = (
        parse_csv_uploads(uploads, schemas.CUSTOMER.names)
        .filter("complete AND customer_id IS NOT NULL")
        .groupBy("customer_id", "file_name")
        .agg(max_by(state, "row_no").alias("state"))
    )
    with materialized(
        with_group_row_number(states, "customer_id", ["file_name"])
    ) as ranked:
        previous = ranked.selectExpr(
            "customer_id", "place + 1 AS place", "state AS previous"
        )
        # The full outer join adds a row after a customer's last file, closing the final version.
        changes = ranked.join(previous, ["customer_id", "place"], "full").filter(
            "state IS DISTINCT FROM previous"
        )
        starts = materialize(
            with_group_row_number(changes, "customer_id", ["place"], "version")
        )
    ends = starts.selectExpr(
        "customer_id",
        "version - 1 AS version",
        "file_name AS until_file",
        "place AS end",
    )
    return starts.join(ends, ["customer_id", "version"]).selectExpr(
        "customer_id",
        "version",
        "state.*",
        "file_name AS from_file",
        "until_file",
        "end - place AS file_count",
    )
