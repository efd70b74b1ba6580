"""Read and write a tokenized corpus as compressed, checksummed blocks ordered by `doc_id`.

A directory contains one shard per range of document ids. Each shard is a sequence of blocks in the
`range_coder` format, each stored with its document list. Blocks are rows in uncompressed Parquet
files, so Spark commits them atomically on any file system and reads them in parallel.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, substring
from tokenizers import Tokenizer

from tallymill.llm.arrays import to_list_column, lengths_to_offsets, split_batches
from tallymill.llm.frames import select_id_and_text, limit_arrow_batches
from tallymill.llm.range_coder import decode_block, encode_block
from tallymill.llm.tokenizing import TextEncoder

BLOCK_SCHEMA = (
    "shard long, start_in_shard long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, block binary"
)

_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_tokens: int = 2_000_000,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new `output_dir`.

    A block ends with the document that brings it to `block_tokens`, so documents are never split.
    Null or empty text produces only `end_id`. All rows are written, including duplicates; ties on
    `doc_id` are ordered by text, and null ids sort last. Other columns are ignored, and empty input
    produces a directory with no blocks. `tokenizer_file` is only read on the driver.
    """
    limit_arrow_batches(documents.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    encode_shard = partial(
        _encode_shard_blocks, tokenizer, end_id, vocab_size, block_tokens
    )
    sort_key = col("doc_id").asc_nulls_last()
    blocks = (
        select_id_and_text(documents)
        # Partitioning on a text prefix too lets a skewed id, such as null, span several shards.
        .repartitionByRange(sort_key, substring("text", 1, 32))
        .sortWithinPartitions(sort_key, "text")
        .mapInArrow(encode_shard, BLOCK_SCHEMA)
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode token files into `doc_id`, `start`, `n_tokens` and `ids`, one row per document.

    `start` is the document's token offset in the corpus. `ids` holds little-endian unsigned 32-bit
    integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(input_dir)
    # With one shard per shuffle partition, the totals are small enough for one task and a broadcast.
    shard_totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    return (
        blocks.join(
            broadcast(shard_totals.select("shard", shard_offset.alias("before"))),
            "shard",
        )
        .selectExpr("before + start_in_shard AS start", "doc_ids", "lengths", "block")
        .mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _encode_shard_blocks(
    tokenizer: Broadcast,
    end_id: int,
    vocabulary: int,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = TextEncoder(worker_state["definition"])
    start = 0
    for documents in _pack_blocks(
        _tokenize_batches(worker_state["encoder"], end_id, batches), block_tokens
    ):
        token_lists = documents["ids"].combine_chunks()
        ids = token_lists.flatten().to_numpy()
        row_counts = [documents.num_rows]
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "start_in_shard": [start],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_column(
                    documents["doc_id"].combine_chunks(), row_counts
                ),
                "lengths": to_list_column(
                    token_lists.value_lengths().cast(pa.int64()), row_counts
                ),
                "block": [encode_block(ids, vocabulary)],
            }
        )
        start += len(ids)


def _tokenize_batches(
    encoder: TextEncoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, counts = encoder.encode(batch["text"])
        ids_with_eos = to_list_column(
            np.insert(ids, np.cumsum(counts), end_id), counts + 1
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    pending_batches = []
    remaining_tokens = block_tokens
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                batch.num_rows,
            )
            pending_batches.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(pending_batches)
                pending_batches = []
                remaining_tokens = block_tokens
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(
                    "Damaged token block: its documents do not add up to its ids."
                )
            buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )
