"""Per-document token counts for flat, unindexed token files.

Each file is a single array of token ids, with a separator id terminating each document. Tasks scan fixed-size blocks
independently. A prefix scan over one summary row per block then gives each block the number of preceding documents
and the start offset of the document that continues into it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scanledger.storage.workspace import materialize

_SCANNED_BLOCK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("tokens", pa.int64()),
        ("offset", pa.int64()),
        ("ends", pa.list_(pa.int32())),
    ]
)
_BLOCKS_PER_TASK = 8


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of files matching ``pattern``, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def count_document_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 4 * 1024**2,
) -> DataFrame:
    """Count the tokens of each document in ``files`` (``path``, ``length``), reading tokens as NumPy type ``dtype``.

    Returns ``path``, ``document`` (zero-based index in the file), ``start`` (token offset), ``n_tokens`` (excluding
    the separator) and ``terminated``. A document may span any number of blocks, and tasks read at most ``block_tokens``
    tokens at a time. Files must be on a shared mount, HDFS, S3 or another filesystem that Arrow supports.

    Tokens after a file's last separator form a document with ``terminated`` set to false. Consecutive separators
    produce an empty document. Trailing partial tokens, empty files, rows with a null path or length, and extra columns
    are ignored. Duplicate paths are read once. Empty input produces empty output.
    """
    token_dtype = np.dtype(dtype)
    if not (
        np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
        and 0 < block_tokens < 2**31
    ):
        raise ValueError(
            f"the separator must be a value of {dtype}, and block_tokens positive and below 2**31"
        )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            num_tokens = min(block_tokens, block["tokens"] - block["offset"])
            filesystem, path = resolve_filesystem(block["path"])
            with filesystem.open_input_file(path) as file:
                data = file.read_at(
                    num_tokens * token_dtype.itemsize,
                    block["offset"] * token_dtype.itemsize,
                )
            is_separator = np.frombuffer(data, token_dtype, num_tokens) == separator
            is_unterminated = (
                block["offset"] + num_tokens == block["tokens"] and not is_separator[-1]
            )
            ends = np.flatnonzero(np.append(is_separator, is_unterminated)).astype(
                np.int32
            )
            yield pa.RecordBatch.from_pylist(
                [block | {"ends": ends}], _SCANNED_BLOCK_SCHEMA
            )

    file_sizes = (
        files.groupBy("path")
        .agg(floor(F.max("length") / token_dtype.itemsize).alias("tokens"))
        .dropna()
    )
    offsets = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    blocks = materialize(
        file_sizes.where(col("tokens") > 0).withColumn("offset", explode(offsets))
    )
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return _blocks_to_documents(
        materialize(
            blocks.repartition(num_partitions).mapInArrow(
                scan_blocks, from_arrow_schema(_SCANNED_BLOCK_SCHEMA)
            )
        )
    )


def summarize_token_counts(documents: DataFrame) -> DataFrame:
    """Aggregate ``count_document_tokens`` output into document count, total tokens and maximum length per ``path``."""
    return documents.groupBy("path").agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    has_scheme = re.match(r"\w+:/", path)
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@") if has_scheme else path
    )


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    """Convert each block's ``ends``, relative to its ``offset``, into document rows with file-level positions."""
    offset = col("offset")
    num_ends = array_size("ends")
    summaries = blocks.select(
        "path",
        "offset",
        num_ends.alias("found"),
        (offset + array_max("ends")).alias("last_end"),
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = summaries.select(
        "path",
        "offset",
        coalesce(F.sum("found").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias("end_before"),
    )

    previous_ends = F.slice(
        concat(array(col("end_before") - offset), "ends"), 1, num_ends
    ).alias("previous")
    bounds = posexplode(arrays_zip(previous_ends, col("ends").alias("end"))).alias(
        "number", "bounds"
    )
    return (
        blocks.join(prefix_stats, ["path", "offset"])
        .select("path", "tokens", "offset", "documents_before", bounds)
        .select(
            "path",
            (col("documents_before") + col("number")).alias("document"),
            (offset + col("bounds.previous") + 1).alias("start"),
            (col("bounds.end") - col("bounds.previous") - 1).alias("n_tokens"),
            (offset + col("bounds.end") < col("tokens")).alias("terminated"),
        )
    )
