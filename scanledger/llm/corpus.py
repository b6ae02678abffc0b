"""Read training corpus tables. Each is stored at ``<data_dir>/<name>.parquet`` as a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.sources import SchemaError

# The columns that the operators read from each table.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "benchmark": ("item_id", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns. Raise ``SchemaError`` if a required column is missing."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in table.columns
    ]:
        raise SchemaError(f"{name} lacks the columns {', '.join(missing)}")
    return table
