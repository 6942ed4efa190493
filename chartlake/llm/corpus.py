"""Corpus table schemas, loading, and the document key shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources import files

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
KEY_COLUMNS = ["position", "variant"]
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_NULL_ID_POSITION = 2**63 - 2**31


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning across all cores if it is one unsplittable file."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(TABLES[name]).parquet(path)
    if 0 < files.get_file_size(spark, path) <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def document_key(content_columns: Sequence[str] = ("text",)) -> list[Column]:
    """Return the two non-null ``KEY_COLUMNS`` that identify and order documents.

    Documents are ordered by ``doc_id``, nulls last. Rows with the same id and content are one
    document. Rows with the same id but different content are distinct documents, in an arbitrary
    but deterministic order.
    """
    fallback_position = (
        F.shiftright(F.xxhash64(*content_columns), 32) + _NULL_ID_POSITION
    )
    position = F.coalesce(F.col("doc_id").cast("long"), fallback_position)
    return [position.alias("position"), F.hash(*content_columns).alias("variant")]


def pack_row() -> Column:
    """Pack all input columns into a struct named ``row`` to avoid column name collisions."""
    return F.struct("*").alias("row")
