"""Sample corpora and helpers for the corpus tests. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import physical_plan

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    """row position variant digest merit winner claim words size first node entry
    start length kept ids spans tree terms fold chances _place _salt""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï çödé 😀   字",
    " padded\r\n",
]


def documents(spark, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples and add ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    clashing_columns = {name: F.lit(name) for name in CLASHING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(clashing_columns)
    )


def random_words(seed: object, num_words: int, vocabulary: int = 10**6) -> list[str]:
    """Generate reproducible random words from a vocabulary of the given size."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def split(text: str | None) -> list[str]:
    """Split text into words. Operates on bytes so that only ASCII whitespace is a delimiter."""
    return [word.decode() for word in (text or "").encode().split()]


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns (all by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def sql_row_counts(sql: str, data_dir: str) -> Counter:
    """Run a DuckDB query against the corpus tables and count rows as ``row_counts`` does."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
        return Counter(connection.sql(sql).fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not any(
        operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
    )
