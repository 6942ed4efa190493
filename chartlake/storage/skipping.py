"""Data skipping metrics for equality lookups on a table's file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.running import running
from chartlake.sources.tables import Table


def count_files_per_lookup(table: Table, columns: Sequence[str]) -> DataFrame:
    """Report how many files an equality lookup reads for each given string or date column.

    A file is read when the value falls within its min/max range. Each distinct value is looked up
    once. To avoid comparing every value with every file, a sweep line in value order keeps a
    running count, adding one at each file's minimum and subtracting one at its maximum.
    """
    string_columns = [F.col(name).cast("string") for name in columns]
    df = table.read_with_files().select("_file", *string_columns)
    unpivoted_df = df.unpivot("_file", list(columns), "lookup_column", "value")
    file_ranges_df = unpivoted_df.groupBy("lookup_column", "_file").agg(
        F.struct(F.min("value").alias("value"), F.lit(1).alias("change")).alias(
            "opens"
        ),
        F.struct(F.max("value").alias("value"), F.lit(-1).alias("change")).alias(
            "closes"
        ),
    )
    boundaries_df = file_ranges_df.select(
        "lookup_column", F.inline(F.array("opens", "closes"))
    )
    lookups_df = (
        unpivoted_df.select("lookup_column", "value", F.lit(0).alias("change"))
        .dropna()
        .distinct()
    )
    running_counts_df = running(
        boundaries_df.unionByName(lookups_df),
        order=["value", F.desc("change")],
        keys=["lookup_column"],
        sums={"open_files": "change"},
    )
    files_read = F.when(F.col("change") == 0, F.col("open_files"))
    report_df = running_counts_df.groupBy("lookup_column").agg(
        F.count_if(F.col("change") == 1).alias("files"),
        F.count(files_read).alias("lookups"),
        F.avg(files_read).alias("avg_files_read"),
        F.max(files_read).alias("max_files_read"),
    )
    return report_df.withColumn(
        "share_skipped", 1 - F.col("avg_files_read") / F.col("files")
    )
