"""Z-ordering for columns of any sortable type, to cluster by several columns with one sort."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.constants import collection_literal

# At this sample size, a bucket boundary is within 1% of its true rank with probability 1 - 10^-11.
SAMPLE_ROWS = 131_072


@dataclass(frozen=True)
class ZCurve:
    """A Z-order curve, defined by the boundaries (as strings) of ``2 ** bits`` buckets per column."""

    cuts: dict[str, list[str | None]]
    bits: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        bits: int = 8,
        rows: int | None = None,
    ) -> "ZCurve":
        """Estimate bucket boundaries from a sample of bounded size, as a range partitioner does.

        Pass the row count of ``df`` as ``rows`` to avoid an extra count.
        """
        if bits > 16 or bits * len(columns) > 63:
            raise ValueError("a curve has at most 16 bits per column and 63 in all")
        rows = df.count() if rows is None else rows
        fraction = min(1.0, SAMPLE_ROWS / max(rows, 1))
        sample = df.select(*columns).sample(fraction, seed=0)
        sorted_sample = sample.agg(
            F.count("*").alias("_sampled"),
            *[F.sort_array(F.collect_list(name)).alias(name) for name in columns],
        )
        bounds = sorted_sample.select(
            *[_bucket_boundaries(name, 1 << bits).alias(name) for name in columns]
        ).first()
        return cls(bounds.asDict(), bits)

    @property
    def length(self) -> int:
        """The number of points on the curve, which is the exclusive upper bound of ``z_value``."""
        return 1 << self.bits * len(self.cuts)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_bucket`` for each column, and their interleaved bits as ``z_value``."""
        for name in self.cuts:
            df = self._with_bucket(df, name)
        bucket_cols = [f"{name}_bucket" for name in self.cuts]
        return df.withColumn("z_value", interleave_bits(bucket_cols, self.bits))

    def _with_bucket(self, df: DataFrame, name: str) -> DataFrame:
        value, bucket_col = F.col(name), f"{name}_bucket"
        value_type = df.schema[name].dataType.simpleString()
        bounds = collection_literal(self.cuts[name], "array<string>").cast(
            f"array<{value_type}>"
        )
        df = add_bucket_index(df, bucket_col, value, bounds, self.bits)
        return df.withColumn(
            bucket_col, F.when(value.isNull(), 0).otherwise(F.col(bucket_col))
        )


def add_bucket_index(
    df: DataFrame, name: str, value: Column, bounds: Column, bits: int
) -> DataFrame:
    """Add the bucket index of ``value`` by binary search over ``2 ** bits - 1`` sorted boundaries.

    The index is the number of boundaries less than the value.
    """
    bucket = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for step in (1 << bit for bit in reversed(range(bits))):
        in_lower_half = value <= F.get(bounds, bucket.bitwiseOR(step - 1))
        df = df.withColumn(
            name, F.when(in_lower_half, bucket).otherwise(bucket.bitwiseOR(step))
        )
    return df


def interleave_bits(columns: Sequence[str], bits: int) -> Column:
    """Interleave the low ``bits`` of integer columns, most significant first and in column order.

    One table lookup per column keeps the generated code small enough for the JVM to compile.
    """
    num_columns = len(columns)
    spread_bits = [
        sum((value >> bit & 1) << (bit * num_columns) for bit in range(bits))
        for value in range(1 << bits)
    ]
    lookup = collection_literal(spread_bits, "array<bigint>")
    shifted = [
        F.shiftleft(F.get(lookup, name), shift)
        for shift, name in enumerate(columns[::-1])
    ]
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)


def _bucket_boundaries(name: str, num_buckets: int) -> Column:
    """Return the upper bound of every bucket except the last, from the sorted non-null values."""
    values = F.col(name)
    sample_size = F.col("_sampled")
    null_count = sample_size - F.array_size(values)

    def get_upper_bound(bucket: Column) -> Column:
        return F.get(
            values,
            (F.ceil(bucket * sample_size / num_buckets) - 1 - null_count).cast("int"),
        )

    return F.transform(
        F.sequence(F.lit(1), F.lit(num_buckets - 1)), get_upper_bound
    ).cast("array<string>")
