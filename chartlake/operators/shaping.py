"""Row-level transformations that flatten nested responses into typed rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import parse_count
from chartlake.functions.times import utc_date


def select_nested_fields(array_col: str, fields: Mapping[str, str]) -> Column:
    """Project an array of nested structs to flat structs. ``fields`` maps output names to paths.

    Spark prunes the Parquet scan to these leaf fields, which it does not do if they are selected
    after an explode.
    """
    return F.arrays_zip(
        *[F.col(f"{array_col}.{path}").alias(name) for name, path in fields.items()]
    )


def explode_fields(
    df: DataFrame, array_col: str, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into rows with the ``keep`` columns and each element's ``fields``.

    A null element produces null fields. A null or empty array produces no rows.
    """
    return df.select(*keep, F.inline(select_nested_fields(array_col, fields)))


def cast_counters(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Cast string counts to bigint. Nulls become 0, as do invalid values unless ``strict``."""
    return df.withColumns(
        {name: F.zeroifnull(parse_count(name, strict)) for name in columns}
    )


def trim_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Other whitespace is preserved."""
    return df.withColumns({name: F.trim(name) for name in columns})


def add_date_parts(df: DataFrame, timestamp_col: str, prefix: str) -> DataFrame:
    """Add the UTC year, month and date of ``timestamp_col`` as ``<prefix>_<part>`` columns."""
    date_col = utc_date(timestamp_col)
    parts = {"year": F.year(date_col), "month": F.month(date_col), "date": date_col}
    return df.withColumns({f"{prefix}_{part}": value for part, value in parts.items()})
