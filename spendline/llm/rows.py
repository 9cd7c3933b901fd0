"""Pass input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct so they cannot collide with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, result_columns: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, replacing any fields with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return df.select(*columns.values())
