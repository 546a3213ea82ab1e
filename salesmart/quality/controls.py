"""Control totals for reconciling a table between source and target systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from salesmart.functions.money import or_zero
from salesmart.operators.relational import group_by_all_labels
from salesmart.schemas import TEXT

_CONTROL_TOTAL_TYPE = DecimalType(38, 2)


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts and its sum of values or string lengths.

    A single pass counts the value frequencies of every column; all four metrics derive from those.
    """
    dtypes = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = {f"slot_{index}": dtype for index, dtype in enumerate(dtypes)}
    stack_rows = [
        ", ".join(
            f"`{field.name}`" if field.dataType == dtype else "NULL" for dtype in dtypes
        )
        + f", {position}"
        for position, field in enumerate(df.schema)
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(value_cols)}, position)"
    frequencies = df.selectExpr(stack_expr).groupBy("position", *value_cols).count()

    is_null = F.expr(" AND ".join(f"{name} IS NULL" for name in value_cols))
    size_exprs = [
        (
            F.col(name)
            if isinstance(dtype, NumericType)
            else F.length(F.col(name).cast(TEXT))
        )
        for name, dtype in value_cols.items()
    ]
    values = frequencies.select(
        F.get(F.lit(df.columns), "position").alias("column_name"),
        is_null.alias("is_null"),
        F.coalesce(*size_exprs).cast(DecimalType(22, 2)).alias("size"),
        "count",
    )
    count = F.col("count")
    return group_by_all_labels(values, "column_name", df.columns).agg(
        or_zero(F.sum(count)).alias("row_count"),
        or_zero(F.sum(F.when(F.col("is_null"), count))).alias("null_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
        or_zero(F.sum(F.col("size") * count))
        .cast(_CONTROL_TOTAL_TYPE)
        .alias("control_total"),
    )
