"""Price elasticity of demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_intercept, regr_slope, when

from tillbook.operators.cleaning import filter_not_null

EPSILON = 1e-9


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def price_elasticity(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) for each product sold at multiple prices."""
    log_quantity = log("quantity")
    log_price = log("unit_price")
    return (
        filter_not_null(lines, "stock_code")
        .groupBy("stock_code")
        .agg(
            count("*").alias("line_count"),
            _snap_to_zero(regr_slope(log_quantity, log_price)).alias("elasticity"),
            _snap_to_zero(regr_intercept(log_quantity, log_price)).alias("intercept"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
        .filter((col("line_count") >= min_lines) & col("price_varies"))
        .drop("price_varies")
    )
