"""Tail probabilities of test statistics, using the Commons Math library bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_reflect

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = try_reflect(
        lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), lit(method), *double_args
    )
    return result.cast("double")


def f_upper_tail(statistic: Column, df1: Column, df2: Column) -> Column:
    """Return the upper-tail probability of an F statistic."""
    x = df2 / (df2 + df1 * statistic)
    return _call_special_function("Beta", "regularizedBeta", x, df2 / 2, df1 / 2)


def t_two_sided_p_value(statistic: Column, df: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_upper_tail(statistic * statistic, lit(1), df)


def chi_squared_upper_tail(statistic: Column, df: Column) -> Column:
    """Return the upper-tail probability of a chi-squared statistic."""
    return _call_special_function("Gamma", "regularizedGammaQ", df / 2, statistic / 2)
