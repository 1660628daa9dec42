"""Forecast error metrics over an actual and a predicted column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.numbers import ratio


def mean_absolute_error(actual: str, predicted: str) -> Column:
    """Return the MAE as an aggregate expression."""
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


def root_mean_squared_error(actual: str, predicted: str) -> Column:
    """Return the RMSE as an aggregate expression."""
    error = (F.col(actual) - F.col(predicted)).cast("double")
    return F.sqrt(F.avg(error * error))


def percentage_error(actual: str, predicted: str) -> Column:
    """Return the per-row absolute percentage error used for MAPE, or null if the actual is 0."""
    return ratio(100 * F.abs(F.col(actual) - F.col(predicted)), actual)
