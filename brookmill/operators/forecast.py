"""Forecast many daily time series at once using a linear trend and day-of-week effects."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.sqltext import quote, quote_all

_WEEK = 7


def weekday_trend_forecast(
    df: DataFrame,
    series_keys: Sequence[str],
    date_column: str,
    value_column: str,
    start_date: date,
    training_days: int,
    horizon: int,
) -> DataFrame:
    """Fit each series' daily `value_column` totals over `training_days` from `start_date`; forecast `horizon` days.

    The model is a least-squares fit with one intercept per weekday and a shared slope. Days without rows count as 0.
    All series share the same dates, so the solution reduces to a few weighted sums in a single aggregation.
    Returns the series keys, `forecast_date` and the predicted `value_column`.
    """
    if training_days <= _WEEK:
        raise ValueError("A slope needs more than one week of days.")
    steps_by_weekday = [
        range(weekday, training_days, _WEEK) for weekday in range(_WEEK)
    ]
    mean_steps_sql = (
        f"array({', '.join(f'{fmean(steps)}D' for steps in steps_by_weekday)})"
    )
    sum_of_squares = sum(
        (step - fmean(steps)) ** 2 for steps in steps_by_weekday for step in steps
    )
    value_sql = f"CAST({quote(value_column)} AS DOUBLE)"
    weekday_sql = f"step % {_WEEK}"
    start_date_sql = f"DATE '{start_date.isoformat()}'"

    levels_sql = ", ".join(
        f"sum(IF({weekday_sql} = {steps.start}, {value_sql}, 0)) / {len(steps)}"
        for steps in steps_by_weekday
    )
    slope_sql = f"sum({value_sql} * (step - {mean_steps_sql}[{weekday_sql}])) / {sum_of_squares}D"
    return (
        df.selectExpr("*", f"datediff({quote(date_column)}, {start_date_sql}) AS step")
        .filter(
            f"step BETWEEN 0 AND {training_days - 1} AND {quote(value_column)} IS NOT NULL"
        )
        .groupBy(*series_keys)
        .agg(F.expr(f"array({levels_sql}) AS levels"), F.expr(f"{slope_sql} AS slope"))
        .selectExpr(
            "*",
            f"explode(sequence({training_days}, {training_days + horizon - 1})) AS step",
        )
        .selectExpr(
            *quote_all(series_keys),
            f"date_add({start_date_sql}, step) AS forecast_date",
            f"levels[{weekday_sql}] + slope * (step - {mean_steps_sql}[{weekday_sql}]) AS {quote(value_column)}",
        )
    )
