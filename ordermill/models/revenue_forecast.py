"""Daily revenue forecasting by country."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import start_of_day
from ordermill.functions.money import money_sum, null_to_zero
from ordermill.operators.extraction import filter_sales, with_country
from ordermill.workspace import materialize


def forecast_revenue(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: date,
    days: int = 28,
    history_weeks: int = 12,
) -> DataFrame:
    """Forecast ``days`` days from the cutoff for every country with sales before it.

    The forecast is the country's level multiplied by the shop-wide weekly seasonality and recent
    trend. The level is the median of the country's recent deseasonalised daily revenue, so it is
    robust to promotions, outages and misplaced decimal points. The result includes actual revenue
    and a seasonal naive baseline: revenue on the same weekday in the last week before the cutoff.
    """
    history_days = 7 * history_weeks
    # Offsets are relative to the cutoff. Older days share one bucket, only to retain the country.
    day_offset = F.greatest(
        F.datediff(F.to_date("ordered_at"), F.lit(cutoff)), F.lit(-history_days - 1)
    )
    sales = filter_sales(orders).where(
        F.col("ordered_at") < start_of_day(cutoff + timedelta(days=days))
    )
    daily = with_country(sales, customers).groupBy("country", day_offset.alias("day"))
    daily = daily.agg(
        F.count("*").alias("orders"), money_sum("total_amount").alias("revenue")
    )
    daily = materialize(daily, "daily-revenue")

    daily_counts = (
        daily.where(F.col("day").between(-history_days, -1))
        .groupBy("day")
        .sum("orders")
    )
    seasonality, trend = _estimate_seasonality_and_trend(
        dict(daily_counts.collect()), history_days
    )

    def seasonal_factor(offset: Column) -> Column:
        return F.get(F.lit(seasonality), F.pmod(offset, 7))

    def revenue_on(offset: Column) -> Column:
        return null_to_zero(F.try_element_at("revenues", offset))

    # The map holds one entry per day of the history window and the forecast horizon.
    deseasonalised = F.transform(
        F.sequence(F.lit(-history_days), F.lit(-1)),
        lambda day: revenue_on(day) / seasonal_factor(day),
    )
    sorted_revenues = F.col("sorted_days")
    days_ahead = F.col("ahead")
    level = (
        sorted_revenues[(history_days - 1) // 2] + sorted_revenues[history_days // 2]
    ) / 2
    return (
        daily.groupBy("country")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "revenue"))).alias(
                "revenues"
            ),
            F.min("day").alias("first_day"),
        )
        .where(F.col("first_day") < 0)
        .withColumn("sorted_days", F.sort_array(deseasonalised))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "country",
            F.date_add(F.lit(cutoff), days_ahead).alias("order_date"),
            revenue_on(days_ahead).alias("actual_revenue"),
            revenue_on(F.pmod(days_ahead, 7) - 7).alias("baseline_revenue"),
            (level * trend * seasonal_factor(days_ahead)).alias("forecast_revenue"),
        )
    )


def _estimate_seasonality_and_trend(
    orders_by_day: dict[int, int], history_days: int
) -> tuple[list[float], float]:
    """Return each weekday's median order count and the trend factor for the last two weeks.

    Add-one smoothing keeps the seasonal factors positive when some days have no orders.
    """
    counts = [orders_by_day.get(day, 0) + 1.0 for day in range(-history_days, 0)]
    seasonality = [median(counts[weekday::7]) for weekday in range(7)]
    deseasonalised = [count / seasonality[i % 7] for i, count in enumerate(counts)]
    return seasonality, median(deseasonalised[-14:])


def compute_forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the baseline."""

    def sum_abs_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual_revenue"))).cast(
            "double"
        )

    errors = sum_abs_error("forecast_revenue").alias("error"), sum_abs_error(
        "baseline_revenue"
    ).alias("baseline")
    return forecast.agg(*errors).first().asDict()
