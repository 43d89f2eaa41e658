"""Weekly sales forecasts: the series level times the department's seasonal index for that week of the year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import materialize

SERIES_KEY = ["store", "dept"]
BACKTEST_DAYS = 182

# Half-life of the exponential decay weights used to estimate the series level.
HALF_LIFE_DAYS = 182

# Weight of the prior, in observed weeks. Department indexes shrink towards the company index, which shrinks towards 1.
PRIOR_WEEKS = 10

# Cap on the ratio of weekly sales to the series mean, so that a single outlier cannot dominate a seasonal index.
MAX_RATIO = 4.0


def get_forecast_weeks(sales: DataFrame) -> DataFrame:
    """Return the distinct store, department and date combinations in the test split."""
    return (
        sales.filter(F.col("data_split") == "test")
        .select(*SERIES_KEY, "week_date")
        .dropna()
        .distinct()
    )


def forecast(history: DataFrame, target_weeks: DataFrame) -> DataFrame:
    """Add ``baseline`` (the series mean) and ``forecast`` to each store, department and week in ``target_weeks``.

    ``history`` holds ``total_sales`` per series and week. A series with no history falls back to its department's
    mean level, then to the global mean level, then to 0. Infinite amounts are excluded from the forecast.
    """
    amount = F.col("total_sales")
    baselines = materialize(
        history.groupBy(*SERIES_KEY).agg(F.avg(amount).alias("baseline"))
    )
    finite_history = history.filter(F.abs(amount) < float("inf"))
    company_indexes, dept_indexes = _compute_seasonal_indexes(
        finite_history.join(baselines, SERIES_KEY)
    )

    def with_seasonal_index(df: DataFrame) -> DataFrame:
        joined = df.withColumn("week", F.weekofyear("week_date")).join(
            F.broadcast(company_indexes), "week", "left"
        )
        index = F.coalesce("dept_index", "company_index", F.lit(1.0))
        return lookup_join(joined, dept_indexes, ["dept", "week"]).withColumn(
            "index", index
        )

    decay_weight = F.pow(
        0.5, F.date_diff(_get_latest_date(history), "week_date") / HALF_LIFE_DAYS
    )
    level = F.try_divide(
        F.sum(decay_weight * amount), F.sum(decay_weight * F.col("index"))
    )
    levels = materialize(
        with_seasonal_index(finite_history)
        .groupBy(*SERIES_KEY)
        .agg(level.alias("level"))
    )
    dept_levels = levels.groupBy("dept").agg(F.avg("level").alias("dept_level"))
    global_level = F.lit(levels.agg(F.avg("level")).first()[0] or 0.0)
    series_stats = baselines.join(levels, SERIES_KEY, "left")
    enriched = lookup_join(
        with_seasonal_index(target_weeks), dept_levels, ["dept"]
    ).join(series_stats, SERIES_KEY, "left")
    prediction = F.col("index") * F.coalesce("level", "dept_level", global_level)
    return enriched.select(
        *target_weeks.columns, "baseline", prediction.alias("forecast")
    )


def backtest(history: DataFrame, holdout_days: int = BACKTEST_DAYS) -> DataFrame:
    """Run :func:`forecast` for the last ``holdout_days`` using only earlier weeks, and include ``actual`` sales."""
    is_train = F.col("week_date") <= F.date_sub(_get_latest_date(history), holdout_days)
    return forecast(
        history.filter(is_train),
        history.filter(~is_train).withColumnRenamed("total_sales", "actual"),
    )


def compute_backtest_mae(backtest_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of ``forecast`` and ``baseline``, over rows that have both."""
    mae_exprs = (
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    )
    return backtest_df.dropna(subset=["baseline"]).agg(*mae_exprs)


def _compute_seasonal_indexes(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the smoothed ratio of sales to the series mean by week of the year, company-wide and per department."""
    ratio = F.least(
        F.greatest(F.col("total_sales") / F.col("baseline"), F.lit(0.0)),
        F.lit(MAX_RATIO),
    )
    by_dept_week = history.filter(F.col("baseline") > 0).groupBy(
        "dept", F.weekofyear("week_date").alias("week")
    )
    sums = materialize(
        by_dept_week.agg(F.sum(ratio).alias("ratios"), F.count("*").alias("observed"))
    )

    def shrink_to_prior(ratio_sum: Column, count: Column, prior: Column) -> Column:
        return (ratio_sum + PRIOR_WEEKS * prior) / (count + PRIOR_WEEKS)

    company_indexes = sums.groupBy("week").agg(
        shrink_to_prior(F.sum("ratios"), F.sum("observed"), F.lit(1.0)).alias(
            "company_index"
        )
    )
    dept_index = shrink_to_prior(
        F.col("ratios"), F.col("observed"), F.col("company_index")
    ).alias("dept_index")
    return company_indexes, sums.join(F.broadcast(company_indexes), "week").select(
        "dept", "week", dept_index
    )


def _get_latest_date(history: DataFrame) -> Column:
    return F.lit(history.agg(F.max("week_date")).first()[0]).cast("date")
