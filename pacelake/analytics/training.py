"""Training volume and load per athlete over time.

Every report first aggregates an athlete's activities by day or week. This bounds window partition
size by the date range, even when the data is heavily skewed towards one account.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    dayofmonth,
    explode,
    expr,
    lag,
    lead,
    lit,
    min_by,
    month,
    pmod,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from pacelake.functions.clock import week_start
from pacelake.functions.columns import record, sum_positive
from pacelake.operators.activities import compute_daily_totals, filter_valid_start_time
from pacelake.sources.tables import read_table

FITNESS_DAYS, FATIGUE_DAYS = 42, 7

# Small enough that the weight (1 - 1/days) ** -_SPAN_DAYS doesn't overflow a double for days >= 2.
_SPAN_DAYS = 512


def aggregate_weekly_totals(activities: DataFrame) -> DataFrame:
    """Compute weekly count, active days, distance, duration and prior-week distance per athlete and sport."""
    weekday_bit = expr("shiftleft(1, weekday(start_date))")
    weekly_totals = (
        filter_valid_start_time(activities)
        .groupBy(
            "athlete_id", "activity_type", week_start("start_date").alias("week_start")
        )
        .agg(
            count("*").alias("activity_count"),
            bit_count(bit_or(weekday_bit)).alias("active_days"),
            sum_positive("activity_distance").alias("total_distance"),
            sum_positive("activity_duration_seconds").alias("total_seconds"),
        )
    )
    week_window = Window.partitionBy("athlete_id", "activity_type").orderBy(
        "week_start"
    )
    is_consecutive = datediff("week_start", lag("week_start").over(week_window)) == 7
    previous_distance = when(
        is_consecutive, lag("total_distance").over(week_window)
    ).otherwise(0.0)
    return weekly_totals.withColumn("previous_week_distance", previous_distance)


def year_to_date(activities: DataFrame) -> DataFrame:
    """Compute current and prior year-to-date distance per athlete and active day."""
    # Duplicate each day into the following year, where it contributes to the prior-year total.
    daily_totals = compute_daily_totals(
        activities, "activity_distance", "day_distance"
    ).withColumn("years_on", explode(lit([0, 1])))
    ytd_window = Window.partitionBy("athlete_id", "year").orderBy(
        month("start_date"), dayofmonth("start_date")
    )

    def cumulative_distance(year_offset: int) -> Column:
        return F.sum(
            when(col("years_on") == year_offset, col("day_distance")).otherwise(0.0)
        ).over(ytd_window)

    return (
        daily_totals.withColumn("year", year("start_date") + col("years_on"))
        .withColumns(
            {
                "year_to_date": cumulative_distance(0),
                "last_year_to_date": cumulative_distance(1),
            }
        )
        .filter(col("years_on") == 0)
        .drop("years_on", "year")
    )


def compute_load_ratios(activities: DataFrame) -> DataFrame:
    """Compute the ratio of 7-day exercise time to the 28-day weekly mean, per athlete and active day."""
    daily_totals = compute_daily_totals(
        activities, "activity_duration_seconds", "day_seconds"
    )
    day_window = Window.partitionBy("athlete_id").orderBy("day")
    rolling_sums = {
        f"seconds_{n}d": F.sum("day_seconds").over(day_window.rangeBetween(1 - n, 0))
        for n in (7, 28)
    }
    return (
        daily_totals.withColumn("day", unix_date("start_date"))
        .withColumns(rolling_sums)
        .withColumn("load_ratio", 4.0 * col("seconds_7d") / col("seconds_28d"))
        .drop("day")
    )


def streaks(activities: DataFrame) -> DataFrame:
    """Compute active days, number of consecutive-day streaks, longest streak and longest break per athlete."""
    day_window = Window.partitionBy("athlete_id").orderBy("start_date")
    active_days = (
        filter_valid_start_time(activities)
        .select("athlete_id", "start_date")
        .distinct()
    )
    streak_stats = (
        active_days.withColumns(
            {
                "run": unix_date("start_date") - row_number().over(day_window),
                "rest_days": datediff("start_date", lag("start_date").over(day_window))
                - 1,
            }
        )
        .groupBy("athlete_id", "run")
        .agg(
            count("*").cast("int").alias("days"),
            F.min("start_date").alias("first_date"),
            F.max("rest_days").alias("rest_days"),
        )
    )
    return streak_stats.groupBy("athlete_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        count("*").cast("int").alias("streak_count"),
        F.max("days").alias("longest_streak"),
        min_by("first_date", struct(-col("days"), "first_date")).alias(
            "longest_streak_start"
        ),
        coalesce(F.max("rest_days"), lit(0)).alias("longest_break"),
    )


def fitness_and_fatigue(activities: DataFrame) -> DataFrame:
    """Compute long- and short-term EWMAs of daily exercise minutes per athlete and active day."""
    daily_loads = compute_daily_totals(
        activities, "activity_duration_seconds", "seconds"
    ).withColumns({"load_minutes": col("seconds") / 60, "day": unix_date("start_date")})
    daily_loads = _with_ewma(daily_loads, "fitness", FITNESS_DAYS)
    daily_loads = _with_ewma(daily_loads, "fatigue", FATIGUE_DAYS)
    return daily_loads.select(
        "athlete_id", "start_date", "load_minutes", "fitness", "fatigue"
    )


def _with_ewma(
    daily_loads: DataFrame, output_col: str, time_constant: int
) -> DataFrame:
    """Add an exponentially weighted moving average with decay factor 1 - 1/time_constant per calendar day.

    The recurrence unrolls to a running sum of loads with exponentially growing weights. These would
    overflow over decades, so they reset every `_SPAN_DAYS` days. The final sums of earlier spans are
    then decayed by their age and added.
    """
    decay = lit(1 - 1 / time_constant)
    day, span = col("day"), col("span")
    athlete_window = Window.partitionBy("athlete_id").orderBy("span", "day")
    span_window = Window.partitionBy("athlete_id", "span").orderBy("day")

    spans = daily_loads.withColumn("span", day - pmod(day, lit(_SPAN_DAYS)))
    spans = spans.withColumn("closes_span", lead(span).over(athlete_window) != span)
    spans = spans.withColumn(
        "sum", F.sum(col("load_minutes") * decay ** (span - day)).over(span_window)
    )
    span_totals = collect_list(when(col("closes_span"), record(span="span", sum="sum")))
    spans = spans.withColumn(
        "closed",
        span_totals.over(athlete_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    weighted_sum = aggregate(
        "closed",
        col("sum") * decay ** (day - span),
        lambda acc, prior_span: acc
        + prior_span["sum"] * decay ** (day - prior_span["span"]),
    )
    return spans.select(
        *daily_loads.columns, (weighted_sum / time_constant).alias(output_col)
    )


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity count, distance, duration and prior-week distance per athlete and sport.

    Weeks begin on Monday. Only positive distances and durations are summed.
    """
    return aggregate_weekly_totals(read_table(spark, data_dir, "stored_activities"))


def year_to_date_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's year-to-date distance with the same date in the previous year.

    The athlete need not have been active on that date last year. 29 February is compared with
    28 February.
    """
    return year_to_date(read_table(spark, data_dir, "stored_activities"))


def rolling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's rolling 7-day and 28-day training load to detect spikes.

    `load_ratio` is 1 for a constant load and 4 if the athlete rested for the preceding three weeks.
    """
    return compute_load_ratios(read_table(spark, data_dir, "stored_activities"))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's longest streak of consecutive active days and longest break.

    Ties between streaks are broken by the earliest start date.
    """
    return streaks(read_table(spark, data_dir, "stored_activities"))


def fitness_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's fitness and fatigue after every active day in their history.

    Both are EWMAs of exercise minutes per calendar day, with smoothing factors of 1/42 and 1/7 respectively.
    """
    return fitness_and_fatigue(read_table(spark, data_dir, "stored_activities"))
