"""Climate trends: per-city warming rates, their statistical significance, and anomalies by latitude band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.geography import latitude_bands
from skyledger.analytics.series import covered_months, facts
from skyledger.functions.numbers import snap_to_zero, exact_mean
from skyledger.operators.rows import repartition_to_fit_memory


def compute_warming_trend(history: DataFrame) -> DataFrame:
    """Compute each city's least-squares ``slope`` of yearly mean temperature, in degrees per year.

    A first year that starts after 1 January and a last year that ends before 31 December are excluded,
    since a missing season would bias the trend.
    """
    yearly_means = (
        facts(history)
        .groupBy("city_slug", F.year("obs_date").alias("year"))
        .agg(
            exact_mean("temp_mean").alias("temp"),
            (F.dayofyear(F.min("obs_date")) == 1).alias("from_start"),
            (F.dayofyear(F.date_add(F.max("obs_date"), 1)) == 1).alias("to_end"),
        )
    )
    city_window = Window.partitionBy("city_slug")
    covers_start = F.col("from_start") | (
        F.col("year") > F.min("year").over(city_window)
    )
    covers_end = F.col("to_end") | (F.col("year") < F.max("year").over(city_window))
    full_year_means = yearly_means.withColumn(
        "temp", F.when(covers_start & covers_end, F.col("temp"))
    )
    return full_year_means.groupBy("city_slug").agg(
        F.count("temp").alias("years"),
        snap_to_zero(F.regr_slope("temp", "year")).alias("slope"),
    )


def seasonal_kendall(monthly_means: DataFrame) -> DataFrame:
    """Compute the seasonal Mann-Kendall test and Sen slope (Hirsch, Slack and Smith, 1982) of monthly temperatures.

    Each month is compared with the same month of that city's earlier years, so the pair count per city
    is bounded by the length of its record. ``score`` is the number of increases minus decreases; an absolute
    ``z_score`` above 2 is unlikely by chance. The input is scanned once eagerly to choose the partition count.
    """
    row_count, year_count = monthly_means.agg(
        F.count("*"), F.count_distinct("year")
    ).first()
    by_city = repartition_to_fit_memory(
        monthly_means, ["city_slug"], sorts=2, size=row_count * (year_count + 1) // 2
    )
    window = Window.partitionBy("city_slug", "month").orderBy("year")
    prior_years = F.collect_list(F.struct("year", "temp")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = by_city.withColumn("earlier", prior_years).select(
        "city_slug",
        "year",
        "temp",
        F.array_size("earlier").alias("predecessors"),
        F.explode("earlier").alias("then"),
    )
    temp_diff = snap_to_zero(F.col("temp") - F.col("then.temp"))
    # A value with m predecessors adds m(m+2)/3 to the variance n(n-1)(2n+5)/18 of a season's score.
    variance = F.sum(F.col("predecessors") + 2) / 3
    score = F.sum(F.signum(temp_diff)).cast("bigint")
    return pairs.groupBy("city_slug").agg(
        F.count("*").alias("pairs"),
        F.median(temp_diff / (F.col("year") - F.col("then.year"))).alias("slope"),
        score.alias("score"),
        ((score - F.signum(score)) / F.sqrt(variance)).alias("z_score"),
    )


def compute_latitude_band_anomalies(
    cities: DataFrame, history: DataFrame, min_years: int = 3
) -> DataFrame:
    """Compute the mean temperature anomaly per latitude band and month, relative to each city's monthly normal.

    Averaging anomalies instead of temperatures avoids artificial shifts when the set of cities changes.
    """
    window = Window.partitionBy("city_slug", "month")
    anomaly = F.when(
        F.count("*").over(window) >= min_years,
        F.col("temp") - F.avg("temp").over(window),
    )
    anomalies = (
        covered_months(history)
        .withColumn("anomaly", anomaly)
        .filter(F.col("anomaly").isNotNull())
    )
    by_band = anomalies.join(latitude_bands(cities), "city_slug").groupBy(
        "band", "year", "month"
    )
    return by_band.agg(
        F.count("*").alias("cities"),
        snap_to_zero(F.avg("anomaly")).alias("mean_anomaly"),
    )
