"""Rate and macro series: latest-vintage observations, the wide rates table,
indicator transforms and naive-forecast surprises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import ret
from quantloom.functions.parsing import decimal_or_null


def parse_observations(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One numeric value per (series_id, date) from the latest vintage, within
    each value of the ``by`` columns.

    The newest vintage (latest realtime_start, then fetched_at) decides; when
    its text is not a number the pair is dropped, even if an older vintage had
    a number.
    """
    latest = F.max_by(F.col("value"), F.struct("realtime_start", "fetched_at"))
    return (observations.groupBy(*by, "series_id", F.col("obs_date").alias("date"))
            .agg(latest.alias("text"))
            .select(*by, "series_id", "date", decimal_or_null("text").alias("value"))
            .filter(F.col("value").isNotNull()))


def widen_series(observations: DataFrame, names: list[str]) -> DataFrame:
    """Named series side by side, one row per date on which any has a value.

    A single pivot aggregate replaces an N-way outer join on date.
    """
    return (observations.filter(F.col("series_id").isin(names))
            .groupBy("date").pivot("series_id", names).agg(F.first("value")))


def macro_transform(observations: DataFrame, transforms: dict[str, str] | None = None,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Each indicator's level turned into its reported measure.

    yoy = 100*(v/v[12]-1), mom = 100*(v/v[1]-1), diff = v-v[1],
    annualized = 400*(v/v[1]-1), level = v; offsets count rows.
    """
    transforms = transforms or config.MACRO_TRANSFORMS
    w = Window.partitionBy(*by, "indicator").orderBy("date")
    v = F.col("level")
    measure = F.lit(None).cast("double")
    for kind, expr in [
        ("yoy", F.lit(100.0) * ret(v, F.lag(v, 12).over(w))),
        ("mom", F.lit(100.0) * ret(v, F.lag(v, 1).over(w))),
        ("diff", v - F.lag(v, 1).over(w)),
        ("annualized", F.lit(400.0) * ret(v, F.lag(v, 1).over(w))),
        ("level", v),
    ]:
        names = [k for k, t in transforms.items() if t == kind]
        if names:
            measure = F.when(F.col("indicator").isin(names), expr).otherwise(measure)
    return (observations.filter(F.col("series_id").isin(list(transforms)))
            .select(*by, F.col("series_id").alias("indicator"), "date", F.col("value").alias("level"))
            .withColumn("measure", measure))


def macro_surprise(transformed: DataFrame, forecast_rows: int = 3, std_rows: int = 12,
                   min_std_rows: int = 3, by: tuple[str, ...] = ()) -> DataFrame:
    """Naive forecast (mean of the previous measures), surprise and the
    surprise standardised by the spread of the previous surprises."""
    w = Window.partitionBy(*by, "indicator").orderBy("date")
    fc = F.avg("measure").over(w.rowsBetween(-forecast_rows, -1))
    t = transformed.withColumn("forecast", fc).withColumn(
        "surprise", F.col("measure") - F.col("forecast"))
    prev = w.rowsBetween(-std_rows, -1)
    sd = F.stddev_samp("surprise").over(prev)
    enough = F.count("surprise").over(prev) >= min_std_rows
    return t.withColumn("surprise_std",
                        F.when(enough & (sd != 0), F.try_divide(F.col("surprise"), sd)))


def macro_releases(observations: DataFrame, transforms: dict[str, str] | None = None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Every indicator's releases with a surprise, stacked in long form."""
    s = macro_surprise(macro_transform(observations, transforms, by), by=by)
    return (s.filter(F.col("surprise").isNotNull())
            .select(*by, "indicator", F.col("date").alias("release_date"),
                    F.col("measure").alias("actual"), "forecast", "surprise", "surprise_std"))


def point_in_time_surprises(dates: DataFrame, observations: DataFrame, names: dict[str, str]) -> DataFrame:
    """The latest standardised surprise of each indicator as it was known on
    each date; 0 before the first.

    ``observations`` are raw rows with ``realtime_start``; ``names`` maps an
    indicator to its output column. What is known of an indicator only changes
    on the days its figures come out, so its surprises are worked out anew for
    each of those days, from the figures out by then, and carried to the dates
    that follow. Rows grow with the calendar only, as named series do.
    """
    own = observations.filter(F.col("series_id").isin(list(names)))
    known = own.select("series_id", F.col("realtime_start").alias("known_on")).distinct()
    visible = own.join(known, "series_id").filter("realtime_start <= known_on")
    by = ("known_on",)
    releases = macro_releases(parse_observations(visible, by), {k: config.MACRO_TRANSFORMS[k] for k in names}, by)
    newest = (releases.filter("surprise_std is not null").groupBy("known_on", F.col("indicator").alias("series_id"))
              .agg(F.max_by("surprise_std", "release_date").alias("value")))
    states = (known.join(newest, ["known_on", "series_id"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
              .groupBy(F.col("known_on").alias("date")).pivot("series_id", list(names)).agg(F.first("value"))
              .withColumn("asked", F.lit(False)))
    # One row per calendar day at most, so one ordered window is small.
    rows = dates.select("date").distinct().withColumn("asked", F.lit(True)).unionByName(states, allowMissingColumns=True)
    so_far = Window.orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select("date", "asked", *[F.coalesce(F.last(k, ignorenulls=True).over(so_far), F.lit(0.0)).alias(v)
                                           for k, v in names.items()])
            .filter("asked").drop("asked"))
