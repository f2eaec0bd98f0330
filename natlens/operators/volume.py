"""Hourly session volume per site: periods in which far fewer sessions arrived than usual.

All steps after the first count work on one row per site and hour, so their size
follows the time covered, not the number of sessions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natlens.functions.hours import hour_start


def site_hours(sessions: DataFrame) -> DataFrame:
    """(site, hour, sessions) for every hour from the table's first to its last end_time; 0 without a session.

    Identical repeated rows count once, and sessions without a site are left out.
    """
    counted = (sessions.where("site is not null").distinct().groupBy("site", hour_start("end_time").alias("hour"))
               .agg(F.count(F.lit(1)).alias("sessions")))
    span = sessions.agg(hour_start(F.min("end_time")).alias("first"), hour_start(F.max("end_time")).alias("last"))
    every_hour = F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("INTERVAL 1 HOUR")))
    spine = counted.select("site").distinct().select("site", every_hour.alias("hour"))
    return spine.join(counted, ["site", "hour"], "left").withColumn("sessions", F.coalesce("sessions", F.lit(0)).cast("bigint"))


def volume_drops(sessions: DataFrame, days: int = 7, hours: int = 6, least_usual: int = 30, percent: int = 60) -> DataFrame:
    """Runs of hours with far fewer sessions than usual: site, drop_from, drop_to, sessions, expected.

    An hour's usual volume is the median at the same hour of the `days` days
    before (an odd number). An hour is low if over it and the hours before,
    `hours` in all, the usual volume is at least `least_usual` and the true one at
    most `percent` percent of it. So a quiet night is no drop, and a single low
    hour among good ones is none either.
    """
    if days % 2 == 0:
        raise ValueError("days must be odd")
    site = Window.partitionBy("site").orderBy("hour")
    earlier = F.array_sort(F.array(*[F.lag("sessions", 24 * day, 0).over(site) for day in range(1, days + 1)]))
    usual = site_hours(sessions).withColumn("usual", earlier[days // 2])

    def recent(name: str) -> Column:
        return F.sum(name).over(site.rowsBetween(1 - hours, 0))

    low = (recent("usual") >= least_usual) & (100 * recent("sessions") <= percent * recent("usual"))
    marked = usual.withColumn("low", low)
    # Low hours of one run have the same number of other hours before them.
    run = F.count_if(~F.col("low")).over(site)
    return (marked.withColumn("run", run).where("low").groupBy("site", "run")
            .agg(F.min("hour").alias("drop_from"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("drop_to"),
                 F.sum("sessions").alias("sessions"), F.sum("usual").alias("expected")).drop("run"))


def volume_forecast(sessions: DataFrame, now: datetime, days: int = 7, weeks: int = 4) -> DataFrame:
    """Expected sessions per site and hour for the `days` days from `now` on: site, hour, forecast.

    Half of it is the mean of the same hour of the week over the `weeks` weeks
    before, half the mean of the same hour of every day in them, which is less
    noisy. Weeks before the table begins are left out. Sites without a session in
    the last week have no row.
    """
    moment = F.lit(now).cast("timestamp_ntz")
    past = site_hours(sessions.where(F.col("end_time") < moment))
    recent = past.where(F.col("hour") >= moment - F.make_dt_interval(days=F.lit(7 * weeks)))
    day, clock = F.weekday("hour").alias("day"), F.hour("hour").alias("clock")
    weekly = recent.groupBy("site", day, clock).agg(F.avg("sessions").alias("weekly"))
    daily = recent.groupBy("site", clock).agg(F.avg("sessions").alias("daily"))
    active = (recent.where(F.col("hour") >= moment - F.make_dt_interval(days=F.lit(7))).groupBy("site")
              .agg(F.sum("sessions").alias("n")).where("n > 0"))
    ahead = F.explode(F.sequence(moment, moment + F.make_dt_interval(days=F.lit(days), hours=F.lit(-1)), F.expr("INTERVAL 1 HOUR")))
    hours = active.select("site", ahead.alias("hour")).select("site", "hour", day, clock)
    return (hours.join(daily, ["site", "clock"], "left").join(weekly, ["site", "day", "clock"], "left")
            .select("site", "hour", ((F.coalesce("weekly", "daily", F.lit(0.0)) + F.coalesce("daily", F.lit(0.0))) / 2).alias("forecast")))


def forecast_errors(forecast: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The forecast with the true number of sessions, and one row with the total error beside that of repeating last week."""
    true = (sessions.where("site is not null").distinct().groupBy("site", hour_start("end_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sessions")))
    last_week = true.select("site", (F.col("hour") + F.make_dt_interval(days=F.lit(7))).alias("hour"), F.col("sessions").alias("plain"))
    compared = forecast.join(true, ["site", "hour"], "left").join(last_week, ["site", "hour"], "left")
    compared = compared.withColumn("sessions", F.coalesce("sessions", F.lit(0)).cast("bigint")).fillna(0, ["plain"])
    errors = compared.agg(F.sum(F.abs(F.col("forecast") - F.col("sessions"))).alias("error"),
                          F.sum(F.abs(F.col("plain") - F.col("sessions"))).alias("plain_error"))
    return compared.select("site", "hour", "forecast", "sessions"), errors


#: The same drops in plain SQL, with the default limits.
VOLUME_DROPS_SQL = """
WITH counted AS (SELECT site, date_trunc('hour', end_time) AS hour, count(*) AS n FROM (SELECT DISTINCT * FROM subscriber_sessions)
                 WHERE site IS NOT NULL GROUP BY ALL),
span AS (SELECT date_trunc('hour', min(end_time)) AS a, date_trunc('hour', max(end_time)) AS b FROM subscriber_sessions),
spine AS (SELECT site, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM (SELECT DISTINCT site FROM counted), span),
v AS (SELECT s.site, s.hour, coalesce(n, 0) AS n FROM spine s LEFT JOIN counted c ON c.site = s.site AND c.hour = s.hour),
u AS (SELECT v.site, v.hour, v.n, (SELECT median(coalesce(c.n, 0)) FROM range(1, 8) d(day)
        LEFT JOIN counted c ON c.site = v.site AND c.hour = v.hour - d.day * INTERVAL 1 DAY) AS usual FROM v),
w AS (SELECT *, sum(usual) OVER six >= 30 AND sum(n) OVER six <= 0.6 * sum(usual) OVER six AS low FROM u
      WINDOW six AS (PARTITION BY site ORDER BY hour ROWS 5 PRECEDING)),
r AS (SELECT *, hour - row_number() OVER (PARTITION BY site ORDER BY hour) * INTERVAL 1 HOUR AS run FROM w WHERE low)
SELECT site, min(hour) AS drop_from, max(hour) + INTERVAL 1 HOUR AS drop_to, sum(n) AS sessions, sum(usual) AS expected
FROM r GROUP BY site, run"""
