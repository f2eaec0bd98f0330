"""Usage and operations analytics over sessions and alarms.

Aggregations are partial (map-side) before their shuffle. Per-subscriber and
per-address sweeps that need an order over time use
:func:`natlens.operators.prefix.chunked_prefix`, so one very active
subscriber or address is spread over many tasks instead of one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_decode
from natlens.operators.bulk import distinct_sessions
from natlens.operators.joins import epoch_units
from natlens.operators.prefix import chunked_prefix


def hour_of(ts) -> "F.Column":
    """The timestamp_ntz truncated to its hour (stays timestamp_ntz)."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def top_subscribers_packets(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The `k` subscribers with the most packets (repeated rows once); ties by msisdn."""
    per_subscriber = (distinct_sessions(sessions.select("id", "end_time", "msisdn", "packets"))
                      .groupBy("msisdn")
                      .agg(F.sum(F.col("packets").cast("bigint")).alias("packets"),
                           F.count(F.lit(1)).alias("sessions")))
    top = per_subscriber.orderBy(F.desc_nulls_last("packets"), F.asc("msisdn")).limit(k)
    # `top` has at most k rows, so ranking it in one partition is cheap.
    w = Window.orderBy(F.desc_nulls_last("packets"), F.asc("msisdn"))
    return top.select(F.row_number().over(w).alias("rank"), "msisdn", "packets", "sessions")


def subscriber_distinct_approx(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per (end date, site) with HyperLogLog++ sketches."""
    return (sessions.groupBy(F.to_date("end_time").alias("end_date"), "site")
            .agg(F.approx_count_distinct("msisdn", rsd=rsd).alias("subscribers")))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of session duration (seconds) per site, with exact counts."""
    durations = (distinct_sessions(sessions.select("id", "end_time", "start_time", "site"))
                 .where(F.col("start_time") <= F.col("end_time"))
                 .select("site", F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
                         .cast("bigint").alias("duration")))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (durations.groupBy("site").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("site", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def public_ip_concurrency_peak(sessions: DataFrame, chunk_hours: int = 1) -> DataFrame:
    """Peak number of sessions open at one instant per decoded public address, and its earliest instant.

    Sweep line: +1 at each start, -1 after each end (closed intervals: at an
    instant, starts count before ends). The running count is a chunked prefix
    sum partitioned by (address, time chunk).
    """
    s = (distinct_sessions(sessions.select("id", "end_time", "start_time", "public_ip")
                           .where(F.col("public_ip").isNotNull() & (F.col("start_time") <= F.col("end_time"))))
         .select(ip_decode("public_ip").alias("public_ip"), "start_time", "end_time"))
    events = s.select("public_ip", F.explode(F.array(
        F.struct(F.col("start_time").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("delta")),
        F.struct(F.col("end_time").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("delta")),
    )).alias("e")).select("public_ip", "e.t", "e.kind", "e.delta")
    events = events.withColumn("chunk", F.floor(epoch_units(F.col("t"), "HOUR") / chunk_hours))
    running = chunked_prefix(events, ["public_ip"], "chunk", [F.col("t"), F.col("kind")], "delta", "open",
                             how="sum", peers=True)
    starts = running.where(F.col("kind") == 0)
    peak = (starts.groupBy("public_ip")
            .agg(F.max("open").alias("peak"),
                 F.min_by("t", F.struct(-F.col("open"), F.col("t"))).alias("peak_at")))
    counts = s.groupBy("public_ip").agg(F.count(F.lit(1)).alias("sessions"))
    return counts.join(peak, "public_ip").select("public_ip", "sessions", F.col("peak").cast("bigint").alias("peak"),
                                                 "peak_at")


def session_chains(sessions: DataFrame, gap_seconds: int = 300, chunk_days: int = 1) -> DataFrame:
    """Join each subscriber's back-to-back sessions into continuous usage periods.

    In start order, a session continues the current chain when it starts at
    most `gap_seconds` after the latest end seen so far in the chain. Computed
    as gaps-and-islands with two chunked prefix passes (running max of end
    times, then running count of chain starts), so no subscriber is sorted
    whole in one task.
    """
    s = (distinct_sessions(sessions.select("id", "end_time", "start_time", "msisdn", "packets"))
         .where(F.col("start_time") <= F.col("end_time")))
    s = s.withColumn("chunk", F.floor(epoch_units(F.col("start_time"), "DAY") / chunk_days))
    order = [F.col("start_time"), F.col("end_time"), F.col("id")]
    s = chunked_prefix(s, ["msisdn"], "chunk", order, "end_time", "prev_end", how="max", include_current=False)
    s = s.withColumn("is_start", F.when(
        F.col("prev_end").isNull()
        | (F.col("start_time") > F.col("prev_end") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")), 1).otherwise(0))
    s = chunked_prefix(s, ["msisdn"], "chunk", order, "is_start", "chain_no", how="sum")
    return (s.groupBy("msisdn", "chain_no")
            .agg(F.min("start_time").alias("chain_start"), F.max("end_time").alias("chain_end"),
                 F.count(F.lit(1)).alias("sessions"), F.sum(F.col("packets").cast("bigint")).alias("packets"))
            .select("msisdn", "chain_start", "chain_end", "sessions", "packets"))


def subscriber_address_history(sessions: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Per subscriber, the periods during which each (private, public) address pair was in use.

    Sessions of a subscriber (repeats once, start_time <= end_time) are taken
    in start order; a new period begins whenever the decoded address pair
    differs from the previous session's. The previous session is found as the
    running maximum of a (start_time, end_time, id, addresses) struct over the
    earlier rows, computed by a chunked prefix scan, so no subscriber's history
    is sorted whole in one task. Output per period: msisdn, private_ip,
    public_ip, first_start, last_end, sessions.
    """
    s = (distinct_sessions(sessions.select("id", "end_time", "start_time", "msisdn", "private_ip", "public_ip"))
         .where(F.col("start_time") <= F.col("end_time"))
         .select("id", "end_time", "start_time", "msisdn", ip_decode("private_ip").alias("private_ip"),
                 ip_decode("public_ip").alias("public_ip")))
    s = s.withColumn("chunk", F.floor(epoch_units(F.col("start_time"), "DAY") / chunk_days))
    s = s.withColumn("_me", F.struct("start_time", "end_time", "id", "private_ip", "public_ip"))
    order = [F.col("start_time"), F.col("end_time"), F.col("id")]
    s = chunked_prefix(s, ["msisdn"], "chunk", order, "_me", "_prev", how="max", include_current=False)
    changed = (F.col("_prev").isNull() | (F.col("_prev.private_ip") != F.col("private_ip"))
               | (F.col("_prev.public_ip") != F.col("public_ip")))
    s = s.withColumn("is_start", F.when(changed, 1).otherwise(0))
    s = chunked_prefix(s, ["msisdn"], "chunk", order, "is_start", "period", how="sum")
    return (s.groupBy("msisdn", "period")
            .agg(F.first("private_ip").alias("private_ip"), F.first("public_ip").alias("public_ip"),
                 F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"),
                 F.count(F.lit(1)).alias("sessions"))
            .select("msisdn", "private_ip", "public_ip", "first_start", "last_end", "sessions"))


def session_hourly_volume(sessions: DataFrame) -> DataFrame:
    """Sessions (repeats once), distinct subscribers and packets per end hour and site."""
    s = distinct_sessions(sessions.select("id", "end_time", "site", "msisdn", "packets"))
    return (s.groupBy(hour_of(F.col("end_time")).alias("end_hour"), "site")
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("msisdn").alias("subscribers"),
                 F.sum(F.col("packets").cast("bigint")).alias("packets")))


def alarm_backlog(alarms: DataFrame) -> DataFrame:
    """Open ('new') alarms per site and severity, with distinct ids and the oldest raise time."""
    return (alarms.where(F.col("status") == "new")
            .groupBy("site", "severity")
            .agg(F.count(F.lit(1)).alias("open_alarms"), F.countDistinct("alarm_id").alias("distinct_alarm_ids"),
                 F.min("time_raised").alias("oldest")))


def alarm_reraised(alarms: DataFrame) -> DataFrame:
    """Alarm identifiers raised more than once: count, first and last raise, sites."""
    return (alarms.where(F.col("alarm_id").isNotNull())
            .groupBy("alarm_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("time_raised").alias("first_raised"),
                 F.max("time_raised").alias("last_raised"), F.array_sort(F.collect_set("site")).alias("sites"))
            .where(F.col("occurrences") >= 2))


def alarm_repair_time(alarms: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per site and severity: alarms whose last status change resolved them, mean and longest time from raise to it.

    An alarm opened again counts up to its final resolution, or not at all while it is open. Alarms without a time
    of raise, or resolved before it, are left out.
    """
    last = (status_log.groupBy(F.col("alarm_row_id").alias("id"))
            .agg(F.max(F.struct("changed_at", "log_id", "status")).alias("last"))
            .where(F.col("last.status") == "resolved").select("id", F.col("last.changed_at").alias("resolved_at")))
    seconds = F.timestamp_diff("SECOND", F.col("time_raised"), F.col("resolved_at"))
    repaired = alarms.where("time_raised is not null").join(last, "id").where(F.col("resolved_at") >= F.col("time_raised"))
    return (repaired.groupBy("site", "severity")
            .agg(F.count(F.lit(1)).alias("resolved_alarms"), F.avg(seconds).alias("mean_repair_s"),
                 F.max(seconds).cast("double").alias("max_repair_s")))


def alarm_session_impact(alarms: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per alarm: sessions and failed sessions that ended at its site in the hour before and the hour after it.

    A session failed if it has no public address. Sessions are counted per site
    and moment, and a running count is read at the three moments that bound an
    alarm's hours. So the work does not grow with alarms times sessions, and a
    busy site is spread over its hours. Alarms without site or time are left out.
    """
    known = (alarms.where("site is not null and time_raised is not null")
             .select("id", "site", "severity", "time_raised"))
    raised, hour = F.col("time_raised"), F.expr("INTERVAL 1 HOUR")
    asked = (known.select("site", "time_raised").distinct()
             .select("site", "time_raised", F.posexplode(F.array(raised - hour, raised, raised + hour)).alias("edge", "at"))
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("failed"), F.lit(0).cast("bigint").alias("n")))
    ended = (distinct_sessions(sessions.where("site is not null")
                               .select("id", "end_time", "site", F.col("public_ip").isNull().alias("failed")))
             .groupBy("site", "failed", F.col("end_time").alias("at")).agg(F.count(F.lit(1)).alias("n")))
    points = asked.unionByName(ended, allowMissingColumns=True).withColumn("chunk", epoch_units(F.col("at"), "HOUR"))
    # An edge comes before the sessions of its own moment: only earlier ones are in its count.
    order = [F.col("at"), F.col("edge").isNull()]
    seen = chunked_prefix(points, ["site", "failed"], "chunk", order, "n", "seen").where("edge is not null")

    def between(first: int, only_failed: bool) -> Column:
        change = F.when(F.col("edge") == first + 1, F.col("seen")).when(F.col("edge") == first, -F.col("seen")).otherwise(0)
        return F.sum(F.when(F.col("failed"), change).otherwise(0) if only_failed else change)

    counts = seen.groupBy("site", "time_raised").agg(
        between(0, False).alias("sessions_before"), between(0, True).alias("failed_before"),
        between(1, False).alias("sessions_after"), between(1, True).alias("failed_after"))
    return known.join(counts, ["site", "time_raised"]).select(
        "id", "site", "severity", "time_raised", "sessions_before", "failed_before", "sessions_after", "failed_after")
