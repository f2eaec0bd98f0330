"""Set-at-a-time versions of the single-key lookups, and table-to-table audits.

Where the services look up one subscriber or one address at a time, these
operators resolve a whole DataFrame of keys with one join. Joins on the
subscriber number or private address meet a heavily skewed key (one
subscriber can hold a large share of sessions); adaptive execution splits such
skewed partitions at run time, and small dimension tables are broadcast only
after their size is checked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_decode
from natlens.operators.attribution import RESOLVED, resolve
from natlens.operators.joins import broadcast_if_small, dyadic_cover, epoch_units


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows with identical repeated rows removed.

    Pass the columns the caller needs, including id and end_time: stored rows
    that agree on (id, end_time) are copies of one session, so a distinct over
    such a projection equals a distinct over whole rows, while only the needed
    columns are shuffled. `distinct` runs as a hash aggregate with map-side
    combining (dropDuplicates would keep the other columns with first(), which
    falls back to a sort-based aggregate for text columns).
    """
    missing = {"id", "end_time"} - set(sessions.columns)
    if missing:
        raise ValueError(f"distinct_sessions needs columns {sorted(missing)}")
    return sessions.distinct()


def whitelisted_numbers(whitelist: DataFrame) -> DataFrame:
    """Distinct whitelisted subscriber numbers (exact text)."""
    return whitelist.where(F.col("msisdn").isNotNull()).select("msisdn").distinct()


def whitelist_check_bulk(sessions: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Whitelist status of every distinct subscriber seen in `sessions`."""
    subscribers = sessions.select("msisdn").distinct()
    listed = whitelisted_numbers(whitelist).select("msisdn", F.lit(True).alias("_listed"))
    return (subscribers.join(listed, "msisdn", "left")
            .select("msisdn", F.coalesce("_listed", F.lit(False)).alias("is_whitelisted")))


def whitelist_near_misses(whitelist: DataFrame, sessions: DataFrame) -> DataFrame:
    """Whitelist entries without a subscriber that are one character away from subscribers who are not listed.

    id, msisdn, candidates (their number) and subscriber (the candidate, if there
    is one only). Two numbers are one character apart if they are equal with the
    same place blotted out, or if one is the other without a character. Each
    number is filed under all of these forms, and only numbers filed together are
    compared.
    """
    subscribers = sessions.where("msisdn is not null").select("msisdn").distinct()
    unused = whitelist.where("msisdn is not null").join(subscribers, "msisdn", "left_anti").select("id", "msisdn")
    unlisted = subscribers.join(whitelist, "msisdn", "left_anti")

    def forms(whole: str, shorter: str) -> Column:
        cuts = "transform(filter(sequence(0, length(msisdn)), i -> i < length(msisdn)), " \
               "i -> struct(i, concat(substring(msisdn, 1, i), substring(msisdn, i + 2)) AS rest))"
        return F.expr(f"""array_distinct(concat(array('{whole}' || msisdn), transform({cuts}, c -> '{shorter}' || c.rest),
                                               transform({cuts}, c -> c.i || ':' || c.rest)))""")

    entries = unused.select("msisdn").distinct().select("msisdn", F.explode(forms("a", "b")).alias("form"))
    others = unlisted.select(F.col("msisdn").alias("subscriber"), F.explode(forms("b", "a")).alias("form"))
    near = (entries.join(others, "form").select("msisdn", "subscriber").distinct().groupBy("msisdn")
            .agg(F.count(F.lit(1)).alias("candidates"), F.min("subscriber").alias("subscriber")))
    return unused.join(near, "msisdn").select("id", "msisdn", "candidates",
                                              F.when(F.col("candidates") == 1, F.col("subscriber")).alias("subscriber"))


def cgnat_lookup_bulk(sessions: DataFrame, mappings: DataFrame) -> DataFrame:
    """Pairs of session and mapping rows whose decoded private addresses are equal and non-empty."""
    s = (sessions.select("id", "session_id", ip_decode("private_ip").alias("private_ip"))
         .where(F.col("private_ip") != ""))
    m = (mappings.select(F.col("id").alias("mapping_id"), ip_decode("private_ip").alias("private_ip"),
                         ip_decode("public_ip").alias("public_ip"), "start_port", "end_port")
         .where(F.col("private_ip") != ""))
    return s.join(m, "private_ip", "inner").select("id", "session_id", "private_ip", "mapping_id", "public_ip",
                                                   "start_port", "end_port")


def session_find_bulk(sessions: DataFrame, whitelist: DataFrame, n: int = 5) -> DataFrame:
    """Newest `n` sessions of every whitelisted subscriber.

    ``row_number() <= n`` lets the planner insert a partial WindowGroupLimit
    before the shuffle, so each map task forwards at most `n` rows per
    subscriber and a hot subscriber never reaches one task whole.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    listed = whitelisted_numbers(whitelist)
    # Rank first: the join then only meets the few rows left per subscriber.
    w = Window.partitionBy("msisdn").orderBy(F.desc("end_time"), F.desc("id"))
    newest = (sessions.select("msisdn", "id", "session_id", "end_time", "packets")
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n))
    return (newest.join(listed, "msisdn", "left_semi")
            .select("msisdn", "rank", "id", "session_id", "end_time", "packets"))


def alarm_with_user(alarms: DataFrame, users: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Alarms with the username of their last editor (null when unknown); no secrets."""
    names = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("username").alias("username"))
    names = broadcast_if_small(names.withColumnRenamed("id", "updated_by"), max_broadcast_rows)
    return (alarms.select("id", "alarm_id", "site", "severity", "status", "updated_by")
            .join(names, "updated_by", "left")
            .select("id", "alarm_id", "site", "severity", "status", "updated_by", "username"))


def session_wl_audit(sessions: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Distinct sessions whose recorded whitelist flag differs from the whitelist now."""
    listed = whitelisted_numbers(whitelist).select("msisdn", F.lit(True).alias("_listed"))
    # Sessions are made distinct on their own keys first, so no subscriber's rows are gathered for it.
    joined = (distinct_sessions(sessions.select("id", "session_id", "msisdn", "end_time", "wl_status"))
              .join(listed, "msisdn", "left")
              .withColumn("whitelisted_now", F.coalesce("_listed", F.lit(False))))
    drift = joined.where(~F.col("wl_status").eqNullSafe(F.col("whitelisted_now")))
    return drift.select("id", "session_id", "msisdn", "end_time", "wl_status", "whitelisted_now")


def _addressed(sessions: DataFrame) -> DataFrame:
    """Sessions that have a public address and ports, copies included, with the address decoded."""
    return (sessions.where("public_ip is not null and start_port is not null and end_port is not null")
            .select("id", "end_time", ip_decode("public_ip").alias("public_ip"), "start_port", "end_port", "start_time",
                    "msisdn", "session_id"))


def session_attribution(sessions: DataFrame, probes: DataFrame | None = None, grain_seconds: int = 21_600) -> DataFrame:
    """Resolve (public address, port, instant) probes to the sessions that held them.

    `probes` has columns probe_id, public_ip (decoded text), port, at; by
    default every session probes its own address, first port and end time. A
    session matches when its decoded public address is equal, its port block
    holds the port and its [start_time, end_time] holds the instant. Output per
    distinct probe: matches, and msisdn and session_id of the match with the
    latest start_time (smallest id on ties).

    Time is cut into parts of `grain_seconds`. Probes and sessions move once, to
    the parts of their address in which they lie, start or end, and each part is
    counted in one pass over time (:mod:`natlens.operators.attribution`). Parts
    that lie wholly within a session are covered by aligned power-of-two buckets
    (:func:`dyadic_cover`), reduced to one row per port block, so a session of
    any length takes few rows.
    """
    if grain_seconds < 1:
        raise ValueError("grain_seconds must be >= 1")

    def part(ts: str) -> Column:
        return F.floor(epoch_units(F.col(ts)) / F.lit(grain_seconds)).cast("bigint")

    base = _addressed(sessions)
    if probes is None:
        probes = base.select(F.col("id").alias("probe_id"), "public_ip", F.col("start_port").alias("port"),
                             F.col("end_time").alias("at"))
    asked = probes.select("public_ip", part("at").alias("part"), F.col("probe_id").cast("bigint"), F.col("port").cast("int"),
                          F.col("at").cast("timestamp_ntz"))
    block, latest = ["public_ip", "start_port", "end_port"], ["start_time", "order", "msisdn", "session_id", "end_time"]
    held = (base.where("public_ip is not null and start_time <= end_time")
            .select(*block, "start_time", (-F.col("id")).alias("order"), "msisdn", "session_id", "end_time",
                    part("start_time").alias("lo"), part("end_time").alias("hi")))
    edges = held.select(F.explode(F.array_distinct(F.array("lo", "hi"))).alias("part"), *block, *latest,
                        F.lit(1).cast("bigint").alias("sessions"))

    # Few sessions last so long that whole parts lie within them.
    inner = (held.where("hi - lo > 1").distinct()
             .select(*block, F.struct(*latest).alias("latest"), F.explode(dyadic_cover(F.col("lo") + 1, F.col("hi") - 1)).alias("d"))
             .groupBy(*block, "d.level", "d.bucket").agg(F.count(F.lit(1)).alias("sessions"), F.max("latest").alias("latest"))
             .checkpoint())
    depth = inner.groupBy("public_ip").agg(F.max("level").alias("depth"))
    spanned = (asked.select("public_ip", "part").distinct().join(depth, "public_ip")
               .select("public_ip", "part", F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("level"))
               .withColumn("bucket", F.call_function("shiftright", "part", "level"))
               .join(inner, ["public_ip", "level", "bucket"]).select("part", *block, "latest.*", "sessions"))

    # Copies of a session or probe meet in one part, and are dropped there.
    filed = edges.unionByName(spanned).unionByName(asked, allowMissingColumns=True).repartition("public_ip", "part").distinct()
    return (filed.sortWithinPartitions("public_ip", "part", "start_time", "order", "msisdn", "session_id")
            .mapInArrow(resolve, RESOLVED))


def session_attribution_window(sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Sessions that held a reported public address and port at any time within the reported period.

    `reports` has report_id, public_ip (text), port, from_time and to_time; both
    intervals are closed, and one that ends before it starts matches nothing.
    Sessions and reports are filed under every hour they touch and meet by
    (address, hour). A pair counts in the first hour that both touch, so it is
    found once, and even a busy address compares only what shares an hour. Copies
    of a session are dropped from the few pairs found, not from all sessions.
    """
    def hours(start: str, end: str) -> Column:
        first, last = (F.date_trunc("hour", F.col(c)).cast("timestamp_ntz") for c in (start, end))
        return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour")

    held = _addressed(sessions).where("start_time <= end_time")
    asked = reports.select("report_id", "public_ip", "port", "from_time", "to_time").where("from_time <= to_time").distinct()
    # A report of a week becomes 169 rows. The planner does not foresee that and would broadcast them all.
    pairs = held.select("*", hours("start_time", "end_time")).join(
        asked.select("*", hours("from_time", "to_time")).hint("merge"), ["public_ip", "hour"])
    overlap_start, overlap_end = F.greatest("start_time", "from_time"), F.least("end_time", "to_time")
    return (pairs.where(F.col("port").between(F.col("start_port"), F.col("end_port")) & (overlap_start <= overlap_end)
                        & (F.col("hour") == F.date_trunc("hour", overlap_start).cast("timestamp_ntz")))
            .distinct()
            .select("report_id", "id", "session_id", "msisdn", "start_time", "end_time",
                    overlap_start.alias("overlap_start"), overlap_end.alias("overlap_end")))
