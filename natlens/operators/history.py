"""Address mappings over time, and sessions checked against the mapping in force when they ended."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_decode
from natlens.operators.bulk import distinct_sessions, session_attribution_window
from natlens.operators.cdc import cgnat_events


def mapping_history(mappings: DataFrame, changes: DataFrame) -> DataFrame:
    """Periods during which each mapping id held the same addresses and ports.

    `mappings` is the table before the change log `changes`. valid_from is null
    for a period that began before the log, valid_to for one that still lasts.
    Of several changes to an id at one moment the last one counts. A change that
    leaves the decoded values as they were ends no period. Of rows repeated under
    one id in `mappings`, the one with the largest values counts.
    """
    values = F.struct(ip_decode("private_ip").alias("private_ip"), ip_decode("public_ip").alias("public_ip"),
                      "start_port", "end_port")
    before = mappings.select("id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                             F.lit(None).cast("bigint").alias("change_id"), values.alias("held"))
    logged = F.struct(F.col("PrivateIP").alias("private_ip"), F.col("PublicIP").alias("public_ip"),
                      F.col("StartPort").alias("start_port"), F.col("EndPort").alias("end_port"))
    after = cgnat_events(changes).where("ID is not null").select(
        F.col("ID").alias("id"), F.col("event_time").alias("valid_from"), "change_id",
        F.when(F.col("action") != "delete", logged).alias("held"))
    states = (before.unionByName(after).groupBy("id", "valid_from")
              .agg(F.max_by("held", F.struct("change_id", "held")).alias("held")))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    changed = states.withColumn("earlier", F.lag("held").over(in_order)).where(~F.col("held").eqNullSafe(F.col("earlier")))
    return (changed.withColumn("valid_to", F.lead("valid_from").over(in_order)).where("held is not null")
            .select("id", "held.*", "valid_from", "valid_to"))


def abuse_report_answers(reports: DataFrame, sessions: DataFrame, weak: DataFrame, history: DataFrame) -> DataFrame:
    """One answer per complaint: who held the reported address and port, or why nobody can be named.

    The same address, port and period reported again is one complaint, answered
    under its smallest report_id. `weak` is the result of
    :func:`session_mapping_audit`, `history` that of :func:`mapping_history`.
    outcome is the first that applies: identified (one subscriber), ambiguous
    (several), invalid (the period ends before it starts), foreign (the address
    was never in a mapping), no_session. Every table here grows with the input,
    so none is broadcast.
    """
    complaints = (reports.groupBy("public_ip", "port", "from_time", "to_time")
                  .agg(F.min("report_id").alias("report_id"), F.count(F.lit(1)).alias("reports"))).checkpoint()
    held = session_attribution_window(sessions, complaints.drop("reports")).select("report_id", "id", "end_time", "msisdn")
    doubtful = weak.select("id", "end_time", F.lit(1).alias("weak")).hint("merge")
    found = held.join(doubtful, ["id", "end_time"], "left").groupBy("report_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("weak").alias("weak_sessions"),
        F.countDistinct("msisdn").alias("subscribers"), F.min("msisdn").alias("msisdn"))
    own = history.select("public_ip", F.lit(True).alias("own")).distinct().hint("merge")
    outcome = (F.when(F.col("subscribers") == 1, "identified").when(F.col("subscribers") > 1, "ambiguous")
               .when(F.col("from_time") > F.col("to_time"), "invalid").when(F.col("own").isNull(), "foreign").otherwise("no_session"))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("subscribers", "sessions", "weak_sessions")]
    return (complaints.join(found.hint("merge"), "report_id", "left").join(own, "public_ip", "left")
            .select("report_id", "reports", outcome.alias("outcome"),
                    F.when(F.col("subscribers") == 1, F.col("msisdn")).alias("msisdn"), *numbers))


def session_mapping_audit(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct sessions whose logged public address and ports no mapping in force at their end allows.

    `history` is the result of :func:`mapping_history`. mapped tells whether any
    mapping of the session's private address was in force at that moment.
    Sessions without a public address or ports are left out. All sessions move
    once, to the mappings of their private address; only those that disagree are
    made distinct, stored and looked at again.
    """
    logged = (sessions.where("public_ip is not null and start_port is not null and end_port is not null")
              .select("id", "session_id", "msisdn", "end_time", ip_decode("private_ip").alias("private_ip"),
                      ip_decode("public_ip").alias("public_ip"), "start_port", "end_port"))
    # Stored mappings are packed tightly; going by their size there, the planner would broadcast far too many.
    history = history.hint("merge")

    def in_force(session: str, mapping: str) -> Column:
        at = F.col(f"{session}.end_time")
        begun = F.col(f"{mapping}.valid_from").isNull() | (F.col(f"{mapping}.valid_from") <= at)
        lasts = F.col(f"{mapping}.valid_to").isNull() | (at < F.col(f"{mapping}.valid_to"))
        return (F.col(f"{session}.private_ip") == F.col(f"{mapping}.private_ip")) & begun & lasts

    agrees = ((F.col("s.public_ip") == F.col("m.public_ip")) & (F.col("m.start_port") <= F.col("s.start_port"))
              & (F.col("s.end_port") <= F.col("m.end_port")))
    odd = distinct_sessions(logged.alias("s").join(history.alias("m"), in_force("s", "m") & agrees, "left_anti")).checkpoint()
    # Periods of one address may overlap, so each session is kept once.
    found = odd.alias("o").join(history.alias("h"), in_force("o", "h"), "left_semi").select("id", "end_time").distinct()
    return (odd.join(found.withColumn("mapped", F.lit(True)), ["id", "end_time"], "left")
            .select("id", "session_id", "msisdn", "end_time", "private_ip", "public_ip", "start_port", "end_port",
                    F.coalesce("mapped", F.lit(False)).alias("mapped")))
