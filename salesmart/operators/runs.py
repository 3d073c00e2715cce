"""Pipeline-run monitoring: parse run polls, log runs, raise failure incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import conform

RUN_ENTRY = ("runId string, pipelineName string, status string, runStart string, runEnd string, "
             "durationInMs bigint, message string")
PAYLOAD_SCHEMA = f"value array<struct<{RUN_ENTRY.replace(' string', ': string').replace(' bigint', ': bigint')}>>"

FAILED_STATUSES = ("Failed", "Cancelled")
INCIDENT_PRIORITY = "High"
INCIDENT_STATUS = "Open"
INCIDENT_TITLE = "Pipeline Failure Alert — "


def run_time(c: Column) -> Column:
    """ISO-8601 UTC (``2024-01-31T10:00:00.123Z``) or the same with a space and no zone."""
    return F.coalesce(F.when(c.endswith("Z"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]X"))),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSS]")))


def parse_runs(payloads: DataFrame) -> DataFrame:
    """One row per run entry of each poll; unparseable payloads or missing ``value`` give none."""
    parsed = payloads.select("poll_id", "polled_at",
                             F.from_json("payload", PAYLOAD_SCHEMA).alias("p"))
    entries = parsed.select("poll_id", "polled_at", F.explode("p.value").alias("e"))
    return entries.select(
        "poll_id", "polled_at", F.col("e.runId").alias("run_id"),
        F.col("e.pipelineName").alias("pipeline_name"), F.col("e.status").alias("status"),
        run_time(F.col("e.runStart")).alias("run_start"), run_time(F.col("e.runEnd")).alias("run_end"),
        F.col("e.durationInMs").alias("duration_ms"), F.col("e.message").alias("message"))


def is_failed(status: Column) -> Column:
    return F.coalesce(status.isin(*FAILED_STATUSES), F.lit(False))


def run_log(runs: DataFrame) -> DataFrame:
    """Every entry that is not Failed or Cancelled, unfinished runs included."""
    out = runs.where(~is_failed(F.col("status"))).withColumn(
        "duration_minutes", F.floor(F.col("duration_ms") / 60000))
    return conform(out, "poll_id bigint, run_id string, pipeline_name string, status string, "
                        "run_start timestamp, run_end timestamp, duration_minutes bigint")


def run_history_latest(runs: DataFrame) -> DataFrame:
    """Latest state of each run across polls; ``max_by`` keeps it one aggregate with map-side combine."""
    state = F.struct("pipeline_name", "status", "run_start", "run_end", "duration_ms", "message")
    out = runs.groupBy("run_id").agg(
        F.max_by(state, F.struct("polled_at", "poll_id")).alias("s"),
        F.count_distinct("poll_id").alias("polls_seen")).select("run_id", "s.*", "polls_seen")
    return conform(out, "run_id string, pipeline_name string, status string, run_start timestamp, "
                        "run_end timestamp, duration_ms bigint, message string, polls_seen bigint")


def failed_runs(runs: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Failed or cancelled entries whose end (else start) lies in the poll's look-back window."""
    ended = F.coalesce(F.col("run_end"), F.col("run_start"))
    since = F.col("polled_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes))
    return runs.where(is_failed(F.col("status")) & (ended > since) & (ended <= F.col("polled_at")))


def run_failure_monitor(runs: DataFrame) -> DataFrame:
    """One open incident per poll with failures; a poll lists a bounded number of runs."""
    out = (failed_runs(runs).groupBy("poll_id", "polled_at")
           .agg(F.count(F.lit(1)).alias("failed_count"),
                F.array_sort(F.collect_list("run_id")).alias("run_ids"))
           .withColumns({
               "title": F.concat(F.lit(INCIDENT_TITLE), F.date_format("polled_at", "yyyy-MM-dd HH:mm:ss")),
               "priority": F.lit(INCIDENT_PRIORITY), "status": F.lit(INCIDENT_STATUS)}))
    return conform(out, "poll_id bigint, polled_at timestamp, failed_count int, run_ids array<string>, "
                        "title string, priority string, status string")


def pipeline_outages(history: DataFrame) -> DataFrame:
    """Every unbroken stretch of failed or cancelled runs of a pipeline, and when the next run succeeded.

    Takes the latest state of each run. Runs with the same last success before them belong together: the failures
    make the outage, and the one success among them ends it. That last success is looked up within the day and
    among the last successes of earlier days, so no task sorts all runs of a busy pipeline.
    """
    done = history.where(F.col("status").isin("Succeeded", *FAILED_STATUSES)).withColumn("at", F.coalesce("run_end", "run_start"))
    worked = F.when(F.col("status") == "Succeeded", F.struct("at", "run_id"))
    rows = done.where("at IS NOT NULL").select("pipeline_name", "run_id", "at", "message", F.to_date("at").alias("day"), worked.alias("worked"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("pipeline_name", "day").agg(F.max("worked").alias("worked")).select(
        F.col("pipeline_name").alias("_name"), F.col("day").alias("_day"), F.max("worked").over(earlier("pipeline_name").orderBy("day")).alias("carried"))
    placed = rows.withColumn("within", F.max("worked").over(earlier("pipeline_name", "day").orderBy("at", "run_id"))).join(
        days, F.col("pipeline_name").eqNullSafe(F.col("_name")) & (F.col("day") == F.col("_day")))
    failed, order = F.col("worked").isNull(), F.struct("at", "run_id")
    out = placed.groupBy("pipeline_name", F.coalesce("within", "carried").alias("since")).agg(
        F.count_if(failed).alias("failed_runs"), F.min(F.when(failed, order)).alias("first"),
        F.max_by("message", F.when(failed, order)).alias("last_message"), F.max("worked.at").alias("recovered_at")).where("failed_runs > 0")
    minutes = F.floor((F.unix_micros("recovered_at") - F.unix_micros("down_since")) / 60_000_000)
    return conform(out.withColumns({"first_run_id": F.col("first.run_id"), "down_since": F.col("first.at")}).withColumn("minutes_down", minutes),
                   "pipeline_name string, first_run_id string, failed_runs bigint, down_since timestamp, recovered_at timestamp, "
                   "minutes_down bigint, last_message string")


def incident_html(run_ids: Column) -> Column:
    """An HTML list of the failed run ids, escaped."""
    items = F.transform(run_ids, lambda r: F.concat(F.lit("<li>"), F.regexp_replace(
        F.regexp_replace(F.regexp_replace(r, "&", "&amp;"), "<", "&lt;"), ">", "&gt;"), F.lit("</li>")))
    return F.concat(F.lit("<ul>"), F.array_join(items, ""), F.lit("</ul>"))


# Reference SQL (DuckDB dialect) for the run feeds, parsing the payload text independently.
_ENTRIES = """entries AS (
  SELECT p.poll_id, p.polled_at, e.* FROM (
    SELECT poll_id, polled_at,
           try_cast(json_extract(try_cast(payload AS JSON), '$.value') AS
             STRUCT(runId VARCHAR, pipelineName VARCHAR, status VARCHAR, runStart VARCHAR, runEnd VARCHAR,
                    durationInMs BIGINT, message VARCHAR)[]) AS v
    FROM run_payloads) p, unnest(p.v) AS u(e)
), parsed AS (
  SELECT poll_id, polled_at, runId AS run_id, pipelineName AS pipeline_name, status,
         coalesce(try_strptime(runStart, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(runStart, '%Y-%m-%dT%H:%M:%SZ'),
                  try_strptime(runStart, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(runStart, '%Y-%m-%d %H:%M:%S'))
           AS run_start,
         coalesce(try_strptime(runEnd, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(runEnd, '%Y-%m-%dT%H:%M:%SZ'),
                  try_strptime(runEnd, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(runEnd, '%Y-%m-%d %H:%M:%S'))
           AS run_end,
         durationInMs AS duration_ms, message
  FROM entries)"""

RUN_LOG_SQL = "WITH " + _ENTRIES + """
SELECT poll_id, run_id, pipeline_name, status, run_start, run_end,
       CAST(floor(duration_ms / 60000) AS BIGINT) AS duration_minutes
FROM parsed WHERE status IS NULL OR status NOT IN ('Failed', 'Cancelled')"""

RUN_HISTORY_LATEST_SQL = "WITH " + _ENTRIES + """
SELECT run_id, e.pipeline_name, e.status, e.run_start, e.run_end, e.duration_ms, e.message, polls_seen
FROM (SELECT run_id,
             arg_max({'pipeline_name': pipeline_name, 'status': status, 'run_start': run_start,
                      'run_end': run_end, 'duration_ms': duration_ms, 'message': message},
                     (polled_at, poll_id)) AS e,
             count(DISTINCT poll_id) AS polls_seen
      FROM parsed GROUP BY run_id)"""

RUN_FAILURE_MONITOR_SQL = "WITH " + _ENTRIES + """
SELECT poll_id, polled_at, CAST(count(*) AS INTEGER) AS failed_count, list_sort(list(run_id)) AS run_ids,
       'Pipeline Failure Alert — ' || strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS title,
       'High' AS priority, 'Open' AS status
FROM parsed
WHERE status IN ('Failed', 'Cancelled')
  AND coalesce(run_end, run_start) > CAST(polled_at AS TIMESTAMP) - INTERVAL 30 MINUTE
  AND coalesce(run_end, run_start) <= CAST(polled_at AS TIMESTAMP)
GROUP BY poll_id, polled_at"""

PIPELINE_OUTAGES_SQL = f"""
WITH runs AS (
  SELECT *, coalesce(run_end, run_start) AS ended, status <> 'Succeeded' AS failed FROM ({RUN_HISTORY_LATEST_SQL})
  WHERE status IN ('Succeeded', 'Failed', 'Cancelled') AND coalesce(run_end, run_start) IS NOT NULL
), placed AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY pipeline_name ORDER BY ended, run_id) AS successes,
         min(ended) FILTER (WHERE NOT failed) OVER (PARTITION BY pipeline_name ORDER BY ended, run_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success
  FROM runs)
SELECT pipeline_name, arg_min(run_id, (ended, run_id)) AS first_run_id, count(*) AS failed_runs, min(ended) AS down_since, max(next_success) AS recovered_at,
       epoch_us(max(next_success) - min(ended)) // 60000000 AS minutes_down, last(message ORDER BY ended, run_id) AS last_message
FROM placed WHERE failed GROUP BY pipeline_name, successes"""
