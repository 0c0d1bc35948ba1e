"""Web access-log jobs: parsing, quarantine, statistics, windows, rankings and clusters.

Parsing and the reject rule are in ``quarry.operators.access_log``. Windows are
epoch-aligned and half-open ``[start, end)``, placed by the record's event time ``ts``
(UTC) unless stated otherwise. Statistics are: requests (records), sized (records with
a size), total, min and max of the sizes, and their average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.patterns import ACCESS_LINE_PATTERN, COMBINED_TAIL_PATTERN
from quarry.operators import access_log as L
from quarry.operators.counting import count_by, top_k
from quarry.operators.ordered import sessions
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table, spread_for_parsing

WINDOW = "100 seconds"
HOUR = "1 hour"


def window_stats(records: DataFrame, length: str = WINDOW) -> DataFrame:
    return L.flatten_window(records.groupBy(L.windowed(records, length)).agg(*L.byte_stats()))


def sliding_window_counts(records: DataFrame, length: str = "300 seconds",
                          slide: str = "100 seconds") -> DataFrame:
    """Requests and summed sizes per sliding window; each record is in length/slide windows."""
    grouped = records.groupBy(L.windowed(records, length, slide)).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    return L.flatten_window(grouped)


def arrival_window_counts(lines: DataFrame, length: str = WINDOW) -> DataFrame:
    """Lines received per window of arrival time, unparsable and repeated lines included."""
    grouped = lines.groupBy(F.window("arrived_at", length).alias("window")).agg(
        F.count(F.lit(1)).alias("lines"))
    return L.flatten_window(grouped)


def top_by_requests(records: DataFrame, key: str, k: int = 10) -> DataFrame:
    counts = count_by(records, [key], "requests")
    return top_k(counts, "requests", [key], k).select("rank", key, "requests")


def status_counts_per_hour(records: DataFrame) -> DataFrame:
    grouped = records.groupBy(L.windowed(records, HOUR), "status").agg(
        F.count(F.lit(1)).alias("requests"))
    return L.flatten_window(grouped).drop("window_end")


def bytes_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per status.

    Each value is a size from the data whose rank is within ``n / accuracy`` of the exact
    rank; the sketch is merged across partitions, so memory stays bounded per status.
    """
    sized = records.filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    grouped = sized.groupBy("status").agg(F.count(F.lit(1)).alias("sized"), q.alias("q"))
    return grouped.select("status", "sized", *[F.col("q")[i].alias(name)
                                               for i, name in enumerate(("p50", "p90", "p99"))])


def distinct_hosts_per_hour(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Requests and estimated distinct hosts per hour (exact for small counts)."""
    grouped = records.groupBy(L.windowed(records, HOUR)).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).alias("hosts"))
    return L.flatten_window(grouped).drop("window_end")


def _watermarks(counts: DataFrame, delay_seconds: int, batch_seconds: int) -> DataFrame:
    """Per arrival interval (``batch``), the watermark its records are held against.

    The running maximum of event time over earlier intervals is taken in two levels so
    that no window runs over the whole history in one task: within each day's intervals
    (one window partition per day), and over the maxima of earlier days (one row per day).
    """
    per_batch = counts.groupBy("batch").agg(F.max("latest").alias("max_ts"))
    per_day_count = 86400 // batch_seconds
    per_batch = per_batch.withColumn("day", F.floor(F.col("batch") / per_day_count))
    within_day = Window.partitionBy("day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (per_batch.groupBy("day").agg(F.max("max_ts").alias("day_max"))
            .select("day", F.max("day_max").over(earlier_days).alias("before_day")))
    earlier = F.greatest(F.max("max_ts").over(within_day), F.col("before_day"))
    return (per_batch.join(days, "day")
            .select("batch", (earlier - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark")))


def late_drop_counts(lines: DataFrame, delay_seconds: int = 600, batch_seconds: int = 100,
                     window_seconds: int = 100) -> DataFrame:
    """Records per micro-batch and window, with the decision a watermarked stream makes on them.

    The stream takes micro-batch b to be the lines that arrived in the b-th
    ``batch_seconds`` interval. Batch b's watermark is the largest event time among
    records of all earlier batches minus ``delay_seconds``; a record is dropped when its
    window ends at or before its batch's watermark, so a batch's records of one window
    share their fate. Their counts are checkpointed: the watermarks read them again, and
    the lines are parsed once.
    """
    checkpoint_root(lines.sparkSession)
    batch = F.floor(F.unix_micros("arrived_at") / (batch_seconds * 1_000_000)).alias("batch")
    counts = (L.access_records(lines, keep=["arrived_at"])
              .groupBy(batch, F.window("ts", f"{window_seconds} seconds").alias("window"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("latest")).checkpoint())
    late = F.col("watermark").isNotNull() & (F.col("window.end") <= F.col("watermark"))
    return (counts.join(_watermarks(counts, delay_seconds, batch_seconds), "batch")
            .select("window", "n", late.alias("dropped")))


def late_dropped_window_counts(lines: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per-window counts of the records a 10-minute watermark keeps (open windows included)."""
    kept = late_drop_counts(lines, delay_seconds).filter(~F.col("dropped"))
    return (kept.groupBy("window").agg(F.sum("n").alias("requests"))
            .select(F.col("window.start").alias("window_start"), "requests"))


def late_drop_summary(lines: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """How many records the watermark keeps and drops."""
    of = lambda fate: F.coalesce(F.sum(F.when(fate, F.col("n"))), F.lit(0))
    return late_drop_counts(lines, delay_seconds).agg(
        of(~F.col("dropped")).alias("kept"), of(F.col("dropped")).alias("dropped"))


def user_agent_profiles(lines: DataFrame) -> DataFrame:
    """Requests, distinct hosts and error replies per user agent of combined-format records.

    The agent is the second quoted field after the size; records in the plain Common
    Log Format have none and are left out. Crawlers show up as agents with many
    requests from few hosts.
    """
    agent = F.regexp_extract("value", ACCESS_LINE_PATTERN + COMBINED_TAIL_PATTERN, 11)
    records = L.access_records(lines.select("value", agent.alias("agent")), keep=["agent"])
    return (records.filter(F.col("agent") != "")
            .groupBy("agent").agg(F.count(F.lit(1)).alias("requests"),
                                  F.count_distinct("host").alias("hosts"),
                                  F.count_if(F.col("status") >= 400).alias("error_requests")))


def host_profiles(records: DataFrame) -> DataFrame:
    """Per-host request profile: volume, spread over endpoints and hours, error and size mix."""
    return records.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("endpoint").alias("endpoints"),
        F.approx_count_distinct(F.date_trunc("hour", "ts")).alias("active_hours"),
        F.avg((F.col("status") >= 400).cast("double")).alias("error_share"),
        F.avg((F.col("status") == 304).cast("double")).alias("not_modified_share"),
        F.avg((F.upper("method") != "GET").cast("double")).alias("non_get_share"),
        F.avg(F.coalesce("bytes", F.lit(0))).alias("mean_bytes"))


def host_clusters(records: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster hosts by request profile with k-means over standardized features.

    Features are the log of request volume, requests per active hour, endpoint spread
    (distinct endpoints per request), error, not-modified and non-GET shares, and the log
    of the mean size. Crawlers stand out by volume, rate and spread; failing or probing
    clients by their error share. ``cluster`` is ordered by mean volume (0 = busiest).
    The per-host profile table (one row per host) is checkpointed once, so the k-means
    iterations read it instead of re-parsing the log.
    """
    checkpoint_root(records.sparkSession)
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = host_profiles(records).checkpoint().select(
        "host", "requests", "endpoints", "active_hours", "error_share", "not_modified_share",
        "non_get_share", "mean_bytes",
        F.log1p("requests").alias("f_volume"),
        F.log1p(F.col("requests") / F.col("active_hours")).alias("f_rate"),
        (F.col("endpoints") / F.col("requests")).alias("f_spread"),
        F.log1p("mean_bytes").alias("f_size"))
    features = ["f_volume", "f_rate", "f_spread", "error_share", "not_modified_share",
                "non_get_share", "f_size"]
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="raw_cluster").fit(scaled)
    assigned = model.transform(scaled)
    order = (assigned.groupBy("raw_cluster").agg(F.avg("f_volume").alias("v"))
             .select("raw_cluster", (F.row_number().over(Window.orderBy(F.desc("v"), "raw_cluster")) - 1)
                     .cast("int").alias("cluster")))
    return (assigned.join(F.broadcast(order), "raw_cluster")
            .select("host", "cluster", "requests", "endpoints", "active_hours", "error_share",
                    "not_modified_share", "non_get_share", "mean_bytes"))


# ---------------------------------------------------------------- queries over stored tables

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, tables_dir, "access_lines"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.access_records(_lines(spark, tables_dir))


def records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.access_rejects(_lines(spark, tables_dir)).select("value", "arrived_at")


def stats_overall_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stats_by(_records(spark, tables_dir))


def stats_by_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stats_by(_records(spark, tables_dir), ["status"])


def stats_by_host_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stats_by(_records(spark, tables_dir), ["host"])


def stats_by_endpoint_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stats_by(_records(spark, tables_dir), ["endpoint"])


def stats_windowed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_stats(_records(spark, tables_dir))


def sliding_window_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_window_counts(_records(spark, tables_dir))


def arrival_window_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_window_counts(_lines(spark, tables_dir))


def top_endpoints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_by_requests(_records(spark, tables_dir), "endpoint")


def top_hosts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_by_requests(_records(spark, tables_dir), "host")


def status_counts_per_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_counts_per_hour(_records(spark, tables_dir))


def bytes_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bytes_quantiles(_records(spark, tables_dir))


def late_dropped_window_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_dropped_window_counts(_lines(spark, tables_dir))


def late_drop_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_drop_summary(_lines(spark, tables_dir))


def user_agent_profiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_agent_profiles(_lines(spark, tables_dir))


def sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's visits: requests with pauses of less than 30 minutes."""
    return sessions(_records(spark, tables_dir), "host")


def host_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_clusters(_records(spark, tables_dir))


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_ACCESS_RE = r"""'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)'"""

_PARSED_SQL = f"""
  SELECT value, arrived_at, g,
         CAST(try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS ts
  FROM (SELECT value, arrived_at,
               CASE WHEN regexp_matches(value, {_ACCESS_RE}) THEN
                 regexp_extract(value, {_ACCESS_RE},
                   ['host', 'ident', 'user_name', 't', 'method', 'endpoint', 'protocol', 'status', 'bytes'])
               END AS g
        FROM access_lines)"""

ACCESS_RECORDS_SQL = f"""
SELECT g.host AS host, g.ident AS ident, g.user_name AS user_name, ts, g.method AS method,
       g.endpoint AS endpoint, g.protocol AS protocol, CAST(g.status AS INTEGER) AS status,
       CASE WHEN g.bytes <> '-' THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes
FROM ({_PARSED_SQL}) WHERE g IS NOT NULL AND ts IS NOT NULL"""

ACCESS_REJECTS_SQL = f"""
SELECT value, CAST(arrived_at AS TIMESTAMP) AS arrived_at
FROM ({_PARSED_SQL}) WHERE g IS NULL OR ts IS NULL"""

_STATS_SQL = """count(*) AS requests, count(bytes) AS sized, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min(bytes) AS min_bytes, max(bytes) AS max_bytes,
       CASE WHEN count(bytes) > 0 THEN sum(bytes) / count(bytes) END AS avg_bytes"""

ACCESS_STATS_OVERALL_SQL = f"SELECT {_STATS_SQL} FROM ({ACCESS_RECORDS_SQL})"
ACCESS_STATS_BY_STATUS_SQL = f"SELECT status, {_STATS_SQL} FROM ({ACCESS_RECORDS_SQL}) GROUP BY status"
ACCESS_STATS_BY_HOST_SQL = f"SELECT host, {_STATS_SQL} FROM ({ACCESS_RECORDS_SQL}) GROUP BY host"
ACCESS_STATS_BY_ENDPOINT_SQL = f"SELECT endpoint, {_STATS_SQL} FROM ({ACCESS_RECORDS_SQL}) GROUP BY endpoint"


def _bucket_sql(column: str, seconds: int) -> str:
    micros = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us({column}) / {micros}) AS BIGINT) * {micros})"


ACCESS_STATS_WINDOWED_SQL = f"""
SELECT {_bucket_sql('ts', 100)} AS window_start,
       {_bucket_sql('ts', 100)} + INTERVAL 100 SECOND AS window_end, {_STATS_SQL}
FROM ({ACCESS_RECORDS_SQL}) GROUP BY 1, 2"""

ACCESS_SLIDING_WINDOW_COUNTS_SQL = f"""
WITH r AS ({ACCESS_RECORDS_SQL}),
w AS (SELECT {_bucket_sql('ts', 100)} - INTERVAL (100 * o) SECOND AS window_start, bytes
      FROM r, range(3) t(o))
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM w GROUP BY 1, 2"""

ARRIVAL_WINDOW_COUNTS_SQL = f"""
SELECT {_bucket_sql('CAST(arrived_at AS TIMESTAMP)', 100)} AS window_start,
       {_bucket_sql('CAST(arrived_at AS TIMESTAMP)', 100)} + INTERVAL 100 SECOND AS window_end,
       count(*) AS lines
FROM access_lines GROUP BY 1, 2"""

TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank,
       endpoint, count(*) AS requests
FROM ({ACCESS_RECORDS_SQL}) GROUP BY endpoint ORDER BY rank LIMIT 10"""

TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, host) AS INTEGER) AS rank,
       host, count(*) AS requests
FROM ({ACCESS_RECORDS_SQL}) GROUP BY host ORDER BY rank LIMIT 10"""

ACCESS_SESSIONS_SQL = f"""
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM (SELECT host, ts, sum(starts) OVER (PARTITION BY host ORDER BY ts) AS session
      FROM (SELECT host, ts,
                   CASE WHEN ts < lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
            FROM ({ACCESS_RECORDS_SQL})))
GROUP BY host, session"""

STATUS_COUNTS_PER_HOUR_SQL = f"""
SELECT {_bucket_sql('ts', 3600)} AS window_start, status, count(*) AS requests
FROM ({ACCESS_RECORDS_SQL}) GROUP BY 1, 2"""

ACCESS_WINDOW_COUNTS_LATE_DROPPED_SQL = f"""
WITH r AS (SELECT ts, CAST(floor(epoch_us(CAST(arrived_at AS TIMESTAMP)) / 100000000) AS BIGINT) AS batch
           FROM ({_PARSED_SQL}) WHERE g IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT batch, max(ts) AS max_ts FROM r GROUP BY batch),
m AS (SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 10 MINUTE AS watermark FROM b),
k AS (SELECT {_bucket_sql('ts', 100)} AS window_start FROM r JOIN m USING (batch)
      WHERE watermark IS NULL OR {_bucket_sql('ts', 100)} + INTERVAL 100 SECOND > watermark)
SELECT window_start, count(*) AS requests FROM k GROUP BY 1"""

ACCESS_LATE_DROP_COUNTS_SQL = f"""
WITH r AS (SELECT ts, CAST(floor(epoch_us(CAST(arrived_at AS TIMESTAMP)) / 100000000) AS BIGINT) AS batch
           FROM ({_PARSED_SQL}) WHERE g IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT batch, max(ts) AS max_ts FROM r GROUP BY batch),
m AS (SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 10 MINUTE AS watermark FROM b),
f AS (SELECT coalesce({_bucket_sql('ts', 100)} + INTERVAL 100 SECOND <= watermark, false) AS dropped
      FROM r JOIN m USING (batch))
SELECT count(*) FILTER (WHERE NOT dropped) AS kept, count(*) FILTER (WHERE dropped) AS dropped FROM f"""

USER_AGENT_PROFILES_SQL = rf"""
WITH a AS (SELECT value,
                  regexp_extract(value, '^\S+ \S+ \S+ \[[^\]]+\] "\S+ \S+ \S+" \d{{3}} (?:\d+|-) "([^"]*)" "([^"]*)"', 2)
                    AS agent
           FROM access_lines),
p AS (SELECT agent,
             CASE WHEN regexp_matches(value, {_ACCESS_RE}) THEN
               regexp_extract(value, {_ACCESS_RE}, ['host', 'ident', 'user_name', 't', 'method', 'endpoint',
                                                    'protocol', 'status', 'bytes']) END AS g
      FROM a),
r AS (SELECT agent, g.host AS host, CAST(g.status AS INTEGER) AS status FROM p
      WHERE g IS NOT NULL AND try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AND agent <> '')
SELECT agent, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (WHERE status >= 400) AS error_requests
FROM r GROUP BY agent"""
