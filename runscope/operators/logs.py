"""Cluster logs: reading with the forwarder's line limits, classification by
path, parsing of the three line formats, multi-line log4j records and Spark
event-log fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.times import bucket_start
from runscope.operators.joins import bounded_broadcast

# Forwarder buffer sizes in bytes: event logs, and every other log.
EVENTLOG_LINE_LIMIT = 524_288
LINE_LIMIT = 131_072

LOG_COLUMNS = ("hostname", "file_path", "line_no", "line", "ingested_at")

# Path endings (under any root) and the log type they give.
DRIVER_STDOUT = r"/driver/logs/stdout$"
DRIVER_STDERR = r"/driver/logs/stderr$"
DRIVER_LOG4J = r"/driver/logs/log4j-active\.log$"
SPARK_EVENTLOG = r"/driver/eventlogs/[^/]+/eventlog$"
EXECUTOR_LOG = r"/spark/work/(app-[^/]+)/([^/]+)/(stdout|stderr)$"
INIT_SCRIPT_LOG = r"/init_scripts/([^/]+)\.(stdout|stderr)\.log$"

# The path of each type that the path alone decides.
TYPE_PATHS = {
    "driver-stdout": DRIVER_STDOUT, "driver-stderr": DRIVER_STDERR, "driver-log4j": DRIVER_LOG4J,
    "spark-eventlog": SPARK_EVENTLOG, "executor-stdout": EXECUTOR_LOG, "executor-stderr": EXECUTOR_LOG,
}

# Line formats.
STDOUT_LINE = r"(?s)^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}):\s+(.*)$"
STDERR_LINE = r"(?s)^[A-Za-z]{3} +([A-Za-z]{3}) +(\d{1,2}) +(\d{2}:\d{2}:\d{2}) +(\d{4})\s+(.*)$"
LOG4J_LINE = r"(?s)^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})\s+([A-Za-z]+)\s+(.*)$"
LOG4J_RECORD_START = r"^\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} "


def line_limit(path: Column) -> Column:
    return F.when(path.endswith("/eventlog"), F.lit(EVENTLOG_LINE_LIMIT)).otherwise(F.lit(LINE_LIMIT))


def read_cluster_logs(lines: DataFrame) -> DataFrame:
    """Landed log lines without those longer (in UTF-8 bytes) than the forwarder's buffer."""
    return lines.where(F.octet_length("line") <= line_limit(F.col("file_path"))).select(*LOG_COLUMNS)


def skipped_line_counts(lines: DataFrame) -> DataFrame:
    """Per file, how many over-long lines were skipped."""
    over = lines.where(F.octet_length("line") > line_limit(F.col("file_path")))
    return over.groupBy("hostname", "file_path").agg(F.count(F.lit(1)).alias("skipped_lines"))


def read_log_files(spark, paths, hostname: str | None = None) -> DataFrame:
    """Raw log files as lines with their path and 1-based line number.

    Each file is read whole and split, so line numbers are exact; a file is
    one task. The host name is taken from the argument, or NULL.
    """
    raw = spark.read.option("wholetext", True).text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value"),
        F.col("_metadata.file_modification_time").alias("ingested_at"))
    lines = raw.select("file_path", "ingested_at",
                       F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"))
    return read_cluster_logs(lines.select(
        F.lit(hostname).cast("string").alias("hostname"), "file_path",
        (F.col("pos") + 1).cast("long").alias("line_no"), "line", "ingested_at"))


def latest_host_attributes(host_samples: DataFrame) -> DataFrame:
    """Per host: cluster and node attributes of its latest sample."""
    return host_samples.groupBy("hostname").agg(F.max_by(
        F.struct("cluster_id", "is_driver_node", "is_job_cluster"), F.struct("observed_at", "cluster_id")).alias("_h")).select(
        F.col("hostname").alias("_host"), "_h.*")


def of_type(classified: DataFrame, log_type: str) -> DataFrame:
    """Classified lines of one type.

    The type of some files depends on their host, so the path is tested too: that
    test reaches the scan, and other files' text is never joined with the hosts.
    """
    rows = classified.where(F.col("log_type") == log_type)
    path = TYPE_PATHS.get(log_type, INIT_SCRIPT_LOG if "-init-script-" in log_type else None)
    return rows.where(F.col("file_path").rlike(path)) if path else rows


def classify_logs(lines: DataFrame, host_samples: DataFrame, resources: DataFrame) -> DataFrame:
    """Each line with one of ten log types and its cluster, node and path context."""
    hosts = bounded_broadcast(latest_host_attributes(host_samples))
    clusters = bounded_broadcast(resources.where(F.col("resource_type") == "cluster").select(
        F.col("resource_id").alias("_cid"), F.col("name").alias("cluster_name"),
        F.col("workspace_id").alias("workspace_id")))
    j = lines.join(hosts, F.col("hostname") == F.col("_host"), "left").drop("_host") \
        .join(clusters, F.col("cluster_id") == F.col("_cid"), "left").drop("_cid")
    p = F.col("file_path")
    ex = F.regexp_extract(p, EXECUTOR_LOG, 3)
    init = F.regexp_extract(p, INIT_SCRIPT_LOG, 2)
    role = F.when(F.col("is_driver_node"), F.lit("driver")).when(~F.col("is_driver_node"), F.lit("worker"))
    log_type = (
        F.when(p.rlike(DRIVER_STDOUT), F.lit("driver-stdout"))
        .when(p.rlike(DRIVER_STDERR), F.lit("driver-stderr"))
        .when(p.rlike(DRIVER_LOG4J), F.lit("driver-log4j"))
        .when(p.rlike(SPARK_EVENTLOG), F.lit("spark-eventlog"))
        .when(p.rlike(EXECUTOR_LOG), F.concat(F.lit("executor-"), ex))
        .when(p.rlike(INIT_SCRIPT_LOG), F.concat(role, F.lit("-init-script-"), init)))
    is_ex, is_init = p.rlike(EXECUTOR_LOG), p.rlike(INIT_SCRIPT_LOG)
    return j.select(
        "hostname", "file_path", "line_no", "line", log_type.alias("log_type"), "cluster_id",
        "cluster_name", "workspace_id", "is_driver_node", "is_job_cluster",
        F.when(is_ex, F.regexp_extract(p, EXECUTOR_LOG, 1)).alias("app_id"),
        F.when(is_ex, F.regexp_extract(p, EXECUTOR_LOG, 2)).alias("executor_id"),
        F.when(is_init, F.regexp_extract(p, INIT_SCRIPT_LOG, 1)).alias("script"))


def _parsed_parts(line: Column, log_type: Column) -> tuple[Column, Column, Column]:
    """(log_time, level, message) of a line by its log type; NULL parts when unmatched."""
    so_t = F.try_to_timestamp(F.regexp_extract(line, STDOUT_LINE, 1), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ"))
    so_ok = line.rlike(STDOUT_LINE) & so_t.isNotNull()
    se_text = F.concat_ws(" ", *[F.regexp_extract(line, STDERR_LINE, i) for i in (1, 2, 3, 4)], F.lit("Z"))
    se_t = F.try_to_timestamp(se_text, F.lit("MMM d HH:mm:ss yyyy X"))
    se_ok = line.rlike(STDERR_LINE) & se_t.isNotNull()
    l4_t = F.try_to_timestamp(F.concat(F.regexp_extract(line, LOG4J_LINE, 1), F.lit(" Z")), F.lit("yy/MM/dd HH:mm:ss X"))
    l4_ok = line.rlike(LOG4J_LINE) & l4_t.isNotNull()
    is_so = log_type.isin("driver-stdout", "executor-stdout") & so_ok
    is_se = (log_type == "driver-stderr") & se_ok
    is_l4 = log_type.isin("driver-log4j", "executor-stderr") & l4_ok
    t = F.when(is_so, so_t).when(is_se, se_t).when(is_l4, l4_t)
    level = F.when(is_l4, F.regexp_extract(line, LOG4J_LINE, 2))
    msg = (F.when(is_so, F.regexp_extract(line, STDOUT_LINE, 2))
           .when(is_se, F.regexp_extract(line, STDERR_LINE, 5))
           .when(is_l4, F.regexp_extract(line, LOG4J_LINE, 3)).otherwise(line))
    return t, level, msg


def parse_log_lines(classified: DataFrame) -> DataFrame:
    """Classified lines with time, level and message extracted by format."""
    t, level, msg = _parsed_parts(F.col("line"), F.col("log_type"))
    return classified.withColumn("log_time", t).withColumn("level", level).withColumn("message", msg)


def problem_records(parsed: DataFrame, *levels: str) -> DataFrame:
    """Log records of the given levels, in any case. Lines that were shipped twice count once.

    Only the log4j form has levels, so other files are left out by path before their text is
    joined with the hosts.
    """
    rows = parsed.where((F.col("file_path").rlike(DRIVER_LOG4J) | F.col("file_path").rlike(EXECUTOR_LOG)) & F.upper("level").isin(*levels))
    return rows.select("hostname", "file_path", "line_no", "log_type", "log_time", "level", "message", "cluster_id").distinct()


def log_error_groups(parsed: DataFrame) -> DataFrame:
    """Warnings and errors by cluster, log type, level and message pattern (digits as '#')."""
    level = F.upper("level")
    records = problem_records(parsed, "WARN", "ERROR", "FATAL")
    group = ["cluster_id", "log_type", "level", "pattern"]
    by_host = records.withColumn("level", level).withColumn("pattern", F.regexp_replace("message", "[0-9]+", "#")).groupBy(*group, "hostname").agg(
        F.count("*").alias("n"), F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen"))
    return by_host.groupBy(*group).agg(F.sum("n").alias("occurrences"), F.count("hostname").alias("hosts"),
                                       F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


RECORD_CHUNK_LINES = 10_000


def multiline_records(classified: DataFrame, chunk_lines: int = RECORD_CHUNK_LINES) -> DataFrame:
    """Driver log4j lines grouped into records: a line in the log4j form starts a
    record, any other line continues the one before it in the same file.

    The record each line belongs to is its file's last start line at or before
    it, found by a two-level prefix scan: per chunk of ``chunk_lines`` line
    numbers the last start is aggregated, carried forward over the file's
    (few) chunk summaries, and resolved inside each chunk. No window holds more
    than one chunk, so one very large file is spread over many tasks.
    """
    file_key = ["hostname", "file_path"]
    lines = of_type(classified, "driver-log4j").select(*file_key, "line_no", "line") \
        .distinct().withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    key = F.struct("line_no", "line")
    lines = lines.withColumn("_start", F.col("line").rlike(LOG4J_RECORD_START))
    summary = lines.groupBy(*file_key, "_chunk").agg(
        F.max(F.when(F.col("_start"), key)).alias("_last_start"), F.min(key).alias("_first"))
    by_file = Window.partitionBy(*file_key).orderBy("_chunk")
    summary = summary.select(
        *file_key, "_chunk",
        F.max("_last_start").over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.first("_first").over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_file_first"))
    j = lines.join(summary, [*file_key, "_chunk"], "inner")
    in_chunk = Window.partitionBy(*file_key, "_chunk").orderBy("line_no", "line") \
        .rowsBetween(Window.unboundedPreceding, 0)
    is_start = F.col("_start") | (key == F.col("_file_first"))
    rec = F.coalesce(F.max(F.when(is_start, key)).over(in_chunk), F.col("_carry"))
    tagged = j.withColumn("_record", rec)
    g = tagged.groupBy(*file_key, "_record").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_list(key)).alias("_lines"))
    first = F.col("_record.line")
    t, level, _ = _parsed_parts(first, F.lit("driver-log4j"))
    return g.select(*file_key, F.col("_record.line_no").alias("first_line_no"), "line_count",
                    t.alias("log_time"), level.alias("level"),
                    F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"))


INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_field(v: Column, path: str, kind: str) -> Column:
    field = F.try_variant_get(v, path, "variant")
    typ = F.schema_of_variant(field)
    if kind == "string":
        return F.when(typ == "STRING", F.try_variant_get(v, path, "string"))
    return F.when(typ.isin(*INTEGRAL), F.try_variant_get(v, path, "bigint"))


def spark_eventlog_fields(classified: DataFrame) -> DataFrame:
    """Event name, application name and job, stage and task ids of event-log lines.

    A value of another JSON type than expected is NULL, as is every field of a
    line that is not a JSON object.
    """
    e = of_type(classified, "spark-eventlog")
    v = F.try_parse_json("line")
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
    e = e.withColumn("_v", obj)
    return e.select("hostname", "file_path", "line_no",
                    _json_field(F.col("_v"), "$.Event", "string").alias("event"),
                    _json_field(F.col("_v"), "$['App Name']", "string").alias("app_name"),
                    _json_field(F.col("_v"), "$['Job ID']", "long").alias("job_id"),
                    _json_field(F.col("_v"), "$['Stage ID']", "long").alias("stage_id"),
                    _json_field(F.col("_v"), "$['Task ID']", "long").alias("task_id"))


def log_listing(parsed: DataFrame, log_type: str = "driver-log4j", k: int = 1000) -> DataFrame:
    rows = of_type(parsed, log_type)
    return rows.orderBy(F.col("log_time").desc_nulls_last(), "hostname", "file_path", "line_no",
                        "message").limit(k).select(
        "log_time", "workspace_id", "cluster_id", "cluster_name", "hostname", "app_id", "file_path",
        "line_no", "level", "message")


def node_cpu(host_samples: DataFrame, role: str = "driver", bucket="1 minute") -> DataFrame:
    """Mean CPU of driver or worker nodes per bucket, cluster and host."""
    is_driver = F.col("is_driver_node") if role == "driver" else ~F.col("is_driver_node")
    return host_samples.where(is_driver).groupBy(
        bucket_start("observed_at", bucket).alias("bucket_start"), "cluster_id", "hostname").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("cpu_percent").alias("avg_cpu_percent"))
