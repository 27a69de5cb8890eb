"""Cluster-log jobs over landed log lines and host samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import logs as lg
from runscope.sources.tables import Tables

PARSED_COLUMNS = ("hostname", "file_path", "line_no", "log_type", "log_time", "level", "message")


def read_cluster_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.read_cluster_logs(Tables(spark, tables_dir).log_lines)


def classify_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lg.classify_logs(lg.read_cluster_logs(t.log_lines), t.host_samples, t.resources)


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.parse_log_lines(classify_logs(spark, tables_dir)).select(*PARSED_COLUMNS)


def multiline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.multiline_records(classify_logs(spark, tables_dir))


def spark_eventlog_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.spark_eventlog_fields(classify_logs(spark, tables_dir))


def log_listing(spark: SparkSession, tables_dir: str, log_type: str = "driver-log4j",
                k: int = 1000) -> DataFrame:
    return lg.log_listing(lg.parse_log_lines(classify_logs(spark, tables_dir)), log_type, k)


def log_error_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.log_error_groups(lg.parse_log_lines(classify_logs(spark, tables_dir)))


def node_cpu(spark: SparkSession, tables_dir: str, role: str = "driver", bucket="1 minute") -> DataFrame:
    return lg.node_cpu(Tables(spark, tables_dir).host_samples, role, bucket)
