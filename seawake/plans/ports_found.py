"""Jobs finding ports from moored reports and the traffic between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.operators import port_detection as pdet
from seawake.plans.common import cleaned_messages, stored_messages
from seawake.sources.store import materialize


def _ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moored reports with their detected port, written once per job run."""
    found = pdet.detect_ports(cleaned_messages(spark, data_dir), keep=("cargo",))
    return materialize(spark, found, "detected_ports")


def detect_ports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ports(spark, data_dir).select("id", "mmsi", "ts", "lat", "lon", "port_id")


def port_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdet.port_summary(_ports(spark, data_dir))


def port_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdet.port_flows(_ports(spark, data_dir))


def dominant_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ports = _ports(spark, data_dir)
    return pdet.dominant_flows(pdet.port_flows(ports), pdet.port_summary(ports))


def port_dwell_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = stored_messages(spark, data_dir, "lat", "lon", "sog", "status")
    return pdet.port_stays(reports, materialize(spark, pdet.detect_ports(reports), "detected_ports"))
