"""Rates, panels and alerts from the scraped metric samples."""

from pyspark.sql import DataFrame, SparkSession

from starstream.plans import alerts, monitoring
from starstream.sources.inputs import METRIC_SAMPLES, read_table


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, METRIC_SAMPLES)


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's five-minute increase and rate at one-minute intervals."""
    return monitoring.compute_counter_rates(_read_metric_samples(spark, data_dir))


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's latest value and cumulative total across restarts, summed over labels."""
    return monitoring.compute_counter_totals(_read_metric_samples(spark, data_dir))


def monitoring_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connector health, consumer lag, source lag and write latency per minute."""
    return monitoring.evaluate_panels(_read_metric_samples(spark, data_dir))


def status_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API's state, each connector task's and the headline figures, minute by minute."""
    return monitoring.evaluate_status_panels(_read_metric_samples(spark, data_dir))


def mean_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving store's mean write latency per minute."""
    return monitoring.compute_mean_write_latency(_read_metric_samples(spark, data_dir))


def counter_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which dead-letter or validation reject counts were increasing."""
    return alerts.evaluate_counter_growth_alerts(_read_metric_samples(spark, data_dir))


def write_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of five minutes or more with mean serving write latency over one second."""
    return alerts.evaluate_write_latency_alerts(_read_metric_samples(spark, data_dir))


def availability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of sustained connector, task or service downtime."""
    return alerts.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerts.AVAILABILITY_RULES
    )


def lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of sustained transformer or source connector lag."""
    return alerts.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerts.LAG_RULES
    )


def lag_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of growing consumer group lag, with the alert firing time, if any."""
    return alerts.evaluate_lag_growth_alerts(_read_metric_samples(spark, data_dir))


def dashboard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which dashboard data remained stale, empty or of poor quality."""
    return alerts.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerts.DASHBOARD_RULES
    ).drop("label_text")
