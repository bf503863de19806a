"""Reporting and business analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from starstream.model import (
    MOVEMENTS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    SUPPORT_CASES,
)
from starstream.operators.rows import cast_amounts_to_double
from starstream.plans import billing, insights, reports
from starstream.plans import order_to_cash as cash
from starstream.queries import STORED_AS_OF
from starstream.sources.inputs import folder_reader, read_change_log, read_table
from starstream.sources.warehouse import Warehouse


def _format_report(rows: DataFrame, report_name: str) -> DataFrame:
    return cast_amounts_to_double(reports.sort_report(rows, report_name))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, units and gross revenue per day, newest first."""
    return _format_report(
        reports.revenue_by_day(read_table(spark, data_dir, ORDER_LINES)), "revenueByDay"
    )


def payment_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and refunds per day and status, newest first."""
    read = folder_reader(spark, data_dir)
    return _format_report(
        reports.payment_health_by_day(read(PAYMENTS), read(REFUNDS)), "paymentHealth"
    )


def support_risk_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support cases per customer, day, priority and status, by descending day and count."""
    cases = read_table(spark, data_dir, SUPPORT_CASES)
    return _format_report(reports.support_risk_by_customer(cases), "supportByCustomer")


def support_risk_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support cases per day, priority and status, sorted by descending day and count."""
    cases = read_table(spark, data_dir, SUPPORT_CASES)
    return _format_report(reports.support_risk_by_day(cases), "supportRisk")


def inventory_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inbound, outbound and net units per product, lowest net first."""
    read = folder_reader(spark, data_dir)
    return _format_report(
        reports.inventory_by_product(read(MOVEMENTS), read(PRODUCTS)), "inventory"
    )


def order_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered and paid amounts per order, largest open amount first."""
    read = folder_reader(spark, data_dir)
    return _format_report(
        cash.order_to_cash(read(ORDER_LINES), read(PAYMENTS)), "orderToCash"
    )


def top_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 orders by outstanding amount."""
    read = folder_reader(spark, data_dir)
    top_orders = cash.top_open_orders(read(ORDER_LINES), read(PAYMENTS))
    return cast_amounts_to_double(top_orders).select(
        "list_rank",
        "order_id",
        "customer_id",
        "first_order_day",
        "ordered_amount",
        "open_amount",
    )


def dashboard_status_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest eight rows each of payment health and support risk for the dashboard."""
    read = folder_reader(spark, data_dir)
    payment_health = reports.payment_health_by_day(read(PAYMENTS), read(REFUNDS))
    support_risk = reports.support_risk_by_day(read(SUPPORT_CASES))
    return cast_amounts_to_double(
        reports.get_latest_status_rows(payment_health, support_risk)
    )


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per day, week and month, for all versions and deduplicated by item."""
    return cast_amounts_to_double(
        insights.revenue_by_period(folder_reader(spark, data_dir))
    )


def current_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current revenue per month, customer segment, product category and channel."""
    return cast_amounts_to_double(
        insights.revenue_by_segment(folder_reader(spark, data_dir))
    )


def order_to_cash_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's days to first captured payment and its open balance net of refunds."""
    return insights.order_to_cash_cycle_time(folder_reader(spark, data_dir))


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed support tickets that breached their SLA."""
    return insights.sla_breaches(folder_reader(spark, data_dir), STORED_AS_OF)


def customers_with_payment_trouble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with unpaid invoices or failed payments."""
    return billing.summarize_billing_issues(read_change_log(spark, data_dir))


def products_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose weekly demand is growing and exceeds their stock."""
    return insights.products_at_risk(
        folder_reader(spark, data_dir), STORED_AS_OF.date()
    )


def customer_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily customer-health table of order value, payment issues and support issues."""
    health = insights.customer_health_by_day(folder_reader(spark, data_dir))
    return Warehouse.sandbox(spark).table(insights.CUSTOMER_HEALTH).rewrite(health)


def unhealthy_key_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value hospital customers with unusually many issues, ranked by value at risk."""
    read = folder_reader(spark, data_dir)
    return cast_amounts_to_double(insights.unhealthy_key_customers(read, STORED_AS_OF))
