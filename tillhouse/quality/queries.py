"""Data quality jobs and reports on a snapshot directory. Jobs that log a run write to a working copy."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import audits, coverage, dictionary, drift, history
from tillhouse.quality.checks import find_failed_rows
from tillhouse.quality.drill import run_fault_injection
from tillhouse.quality.suite import run_checks
from tillhouse.schema import FACT_SALES
from tillhouse.sources.snapshot import Snapshot


def dq_run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten standard checks and log the results."""
    return run_checks(Snapshot(spark, data_dir).working_copy())


def dq_fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject invalid sales into a copy of the fact table to show that the checks detect them."""
    return run_fault_injection(Snapshot(spark, data_dir))


def dq_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven sales checks on staging, before the load."""
    return audits.check_staged_sales(Snapshot(spark, data_dir))


def staged_sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between staged and stored sales."""
    return drift.measure_sales_drift(Snapshot(spark, data_dir))


def dq_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored sales that fail each row-level check."""
    return find_failed_rows(Snapshot(spark, data_dir), FACT_SALES).select(
        "sale_key",
        "check_no",
        "sale_id",
        "date_key",
        "product_key",
        "quantity",
        "discount_pct",
        "revenue_aud",
    )


def dq_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged check results."""
    return history.latest_results(Snapshot(spark, data_dir)["dq_log"])


def dq_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every logged run."""
    return history.run_summary(Snapshot(spark, data_dir)["dq_log"])


def dq_recent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses in each run's last ten seconds, and show where that window overlaps other runs or misses rows."""
    return history.recent_summary(Snapshot(spark, data_dir)["dq_log"])


def dq_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's monthly pass rate and failed record count."""
    return history.pass_rate(Snapshot(spark, data_dir)["dq_log"])


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive non-passing runs into incidents."""
    return history.failure_streaks(Snapshot(spark, data_dir)["dq_log"])


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate not-null, length, unique or foreign key constraints."""
    return audits.count_constraint_violations(Snapshot(spark, data_dir))


def sale_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the net prices, revenues, profits and taxes that differ from their recomputed values."""
    return audits.find_measure_mismatches(Snapshot(spark, data_dir)["fact_sales"])


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the referenced dates, products, stores and suppliers that have no dimension row."""
    return audits.find_orphan_keys(Snapshot(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and duplicate dates behind a failed date dimension check."""
    return audits.calendar_gaps(Snapshot(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products priced at or below cost, which trigger the cost/price warning."""
    return audits.find_loss_making_products(Snapshot(spark, data_dir))


def sales_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each month's sales by load delay."""
    return audits.summarize_load_delays(Snapshot(spark, data_dir))


def store_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statistically significant gaps in each store's sales, which suggest missing uploads."""
    return coverage.find_trading_gaps(Snapshot(spark, data_dir))


def view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each view's reported revenue against the fact table."""
    return coverage.reconcile_views(Snapshot(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each warehouse column's type, role, constraints, null count and value range."""
    return dictionary.data_dictionary(Snapshot(spark, data_dir))
