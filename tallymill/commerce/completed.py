"""Daily extract of completed web transactions, with a revenue summary and a city report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import money_sum, or_zero
from tallymill.functions.parsing import parse_amount
from tallymill.operators.reshape import union_with_labels
from tallymill.plans.runlog import Metrics, LoggedRun
from tallymill.sources import files
from tallymill.sources.formats import CsvPath, read_csv_with_header
from tallymill.sources.stored import StoredTable


def completed(transactions: DataFrame) -> DataFrame:
    """Filter raw transactions to those whose status is exactly 'completed'."""
    return transactions.filter(F.col("status") == "completed")


def revenue_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate raw transactions into one row with their count and revenue, net of refunds."""
    revenue = or_zero(money_sum(parse_amount("total_amount", signed=True)))
    return transactions.agg(F.count("*").alias("row_count"), revenue.alias("revenue"))


def count_customers_by_city(customers: DataFrame) -> DataFrame:
    """Count customer rows per city, treating null as a separate group."""
    return customers.groupBy("city").agg(F.count("*").alias("row_count"))


def run_completed_report(
    spark: SparkSession,
    transactions_path: CsvPath,
    customers_path: CsvPath,
    output_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write `completed_transactions`, `revenue_summary` and `city_report` as CSV with headers.

    Returns the union of both reports, with `section` set to 'completed' or 'city'. The run stops
    at the first failed stage, and a missing input fails it before any output is written.
    """
    extract_table, summary_table, city_table = (
        StoredTable(spark, f"{output_dir}/{name}", "csv")
        for name in ("completed_transactions", "revenue_summary", "city_report")
    )

    def check_input(path: CsvPath) -> Metrics:
        files.require_path_exists(spark, str(path))
        return {"records": spark.read.text(str(path)).count()}

    def read_raw_csv(path: CsvPath, *required_columns: str) -> DataFrame:
        return read_csv_with_header(
            spark, path, dict.fromkeys(required_columns, "string")
        )

    def write_extract() -> DataFrame:
        return extract_table.replace(
            completed(read_raw_csv(transactions_path, "status", "total_amount"))
        )

    def write_city_report() -> DataFrame:
        return city_table.replace(
            count_customers_by_city(read_raw_csv(customers_path, "city"))
        )

    with LoggedRun(spark, output_dir, run_id) as run:
        run.stage("check_transactions", lambda: check_input(transactions_path))
        run.stage("check_customers", lambda: check_input(customers_path))
        run.step("extract", write_extract)
        run.step(
            "summarise",
            lambda: summary_table.replace(revenue_summary(extract_table.read())),
        )
        run.step("count_cities", write_city_report)
    return union_with_labels(
        "section", {"city": city_table.read(), "completed": summary_table.read()}
    )
