"""ETL job that loads a CSV export of order lines and publishes a table, views and a report."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.runlog import LoggedRun
from tallymill.retail import reports
from tallymill.retail.lines import HEADER_ALIASES, enrich
from tallymill.sources.formats import CsvPath, read_csv_with_header
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.stored import StoredTable

VIEWS = {
    "retail_monthly_summary": reports.monthly_summary,
    "retail_category_performance": reports.category_performance,
    "retail_top_customers": reports.customer_totals,
}


def run_orders_etl(
    spark: SparkSession,
    export_path: CsvPath,
    output_dir: str,
    run_id: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Overwrite `order_lines` and the JSON `business_report` from an export; return the lines.

    The order lines and their summaries are also registered as temporary views. If reading or
    loading fails, the existing table, views and report are left unchanged.
    """
    lines_table = StoredTable(spark, f"{output_dir}/order_lines")
    report_table = StoredTable(spark, f"{output_dir}/business_report", "json")

    def load_order_lines() -> DataFrame:
        schema = TABLE_SCHEMAS["retail_orders"]
        orders = read_csv_with_header(
            spark, export_path, schema, HEADER_ALIASES, encoding=encoding
        )
        return lines_table.replace(enrich(orders))

    with LoggedRun(spark, output_dir, run_id) as run:
        run.records = run.table_stage("load", load_order_lines)
        lines = lines_table.read()
        publish_views(lines)
        run.step("report", lambda: report_table.replace(reports.business_report(lines)))
    return lines


def publish_views(lines: DataFrame) -> None:
    """Register temporary views for the enriched lines (`retail_order_lines`) and each summary."""
    lines.createOrReplaceTempView("retail_order_lines")
    for view_name, build_summary in VIEWS.items():
        build_summary(lines).createOrReplaceTempView(view_name)


def refresh_monthly_summary(lines: DataFrame, output_dir: str) -> DataFrame:
    """Fully rebuild the `monthly_summary` table so late-arriving lines count in the right month."""
    table = StoredTable(lines.sparkSession, f"{output_dir}/monthly_summary")
    return table.replace(reports.monthly_summary(lines))
