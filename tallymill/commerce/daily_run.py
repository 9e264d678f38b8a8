"""Daily job: stage three sources, apply the quality gate, and publish analytics and insights."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from tallymill.commerce import ingest, profiles
from tallymill.commerce.insights import publish_insights
from tallymill.commerce.products import product_performance, product_references
from tallymill.plans.runlog import FAILED, SUCCESS, Metrics, LoggedRun
from tallymill.plans.together import run_concurrently
from tallymill.quality import gate
from tallymill.sources.formats import CsvPath
from tallymill.sources.schemas import to_ddl
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_literal_df

DEGRADED = "DEGRADED"
MIN_PLATFORM_SCORE = 0.8
PASS_RATE_ALERT_THRESHOLD = 0.9

_RESULT_SCHEMA = (
    "execution_date date, records_ingested bigint, quality_pass_rate double, status string, "
    "customers_loaded bigint, products_analysed bigint, metrics_logged bigint, "
    "platform_score double"
)
_ALERT_SCHEMA = (
    "execution_date date, alert_type string, severity string, measure double"
)


@dataclass(frozen=True)
class DailyRun:
    """Pipeline run for a single day. `paths` maps 'web', 'retail' and 'products' to CSV paths."""

    spark: SparkSession
    paths: Mapping[str, CsvPath]
    output_dir: str
    day: date
    thresholds: gate.Thresholds = gate.DEFAULT_THRESHOLDS

    def run(self, run_id: str | None = None) -> DataFrame:
        """Run all stages and return one row with the run's metrics and `status`.

        If the quality gate fails, nothing is published and the status is 'FAILED'. If a stage
        raises, rerunning the same day resumes from that stage. Rerunning a completed day is
        idempotent: it returns the same row and does not duplicate customers.
        """
        with LoggedRun(
            self.spark, self.output_dir, run_id or f"daily-{self.day}"
        ) as run:
            source_metrics = run.stage("check_sources", self.check_sources)
            ingest_metrics = run.stage("ingest", self.ingest)
            quality_metrics = run.stage(
                "validate", lambda: self.validate(ingest_metrics["errors"])
            )
            # Once the quality gate passes, processing and loading either fully succeed or raise.
            rates = {
                "readable": source_metrics["rate"],
                "ingested": ingest_metrics["rate"],
                "quality": quality_metrics["rate"],
                "processed": float(quality_metrics["gate_passed"]),
                "loaded": float(quality_metrics["gate_passed"]),
            }
            score = fmean(rates.values())
            result = {
                "execution_date": self.day,
                "records_ingested": ingest_metrics["records"],
                "quality_pass_rate": quality_metrics["rate"],
                "status": FAILED,
            }
            if quality_metrics["gate_passed"]:
                result |= {
                    **self._publish(run),
                    "status": SUCCESS if score >= MIN_PLATFORM_SCORE else DEGRADED,
                    "metrics_logged": quality_metrics["records"],
                    "platform_score": score,
                }
            run.stage("alert", lambda: self.raise_alerts(score, rates))
            run.status, run.records = result["status"], ingest_metrics["records"]
        return create_literal_df(self.spark, [result], _RESULT_SCHEMA)

    def check_sources(self) -> Metrics:
        """Check that each source exists and has all required columns."""
        errors = ingest.find_unreadable_sources(self.spark, self.paths)
        return {"errors": errors, "rate": 1 - len(errors) / len(ingest.SOURCES)}

    def ingest(self) -> Metrics:
        """Load every readable source into staging."""
        errors = ingest.stage_sources(self.spark, self.paths, self.output_dir)
        count_tasks = [
            self._staged(name).count for name in ingest.SOURCES if name not in errors
        ]
        row_count = sum(run_concurrently(self.spark, count_tasks))
        return {
            "records": row_count,
            "errors": errors,
            "rate": len(count_tasks) / len(ingest.SOURCES),
        }

    def validate(self, ingest_errors: Mapping[str, str]) -> Metrics:
        """Run quality checks on the staged sources and log the results.

        A source that failed ingestion is treated as empty; its stale staging data is ignored.
        """
        staged_dfs = {
            name: (
                self._nothing_from(name)
                if name in ingest_errors
                else self._staged(name)
            )
            for name in ingest.SOURCES
        }
        datasets = {
            name: ingest.SOURCES[name].dataset(df) for name, df in staged_dfs.items()
        }
        quality_df = gate.evaluate_quality(datasets, self.thresholds)
        quality_results, reference_metrics = run_concurrently(
            self.spark,
            [
                lambda: gate.log_quality_results(
                    quality_df, self._table("quality_log"), self.day
                ).collect(),
                product_references(staged_dfs["web"], staged_dfs["products"]).first,
            ],
        )
        return {
            "records": len(quality_results),
            "rate": round(fmean(row.dataset_passed for row in quality_results), 4),
            "gate_passed": quality_results[0].gate_passed,
            "product_references": reference_metrics.asDict(),
        }

    def analyse(self) -> Metrics:
        """Rebuild the `customer_profiles` and `product_performance` tables."""
        web_df = self._staged("web")

        def analyse_customers() -> int:
            purchases_df = profiles.purchases(web_df, self._staged("retail"))
            profiles_df = profiles.customer_profiles(purchases_df, self.day)
            return self._table("customer_profiles").replace(profiles_df).count()

        def analyse_products() -> int:
            performance_df = product_performance(web_df, self._staged("products"))
            return self._table("product_performance").replace(performance_df).count()

        n_customers, n_products = run_concurrently(
            self.spark, [analyse_customers, analyse_products]
        )
        return {
            "records": n_customers + n_products,
            "customers": n_customers,
            "products": n_products,
        }

    def load_customers(self) -> DataFrame:
        """Upsert the day's profiles into the customer analytics table."""
        profiles_df = self._table("customer_profiles").read()
        return profiles.upsert_analytics(profiles_df, self.output_dir, self.day)

    def write_insights(self) -> DataFrame:
        """Write the insights report."""
        return publish_insights(
            self._table("customer_profiles").read(), self.output_dir, self.day
        )

    def raise_alerts(self, score: float, rates: Mapping[str, float]) -> Metrics:
        """Append alerts for a low platform score, a low quality pass rate or failed ingestion."""
        checks = (
            ("low_platform_score", "HIGH", score, MIN_PLATFORM_SCORE),
            ("low_quality", "MEDIUM", rates["quality"], PASS_RATE_ALERT_THRESHOLD),
            ("failed_ingestion", "MEDIUM", rates["ingested"], 1.0),
        )
        alerts = [
            {
                "execution_date": self.day,
                "alert_type": alert_type,
                "severity": severity,
                "measure": value,
            }
            for alert_type, severity, value, threshold in checks
            if value < threshold
        ]
        if alerts:
            self._table("alerts").append(
                create_literal_df(self.spark, alerts, _ALERT_SCHEMA)
            )
        return {"records": len(alerts)}

    def _publish(self, run: LoggedRun) -> Metrics:
        analysis_metrics = run.stage("analyse", self.analyse)
        run.table_stage("load", self.load_customers)
        run.step("insights", self.write_insights)
        return {
            "customers_loaded": analysis_metrics["customers"],
            "products_analysed": analysis_metrics["products"],
        }

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_dir}/{name}")

    def _staged(self, name: str) -> DataFrame:
        return ingest.get_staging_table(self.spark, self.output_dir, name).read()

    def _nothing_from(self, name: str) -> DataFrame:
        source = ingest.SOURCES[name]
        return source.standardise(
            create_literal_df(self.spark, [], to_ddl(source.columns))
        )
