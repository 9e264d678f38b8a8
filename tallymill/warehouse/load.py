"""Warehouse tables and their full and incremental load jobs."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import any_of
from tallymill.functions.numbers import money_sum, or_zero
from tallymill.operators.reshape import union_by_name, union_with_labels
from tallymill.operators.skew import skew_join
from tallymill.plans.runlog import LoggedRun
from tallymill.plans.scratch import materialize
from tallymill.plans.together import run_concurrently
from tallymill.sources.stored import StoredTable, overwrite_tables
from tallymill.sources.tables import create_literal_df
from tallymill.warehouse import facts, versions
from tallymill.warehouse.calendar import DEFAULT_CALENDAR, UNKNOWN_DATE_KEY, Calendar
from tallymill.warehouse.dimensions import (
    DIMENSIONS,
    STORES,
    UNKNOWN_KEY,
    Dimension,
    customer_history,
)
from tallymill.warehouse.staging import read_feed_files, compute_staging_totals

Feeds = Mapping[str, DataFrame]
"""Raw DataFrames with lineage columns, keyed by feed name such as `stg_sales`."""

DATES = "dates"
FACTS = "sales_facts"
SUMMARIES = "daily_summaries"
HISTORY = "customer_history"
LOADED_DELIVERIES = "deliveries"
VERSIONS = "customer_versions"
VERSION_FACTS = "version_facts"


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables under one root directory. Each table write is atomic."""

    spark: SparkSession
    folder: str
    calendar: Calendar = DEFAULT_CALENDAR

    def table(self, name: str) -> StoredTable:
        """Return a staging, dimension or fact table by name."""
        partition_columns = [facts.MONTH_COLUMN] if name == FACTS else []
        return StoredTable(
            self.spark, f"{self.folder}/{name}", partition_by=partition_columns
        )

    def load_all(
        self, feeds: Feeds, today: date, run_id: str | None = None
    ) -> DataFrame:
        """Run a full load, from staging to the daily summaries, and return `contents`.

        The load is idempotent: dimensions only gain new members, and facts and summaries are
        rebuilt from the staged sales. Pass the same `run_id` to resume after a failure.
        The sales feed must be complete; for a nightly incremental load, use `load_night`.
        """
        with LoggedRun(self.spark, self.folder, run_id) as run:
            run.step("staging", lambda: self.load_staging(feeds))
            staged_feeds = {name: self.table(name).read() for name in feeds}
            run.step(DATES, lambda: self.load_calendar(today))
            run.step("dimensions", lambda: self.load_dimensions(staged_feeds))
            run.step(FACTS, lambda: self.load_facts(staged_feeds["stg_sales"]))
            run.step(SUMMARIES, self.load_summaries)
        return self.contents()

    def load_night(self, feeds: Feeds, run_id: str | None = None) -> DataFrame:
        """Run a nightly incremental load of dimensions and sales, and return the full summary.

        Feeds are optional for dimensions that already exist. See `add_sales` for late-arriving
        and duplicate deliveries. After a failure, rerun the same batch.
        """
        with LoggedRun(self.spark, self.folder, run_id) as run:
            run.step("dimensions", lambda: self.load_dimensions(feeds))
            run.records = run.table_stage(
                FACTS, lambda: self.add_sales(feeds["stg_sales"])
            )
        return self.table(SUMMARIES).read()

    def stage_deliveries(
        self, delivery_dir: str, load_time: datetime, single_line: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite the staging tables from the directory's CSV files and return control totals."""
        feeds = read_feed_files(self.spark, delivery_dir, load_time, single_line)
        staged_feeds = self.load_staging(feeds)
        return union_by_name(
            compute_staging_totals(name, df, load_time)
            for name, df in staged_feeds.items()
        )

    def load_staging(self, feeds: Feeds) -> dict[str, DataFrame]:
        """Overwrite each feed's staging table. If any feed fails, all tables are left unchanged."""
        writes = [(self.table(name), df) for name, df in feeds.items()]
        return dict(zip(feeds, overwrite_tables(self.spark, writes)))

    def load_calendar(self, today: date | None) -> DataFrame:
        """Overwrite the date dimension with the calendar's dates and the unknown date member."""
        unknown_df = create_literal_df(
            self.spark, [{"date_key": UNKNOWN_DATE_KEY}], "date_key int"
        )
        return self.table(DATES).replace(
            union_by_name([self.calendar.days(self.spark, today), unknown_df])
        )

    def load_dimension(self, dimension: Dimension, feed: DataFrame) -> DataFrame:
        """Append new members and return the full dimension. Existing rows and keys never change."""
        table = self.table(dimension.table)
        table.append(dimension.additions(table.read_if_present(), feed))
        return table.read()

    def load_dimensions(self, feeds: Feeds) -> facts.LoadedDimensions:
        """Append new customers, products and stores from whichever feeds are provided."""
        dims_to_load = [dim for dim in DIMENSIONS if dim.feed in feeds]
        load_tasks = [
            partial(self.load_dimension, dim, feeds[dim.feed]) for dim in dims_to_load
        ]
        return dict(zip(dims_to_load, run_concurrently(self.spark, load_tasks)))

    def load_customer_history(self, feed: DataFrame) -> DataFrame:
        """Merge the next batch of the customer feed into the SCD Type 2 history table."""
        table = self.table(HISTORY)
        return table.replace(customer_history(table.read_if_present(), feed))

    def load_customer_versions(self, feed: DataFrame) -> DataFrame:
        """Merge the next batch into the history and assign version keys for facts to reference."""
        history = self.load_customer_history(feed)
        table = self.table(VERSIONS)
        return table.replace(
            versions.with_version_keys(history, table.read_if_present())
        )

    def load_version_facts(self, staged_sales: DataFrame) -> DataFrame:
        """Overwrite the fact table that references the stored customer versions."""
        lines = facts.parse_sales_lines(staged_sales, self.calendar)
        version_facts = versions.with_customer_versions(
            lines, self.table(VERSIONS).read()
        )
        return self.table(VERSION_FACTS).replace(version_facts)

    def load_facts(self, staged_sales: DataFrame) -> DataFrame:
        """Overwrite the sales fact table, looking up surrogate keys in the stored dimensions."""
        lines = facts.parse_sales_lines(staged_sales, self.calendar)
        return self.table(FACTS).replace(
            _partition_by_month(facts.sales_facts(lines, self.dimensions()))
        )

    def add_sales(self, staged_sales: DataFrame) -> DataFrame:
        """Append facts from new deliveries, refresh the affected summaries and return the new facts.

        Deliveries are identified by file name and load time, so late arrivals are loaded and
        duplicates are skipped. New dimension members must be loaded first. Retrying after a
        failure at any point neither loses nor duplicates lines.
        """
        self.load_summaries()
        table = self.table(FACTS)
        lines = facts.parse_sales_lines(staged_sales, self.calendar)
        existing_df = table.read_if_present()
        if existing_df is None:
            new_facts = facts.sales_facts(lines, self.dimensions())
        else:
            joined_df = skew_join(
                lines, self.table(LOADED_DELIVERIES).read(), facts.DELIVERY_KEY
            )
            new_lines = joined_df.filter(F.isnull("loaded_by_run")).drop(
                "loaded_by_run"
            )
            new_facts = facts.build_incremental_facts(
                existing_df, materialize(new_lines, "lines"), self.dimensions()
            )
        new_facts = table.append(_partition_by_month(new_facts))
        self.load_summaries()
        return new_facts

    def load_summaries(self) -> None:
        """Refresh the daily store summary to reflect the latest write to the fact table.

        After an append, only the affected dates are recomputed, from their month partitions.
        `refreshed_by_run` is the 1-based number of the fact write. The write's deliveries are
        committed last, under the same version, which marks the write as processed.
        """
        fact_table = self.table(FACTS)
        deliveries = self.table(LOADED_DELIVERIES)
        summaries = self.table(SUMMARIES)
        version = fact_table.version()
        if deliveries.version() == version:
            return

        def build_summary(df: DataFrame) -> DataFrame:
            return facts.build_daily_store_summary(df).withColumn(
                "refreshed_by_run", run_no
            )

        def extract_deliveries(df: DataFrame) -> DataFrame:
            return df.select(
                *facts.DELIVERY_KEY, run_no.alias("loaded_by_run")
            ).distinct()

        run_no = F.lit(version + 1)
        all_facts = fact_table.read()
        if len(fact_table.folders()) == 1:
            summaries.replace(build_summary(all_facts))
            deliveries.replace(extract_deliveries(all_facts), version)
            return
        new_facts = fact_table.read_latest_write()
        # Safe to collect: the result is bounded by the number of days in the calendar.
        date_keys = new_facts.agg(F.collect_set("date_key")).first()[0]
        unchanged_df = summaries.read().filter(~F.col("date_key").isin(date_keys))
        summaries.replace(
            unchanged_df.unionByName(
                build_summary(all_facts.filter(facts.build_date_filter(date_keys)))
            )
        )
        deliveries.append(extract_deliveries(new_facts), version)

    def dimensions(self) -> facts.LoadedDimensions:
        """Read the customer, product and store dimensions."""
        return {
            dimension: self.table(dimension.table).read() for dimension in DIMENSIONS
        }

    def lines(self) -> DataFrame:
        """Read the facts with natural keys and `sale_date`, as `tallymill.sales` reports expect."""
        facts_df = self.table(FACTS).read()
        dates_df = (
            self.table(DATES)
            .read()
            .select("date_key", F.col("date_actual").alias("sale_date"))
        )
        return skew_join(
            facts.with_natural_keys(facts_df, self.dimensions()),
            dates_df,
            ["date_key"],
            keys_from=facts_df,
        )

    def reconciled_summaries(self) -> DataFrame:
        """Return the summary by `store_id`, joined to line counts and net amounts from the facts."""
        grain = ["date_key", "store_key"]
        summary = self.table(SUMMARIES).read()
        fact_totals = (
            self.table(FACTS)
            .read()
            .groupBy(*grain)
            .agg(
                F.count("*").alias("fact_lines"),
                money_sum("net_amount").alias("fact_net_amount"),
            )
        )
        stores = {STORES: self.table(STORES.table).read()}
        return facts.with_natural_keys(
            summary.join(fact_totals, grain, "full"), stores
        ).select(
            "date_key",
            "store_id",
            *summary.drop(*grain, "refreshed_by_run").columns,
            "fact_lines",
            "fact_net_amount",
            "refreshed_by_run",
        )

    def contents(self) -> DataFrame:
        """Return each table's row count, excluding unknown members, plus control totals for facts."""
        key_columns = {DATES: "date_key"} | {
            dim.table: dim.key_column for dim in DIMENSIONS
        }
        totals = {
            name: self.table(name)
            .read()
            .agg(F.count_if(~_is_unknown_key(key_column)).alias("row_count"))
            for name, key_column in key_columns.items()
        }
        totals[FACTS] = _compute_control_totals(self.table(FACTS).read(), "net_amount")
        totals[SUMMARIES] = _compute_control_totals(
            self.table(SUMMARIES).read(), "total_net_amount"
        )
        return union_with_labels("table_name", totals)


def _partition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance facts by month for well-sized output files; Spark splits oversized partitions."""
    return df.hint("rebalance", facts.MONTH_COLUMN)


def _is_unknown_key(key_column: str) -> Column:
    return F.col(key_column) == (
        UNKNOWN_DATE_KEY if key_column == "date_key" else UNKNOWN_KEY
    )


def _compute_control_totals(df: DataFrame, net_column: str) -> DataFrame:
    unknown_key_checks = [
        _is_unknown_key(name) for name in df.columns if name.endswith("_key")
    ]
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(any_of(unknown_key_checks)).alias("unknown_rows"),
        or_zero(money_sum(net_column)).alias("net_amount"),
    )
