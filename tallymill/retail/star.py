"""Build a star schema of five dimensions and a fact table from denormalized order lines."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import any_of
from tallymill.functions.dates import date_key
from tallymill.functions.labels import matching_labels
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.keyed import first_per_key
from tallymill.operators.reshape import union_by_name
from tallymill.operators.skew import skew_join, skew_join_all
from tallymill.plans.runlog import Metrics, LoggedRun
from tallymill.plans.together import run_concurrently
from tallymill.quality.integrity import (
    ReferentialIntegrityError,
    ForeignKey,
    check_foreign_keys,
)
from tallymill.retail.lines import with_dates
from tallymill.sources.schemas import TABLE_SCHEMAS, Columns
from tallymill.sources.stored import StoredTable, stage_tables
from tallymill.warehouse.calendar import with_date_attributes


class DimensionSpec(NamedTuple):
    """A dimension derived from order lines. A member's surrogate key is its lowest `row_id`."""

    key: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    nulls_match: bool = False


FACTS = "fact_sales"
DATES = "dim_date"
REJECTED = "rejected_lines"
DIMENSIONS = {
    "dim_customer": DimensionSpec(
        "customer_key", ("customer_id",), ("customer_name", "segment")
    ),
    "dim_product": DimensionSpec(
        "product_key", ("product_id",), ("product_name", "category", "sub_category")
    ),
    "dim_geography": DimensionSpec(
        "geography_key",
        ("country", "sales_region", "state", "city", "postal_code"),
        nulls_match=True,
    ),
    "dim_ship_mode": DimensionSpec("ship_mode_key", ("ship_mode",)),
}
FOREIGN_KEYS = (
    *[ForeignKey(spec.key, table, spec.key) for table, spec in DIMENSIONS.items()],
    ForeignKey("order_date_key", DATES, "date_key"),
    ForeignKey("ship_date_key", DATES, "date_key"),
)
NOT_NULL_COLUMNS = ("order_id", "sales_amount", "quantity", "profit_amount")
FISCAL_START_MONTH = 7
FACT_COLUMNS: Columns = {
    "row_id": "bigint",
    "order_id": "string",
    **{spec.key: "bigint" for spec in DIMENSIONS.values()},
    "order_date_key": "int",
    "ship_date_key": "int",
    "ship_days": "int",
    "quantity": "int",
    "discount_rate": "double",
    "sales_amount": "decimal(12,2)",
    "profit_amount": "decimal(12,2)",
    "cost_amount": "decimal(13,2)",
}


@dataclass(frozen=True)
class StarSchema:
    """Dimension and fact tables stored under one directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        """Return a dimension, fact or rejected-lines table by name."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def load(self, orders: DataFrame, run_id: str | None = None) -> Metrics:
        """Rebuild all tables from raw order lines; return row counts and foreign key check results.

        Lines with nulls in required columns are quarantined along with the names of those columns.
        If a fact row references a missing dimension row, ReferentialIntegrityError is raised and
        all tables are left unchanged.
        """
        casts = {
            name: F.col(name).cast(dtype)
            for name, dtype in TABLE_SCHEMAS["retail_orders"].items()
        }
        orders = orders.withColumns(casts)
        null_checks = {name: F.isnull(name) for name in NOT_NULL_COLUMNS}
        is_incomplete = any_of(null_checks.values())
        lines = with_dates(orders.dropna(subset=NOT_NULL_COLUMNS))
        tables = {
            name: _build_dimension(lines, spec) for name, spec in DIMENSIONS.items()
        }
        tables[DATES] = _build_date_dimension(lines)
        tables[REJECTED] = orders.filter(is_incomplete).withColumn(
            "missing", matching_labels(null_checks)
        )
        with LoggedRun(self.spark, self.folder, run_id) as run:
            return run.stage("load", lambda: self._replace_verified(tables, lines))

    def row_counts(self) -> DataFrame:
        """Return one row per table with its `row_count`."""
        return _row_counts(self._stored())

    def relations(self) -> DataFrame:
        """Return the `unresolved` key count for each of the fact table's six foreign keys."""
        tables = self._stored()
        return check_foreign_keys(tables[FACTS], FOREIGN_KEYS, tables)

    def described_facts(self) -> DataFrame:
        """Return fact rows enriched with customer name, product name and order fiscal quarter."""
        dates = self.table(DATES).read().withColumnRenamed("date_key", "order_date_key")
        customers = self.table("dim_customer").read()
        products = self.table("dim_product").read()
        dimensions_by_key = {
            "customer_key": customers.select("customer_key", "customer_name"),
            "product_key": products.select("product_key", "product_name"),
            "order_date_key": dates.select("order_date_key", "fiscal_quarter"),
        }
        return skew_join_all(self.table(FACTS).read(), dimensions_by_key)

    def _stored(self) -> dict[str, DataFrame]:
        return {
            name: self.table(name).read()
            for name in (*DIMENSIONS, DATES, FACTS, REJECTED)
        }

    def _replace_verified(
        self, tables: Mapping[str, DataFrame], lines: DataFrame
    ) -> Metrics:
        replacements = [(self.table(name), df) for name, df in tables.items()]
        staged_tables = stage_tables(self.spark, replacements)
        staged_dfs = {name: staged.rows for name, staged in zip(tables, staged_tables)}
        staged_facts = self.table(FACTS).prepare_replacement(
            _build_facts(lines, staged_dfs)
        )
        metrics = _validate_tables({**staged_dfs, FACTS: staged_facts.rows})
        for staged in (*staged_tables, staged_facts):
            staged.publish()
        return metrics


def _build_facts(lines: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    facts = lines
    for name, (surrogate_key, natural_key, _, nulls_match) in DIMENSIONS.items():
        dimension = tables[name].select(surrogate_key, *natural_key)
        facts = skew_join(
            facts, dimension, natural_key, nulls_match=nulls_match, keys_from=lines
        )
    return facts.withColumns(
        {
            "order_date_key": date_key("order_date"),
            "ship_date_key": date_key("ship_date"),
            "ship_days": F.datediff("ship_date", "order_date"),
            "discount_rate": finite_or_null("discount_rate"),
            "cost_amount": F.col("sales_amount") - F.col("profit_amount"),
        }
    ).select(*[F.col(name).cast(dtype) for name, dtype in FACT_COLUMNS.items()])


def _row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _validate_tables(tables: Mapping[str, DataFrame]) -> Metrics:
    facts = tables[FACTS]
    checks = [
        check_foreign_keys(facts, FOREIGN_KEYS, tables).collect,
        _row_counts(tables).collect,
    ]
    fk_results, row_counts = run_concurrently(facts.sparkSession, checks)
    unresolved_columns = [row.column_name for row in fk_results if row.unresolved]
    if unresolved_columns:
        raise ReferentialIntegrityError(
            f"keys without a member in {', '.join(unresolved_columns)}"
        )
    return {
        "row_counts": dict(row_counts),
        "relations": [row.asDict() for row in fk_results],
    }


def _build_dimension(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    valid_lines = lines if spec.nulls_match else lines.dropna(subset=spec.identity)
    columns = [F.col("row_id").alias(spec.key), *spec.identity, *spec.attributes]
    return first_per_key(valid_lines.select(*columns), spec.identity, spec.key)


def _build_date_dimension(lines: DataFrame) -> DataFrame:
    dates = lines.select(F.explode(F.array("order_date", "ship_date")).alias("day"))
    return with_date_attributes(dates.dropna().distinct(), FISCAL_START_MONTH)
