"""CSV exports of the result tables, validated by reading them back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators import revenue, spend
from tillbook.operators.frames import union_by_name
from tillbook.plans.orders import require_schema
from tillbook.plans.reporting import log
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

# Exported tables and the schemas that downstream consumers depend on.
EXPORT_SCHEMAS = {
    "fx_rates": schemas.FX_RATES,
    "customer_spend_eur": schemas.CUSTOMER_SPEND,
    "country_category_revenue": schemas.COUNTRY_REVENUE,
}


def export_results(warehouse: Warehouse, quality_row: DataFrame) -> DataFrame:
    """Export the rate, spend and revenue tables and the quality row; return control totals.

    Large tables are written in parallel as multiple files; sorting by file name gives row order.
    """

    def write_export(name: str, df: DataFrame) -> None:
        export = warehouse.csv(name)
        export.replace(df)
        log.info("Exported %s to %s", name, export.path)

    def validate_export(name: str, schema: str) -> DataFrame:
        exported = warehouse.csv(name).read()
        require_schema(exported, schema)
        return control_totals(name, exported)

    exports = {
        "fx_rates": warehouse.rates.read().orderBy(*schemas.RATE_KEY),
        "customer_spend_eur": spend.sort_by_spend_desc(warehouse.spend.read()),
        "country_category_revenue": revenue.sort_by_revenue_desc(
            warehouse.revenue.read()
        ),
        "data_quality_check": quality_row,
    }
    run_concurrently(
        warehouse.spark, *(partial(write_export, *export) for export in exports.items())
    )
    return union_by_name(
        *(validate_export(*export) for export in EXPORT_SCHEMAS.items())
    )


def control_totals(name: str, exported: DataFrame) -> DataFrame:
    """Return one row with an export's header, row counts, and the sum of its last column.

    Reading an export fails unless every file's header exactly matches the declared column names.
    """
    columns = [f"`{column}`" for column in exported.columns]
    return exported.agg(
        F.lit(name).alias("export_name"),
        F.lit(",".join(exported.columns)).alias("header"),
        F.count("*").alias("data_rows"),
        F.count_if(F.expr(" OR ".join(f"{c} IS NULL" for c in columns))).alias(
            "rows_with_nulls"
        ),
        F.round(F.sum(columns[-1]), 4).alias("amount_sum"),
    )
