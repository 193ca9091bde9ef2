"""Run the twenty standard business reports by name and write their results."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import affinity, reports
from tillhouse.plans.star import Star
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import resolve_output_folder
from tillhouse.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

REPORTS = {
    report.__name__: report
    for report in (
        reports.top_products_by_day_type,
        reports.revenue_by_demographics,
        reports.category_revenue_by_occupation,
        reports.quarterly_revenue_by_gender_age,
        reports.top_occupations_per_category,
        reports.city_marital_last_six_months,
        reports.city_marital_monthly,
        reports.average_purchase_by_stay,
        reports.top_cities_per_category,
        reports.category_monthly_growth,
        reports.weekend_revenue_by_age,
        reports.store_quarterly_growth,
        reports.store_supplier_product_revenue,
        reports.category_revenue_by_season,
        reports.store_supplier_volatility,
        affinity.top_product_pairs,
        reports.yearly_revenue_rollup,
        reports.product_half_year_sales,
        reports.product_revenue_spikes,
        reports.store_quarterly_sales_view,
    )
}

ON_DEMAND_REPORTS = {
    reports.top_products_by_day_type_unsorted.__name__: reports.top_products_by_day_type_unsorted
}
"""Report variants that run only when requested by name."""

SHARED_AGGREGATES = {
    (
        "gender",
        "age_band",
        "city_category",
        "marital_label",
        "stay_years",
        "date_key",
    ): {
        reports.revenue_by_demographics,
        reports.quarterly_revenue_by_gender_age,
        reports.city_marital_last_six_months,
        reports.city_marital_monthly,
        reports.average_purchase_by_stay,
        reports.weekend_revenue_by_age,
    },
    ("product_category", "occupation", "city_category"): {
        reports.category_revenue_by_occupation,
        reports.top_occupations_per_category,
        reports.top_cities_per_category,
    },
    ("product_category", "date_key"): {
        reports.category_monthly_growth,
        reports.category_revenue_by_season,
    },
    ("store_key", "supplier_key", "date_key"): {
        reports.store_quarterly_growth,
        reports.store_supplier_volatility,
    },
}
"""Reports by pre-aggregation grain. Each grain's cardinality is independent of the fact, customer and product counts."""


def write_reports(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (),
    output: str | None = None,
    **parameters: object,
) -> dict[str, DataFrame]:
    """Write the named reports (default: all standard reports) to ``<output>/<name>`` and return the stored results.

    Each report receives only the ``parameters`` in its signature. Reports run concurrently, and two or more with the
    same grain in :data:`SHARED_AGGREGATES` share one fact table scan. An unknown name or any report error fails the run.
    """
    available_reports = REPORTS | ON_DEMAND_REPORTS
    if unknown_names := [name for name in names if name not in available_reports]:
        raise ValueError(
            f"unknown reports: {', '.join(unknown_names)}; choose from {', '.join(available_reports)}"
        )
    selected_names = list(dict.fromkeys(names or REPORTS))
    output_dir = resolve_output_folder(spark, output, "reports")
    grains = [
        grain
        for grain, consumers in SHARED_AGGREGATES.items()
        if sum(available_reports[name] in consumers for name in selected_names) > 1
    ]
    star = Star.open(spark, data_dir).summarized(grains)
    source_by_report = {
        report: star for grain in grains for report in SHARED_AGGREGATES[grain]
    }

    def write_report(name: str) -> DataFrame:
        report = available_reports[name]
        report_kwargs = {
            key: value
            for key, value in parameters.items()
            if key in inspect.signature(report).parameters
        }
        report_df = report(
            spark, source_by_report.get(report, data_dir), **report_kwargs
        )
        table = SnapshotTable(output_dir / name, dict(report_df.dtypes))
        table.replace(report_df)
        log.info("delivered %s to %s", name, table.commit_folder(table.commits()[-1]))
        return table.read()

    return dict(
        zip(
            selected_names,
            run_concurrently(
                spark, *(partial(write_report, name) for name in selected_names)
            ),
            strict=True,
        )
    )


def run_report_library(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (),
    output: str | None = None,
    year: int | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write any or all of the twenty reports and return each output row as JSON with its report name.

    ``year`` and ``as_of``, if given, override the defaults of the reports that accept them.
    """
    parameters = {
        key: value
        for key, value in (("year", year), ("as_of", as_of))
        if value is not None
    }
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false')) AS report_row"
    report_dfs = write_reports(spark, data_dir, names, output, **parameters)
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS report_name", json_expr)
            for name, df in report_dfs.items()
        ),
    )
