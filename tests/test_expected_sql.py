"""Each job compared with its expected-result SQL over the sf0.01 tables."""

import pytest

from stratum.jobs import customers as customer_jobs
from stratum.jobs import gold as gold_jobs
from stratum.jobs import landing as landing_jobs
from stratum.jobs import silver as silver_jobs
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (silver_jobs.classify_orders, silver_jobs.CLASSIFY_ORDERS_SQL),
    (silver_jobs.flagship_category_sales, silver_jobs.FLAGSHIP_CATEGORY_SALES_SQL),
    (silver_jobs.bronze_to_silver, silver_jobs.BRONZE_TO_SILVER_SQL),
    (silver_jobs.rejection_reason_counts, silver_jobs.REJECTION_REASON_COUNTS_SQL),
    (silver_jobs.dq_report_by_file, silver_jobs.DQ_REPORT_BY_FILE_SQL),
    (silver_jobs.product_dimension, silver_jobs.PRODUCT_DIMENSION_SQL),
    (silver_jobs.normalize_status, silver_jobs.NORMALIZE_STATUS_SQL),
    (silver_jobs.bronze_load_manifest, silver_jobs.BRONZE_LOAD_MANIFEST_SQL),
    (silver_jobs.rule_violations, silver_jobs.RULE_VIOLATIONS_SQL),
    (silver_jobs.complete_products, silver_jobs.COMPLETE_PRODUCTS_SQL),
    (silver_jobs.dropped_products, silver_jobs.DROPPED_PRODUCTS_SQL),
    (silver_jobs.duplicate_order_report, silver_jobs.DUPLICATE_ORDER_REPORT_SQL),
    (silver_jobs.lost_corrected_resends, silver_jobs.LOST_CORRECTED_RESENDS_SQL),
    (silver_jobs.unknown_product_orders, silver_jobs.UNKNOWN_PRODUCT_ORDERS_SQL),
    (gold_jobs.completed_category_sales, gold_jobs.COMPLETED_CATEGORY_SALES_SQL),
    (gold_jobs.order_status_mix, gold_jobs.ORDER_STATUS_MIX_SQL),
    (gold_jobs.cumulative_category_sales, gold_jobs.CUMULATIVE_CATEGORY_SALES_SQL),
    (gold_jobs.gold_category_share, gold_jobs.GOLD_CATEGORY_SHARE_SQL),
    (gold_jobs.gold_silver_reconciliation, gold_jobs.GOLD_SILVER_RECONCILIATION_SQL),
    (gold_jobs.top_products_per_category_day, gold_jobs.TOP_PRODUCTS_PER_CATEGORY_DAY_SQL),
    (gold_jobs.curated_dedup, gold_jobs.CURATED_DEDUP_ROWS_SQL),
    (gold_jobs.category_sales_deduped, gold_jobs.CATEGORY_SALES_DEDUPED_SQL),
    (gold_jobs.category_sales, gold_jobs.CATEGORY_SALES_SQL),
    (gold_jobs.silver_to_gold, gold_jobs.DAILY_PRODUCT_SALES_SQL),
    (gold_jobs.brand_sales, gold_jobs.BRAND_SALES_SQL),
    (gold_jobs.monthly_category_sales, gold_jobs.MONTHLY_CATEGORY_SALES_SQL),
    (gold_jobs.daily_distinct_customers, gold_jobs.DAILY_DISTINCT_CUSTOMERS_SQL),
    (gold_jobs.category_sales_rollup, gold_jobs.CATEGORY_SALES_ROLLUP_SQL),
    (gold_jobs.product_sales_summary, gold_jobs.PRODUCT_SALES_SUMMARY_SQL),
    (gold_jobs.gold_top_products, gold_jobs.GOLD_TOP_PRODUCTS_SQL),
    (gold_jobs.category_day_over_day, gold_jobs.CATEGORY_DAY_OVER_DAY_SQL),
    (gold_jobs.gold_sales_trend, gold_jobs.GOLD_SALES_TREND_SQL),
    (gold_jobs.register_gold_tables, gold_jobs.REGISTER_GOLD_TABLES_SQL),
    (gold_jobs.late_arrival_profile, gold_jobs.LATE_ARRIVAL_PROFILE_SQL),
    (customer_jobs.customer_retention, customer_jobs.CUSTOMER_RETENTION_SQL),
    (customer_jobs.products_bought_together, customer_jobs.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customer_jobs.customer_value_scores, customer_jobs.CUSTOMER_VALUE_SCORES_SQL),
    (landing_jobs.load_date_from_path_report, landing_jobs.LOAD_DATE_FROM_PATH_SQL),
    (landing_jobs.enforce_schema_orders, landing_jobs.ENFORCE_SCHEMA_ORDERS_SQL),
    (landing_jobs.json_corrupt_lines, landing_jobs.JSON_CORRUPT_LINES_SQL),
    (landing_jobs.flatten_nested_orders, landing_jobs.FLATTEN_NESTED_ORDERS_SQL),
    (landing_jobs.schema_drift_report, landing_jobs.SCHEMA_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), duck(root), sql)
