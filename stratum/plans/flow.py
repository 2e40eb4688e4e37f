"""The whole flow, raw files to gold, in one session.

The layers meet only in storage, under one lake root:

    <lake>/bronze/orders, <lake>/bronze/products,
    <lake>/silver/orders_curated, <lake>/silver/rejected_orders,
    <lake>/gold/daily_product_sales, <lake>/gold/category_sales

Every step is safe to re-run: bronze skips files it already holds, and silver
and gold are rebuilt from the layer below.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stratum.plans import bronze, gold, silver


@dataclass(frozen=True)
class Lake:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_orders(self) -> str:
        return self._p("bronze", "orders")

    @property
    def bronze_products(self) -> str:
        return self._p("bronze", "products")

    @property
    def curated(self) -> str:
        return self._p("silver", "orders_curated")

    @property
    def rejected(self) -> str:
        return self._p("silver", "rejected_orders")

    @property
    def daily_product_sales(self) -> str:
        return self._p("gold", "daily_product_sales")

    @property
    def category_sales(self) -> str:
        return self._p("gold", "category_sales")


def end_to_end(spark: SparkSession, orders_src: str, products_src: str, lake: Lake, run_id: str,
               clock: dt.datetime, mode: str = bronze.FROM_PATH, value: str | None = None) -> None:
    bronze.raw_to_bronze(spark, orders_src, products_src, lake.bronze_orders, lake.bronze_products,
                         run_id, clock, mode, value)
    silver.bronze_to_silver(spark, lake.bronze_orders, lake.bronze_products, lake.curated, lake.rejected, run_id)
    gold.silver_to_gold(spark, lake.curated, lake.daily_product_sales, lake.category_sales, rebuild=True)
