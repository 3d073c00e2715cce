"""Inventory operators on hand-written rows and brute-force checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from salesmart import schemas

T = dt.datetime(2025, 6, 1)


def item(i, name, cat, sku, stock, level, price="10.00", status="Active", modified=T):
    return (i, name, cat, sku, stock, level, Decimal(price), "Acme", "Warehouse A", None, None,
            "creator", T, "editor", modified, status)


@pytest.fixture()
def items(spark):
    return spark.createDataFrame([
        item(1, "Standing Desk", "Furniture", "SKU-0001", 5, 10),    # exactly half: Red
        item(2, "Desk Lamp", "Lighting", "SKU-0002", 10, 10),        # at the level: Orange
        item(3, "Chair", "Furniture", "SKU-0007", 11, 10),           # above: Green
        item(4, "Pen", None, "SKU-0004", -2, 10),                    # negative stock: Red
        item(5, "Notebook", "Office", "SKU-0005", 6, 11),            # 12 > 11: Orange
    ], schemas.INVENTORY)


def test_sku_format_past_four_digits(spark):
    df = spark.createDataFrame([(9999,), (10000,)], "n bigint")
    from pyspark.sql import functions as F
    assert [r.s for r in df.select(F.format_string("SKU-%04d", "n").alias("s")).collect()] == \
        ["SKU-9999", "SKU-10000"]
