"""Declared schemas of the raw feeds and of the silver star.

Raw star feeds land as text: every value is a string and types are applied in
the silver step. Operational lists arrive typed.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SALES = (
    "order_id string, order_date string, ship_date string, customer_id string, "
    "product_id string, rep_id string, channel string, payment_method string, "
    "quantity string, unit_price string, discount_pct string, total_amount string, "
    "cost_amount string, profit string, source_file string, landed_at timestamp")
RAW_RETURNS = (
    "return_id string, original_order_id string, return_date string, product_id string, "
    "quantity string, reason string, refund_amount string")
RAW_CUSTOMERS = "customer_id string, customer_name string, segment string, region string, country string"
RAW_PRODUCTS = (
    "product_id string, product_name string, category string, sub_category string, "
    "unit_price string, unit_cost string")
RAW_REPS = "rep_id string, rep_name string, region string"
RAW_TARGETS = (
    "year string, month string, region string, category string, "
    "target_revenue string, target_orders string")

STAFF_DIRECTORY = (
    "email string, display_name string, manager_email string, director_email string, "
    "vp_email string, access_level string, regions array<string>")
INVENTORY = (
    "item_id bigint, product_name string, category string, sku string, quantity_in_stock int, "
    "reorder_level int, unit_price decimal(10,2), supplier string, location string, "
    "product_image binary, notes string, created_by string, created_date timestamp, "
    "modified_by string, modified_date timestamp, status string")
STOCK_MOVEMENTS = (
    "movement_id bigint, product_id bigint, movement_type string, quantity int, "
    "previous_stock int, new_stock int, reason string, "
    "performed_by struct<email: string, display_name: string>, movement_date timestamp")
PRODUCT_EDITS = (
    "edit_id bigint, action string, item_id bigint, product_name string, category string, "
    "quantity_in_stock int, reorder_level int, unit_price decimal(10,2), supplier string, "
    "location string, notes string, submitted_by string, submitted_at timestamp")
PURCHASE_ORDERS = (
    "po_number string, requester struct<email: string, display_name: string>, "
    "vendor_name string, total_amount decimal(15,2), description string, status string, "
    "approver_comments string, approval_date timestamp, created_at timestamp")
APPROVAL_RESPONSES = (
    "po_number string, approver string, outcome string, comments string, responded_at timestamp")
RUN_PAYLOADS = "poll_id bigint, polled_at timestamp, payload string"

RAW_TABLES = {
    "raw_sales": RAW_SALES,
    "raw_returns": RAW_RETURNS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_reps": RAW_REPS,
    "raw_targets": RAW_TARGETS,
    "staff_directory": STAFF_DIRECTORY,
    "inventory": INVENTORY,
    "stock_movements": STOCK_MOVEMENTS,
    "product_edits": PRODUCT_EDITS,
    "purchase_orders": PURCHASE_ORDERS,
    "approval_responses": APPROVAL_RESPONSES,
    "run_payloads": RUN_PAYLOADS,
}

# Silver star.
FACT_SALES = (
    "order_id string, order_date date, ship_date date, customer_id string, product_id string, "
    "rep_id string, channel string, payment_method string, quantity int, unit_price decimal(10,2), "
    "discount_pct decimal(5,2), total_amount decimal(15,2), cost_amount decimal(15,2), "
    "profit decimal(15,2), shipping_days int, net_amount decimal(15,2), has_discount boolean, "
    "discount_tier string, order_year int, order_month int")
DIM_CUSTOMERS = (
    "customer_id string, customer_name string, segment string, region string, country string, "
    "region_sort int")
DIM_PRODUCTS = (
    "product_id string, product_name string, category string, sub_category string, "
    "unit_price decimal(10,2), unit_cost decimal(10,2), profit_margin double, price_tier string")
DIM_SALES_REPS = "rep_id string, rep_name string, region string"
FACT_RETURNS = (
    "return_id string, original_order_id string, return_date date, product_id string, "
    "quantity int, reason string, refund_amount decimal(15,2), return_category string")
FACT_TARGETS = (
    "year int, month int, region string, category string, target_revenue decimal(15,2), "
    "target_orders int")
DIM_DATE = (
    "date_key int, full_date date, year int, quarter string, month int, month_name string, "
    "day_of_week string, is_weekend int, fiscal_year string, fiscal_quarter string")


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
