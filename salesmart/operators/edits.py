"""Edit forms of the stock app, applied to the inventory list as a table of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import is_blank
from salesmart.operators.dedupe import keep_first

CATEGORIES = ("Electronics", "Furniture", "Office Supplies", "Clothing", "Food & Beverage")
FORM_FIELDS = ["product_name", "category", "quantity_in_stock", "reorder_level", "unit_price", "supplier", "location", "notes"]
STAMPS = {"modified_by": "submitted_by", "modified_date": "submitted_at"}
UPDATED = ("item_id bigint, product_name string, category string, sku string, quantity_in_stock int, reorder_level int, "
           "unit_price decimal(10,2), supplier string, location string, notes string, created_by string, "
           "created_date timestamp, modified_by string, modified_date timestamp")


def form_problems() -> Column:
    """What is wrong with a form, as an array; empty for a valid one."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} is required")) for c in ("quantity_in_stock", "reorder_level", "unit_price")]
    category = F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False))
    return F.array_compact(F.array(F.when(is_blank("product_name"), F.lit("product_name is required")),
                                   F.when(~category, F.lit("category is not an allowed choice")), *missing))


def edit_forms(edits: DataFrame) -> DataFrame:
    """The forms that edit an item, with their ``problems``."""
    return edits.where(F.lower(F.trim("action")) == "edit").withColumn("problems", form_problems())


def update_products(inventory: DataFrame, edits: DataFrame) -> DataFrame:
    """Each item with the fields of its latest valid edit form and that form's modifier stamps.

    A form's empty fields empty the item's. Items without a valid form, and the item's id, SKU,
    creator and other columns, stay as they are, so that the same forms can be applied again.
    """
    valid = edit_forms(edits).where(F.size("problems") == 0)
    latest = keep_first(valid, ["item_id"], [F.col("submitted_at").desc(), F.col("edit_id").desc()])
    taken = {c: c for c in FORM_FIELDS} | STAMPS
    form = latest.select("item_id", F.struct(*[F.col(source).alias(c) for c, source in taken.items()]).alias("_form"))
    edited = F.col("_form").isNotNull()
    return inventory.join(form, "item_id", "left").withColumns(
        {c: F.when(edited, F.col(f"_form.{c}")).otherwise(F.col(c)) for c in taken}).select(*inventory.columns)


def refused_forms(inventory: DataFrame, edits: DataFrame) -> DataFrame:
    """``edit_id, item_id, submitted_by, submitted_at, problems`` of edit forms that can't be applied."""
    known = inventory.select("item_id").distinct().withColumn("_known", F.lit(True))
    unknown = F.when(F.col("_known").isNull(), F.array(F.lit("item is not in the list"))).otherwise(F.array().cast("array<string>"))
    return (edit_forms(edits).join(known, "item_id", "left").withColumn("problems", F.concat("problems", unknown))
            .where(F.size("problems") > 0).select("edit_id", "item_id", "submitted_by", "submitted_at", "problems"))


# Reference SQL (DuckDB dialect) for the updated list.
UPDATE_PRODUCTS_SQL = """
WITH forms AS (
  SELECT * FROM product_edits
  WHERE lower(trim(action)) = 'edit' AND coalesce(trim(product_name), '') <> '' AND quantity_in_stock IS NOT NULL
    AND category IN ('Electronics', 'Furniture', 'Office Supplies', 'Clothing', 'Food & Beverage')
    AND reorder_level IS NOT NULL AND unit_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY submitted_at DESC, edit_id DESC) = 1)
SELECT i.item_id,
""" + ",\n".join(f"       CASE WHEN f.edit_id IS NULL THEN i.{c} ELSE f.{s} END AS {c}" for c, s in (
    [(c, c) for c in FORM_FIELDS] + list(STAMPS.items()))) + """,
       i.sku, i.created_by, i.created_date
FROM inventory i LEFT JOIN forms f USING (item_id)"""
UPDATE_PRODUCTS_SQL = f"SELECT {', '.join(c.split()[0] for c in UPDATED.split(', '))} FROM ({UPDATE_PRODUCTS_SQL})"
