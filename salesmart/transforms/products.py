"""Build the product dimension from a catalog nested by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import floor_div
from salesmart.operators.ordering import running_total

_CATEGORIES_PER_BUCKET = 100_000


def build_dim_product(catalog: DataFrame) -> DataFrame:
    """Build one product per catalog entry, keyed from 1 by `category_no`, then by array position.

    Each key is the entry's position plus the sizes of all earlier arrays, which avoids sorting the
    products.
    """
    product_count = F.array_size("subcategories")
    categories = running_total(
        catalog.where(product_count > 0),
        product_count,
        order_by=["category_no"],
        bucket=floor_div("category_no", _CATEGORIES_PER_BUCKET),
        name="last_key",
    )
    entries = categories.select(
        "category",
        (F.col("last_key") - product_count + 1).alias("first_key"),
        F.posexplode("subcategories").alias("position", "entry"),
    )
    return entries.select(
        (F.col("first_key") + F.col("position")).alias("product_key"),
        F.concat("category", F.lit(" - "), "entry.subcategory").alias("product_name"),
        "category",
        "entry.subcategory",
        "entry.unit_list_price",
    )
