"""Description of a dimension: key, tracked columns and comparison rules."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimvault.functions.amounts import price_equal
from dimvault.functions.text import text_equal

NEW = "_new_"


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and compared.

    ``attrs`` are the tracked columns, in table order. Columns listed in
    ``price_cols`` compare as prices under ``price_mode``; the others as text
    under ``text_mode``. ``close`` is the end date given to a closed Type 2
    version: ``previous_day`` (the day before the load) or ``same_day``.
    """

    key: str
    attrs: tuple[str, ...]
    sk: str | None = None
    text_mode: str = "default"
    price_cols: tuple[str, ...] = field(default=())
    price_mode: str = "zero"
    close: str = "previous_day"

    def column_equal(self, attr: str, a: Column, b: Column) -> Column:
        if attr in self.price_cols:
            return price_equal(a, b, self.price_mode)
        return text_equal(a, b, self.text_mode)

    def rows_equal(self, left: dict[str, Column], right: dict[str, Column]) -> Column:
        """True when every tracked column is equal; never NULL."""
        cond = F.lit(True)
        for a in self.attrs:
            cond = cond & self.column_equal(a, left[a], right[a])
        return cond

    def equal_to_staged(self) -> Column:
        """Equality of a dimension row's columns with the joined ``_new_`` staged columns."""
        return self.rows_equal({a: F.col(a) for a in self.attrs}, {a: F.col(NEW + a) for a in self.attrs})

    def staged_columns(self) -> list[Column]:
        return [F.col(a).alias(NEW + a) for a in self.attrs]


# The dimensions of the warehouse.
CUSTOMER_SCD2 = DimensionSpec("customer_id", ("full_name", "city", "email"), sk="customer_sk")
RETAIL_CUSTOMER = DimensionSpec("customer_id", ("full_name", "city", "email"), sk="customer_sk", close="same_day")
PRODUCT_SCD2 = DimensionSpec("product_id", ("product_name", "category", "brand", "price"), sk="product_sk",
                             price_cols=("price",), price_mode="exact")
PRODUCT_SCD1 = DimensionSpec("product_id", ("product_name", "category", "price", "supplier"), sk="product_sk",
                             price_cols=("price",), price_mode="zero")
RETAIL_PRODUCT = DimensionSpec("product_id", ("product_name", "category", "price"), price_cols=("price",))
RETAIL_STORE = DimensionSpec("store_id", ("store_name", "city"), sk="store_sk", close="same_day")
CUSTOMER_SCD1 = DimensionSpec("customer_id", ("full_name", "city", "email"))
