"""Shop business rules for product codes, cancellations and spend bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product ids for fees, adjustments and tests. Their order determines their cluster ids.
SERVICE_CODES = (
    "ADJUST",
    "ADJUST2",
    "BANK CHARGES",
    "C2",
    "CRUK",
    "D",
    "DOT",
    "M",
    "PADS",
    "POST",
    "SP1002",
    "TEST001",
    "TEST002",
)

# Spend bands and their exclusive upper bounds. The spellings matter because bands are encoded alphabetically.
SPEND_BANDS = {
    "minus": 0,
    "very low": 20,
    "low": 40,
    "middle-low": 70,
    "middle": 100,
    "middle-high": 150,
    "almost": 200,
    "high": 250,
    "higgh": 270,
    "hiigh": 300,
    "veeery high": 325,
    "very high": 350,
    "very hiigh": 500,
    "super high": 1000,
}
TOP_SPEND_BAND = "epic high"
SPEND_BAND_EDGES = tuple(SPEND_BANDS.values())

BASE_PRODUCT_LENGTH = 5


def base_product_id(product_id: Column, codes: Sequence[str] = SERVICE_CODES) -> Column:
    """Strip the variant suffix from a product id. Service codes are returned unchanged."""
    return F.when(product_id.isin(*codes), product_id).otherwise(
        F.substring(product_id, 1, BASE_PRODUCT_LENGTH)
    )


def is_cancellation(order_id: Column) -> Column:
    """Check whether an order is a cancellation, indicated by an id starting with an uppercase C."""
    return order_id.startswith("C")


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of edges less than or equal to the value."""
    return sum(((value >= edge).cast("int") for edge in edges), F.lit(0))


def spend_band(spend: Column) -> Column:
    """Return the name of the first band whose upper bound exceeds the spend."""
    return F.get(
        F.lit([*SPEND_BANDS, TOP_SPEND_BAND]), bucketize(spend, SPEND_BAND_EDGES)
    )
