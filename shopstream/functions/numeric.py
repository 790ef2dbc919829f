"""Numeric helpers: signed quantities, amounts and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_quantity(quantity: Column, movement_type: Column) -> Column:
    """+quantity for type ``ADD`` in any ASCII case, -quantity for any other type."""
    q = quantity.cast("long")
    return F.when(F.upper(movement_type) == "ADD", q).otherwise(-q)


def amount(price: Column, quantity: Column) -> Column:
    """price * quantity as an exact 64-bit product (no 32-bit wrap)."""
    return price.cast("long") * quantity.cast("long")


def round_half_up_1(x: Column) -> Column:
    """One decimal, halves towards positive infinity: floor(x * 10 + 0.5) / 10."""
    return F.floor(x.cast("double") * 10.0 + 0.5) / 10.0


def is_large(quantity: Column, threshold: int = 200) -> Column:
    return quantity > threshold


def is_cheap(price: Column, threshold: int = 100) -> Column:
    return price < threshold
