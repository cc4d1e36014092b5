"""Column expressions: quantity parsing, exact revenue, calendar fields."""

from strata.functions.expressions import (
    PRICE_DECIMAL,
    calendar_year,
    exact_price,
    line_revenue,
    line_revenue_exact,
    month_name,
    month_number,
    order_month,
    parse_iso_date,
    parse_padded_int,
    parse_quantity,
    parse_strict_int,
    quantity_text,
    revenue_sum,
    strip_blanks,
)

__all__ = [
    "PRICE_DECIMAL",
    "calendar_year",
    "exact_price",
    "line_revenue",
    "line_revenue_exact",
    "month_name",
    "month_number",
    "order_month",
    "parse_iso_date",
    "parse_padded_int",
    "parse_quantity",
    "parse_strict_int",
    "quantity_text",
    "revenue_sum",
    "strip_blanks",
]
