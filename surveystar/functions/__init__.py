"""Column-level building blocks (all native Spark expressions)."""

from surveystar.functions.lists import (
    item_trim,
    multiselect_count,
    multiselect_split,
    sentinel_to_int,
)
from surveystar.functions.pay import (
    amount_parse,
    cents,
    currency_code,
    is_finite,
    pay_null_guard,
    usd_divide_round,
)

__all__ = [
    "amount_parse", "cents", "currency_code", "is_finite", "item_trim", "multiselect_count",
    "multiselect_split", "pay_null_guard", "sentinel_to_int", "usd_divide_round",
]
