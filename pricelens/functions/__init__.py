"""Column expressions and name rules shared by the operators."""

from pricelens.functions.columns import (
    PERCENTILE_NAMES,
    PERCENTILE_PROBS,
    col_ref,
    concat_keys,
    finite_or_null,
    ieee_divide,
    nan_to_null,
    null_safe_join_condition,
    percent_label,
    round_half_even_2,
    strict_sum,
)

__all__ = [
    "PERCENTILE_NAMES", "PERCENTILE_PROBS", "col_ref", "concat_keys", "finite_or_null",
    "ieee_divide", "nan_to_null", "null_safe_join_condition", "percent_label",
    "round_half_even_2", "strict_sum",
    
]
