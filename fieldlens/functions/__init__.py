"""Column expressions shared by the operators."""

from fieldlens.functions.mathx import (
    grid_quantile,
    half_up_percent,
    iso_dow,
    log_gamma,
    log_sigmoid,
    probit,
    quantile_grid,
    sigmoid,
    softplus,
    type7_quantile,
)
from fieldlens.functions.parse import (
    finite_or_null,
    lenient_date,
    lenient_double,
    lenient_int,
    utc_date,
)
from fieldlens.functions.text import (
    first_matching_rule,
    pad_code,
    person_key,
    squish,
    strip_url_prefix,
    title_key,
    whole_word_pattern,
)

__all__ = [
    "finite_or_null", "first_matching_rule", "grid_quantile", "half_up_percent", "iso_dow",
    "lenient_date", "lenient_double", "lenient_int", "log_gamma", "log_sigmoid", "pad_code", "person_key",
    "probit", "quantile_grid", "sigmoid", "softplus", "squish", "strip_url_prefix", "title_key",
    "type7_quantile", "utc_date", "whole_word_pattern",
]
