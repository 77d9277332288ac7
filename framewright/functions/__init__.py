"""Native column-expression helpers."""

from framewright.functions.columns import (
    as_double,
    col,
    level_name,
    months_to_years,
    numeric_columns,
    parse_number,
    require_columns,
    row_hash,
    safe_divide,
    truncate_to_long,
    unit_uniform,
)
from framewright.functions.normal import norm_ppf, with_norm_ppf

__all__ = [
    "as_double",
    "col",
    "level_name",
    "months_to_years",
    "norm_ppf",
    "with_norm_ppf",
    "numeric_columns",
    "parse_number",
    "require_columns",
    "row_hash",
    "safe_divide",
    "truncate_to_long",
    "unit_uniform",
]
