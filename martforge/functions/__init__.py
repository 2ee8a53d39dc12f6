"""Column expressions shared by the jobs: date rule, number checks, CSV text, draws."""

from martforge.functions.dates import DATE_TEXT_PATTERN, is_bad_date_text, parse_date_text
from martforge.functions.draws import uniform_draw

__all__ = [
    "DATE_TEXT_PATTERN",
    "parse_date_text",
    "is_bad_date_text",
    "uniform_draw",
]
