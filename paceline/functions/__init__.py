"""Column expressions shared by the reports."""

from paceline.functions.days import academic_year, enrollment_start, parse_day
from paceline.functions.marks import best_of, is_field_event, is_valid_status, result_outcome, wind_text
from paceline.functions.numbers import best_rep_time

__all__ = [
    "academic_year", "best_of", "best_rep_time",
    "enrollment_start", "is_field_event", "is_valid_status", "parse_day",
    "result_outcome", "wind_text",
    
]
