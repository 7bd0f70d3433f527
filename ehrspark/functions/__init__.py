"""Column expressions shared by every operator: text, clock times, identity."""
from ehrspark.functions.text import (concat_text, default_if_null, format_date, is_blank,
                                     labelled_clause, like_pattern, not_blank, to_text,
                                     wildcard_contains, wildcard_match)

__all__ = [
    
    "concat_text", "default_if_null", "format_date", "is_blank", "labelled_clause",
    "like_pattern", "not_blank", "to_text", "wildcard_contains", "wildcard_match",
]
