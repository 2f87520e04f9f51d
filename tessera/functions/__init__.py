"""Column expressions used by the jobs; all evaluate inside the JVM."""

from tessera.functions.text import (digits_to_int, field, label, strip_space,
                                    contains_token, lower_contains)
from tessera.functions.parsing import (parse_date, parse_time, parse_count,
                                       parse_price, coerce_timestamp, decade)
from tessera.functions.geometry import distance3, norm3

__all__ = [
    "digits_to_int", "field", "label", "strip_space", "contains_token", "lower_contains",
    "parse_date", "parse_time", "parse_count", "parse_price", "coerce_timestamp", "decade",
    "distance3", "norm3",
]
