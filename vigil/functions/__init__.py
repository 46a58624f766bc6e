"""Column expressions shared by the operators."""
from vigil.functions.jsonx import class_of, number_of, parse_object
from vigil.functions.numeric import count_if, r4, rnd, safe_div

__all__ = [
    "class_of",
    "count_if",
    "number_of",
    "parse_object",
    "r4",
    "rnd",
    "safe_div",
]
