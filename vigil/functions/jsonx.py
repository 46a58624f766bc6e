"""Schemaless JSON columns read JVM-side.

JSON objects are parsed once into ``map<string,string>``: strings unquoted, numbers
and booleans as written, nested values as JSON text and JSON null as a NULL value under
a present key. Text that is not a JSON object parses to NULL. A repeated key keeps
its last occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())

# Keys searched, in this order, for the class of a prediction or outcome object.
CLASS_KEYS = ("class", "label", "prediction", "outcome", "result")

# A decimal number written in full, with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A Unicode noncharacter, which text for interchange doesn't hold.
_MARK = "\ufdd0"
# Numbers that the JSON reader may write anew: with a last zero, an exponent, or very
# many or few digits.
_REWRITTEN_NUMBER = r"[.][0-9]*0(?![0-9])|[0-9][eE]|[0-9.]{8}|[.]00"
# Values that are surely as in the text: short whole numbers, and what is no number, array or object.
_AS_WRITTEN = r"^-?[1-9][0-9]{0,6}$|^[^-0-9\[{]|^$"
# The next number of a JSON text outside its strings, with all that comes before it.
_NEXT_NUMBER = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)
_MARKED_NUMBER = f'"?{_MARK}([0-9.eE+-]++){_MARK}"?'
# The text is read as the first of two values, so the second is only there if the text
# is one value and nothing more.
_VALUE, _END = f"{_MARK}value", f"{_MARK}end"

# Plain objects have no nested values, and no escapes in their strings. So a quoted name before a
# colon is always a key there, and a pattern finds its value, as written, without a parser.
_GAP = r"[ \t\r\n]*+"
# Control characters are named one by one: matching is several times slower with a range of them.
_LETTER = r'[^"\\' + "".join(rf"\x{code:02X}" for code in range(32)) + "]"
_STRING = f'"{_LETTER}*+"'
_NUMBER = r"(?:-?+(?:0|[1-9][0-9]{0,99}+)[.][0-9]{1,99}+|-?+[1-9][0-9]{0,99}+|0)"
_SIMPLE = f"(?:{_STRING}|{_NUMBER}|true|false|null){_GAP}"
_ENTRY = rf'{_GAP}"{_LETTER}{{0,999}}+"{_GAP}:{_GAP}{_SIMPLE}'
_PLAIN = rf"(?s)\A(?={_GAP}\{{{_ENTRY}(?:,{_ENTRY})*+\}}{_GAP}\z)"
# The value after a colon: a string with its first quote only, or another value as it is.
_FOUND = rf'{_GAP}("[^"]*+|[^ \t\r\n,}}]++)'
# The last value of the first of CLASS_KEYS that is there, or else the value of the only key.
_CLASS_KEY = "|".join(f'.*"{key}"{_GAP}:' for key in CLASS_KEYS)
_PLAIN_CLASS = rf"{_PLAIN}(?>{_CLASS_KEY}|{_GAP}\{{{_GAP}{_STRING}{_GAP}:(?={_GAP}{_SIMPLE}\}})){_FOUND}"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` found once for each row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def read_object(text: Column | str, value_type: str | T.DataType) -> Column:
    """A text that is one JSON object and nothing more, read as a map or struct type; NULL for others."""
    kind = value_type if isinstance(value_type, str) else value_type.simpleString()
    wrapped = F.concat(F.lit(f'{{"{_VALUE}":'), _as_col(text), F.lit(f',"{_END}":1}}'))
    read = F.from_json(wrapped, f"struct<`{_VALUE}`: {kind}, `{_END}`: int>", {"allowSingleQuotes": "false"})
    return once(read, lambda r: F.when(r[_END] == 1, r[_VALUE]))


def _rewritten(text: Column | str) -> Column:
    return _as_col(text).rlike(_REWRITTEN_NUMBER)


def dedup_last(m: Column) -> Column:
    """Drop earlier occurrences of repeated keys, keeping the last one."""
    n = F.size(m)
    last_only = once(
        F.map_entries(m),
        lambda entries: F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(n, F.lit(1))), lambda x: x["key"] == e["key"])),
    )
    keys = F.map_keys(m)
    return F.when(F.size(F.array_distinct(keys)) == n, m).otherwise(F.map_from_entries(last_only))


def parse_object(text: Column | str) -> Column:
    """JSON object text to a map with unique keys (last occurrence wins).

    The JSON reader would rewrite some numbers (1.50 as 1.5). In texts with such numbers
    they are read as marked strings, in nested values too, and the marks are taken away
    afterwards.
    """
    whole = _as_col(text)
    marked = F.regexp_replace(whole, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"')

    def unmarked(m: Column) -> Column:
        return F.transform_values(
            dedup_last(m), lambda _, value: F.when(value.contains(_MARK), F.regexp_replace(value, _MARKED_NUMBER, "$1")).otherwise(value)
        )

    return F.when(_rewritten(whole), once(read_object(marked, STRING_MAP), unmarked)).otherwise(
        once(read_object(whole, STRING_MAP), dedup_last)
    )


def _plain_value(found: Column) -> Column:
    """The value of a match of ``_FOUND``; NULL for JSON null and where there was no match."""
    return F.when(found.startswith('"'), F.substr(found, F.lit(2))).when(~found.isin("", "null"), found)


def parse_some(text: Column | str, names: tuple[str, ...]) -> Column:
    """``parse_object`` for the named keys only: a map of all of them, with NULL for absent ones.

    The other values are skipped. Plain objects aren't parsed: patterns find their values. Where
    a named value of another object may be a number that the JSON reader wrote anew, the whole
    object is parsed.
    """
    keys = F.array(*[F.lit(name) for name in names])
    found = [F.regexp_extract(_as_col(text), rf'(?s)\A.*"\Q{name}\E"{_GAP}:{_FOUND}', 1) for name in names]

    def some(r: Column) -> Column:
        values = F.array(*[r[name] for name in names])
        whole = F.map_filter(parse_object(text), lambda name, _: name.isin(*names))
        return F.when(F.exists(values, lambda v: ~v.rlike(_AS_WRITTEN)), whole).when(
            r.isNotNull(), F.map_from_arrays(keys, values)
        )

    parsed = once(read_object(text, "struct<" + ", ".join(f"`{name}`: string" for name in names) + ">"), some)
    return F.when(_as_col(text).rlike(_PLAIN), F.map_from_arrays(keys, F.transform(F.array(*found), _plain_value))).otherwise(parsed)


def map_get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _class(m: Column) -> Column:
    expr = None
    for key in CLASS_KEYS:
        value = F.coalesce(map_get(m, key), F.lit("none"))
        cond = F.map_contains_key(m, F.lit(key))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    only = F.coalesce(F.element_at(F.map_values(m), 1), F.lit("none"))
    expr = expr.when(F.size(m) == 1, only)
    return F.lower(expr)


def class_of(m: Column) -> Column:
    """Class of a parsed prediction or outcome object, lower-cased.

    The value of the first present key among CLASS_KEYS; else the only value of a
    one-key object; else NULL. JSON null renders as 'none'.
    """
    return once(m, _class)


def class_in(text: Column | str) -> Column:
    """``class_of(parse_object(text))``, found without parsing in plain objects."""

    def read(found: Column) -> Column:
        return F.when(found != "", F.lower(F.coalesce(_plain_value(found), F.lit("none")))).otherwise(class_of(parse_object(text)))

    return once(F.regexp_extract(_as_col(text), _PLAIN_CLASS, 1), read)


def number_of(text: Column) -> Column:
    """Text as a double when it is a fully written decimal number, else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object."""
    return read_object(text, STRING_MAP).isNotNull()


def parses(text: Column | str) -> Column:
    """Whether ``parse_object`` gives a map, found without making it for texts that are plainly objects."""
    return is_object(text) | parse_object(text).isNotNull()


def string_at(text: Column | str, m: Column, key: str) -> Column:
    """Value of a key of a parsed object if it is a JSON string, else NULL.

    A number, boolean, array or object may look like a string in ``m``, so only such
    values are looked up in the text again.
    """
    value = map_get(m, key)
    found = F.try_variant_get(F.try_parse_json(_as_col(text)), f"$.{key}", "variant")
    return F.when(~value.rlike(r"^(-?[0-9]|true$|false$|\[|\{)") | (F.schema_of_variant(found) == "STRING"), value)
