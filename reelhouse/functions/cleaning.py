"""Column expressions that clean raw catalogue text.

All of these are native Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Each takes and returns a Column and
keeps NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.sources import specs

# The dumps mark a missing value with a backslash followed by N.
NULL_MARKER = "\\N"

# An integer: optional minus sign, then ASCII digits. Range is checked by the cast.
INT_PATTERN = r"^-?[0-9]+$"
# A decimal numeral: optional minus sign, digits with at most one point.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Opening and closing brackets of a character list, as in ["A","B"].
CHARACTER_LIST_ENDS = r'\["|"\]'
# Separator between two names inside a character list.
CHARACTER_SEPARATOR = '","'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_to_null(c, markers=(NULL_MARKER, "")) -> Column:
    """The field, or NULL when it is the NULL marker or empty."""
    c = _col(c)
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c)


def lenient_int(c) -> Column:
    """Integer text as int; anything else, or out of 32-bit range, is NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def lenient_bigint(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def lenient_decimal(c) -> Column:
    """Decimal numeral as double; a decimal comma such as 7,4 is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def flag_to_boolean(c) -> Column:
    """'1' is true, '0' is false, anything else is NULL."""
    c = _col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def split_list(c, sep: str = ",") -> Column:
    """Delimited text to an array, keeping empty items; NULL stays NULL."""
    return F.split(_col(c), _regex_literal(sep))


def tokenize_list(c, sep: str = ",") -> Column:
    """Delimited text to an array without empty items."""
    return F.array_remove(split_list(c, sep), "")


def empty_array_to_null(c) -> Column:
    c = _col(c)
    return F.when(F.array_size(c) > 0, c)


def array_length(c, null_size: int | None = None) -> Column:
    """Number of elements, repeats included; NULL for a NULL array unless
    null_size says otherwise."""
    size = F.array_size(_col(c))
    return size if null_size is None else F.coalesce(size, F.lit(null_size))


def characters_unwrapped(c) -> Column:
    """["A","B"] to [A, B]: delete each [" and "], then split on ",".
    Escapes stay undecoded and [] becomes the one item '[]'."""
    return F.split(F.regexp_replace(_col(c), CHARACTER_LIST_ENDS, ""), CHARACTER_SEPARATOR)


def characters_tokenized(c) -> Column:
    """Pipe variant: "," becomes |, the list ends are deleted, the text is
    split on | and empty items dropped, so a | inside a name splits it."""
    piped = F.regexp_replace(_col(c), CHARACTER_SEPARATOR, "|")
    return F.array_remove(F.split(F.regexp_replace(piped, CHARACTER_LIST_ENDS, ""), r"\|"), "")


def characters_stripped(c) -> Column:
    """Strip variant: delete every [ and ], split on ",", then delete every
    double quote from each item."""
    items = F.split(F.regexp_replace(_col(c), r"\[|\]", ""), CHARACTER_SEPARATOR)
    return F.transform(items, lambda x: F.regexp_replace(x, '"', ""))


def typed(kind: str, c) -> Column:
    """Clean expression for one raw field of the given kind (see specs)."""
    v = marker_to_null(c)
    if kind == specs.TEXT:
        return v
    if kind == specs.INT:
        return lenient_int(v)
    if kind == specs.DECIMAL:
        return lenient_decimal(v)
    if kind == specs.FLAG:
        return flag_to_boolean(v)
    if kind == specs.LIST:
        return split_list(v)
    if kind == specs.CHARACTERS:
        return characters_unwrapped(v)
    raise ValueError(f"unknown field kind {kind!r}")


def is_bad_value(kind: str, c) -> Column:
    """True when a present field (neither the marker nor empty) is turned into
    NULL by its typed cleaning; false otherwise."""
    c = _col(c)
    present = c.isNotNull() & ~c.isin(NULL_MARKER, "")
    if kind in (specs.INT, specs.DECIMAL, specs.FLAG):
        return present & typed(kind, c).isNull()
    return F.lit(False)


# Types that inference tries in this order, each with a bit of its own.
INFERRED_TYPES = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}


def type_evidence(c) -> Column:
    """Aggregate over a raw column: the bits of the types that all its values
    read as. The NULL marker and empty fields do not count; a column without
    other values gives NULL."""
    v = marker_to_null(c)
    number = F.when(~v.rlike(DECIMAL_PATTERN), 0).when(~v.rlike(INT_PATTERN), 4).when(
        v.try_cast("int").isNotNull(), 1 | 2 | 4).when(v.try_cast("bigint").isNotNull(), 2 | 4).otherwise(4)
    return F.bit_and(F.when(F.lower(v).isin("true", "false"), 8).when(v.isNotNull(), number))


def inferred_type(evidence: Column) -> Column:
    """The first of the inferred types that ``evidence`` holds, else string."""
    return F.coalesce(*[F.when(evidence.bitwiseAND(bit) != 0, name) for name, bit in INFERRED_TYPES.items()], F.lit("string"))


def is_header_row(spec: specs.TableSpec) -> Column:
    """A repeated header line: its first field equals its own column name."""
    return F.col(spec.first.raw).eqNullSafe(F.lit(spec.first.raw))


def _regex_literal(text: str) -> str:
    special = set(r".^$*+?()[]{}|\/")
    return "".join("\\" + ch if ch in special else ch for ch in text)
