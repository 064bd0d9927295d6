"""Text, code and key column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(c) if isinstance(c, str) else c


def name_key(*cols) -> Column:
    """Upper-cased concatenation with no separator; null when any part is null."""
    return F.upper(F.concat(*[as_column(c) for c in cols]))


def region_suffix(c) -> Column:
    """The subdivision part of an ISO region code: ``US-PA`` gives ``PA``."""
    return F.substring(as_column(c), 4, 5)


def split_field(c, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) part of delimited text; null when absent."""
    return F.get(F.split(as_column(c), sep), index)


def to_number(c, scale: int | None = None) -> Column:
    """Decimal text to a double; blank or malformed text gives null.

    With ``scale`` the exact decimal value of the text is rounded half away
    from zero to that many places before it becomes a double, so rounding does
    not depend on binary floating point.
    """
    text = F.trim(as_column(c).cast("string"))
    if scale is None:
        return text.try_cast("double")
    return F.round(text.try_cast("decimal(38,12)"), scale).cast("double")


def to_whole_number(c, type_name: str = "bigint") -> Column:
    """Integer text (or a whole double) to an integer type; anything else gives null."""
    return as_column(c).try_cast(type_name)


def signed_coordinate(c, positive: str = "NE") -> Column:
    """``32.95N`` to 32.95 and ``100.53W`` to -100.53.

    The last letter is the hemisphere; the value is negated unless that letter
    is one of ``positive``.
    """
    c = F.trim(as_column(c))
    magnitude = F.substring(c, F.lit(1), F.length(c) - F.lit(1))
    value = magnitude.try_cast("double")
    letter = F.upper(F.substring(c, -1, 1))
    return F.when(letter.isin(*positive), value).otherwise(-value)


def _map_literal(mapping: Mapping) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def recode(c, mapping: Mapping) -> Column:
    """Dictionary replace: values found in ``mapping`` are replaced, others pass through."""
    c = as_column(c)
    return F.coalesce(F.try_element_at(_map_literal(mapping), c), c)


def encode(c, mapping: Mapping) -> Column:
    """Dictionary lookup: values absent from ``mapping`` (and null) give null."""
    return F.try_element_at(_map_literal(mapping), as_column(c))


def encode_list(c, values, start: int = 1) -> Column:
    """Position of the value in ``values`` counted from ``start``; others give null."""
    return encode(c, {v: i for i, v in enumerate(values, start)})


def fill_null(c, default) -> Column:
    """Give null a default value."""
    return F.coalesce(as_column(c), F.lit(default))


def blank_to_null(c) -> Column:
    """Empty or all-white-space text becomes null."""
    c = as_column(c)
    return F.when(c.rlike(r"\S"), c)


def truncate_to_width(c, width: int) -> Column:
    """Cut text to at most ``width`` characters."""
    return F.substring(as_column(c), 1, width)


def round_coordinate(c, places: int = 2) -> Column:
    """Round a coordinate to ``places`` decimals, half away from zero."""
    return to_number(c, places)


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line ends)."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def unquote(c) -> Column:
    """Strip surrounding white space and one pair of single quotes, then white space."""
    c = F.regexp_replace(as_column(c), r"^\s+|\s+$", "")
    c = F.regexp_replace(c, r"^'(.*)'$", "$1")
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unescape_quotes(c) -> Column:
    """A doubled single quote stands for one quote."""
    return F.replace(as_column(c), F.lit("''"), F.lit("'"))


def hash_key(*cols, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``, null parts as ``''``."""
    parts = [F.coalesce(as_column(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def user_id(c) -> Column:
    """A text user id as an integer; ``''`` or any non-number gives null."""
    return as_column(c).try_cast("int")
