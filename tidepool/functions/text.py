"""String expressions shared by the cleaning, web and text operators."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: tabs, line breaks, no-break and
# other wide spaces.  (?U) makes \s follow the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A character reference: decimal, hexadecimal or by name.
_REFERENCE = "&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,7});"
# Code points of the standard names, as "name:number" entries.
_NAMED = ",".join(f"{name}:{point}" for name, point in [*name2codepoint.items(), ("apos", 39)])


def ustrip(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def lower_strip(col: Column | str) -> Column:
    return ustrip(F.lower(F.col(col) if isinstance(col, str) else col))


def _referenced(reference: Column) -> Column:
    """The character that a reference stands for; a reference to no
    character stays as it is written."""
    point = F.coalesce(
        F.when(reference.rlike("^#[xX]"), F.conv(F.substring(reference, 3, 6), 16, 10))
        .when(reference.startswith("#"), F.substring(reference, 2, 7))
        .otherwise(F.try_element_at(F.str_to_map(F.lit(_NAMED), F.lit(","), F.lit(":")), reference)),
        F.lit("0"),
    ).cast("int")
    is_character = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32")
    return F.when(is_character, character).otherwise(F.concat(F.lit("&"), reference, F.lit(";")))


def decode_entities(col: Column) -> Column:
    """Decode character references once, so that ``&amp;nbsp;`` becomes the
    literal text ``&nbsp;``."""
    between = F.split(col, _REFERENCE, -1)
    characters = F.transform(F.regexp_extract_all(col, F.lit(_REFERENCE), 1), _referenced)
    pieces = F.zip_with(between, characters, lambda text, char: F.concat(text, F.coalesce(char, F.lit(""))))
    return F.when(col.contains("&"), F.array_join(pieces, "")).otherwise(col)


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, r"(?s)<[^>]*>", "")


def html_text(col: Column) -> Column:
    """Text content of an HTML fragment: tags removed, entities decoded."""
    # As the one element of an array, the stripped text is computed only once.
    return F.get(F.transform(F.array(strip_tags(col)), decode_entities), F.lit(0))


def without_inert_markup(html: Column) -> Column:
    """Remove scripts, styles and comments, whose content may look like
    markup (a table inside a script string must not be parsed).  Whichever
    opens first ends first, so a script may hold ``<!--``."""
    inert = r"(?is)<!--.*?-->|<(script|style)\b[^>]*>.*?</\1\s*>"
    return F.regexp_replace(html, inert, "")


def characters(col: Column) -> Column:
    """Array of the Unicode characters of a string (empty for '')."""
    return F.regexp_extract_all(col, F.lit(r"(?s)."), 0)


def stable_unit(seed: int | str, key: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key`` alone.

    The first 8 hex digits of MD5 of 'seed:key', so the value does not
    depend on partitioning or row order and reruns agree.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
