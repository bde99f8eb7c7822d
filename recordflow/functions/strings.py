"""String functions used by record mappings, all as Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else (no blanks, no decimal point).
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_delimited(c, delimiter: str = ",") -> Column:
    """Split text at every occurrence of a literal delimiter, dropping trailing empty fields.

    This is the classic one-argument ``String.split`` behaviour: ``'a,,b,,'`` gives
    ``['a', '', 'b']``, a non-empty text of only delimiters gives ``[]`` and an empty text gives
    ``['']``. Leading and inner empty fields stay; nothing is trimmed. Null gives null.
    """
    text = _c(c)
    d = re.escape(delimiter)
    trimmed = F.regexp_replace(text, f"(?:{d})+\\z", "")
    parts = F.split(trimmed, d, -1)
    return F.when(text.isNull(), F.lit(None)).when(
        (F.length(text) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")
    ).otherwise(parts)


def equals_ignore_case(c, value) -> Column:
    """True when the lower-cased column equals the lower-cased value; null stays null."""
    other = F.lit(value) if isinstance(value, str) else value
    return F.lower(_c(c)) == F.lower(other)


def concat_values(*parts, sep: str | None = None) -> Column:
    """Concatenate strings and numbers as text; null when any part is null.

    With ``sep`` the parts are joined by it, e.g. season and episode as ``'1-4'``.
    """
    cols = [_c(p).cast("string") for p in parts]
    if sep is not None:
        joined = []
        for i, p in enumerate(cols):
            if i:
                joined.append(F.lit(sep))
            joined.append(p)
        cols = joined
    return F.concat(*cols)


def is_int64_text(c) -> Column:
    """True when the text is an optional sign and digits that fit a signed 64-bit integer."""
    text = _c(c)
    return text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def is_int32_text(c) -> Column:
    """True when the text is an optional sign and digits that fit a signed 32-bit integer."""
    text = _c(c)
    return text.rlike(_INTEGER_TEXT) & text.try_cast("int").isNotNull()


def parse_int(c, strict: bool = False, bits: int = 32) -> Column:
    """Parse a strict integer from text: an optional sign and digits, within ``bits`` bits.

    Anything else (``' 1'``, ``'1.0'``, ``'two'``, an overflow) gives null, or fails the job when
    ``strict`` is true. Null input stays null.
    """
    text = _c(c).cast("string")
    target = "int" if bits == 32 else "bigint"
    ok = is_int32_text(text) if bits == 32 else is_int64_text(text)
    parsed = F.when(ok, text.try_cast(target))
    if strict:
        return F.when(text.isNull(), F.lit(None).cast(target)).when(ok, parsed).otherwise(
            F.raise_error(F.concat(F.lit("not an integer: "), text)).cast(target)
        )
    return parsed


def join_delimited(values, sep: str = ",", quote_char: str | None = None, null_text: str = "") -> Column:
    """Join an array of values with a delimiter, optionally wrapping each in quotes.

    Quoting doubles any quote character inside a value, as CSV does.
    """
    arr = _c(values)
    if quote_char is None:
        return F.array_join(F.transform(arr, lambda v: v.cast("string")), sep, null_text)
    q = quote_char
    return F.array_join(
        F.transform(
            arr,
            lambda v: F.concat(
                F.lit(q), F.replace(F.coalesce(v.cast("string"), F.lit(null_text)), F.lit(q), F.lit(q + q)), F.lit(q)
            ),
        ),
        sep,
    )


def words(c) -> Column:
    """The maximal runs of non-white-space characters of a text, in order, as written."""
    text = _c(c)
    return F.filter(F.split(text, r"\s+", -1), lambda w: F.length(w) > 0)


def normalize_key(c) -> Column:
    """Outer white space removed, then lower-cased: the comparison key for hand-typed labels."""
    return F.lower(F.regexp_replace(_c(c), r"^\s+|\s+\z", ""))


def trim_white_space(c) -> Column:
    """Text without outer white space, by Unicode's definition: no-break and ideographic spaces,
    line separators and carriage returns count, a byte-order mark does not."""
    return F.regexp_replace(_c(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
