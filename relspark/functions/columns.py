"""Column expressions for the rental model's text, date, enum and set semantics.

Everything here builds native Spark expressions, so it runs inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Film ratings, in their declared order.
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
# Film special features, in their declared order.
SPECIAL_FEATURES = ["Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes"]
# Collation that compares text ignoring case and accents, like the tables' default collation.
CI_AI = "UNICODE_CI_AI"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first="first_name", last="last_name") -> Column:
    """First name, a space and last name as stored; NULL if either is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def sentence_case(c) -> Column:
    """First character upper-cased and the rest lower-cased: 'ANN MARIE' -> 'Ann marie'."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def collated(c, ci_ai: bool = True) -> Column:
    """Compare, group and sort ignoring case and accents, or bytewise."""
    return F.collate(col(c), CI_AI if ci_ai else "UTF8_BINARY")


def starts_with_ci(c, prefix: str) -> Column:
    """Prefix test ignoring case (the pattern ``prefix%`` of a case-insensitive LIKE)."""
    return F.startswith(F.lower(col(c)), F.lit(prefix.lower()))


def find_in_set(c, csv: str) -> Column:
    """1-based position of ``c`` (as decimal text) in a comma list; 0 if absent, NULL on NULL."""
    return F.find_in_set(col(c).cast("string"), F.lit(csv))


def field_position(c, values) -> Column:
    """1-based position of the first equal value; 0 if absent or NULL."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), col(c)).cast("int"), F.lit(0))


def enum_ordinal(c, members=RATINGS, ignore_case: bool = True) -> Column:
    """Position of an enum value among its declared members (1-based); 0 if off the list, NULL on NULL."""
    c = col(c)
    if ignore_case:
        arr = F.array(*[F.lit(m.upper()) for m in members])
        return F.array_position(arr, F.upper(c)).cast("int")
    return F.array_position(F.array(*[F.lit(m) for m in members]), c).cast("int")


def split_set(c, trim: bool = True) -> Column:
    """Comma text to its pieces, optionally trimmed of surrounding spaces."""
    pieces = F.split(col(c), ",")
    return F.transform(pieces, lambda p: F.trim(p)) if trim else pieces


def set_members(c, members=SPECIAL_FEATURES) -> Column:
    """Declared members present in a comma list (ignoring case), once each, in declared order."""
    pieces = F.transform(split_set(c), lambda p: F.lower(p))
    declared = F.array(*[F.lit(m) for m in members])
    return F.when(col(c).isNull(), F.lit(None)).otherwise(
        F.filter(declared, lambda m: F.array_contains(pieces, F.lower(m))))


def set_unknown(c, members=SPECIAL_FEATURES) -> Column:
    """Non-empty pieces of a comma list that are not declared members, once each, in first-seen order."""
    lowered = F.array(*[F.lit(m.lower()) for m in members])
    return F.when(col(c).isNull(), F.lit(None)).otherwise(F.array_distinct(F.filter(
        split_set(c), lambda p: (p != F.lit("")) & ~F.array_contains(lowered, F.lower(p)))))


def month_name(c) -> Column:
    """Full English month name, 'January' to 'December'."""
    return F.date_format(col(c), "MMMM")


def year_month(c) -> Column:
    """Calendar month as text yyyy-MM."""
    return F.date_format(col(c), "yyyy-MM")


def days_between(start, end) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date (midnights crossed)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def previous_month_bounds(as_of) -> tuple[Column, Column]:
    """First and last date of the calendar month before ``as_of``'s month."""
    as_of = F.to_date(F.lit(as_of)) if not isinstance(as_of, Column) else F.to_date(as_of)
    first = F.trunc(F.add_months(as_of, -1), "MM")
    return first, F.last_day(first)


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """(from, to) for ``translate``: accented letters to their base letter, combining marks removed.

    Built from the Unicode database: a character whose canonical decomposition is one
    base character plus combining marks maps to that base; combining marks map to nothing.
    """
    src, dst, drop = [], [], []
    for cp in range(0x80, 0x30000):
        ch = chr(cp)
        if unicodedata.combining(ch) or unicodedata.category(ch) in ("Mn", "Me"):
            drop.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not unicodedata.combining(x)
                       and unicodedata.category(x) not in ("Mn", "Me"))
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(drop), "".join(dst)


def fold_accents(c) -> Column:
    """Remove accents: canonical decomposition with combining marks dropped."""
    src, dst = _accent_table()
    return F.translate(col(c), src, dst)


def normalize_term(term: str) -> str:
    """Python twin of ``lower`` then ``fold_accents`` for search terms supplied by a caller."""
    decomposed = unicodedata.normalize("NFD", term.lower())
    return "".join(x for x in decomposed if not unicodedata.combining(x)
                   and unicodedata.category(x) not in ("Mn", "Me"))


# Tokens are maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(c) -> Column:
    """The text's tokens, lower-cased and with accents removed."""
    return F.transform(F.regexp_extract_all(col(c), F.lit(TOKEN_PATTERN), 0),
                       lambda t: fold_accents(F.lower(t)))


@functools.lru_cache(maxsize=1)
def _windows_1252_upper_half() -> tuple[str, str]:
    """Characters 0x80-0x9F as ISO-8859-1 gives them, and as Windows-1252 defines them.

    The five bytes Windows-1252 leaves undefined keep the code point of the same value.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            mapped = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(mapped)
    return "".join(src), "".join(dst)


def decode_latin1(c) -> Column:
    """Decode bytes as 8-bit 'latin1' text, which is the Windows-1252 code page."""
    src, dst = _windows_1252_upper_half()
    return F.translate(F.decode(col(c), "ISO-8859-1"), src, dst)


def lower_bytes(c) -> Column:
    """Lower-case a binary value as raw bytes: binary strings have no letter case, so it is unchanged."""
    return col(c)


def if_else(cond, a, b, dtype: str = "string") -> Column:
    """Two-way choice; a NULL condition picks ``b``. Both arms are cast to one type first."""
    return F.when(col(cond), F.lit(a).cast(dtype) if not isinstance(a, Column) else a.cast(dtype)) \
        .otherwise(F.lit(b).cast(dtype) if not isinstance(b, Column) else b.cast(dtype))


def byte_length(c) -> Column:
    """Length in bytes of the UTF-8 text, as SQL dialects whose LENGTH counts bytes report it."""
    return F.octet_length(col(c))


def substr_1(c, pos: int, n: int | None = None) -> Column:
    """1-based substring; position 0 gives '' (Spark alone would treat it as 1)."""
    if pos == 0:
        return F.when(col(c).isNull(), F.lit(None)).otherwise(F.lit(""))
    return F.substring(col(c), pos, n if n is not None else 1 << 30)


def to_days(c) -> Column:
    """Day number counted from year 0, so differences count midnights crossed."""
    return F.datediff(F.to_date(col(c)), F.lit("1970-01-01").cast("date")) + F.lit(719528)


def str_to_date(c) -> Column:
    """Parse year-month-day text whose month and day may be unpadded ('2020-2-1'); NULL if invalid."""
    return F.try_to_date(col(c), "yyyy-M-d")


def subtract_months(c, n: int) -> Column:
    """Go back ``n`` months, clamping to the month's last day."""
    return F.add_months(F.to_date(col(c)), -n)


def exact_ratio(numerator, denominator, scale: int = 2) -> Column:
    """Exact decimal division rounded half away from zero; dividing by zero gives NULL."""
    return F.round(F.try_divide(col(numerator), col(denominator)), scale)
