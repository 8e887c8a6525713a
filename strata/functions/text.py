"""Text rules for raw columns, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the four
# information separators U+001C..U+001F.
WHITE_SPACE = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Text that stands for "no value" after stripping (exact case; 'NaN' is kept).
NULL_TEXTS = ("", "nan", "None")

# An e-mail address: no '@' or white space in the local part, the domain, or
# the part after the domain's last dot.
EMAIL_PATTERN = r"(?U)^[^@\s\x1c-\x1f]+@[^@\s\x1c-\x1f]+\.[^@\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer Unicode white space (``trim`` alone only removes spaces).

    Rules refer to the stripped text several times and each time strip it anew, so
    this is no regular expression."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Strip, then map '', 'nan' and 'None' to null."""
    s = strip(c)
    return F.when(~s.isin(*NULL_TEXTS), s)


def title_case(c: Column | str) -> Column:
    """:func:`clean_text`, then upper-case each letter that follows a
    non-letter (or starts the text) and lower-case every other letter.

    ``initcap`` only starts words after spaces, so '4k-tv' would stay
    '4k-tv'; here it becomes '4K-Tv'.
    """
    s = clean_text(c)
    # Plain ASCII words separated by spaces: initcap gives the same result
    # and stays in generated code; other text takes the general path.
    simple = s.rlike(r"^[A-Za-z ]*$")
    runs = F.regexp_extract_all(s, F.lit(r"(?U)\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda t: F.when(
            t.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
        ).otherwise(t),
    )
    return F.when(simple, F.initcap(s)).when(s.isNotNull(), F.array_join(cased, ""))


def lower_text(c: Column | str) -> Column:
    """:func:`clean_text`, then lower case."""
    return F.lower(clean_text(c))


def valid_email(c: Column | str) -> Column:
    """The stripped address if it looks like ``local@domain.tld``, else null.
    Case is kept."""
    s = strip(c)
    return F.when(s.rlike(EMAIL_PATTERN), s)


def digits_and_plus(c: Column | str) -> Column:
    """Keep only the digits 0-9 and '+' (phone numbers)."""
    return F.regexp_replace(_col(c), r"[^0-9+]", "")
