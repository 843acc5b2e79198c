"""String expressions for names, contact details, SKUs and search patterns."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Validation rules for email addresses, SKUs and phone numbers.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
SKU_PATTERN = r"SKU-[0-9]{4,}"
MIN_PHONE_DIGITS = 8
MAX_PHONE_DIGITS = 15

UNCATEGORISED = "Uncategorised"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def full_name(first: Column, last: Column) -> Column:
    """Join the stripped, non-empty name parts with a space, or return null if there are none."""
    return empty_as_null(joined_name(strip(first), strip(last)))


def joined_name(first: Column, last: Column) -> Column:
    """Join the raw name parts with a space and trim the result, which may be empty."""
    return F.trim(F.concat_ws(" ", first, last))


def category_label(category: Column) -> Column:
    """Return the trimmed category for reporting, or ``UNCATEGORISED`` if it is null or empty."""
    return F.coalesce(empty_as_null(F.trim(category)), F.lit(UNCATEGORISED))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_email(text: Column) -> Column:
    """Return whether the text is a well-formed email address."""
    return is_full_match(text, EMAIL_PATTERN)


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_email(email: Column) -> Column:
    """Lowercase an email address for matching, or return null if it is malformed."""
    return F.when(is_email(email), F.lower(email))


def normalize_phone(phone: Column) -> Column:
    """Return a phone number's digits, or null if their count is out of range or they are all zeros."""
    valid_pattern = rf"\A(?!0+\z)[0-9]{{{MIN_PHONE_DIGITS},{MAX_PHONE_DIGITS}}}\z"
    return empty_as_null(F.regexp_extract(extract_digits(phone), valid_pattern, 0))


def shape(text: Column) -> Column:
    """Build a format mask by collapsing runs of ASCII uppercase letters, lowercase letters and digits to A, a and 9."""
    for pattern, symbol in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "9")):
        text = F.regexp_replace(text, pattern, symbol)
    return text


def any_contains(search_text: str, *columns: str) -> Column:
    """Return whether any of the columns contains the search text, ignoring case.

    Supports the SQL LIKE wildcards ``%`` and ``_``, with backslash as the escape character.
    Backslashes before ordinary characters are dropped because Spark rejects them.
    """
    pattern = re.sub(r"(\\[%_\\])|\\", r"\1", f"%{search_text}%")
    return reduce(or_, (F.col(column).ilike(pattern) for column in columns))
