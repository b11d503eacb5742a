"""Text column expressions for whitespace, hash keys, price and date parsing, and title tokenization."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_number,
    get,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    substring,
    trim,
    when,
)

# Every character with the Unicode White_Space property. Java's \s and Spark's trim miss most of them,
# including the no-break space that is common in web pages.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# Stop words for titles. Shorter ones are already excluded by the minimum token length.
STOP_WORDS = ("the", "and", "for", "with", "from")
KEY_HEX_DIGITS = 14


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes ``''``."""
    return btrim(coalesce(text, lit("")), lit(WHITE_SPACE))


def collapse_space(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim. Null becomes ``''``."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\p{IsWhite_Space}+", " "))


def short_hash(text: Column | str) -> Column:
    """Return the truncated MD5 hex digest of the text, the format of every key in the system."""
    return substring(md5(text), 1, KEY_HEX_DIGITS)


def content_key(*cols: Column | str) -> Column:
    """Return the short hash of the columns joined by ``|``. Nulls are encoded as ``None`` to preserve positions."""
    return short_hash(concat_ws("|", *(coalesce(col, lit("None")) for col in cols)))


def parse_price(text: Column | str) -> Column:
    """Extract the first unsigned decimal number from a price string, ignoring commas and ASCII spaces."""
    without_separators = replace(replace(text, lit(",")), lit(" "))
    return get(
        regexp_extract_all(without_separators, lit(r"[0-9]+(?:\.[0-9]+)?"), 0), 0
    ).cast("double")


def format_price(price: Column, unit: Column) -> Column:
    """Format a price in whole rupees per unit, such as ``₹12,345 / kg``, or return a placeholder if null."""
    amount = concat(lit("₹"), format_number(rint(price), 0))
    return when(price.isNull(), "Get Latest Price").otherwise(
        concat_ws(" / ", amount, unit)
    )


def format_location(*places: Column | str) -> Column:
    """Join the non-empty place names with commas."""
    return concat_ws(", ", *(nullif(place, lit("")) for place in places))


def parse_number(text: Column) -> Column:
    """Parse a strictly decimal string as a double, else null. A plain cast would also accept ``12d`` and ``NaN``."""
    is_number = text.rlike(
        r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
    )
    return when(is_number, text.cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date. Return null for invalid dates and other formats."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def lookup_phrase(title: Column | str) -> Column:
    """Return the first two words of four or more characters in the lowercased title, or null if there are none."""
    words = regexp_extract_all(lower(title), lit(r"\P{IsWhite_Space}{4,}"), 0)
    return nullif(array_join(F.slice(words, 1, 2), " "), lit(""))


def title_tokens(title: Column | str) -> Column:
    """Extract lowercase ASCII alphanumeric tokens of three or more characters from a title, excluding stop words."""
    tokens = regexp_extract_all(lower(title), lit("[a-z0-9]{3,}"), 0)
    return reduce(array_remove, STOP_WORDS, tokens)
