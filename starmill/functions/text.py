"""Text cleansing rules. Only U+0020 counts as a space; tabs and non-breaking spaces are ordinary characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_text(text: Column | str) -> Column:
    """Remove leading and trailing spaces."""
    return F.trim(text)


def strip_carriage_returns(text: Column | str) -> Column:
    """Remove the carriage returns that CRLF files leave in their last field."""
    return F.replace(text, F.lit("\r"))


def match_key(text: Column | str) -> Column:
    """The form in which business keys are compared: upper case, without trailing spaces."""
    return F.upper(F.rtrim(text))


def has_stray_spaces(text: Column, trailing: bool = False) -> Column:
    """Check for leading spaces. Trailing spaces never affect key matching, so they count only if `trailing` is set."""
    return (text if trailing else F.rtrim(text)) != F.trim(text)


def is_padded(text: Column) -> Column:
    """Check whether the text starts or ends with a space or a carriage return."""
    return (
        text.startswith(" ")
        | text.endswith(" ")
        | text.startswith("\r")
        | text.endswith("\r")
    )
