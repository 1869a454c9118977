"""Map source system codes and spelling variants to standard labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.constants import collection_literal
from starmill.functions.text import strip_carriage_returns

UNKNOWN = "n/a"

# Mappings from uppercase source codes and spellings to standard labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "AUSTRALIA": "Australia",
    "CANADA": "Canada",
    "DE": "Germany",
    "FRANCE": "France",
    "GERMANY": "Germany",
    "UNITED KINGDOM": "United Kingdom",
    "UNITED STATES": "United States",
    "US": "United States",
    "USA": "United States",
}


def decode(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Null and unmapped codes become 'n/a'."""
    lookup = collection_literal(dict(labels), "map<string, string>")
    return F.coalesce(F.try_element_at(lookup, F.upper(F.trim(code))), F.lit(UNKNOWN))


def decode_marital_status(code: Column | str) -> Column:
    """Map a one-letter CRM code to Married or Single."""
    return decode(code, MARITAL_STATUSES)


def decode_gender_code(code: Column | str) -> Column:
    """Map a one-letter CRM code to Female or Male. The CRM does not use full words."""
    return decode(code, CRM_GENDERS)


def decode_product_line(code: Column | str) -> Column:
    """Map a one-letter CRM code to its product line name."""
    return decode(code, PRODUCT_LINES)


def normalize_gender(text: Column | str) -> Column:
    """Normalize an ERP gender letter or word to Female or Male."""
    return decode(strip_carriage_returns(text), ERP_GENDERS)


def normalize_country(
    text: Column | str, countries: Mapping[str, str] = COUNTRIES
) -> Column:
    """Normalize an ERP country name or code to the standard name."""
    return decode(strip_carriage_returns(text), countries)


def known(label: Column | str) -> Column:
    """Replace the 'n/a' placeholder with null."""
    return F.nullif(label, F.lit(UNKNOWN))


def first_known_label(*labels: Column | str) -> Column:
    """Return the first known label, or 'n/a' if there is none. Pass sources in order of precedence."""
    return F.coalesce(*map(known, labels), F.lit(UNKNOWN))
