"""Parse, validate and classify Portuguese tax numbers (NIF)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring, trim, when

from grantmill.functions.numbers import strip_float_suffix
from grantmill.vocabulary import MISSING_COMPANY_NIF

# Placeholders that exports use for a missing tax number.
MISSING_TEXTS = ("", "0", "nan", "None", "<NA>")

# Taxpayer types: natural person, foreigner, company, other.
TAX_NUMBER_KINDS = ("singular", "estrangeiro", "coletivo", "outro")


def read_tax_number(text: Column) -> Column:
    """Strip padding and a spreadsheet's trailing ``.0``; return null if missing. The number is not validated."""
    number = strip_float_suffix(trim(text))
    return when(~number.isin(*MISSING_TEXTS), number)


def parse_company_id(text: Column) -> Column:
    """Parse a tax number, mapping all missing values to the placeholder company ``"0"``."""
    return coalesce(read_tax_number(text), lit(MISSING_COMPANY_NIF))


def is_valid(number: Column) -> Column:
    """Check that the number has nine digits and passes the modulo 11 checksum; return null for null input."""
    digits = [
        F.ascii(substring(number, position, 1)) - ord("0") for position in range(1, 10)
    ]
    remainder = (
        sum(digit * weight for digit, weight in zip(digits, range(9, 0, -1))) % 11
    )
    return number.rlike(r"^[0-9]{9}\z") & (
        (remainder == 0) | ((remainder == 1) & number.endswith("0"))
    )


def valid_kind(number: Column) -> Column:
    """Return the taxpayer type indicated by the first digit, or null if the number is invalid."""
    person, foreigner, company, other = TAX_NUMBER_KINDS
    first_digit = substring(number, 1, 1)
    kind = (
        when(first_digit.isin("1", "2"), person)
        .when(first_digit.isin("3", "4"), foreigner)
        .when(first_digit == "5", company)
    )
    return when(is_valid(number), kind.otherwise(other))
