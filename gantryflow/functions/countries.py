"""Registration country codes."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper, when


def normalize_country_code(country: Column | str) -> Column:
    """Trim and uppercase a country code; return null unless it is one to three ASCII letters."""
    code = trim(country)
    return when(code.rlike(r"\A[A-Za-z]{1,3}\z"), upper(code))
