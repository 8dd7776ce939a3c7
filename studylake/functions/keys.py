"""Column expressions for parsing and normalizing join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, substr, substring_index, trim, when


def extract_student_id(user_key: Column | str) -> Column:
    """Extract the student ID before the first ``@`` in a ``student@client`` key. Return the whole
    key if it has no ``@``."""
    return substring_index(user_key, "@", 1)


def extract_client(user_key: Column | str) -> Column:
    """Extract the client after the first ``@`` in a ``student@client`` key. Return an empty string
    if it has no ``@``."""
    return substr(user_key, length(extract_student_id(user_key)) + 2)


def catalog_id(text: Column | str) -> Column:
    """Parse a catalog ID string as a ``bigint``, returning null if it is not a valid integer.
    A sign, leading zeros and surrounding spaces are allowed."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a free-text label."""
    return lower(trim(text))
