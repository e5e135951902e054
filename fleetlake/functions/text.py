"""Normalization of free text, status codes and dates that the source stores as strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Organization layer status labels for the source codes A, I and any other value.
ACTIVE = "Ativo"
INACTIVE = "Inativo"
UNKNOWN = "Desconhecido"

# Matches exactly yyyy-MM-dd, excluding the invalid year 0000.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def normalize_key(column: str) -> Column:
    """Normalize a key of any type to a string, so numeric IDs and license plates compare without cast errors."""
    return clean_text(F.col(column).cast("string"))


def status_label(code: Column | str) -> Column:
    """Map a status code to its label, ignoring case and surrounding spaces. Null and other codes map to ``UNKNOWN``."""
    cleaned = clean_text(code)
    return (
        F.when(cleaned == "a", ACTIVE).when(cleaned == "i", INACTIVE).otherwise(UNKNOWN)
    )


def strict_date(text: Column | str) -> Column:
    """Parse trimmed text as a yyyy-MM-dd date, returning null instead of raising on invalid input."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_DATE_PATTERN), trimmed.try_cast("date"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in mapping order, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
