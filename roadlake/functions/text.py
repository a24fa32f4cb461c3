"""Text normalisation for categorical fields typed by people and devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends: spaces, tabs and line breaks.
_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_blank(text: Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def normalized(text: Column) -> Column:
    """Stripped and lower-cased, for case-blind comparisons."""
    return F.lower(strip_blank(text))


def clean_condition(text: Column) -> Column:
    """Weather condition in canonical form: stripped, first letter upper case,
    the rest lower case (``' rainy'`` becomes ``'Rainy'``).  NULL stays NULL."""
    s = strip_blank(text)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def is_incident(incident_type: Column) -> Column:
    """True for a reported incident: a type that is neither NULL nor ``none``.

    Emergency records carry the text ``None`` when nothing happened.
    """
    return incident_type.isNotNull() & (normalized(incident_type) != F.lit("none"))
