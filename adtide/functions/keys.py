"""Canonical platform names and account ids.

Raw pulls carry account ids in several spellings (``123-456-7890``, `` ACT_42 ``,
``urn:li:sponsoredAccount:7``).  Joins and keys always use the canonical form;
canonicalising a canonical id leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLATFORMS = ("google", "meta", "linkedin")


def strip(c: Column | str) -> Column:
    """Trim all surrounding white space (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def canonical_source(c: Column | str) -> Column:
    return F.lower(strip(c))


def is_platform(source: Column) -> Column:
    return source.isin(*PLATFORMS)


def google_account(c: Column | str) -> Column:
    """Customer id without dashes and white space."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[-\s]", "")


def meta_account(c: Column | str) -> Column:
    """Text after the last ``:`` without blanks around it and without any leading ``act_`` (any case)."""
    return F.regexp_replace(linkedin_account(c), r"(?i)^(act_\s*)+", "")


def urn_tail(c: Column | str) -> Column:
    """Text after the last ``:`` of the trimmed value (an URN's id, or the value itself)."""
    return F.substring_index(strip(c), ":", -1)


def linkedin_account(c: Column | str) -> Column:
    return strip(urn_tail(c))


def canonical_account(source: Column, account: Column | str) -> Column:
    """Canonical account id for a canonical source; null for an unknown source."""
    return (F.when(source == "google", google_account(account))
            .when(source == "meta", meta_account(account))
            .when(source == "linkedin", linkedin_account(account)))


def property_id(c: Column | str) -> Column:
    """Web property id: the account id without a leading ``analytics_`` or ``properties/``."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^(analytics_|properties/)", "")


def path_tail(c: Column | str) -> Column:
    """Text after the last ``/`` (the id of a resource name)."""
    return F.substring_index(F.col(c) if isinstance(c, str) else c, "/", -1)


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def null_to_blank(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
