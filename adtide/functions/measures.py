"""Measure parsing: loose numeric text, JSON truthiness and action scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtide.schemas import MONEY

WIDE = "decimal(38,6)"

# Conversion action types of the social platform: a lower-cased action type counts when it
# contains one of the hints and none of the exclusions (an exclusion always wins).
META_CONVERSION_HINTS = (
    "purchase", "lead", "complete_registration", "submit_application",
    "offsite_conversion", "omni_purchase", "omni_lead", "onsite_conversion",
)
META_CONVERSION_EXCLUSIONS = (
    "link_click", "landing_page_view", "page_engagement", "post_engagement",
    "video_view", "post_reaction", "comment", "like",
)

# B2B conversion count fields that add up to a day's conversions.
LINKEDIN_CONVERSION_FIELDS = (
    "conversions", "externalWebsiteConversions", "viralExternalWebsiteConversions",
    "leadGenerationMailContactInfoShares", "oneClickLeadFormOpens", "oneClickLeads", "opens",
)
LINKEDIN_SPEND_FIELDS = ("costInUsd", "costInLocalCurrency", "spend", "totalSpend")
LINKEDIN_VALUE_FIELDS = ("conversionValueInUsd", "conversionValue")

_NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def to_long(c: Column | str) -> Column:
    """Integer text as bigint; null when absent or not an integer."""
    return F.col(c).try_cast("bigint") if isinstance(c, str) else c.try_cast("bigint")


def to_decimal(c: Column | str, dtype: str = WIDE) -> Column:
    """Decimal text as a decimal; null when absent or not a number."""
    return F.col(c).try_cast(dtype) if isinstance(c, str) else c.try_cast(dtype)


def truncated_long(c: Column | str) -> Column:
    """A decimal number truncated toward zero (``"12.7"`` is 12); null if not a number."""
    d = to_decimal(c)
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).try_cast("bigint")


def is_bad_number(c: Column | str) -> Column:
    """True when a value is present but is not a decimal number."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & to_decimal(col).isNull()


def money(c: Column) -> Column:
    return c.cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _type_matches(col: Column, words: tuple[str, ...]) -> Column:
    return F.lower(col).rlike("|".join(words))


def scored_actions(actions: Column) -> Column:
    """Sum of the values of conversion actions (non-numeric values count 0)."""
    kept = F.filter(actions, lambda a: _type_matches(a["action_type"], META_CONVERSION_HINTS)
                    & ~_type_matches(a["action_type"], META_CONVERSION_EXCLUSIONS))
    total = F.aggregate(
        kept, F.lit(0).cast(WIDE),
        lambda acc, a: (acc + F.coalesce(a["value"].try_cast(WIDE), F.lit(0).cast(WIDE))).cast(WIDE))
    return F.coalesce(total, F.lit(0).cast(WIDE))


def variant_field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def is_truthy(value: Column) -> Column:
    """JSON truthiness: a non-empty string (``"0"`` included) or a non-zero number."""
    t = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    as_number = F.try_variant_get(value, "$", "double")
    numeric = t.isin(*_NUMERIC_VARIANTS) | t.startswith("DECIMAL")
    return (F.when(t == "STRING", F.length(as_text) > 0)
            .when(numeric, as_number != 0)
            .otherwise(F.lit(False)))


def first_truthy_decimal(v: Column, fields: tuple[str, ...]) -> Column:
    """Decimal value of the first truthy field, null when none is truthy."""
    out = None
    for name in reversed(fields):
        f = variant_field(v, f"$.{name}")
        val = F.try_variant_get(f, "$", WIDE)
        out = F.when(is_truthy(f), val) if out is None else F.when(is_truthy(f), val).otherwise(out)
    return out


def sum_fields_decimal(v: Column, fields: tuple[str, ...]) -> Column:
    total = F.lit(0).cast(WIDE)
    for name in fields:
        total = (total + F.coalesce(F.try_variant_get(v, f"$.{name}", WIDE), F.lit(0).cast(WIDE))).cast(WIDE)
    return total
