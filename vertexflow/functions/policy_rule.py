"""The document-database firewall rule as column expressions over a resource body.

A resource is flagged when all of these hold:

* its type is the database-account type (case ignored; sub-resource types do not match);
* ``publicNetworkAccess`` is absent, null or ``Enabled`` (case ignored);
* ``isVirtualNetworkFilterEnabled`` is absent, null or false, **or** some ``ipRules``
  entry has a non-null, non-empty ``ipAddressOrRange``.

Bodies are parsed once with ``try_parse_json`` into a VARIANT, so a cut-short
body yields null instead of failing the job, and fields are pulled with
``try_variant_get`` without declaring the whole (large, optional) schema. A field
of an unexpected kind is neither absent nor equal to any of the values above.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The resource type the rule applies to, and the effects the rule may carry.
ACCOUNT_TYPE = "Microsoft.DocumentDB/databaseAccounts"
EFFECTS = ("Audit", "Deny", "Disabled")
DEFAULT_EFFECT = "Deny"


def check_effect(effect: str) -> None:
    """Raise unless the rule may carry ``effect``."""
    if effect not in EFFECTS:
        raise ValueError(f"effect must be one of {EFFECTS}, not {effect!r}")


def parse_body(body: Column) -> Column:
    """The body as a list of VARIANTs, or null when it is not valid JSON.

    The parser ignores text after the first value. Read inside brackets, such
    text makes the list invalid or longer than one.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.try_variant_get(listed, "$", "array<variant>")


def json_object(body: Column, parsed: Column) -> Column:
    """The body's one top-level object as a VARIANT; null when it is anything else."""
    is_object = (F.size(parsed) == 1) & body.rlike(r"^\s*\{") & body.rlike(r"\}\s*$")
    return F.when(is_object, F.get(parsed, F.lit(0)))


def is_account(resource_type: Column) -> Column:
    return F.lower(resource_type) == F.lit(ACCOUNT_TYPE.lower())


def ip_rule_entries(parsed: Column) -> Column:
    """``ipRules`` as an array of VARIANT entries (null when absent, null or not a list)."""
    return F.try_variant_get(parsed, "$.ipRules", "array<variant>")


def ip_address(entry: Column) -> Column:
    """An ``ipRules`` entry's ``ipAddressOrRange`` text; null when missing or not an object."""
    return F.try_variant_get(entry, "$.ipAddressOrRange", "string")


def _is_missing(parsed: Column, path: str) -> Column:
    """True when the field is absent or JSON null."""
    field = F.try_variant_get(parsed, path, "variant")
    return field.isNull() | F.is_variant_null(field)


def _has_text(parsed: Column, path: str, text: str) -> Column:
    """True when the field's text equals ``text``, case ignored."""
    return F.coalesce(F.lower(F.try_variant_get(parsed, path, "string")) == F.lit(text), F.lit(False))


def flagged(resource_type: Column, parsed: Column) -> Column:
    """The rule's verdict for one snapshot, given its type and parsed body.

    The caller decides what an unparsed body means; here it simply gives null.
    """
    access, network_filter = "$.publicNetworkAccess", "$.isVirtualNetworkFilterEnabled"
    has_address = F.exists(
        F.coalesce(ip_rule_entries(parsed), F.array().cast("array<variant>")),
        lambda e: F.coalesce(ip_address(e) != F.lit(""), F.lit(False)),
    )
    open_to_public = _is_missing(parsed, access) | _has_text(parsed, access, "enabled")
    unfiltered = _is_missing(parsed, network_filter) | _has_text(parsed, network_filter, "false") | has_address
    return F.when(parsed.isNull(), F.lit(None).cast("boolean")).otherwise(
        is_account(resource_type) & open_to_public & unfiltered
    )
