"""Rules that turn a typed claim into a conformed transaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output label of CONTRACT_SOURCE_SYSTEM on every conformed row.
CONTRACT_SOURCE_LABEL = "Europe 3"

# Claim type codes and their transaction type labels; every other code (and null) is the default.
TYPE_LABELS = [(2, "Corporate"), (1, "Private")]
TYPE_DEFAULT = "Unknown"

# Ordered, case-sensitive substring rules from claim id to transaction direction; no match is null.
DIRECTION_RULES = [("CL", "COINSURANCE"), ("RX", "REINSURANCE")]

# Leading run of ASCII letters and underscores: the claim id prefix.
PREFIX_PATTERN = r"^[A-Za-z_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_prefix(c: str | Column) -> Column:
    """Claim id without its prefix, still text: ``AB_007`` gives ``007``, ``ABC`` gives ``''``."""
    return F.regexp_replace(_col(c), PREFIX_PATTERN, "")


def id_prefix(c: str | Column) -> Column:
    """The prefix itself (possibly empty); null stays null."""
    return F.regexp_extract(_col(c), "(" + PREFIX_PATTERN + ")", 1)


def decode_labels(c: str | Column, labels=TYPE_LABELS, default: str = TYPE_DEFAULT) -> Column:
    """Map codes to labels with a default for anything else, null included."""
    c = _col(c)
    expr = None
    for code, label in labels:
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise(default)


def transaction_type(claim_type: str | Column) -> Column:
    """``Corporate`` for type 2, ``Private`` for 1, otherwise ``Unknown``."""
    return decode_labels(claim_type)


def classify_by_pattern(c: str | Column, rules=DIRECTION_RULES) -> Column:
    """First rule whose substring occurs in the text (case-sensitive); null when none does."""
    c = _col(c)
    expr = None
    for needle, label in rules:
        test = F.contains(c, F.lit(needle))
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr


def transaction_direction(claim_id: str | Column) -> Column:
    """``COINSURANCE`` if the id contains ``CL``, else ``REINSURANCE`` if it contains ``RX``."""
    return classify_by_pattern(claim_id)
