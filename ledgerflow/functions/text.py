"""Text rules for emails and transaction directions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_email(email: Column) -> Column:
    """Strip leading and trailing U+0020 spaces, then lower-case with Unicode's full mapping.

    Tabs and no-break spaces are kept on purpose: they mark a badly typed address that a
    person should look at, so they are not silently repaired.
    """
    return F.lower(F.trim(email))


def has_at_sign(email: Column) -> Column:
    """True when the value contains '@'; False (never NULL) for NULL."""
    return F.coalesce(email.contains("@"), F.lit(False))


def type_word(transaction_type: Column) -> Column:
    """A transaction type without outer spaces and tabs, in lower case."""
    return F.lower(F.regexp_replace(transaction_type, r"^[ \t]+|[ \t]+$", ""))


def direction(transaction_type: Column) -> Column:
    """'credit', 'debit' or NULL for any other type; ``' Credit\\t'`` is a credit."""
    word = type_word(transaction_type)
    return F.when(word.isin("credit", "debit"), word)


def direction_or_other(transaction_type: Column) -> Column:
    return F.coalesce(direction(transaction_type), F.lit("other"))


def signed_amount(amount: Column, transaction_type: Column, other: Column | None = None) -> Column:
    """+amount for credits, -amount for debits, ``other`` (NULL by default) otherwise."""
    d = direction(transaction_type)
    out = F.when(d == "credit", amount).when(d == "debit", -amount)
    return out.otherwise(other) if other is not None else out
