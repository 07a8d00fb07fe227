"""Reading return IDs, refund amounts and success phrases out of page text.

The patterns have no word boundaries and ignore case, so they match inside
longer words ('Return identified' yields the ID 'entified'). White space means
any Unicode white space; letters and digits in the captured groups are ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tallyspark.schemas import MONEY

_S = r"[\p{IsWhite_Space}]"

# Return or refund reference: "Return ID: R123", "refund #ab12", "Return Number 77".
RETURN_ID_PATTERN = rf"(?i)(?:Return|Refund){_S}*(?:ID|#|Number)[:\p{{IsWhite_Space}}]*([A-Z0-9]+)"

# Refund amount: "Refund: ₹1,23,456.78", "Amount: 0"; decimals need two digits.
REFUND_AMOUNT_PATTERN = rf"(?i)(?:Refund|Amount)[:\p{{IsWhite_Space}}]*₹?{_S}*([0-9,]+(?:\.[0-9]{{2}})?)"

# Phrases whose presence in the lower-cased confirmation text means success.
SUCCESS_PHRASES = ("return initiated", "return placed", "successfully", "return request",
                   "pickup scheduled")


def _first_group(text: Column, pattern: str) -> Column:
    # The groups cannot match empty text, so '' from regexp_extract means "no match".
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def return_id(text: Column) -> Column:
    """Group 1 of the leftmost return-ID match; NULL when absent."""
    return _first_group(text, RETURN_ID_PATTERN)


def refund_raw(text: Column) -> Column:
    """The digits-and-commas text of the leftmost refund-amount match."""
    return _first_group(text, REFUND_AMOUNT_PATTERN)


def refund_amount(raw: Column) -> Column:
    """``raw`` with commas removed as decimal(18,2); NULL when nothing is left."""
    digits = F.regexp_replace(raw, ",", "")
    return F.when(digits != F.lit(""), digits.try_cast(MONEY))


def has_success_phrase(text: Column, phrases=SUCCESS_PHRASES) -> Column:
    """The lower-cased text contains any phrase; false for NULL text."""
    low = F.lower(F.coalesce(text, F.lit("")))
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | low.contains(phrase)
    return cond
