"""Validation rules for ids, pages, purchase types and times. They never raise on malformed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, MINUTE, seconds_between
from shoptrail.functions.columns import ColumnOrName, as_column

# The shop's ten pages and two purchase types.
PAGE_NUMBERS = range(1, 11)
TXN_TYPES = ("A", "B")

# PAGE followed by a number from 1 to 10. Leading zeros, a decimal part, trailing whitespace and any
# suffix starting with a second PAGE are accepted, and each variant counts as a distinct page.
PAGE_PATTERN = r"(?d)^PAGE0*([1-9]|10)(\.[0-9]*)?[\x00-\x20]*(PAGE.*)?\z"

# Inactivity timeout: a longer gap between two events ends a visit.
VISIT_GAP_S = 30 * MINUTE


def _starts_with_letter_and_digit(col_name: str, letters: str) -> Column:
    """Check the prefix by byte range (':' follows '9') to avoid decoding every id for a regex."""
    return F.expr(
        " OR ".join(
            f"`{col_name}` >= '{ch}0' AND `{col_name}` < '{ch}:'" for ch in letters
        )
    )


def is_valid_user_id(col_name: str) -> Column:
    """Check that the id, when uppercased, starts with U followed by a digit."""
    return _starts_with_letter_and_digit(col_name, "uU")


def is_valid_session_id(col_name: str) -> Column:
    """Check that the id, when uppercased, starts with S followed by a digit."""
    return _starts_with_letter_and_digit(col_name, "sS\N{LATIN SMALL LETTER LONG S}")


def valid_page(page: ColumnOrName) -> Column:
    """Validate a page name, skipping the regex for the ten canonical names."""
    canonical_pages = [f"PAGE{number}" for number in PAGE_NUMBERS]
    return as_column(page).isin(canonical_pages) | as_column(page).rlike(PAGE_PATTERN)


def valid_txn_type(txn_type: ColumnOrName) -> Column:
    return as_column(txn_type).isin(*TXN_TYPES)


def page_number(page: ColumnOrName) -> Column:
    """Extract the first digit sequence as an integer; null if there is none or it overflows."""
    return F.regexp_substr(page, F.lit("[0-9]+")).try_cast("int")


def in_attribution_window(seconds: ColumnOrName) -> Column:
    """Check that the delay from a view to a purchase is positive and less than one day."""
    return as_column(seconds).between(1, DAY - 1)


def arrived_on_time() -> Column:
    """Check that the collector received the row at its event time or up to one day later."""
    return seconds_between("epoch_s", "received_s").between(0, DAY)
