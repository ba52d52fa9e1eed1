"""Business settings that every job reads, frozen into one value object.

Values become literals in the plans, so Catalyst folds them.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Config:
    # Business settings: tax, currency, bill numbering and sender details.
    tax_rate: Decimal = Decimal("18")
    currency_symbol: str = "₹"
    bill_prefix: str = "INV"
    bill_separator: str = ""
    business_name: str = "My Business"
    business_address: str = ""
    business_phone: str = ""
    business_email: str = ""
    business_gst: str = ""
    # Account defaults for a customer row that leaves them unset.
    default_credit_limit: Decimal = Decimal("5000")
    default_payment_days: int = 30
    # Days of silence after a notice before the next one may go out.
    quiet_days: int = 7
    # Reminder ladder around a bill's due date: (reminder_type, day offset).
    reminder_ladder: tuple[tuple[str, int], ...] = (
        ("friendly", -3),
        ("due_today", 0),
        ("first_overdue", 7),
        ("second_overdue", 15),
        ("final", 30),
    )
    # Money style for messages: western, indian or plain.
    money_style: str = "western"


DEFAULT = Config()
