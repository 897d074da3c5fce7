"""Parameters shared by the operators: reporting periods and voucher policy."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """A calendar month, the unit every comparison is made in."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1-12, got {self.month}")

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.year, self.month, 1)

    @property
    def next_first_day(self) -> dt.date:
        if self.month == 12:
            return dt.date(self.year + 1, 1, 1)
        return dt.date(self.year, self.month + 1, 1)

    @property
    def last_day(self) -> dt.date:
        return self.next_first_day - dt.timedelta(days=1)


@dataclass(frozen=True)
class VoucherPolicy:
    """Names and limits of the two membership vouchers.

    Names match exactly: case variants and names with trailing blanks are other
    promotions.
    """

    welcome: str = "10% new member"
    birthday: str = "Birthday discount program"
    grace_days: int = 15
    max_welcome_uses: int = 1

    @property
    def names(self) -> tuple[str, str]:
        return (self.welcome, self.birthday)


# Reporting defaults: December 2022 is compared with December 2023.
BASE = Period(2022, 12)
CURRENT = Period(2023, 12)
POLICY = VoucherPolicy()
GUEST_PREFIX = "GUEST_"
