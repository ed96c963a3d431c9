"""Dates, codes and column names shared by all jobs."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

KEY = "features_id"
LABEL = "quit_plan"
SCORE = "score"

DEFAULT_SEED = 42

# Members scoring strictly above this are put on the outreach list.
OPERATING_THRESHOLD = 0.6576


def shift_months(base_date: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of the target month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


@dataclass(frozen=True)
class ObservationWindow:
    """The inclusive date range over which members are observed before they are labelled."""

    start: date
    stop: date

    def __post_init__(self) -> None:
        if self.stop < self.start:
            raise ValueError(
                f"The window stops on {self.stop}, before its start on {self.start}"
            )

    @property
    def snapshot_month(self) -> date:
        """The enrolment month used to select the cohort."""
        return self.stop.replace(day=1)

    @property
    def label_month(self) -> date:
        """The enrolment month used to derive the churn label."""
        return shift_months(self.snapshot_month, 12)

    def yearly(self, years: int) -> list[ObservationWindow]:
        """Return `years` windows at one-year intervals, starting with this one."""
        if years < 1:
            raise ValueError("At least one year is needed")
        windows = [self]
        while len(windows) < years:
            previous = windows[-1]
            windows.append(
                ObservationWindow(
                    shift_months(previous.start, 12), shift_months(previous.stop, 12)
                )
            )
        return windows


@dataclass(frozen=True)
class PlanRules:
    """Business rules and warehouse codes for enrolment, conditions and claims."""

    active_status: str = "Active"
    product_types: tuple[int, ...] = (7, 8, 9)
    older_than: int = 18
    healthy_group: int = 1
    healthy_category: int = 999
    claim_types: tuple[int, ...] = (1, 3, 5)
    denied_status: int = 2
    paid_status: int = 4
    claim_history_months: int = 13
    claim_settling_months: int = 3

    def claim_lookback(self, window: ObservationWindow) -> tuple[date, date]:
        """Return the service date range for claims. It ends early, as recent claims are unsettled."""
        return (
            shift_months(window.start, -self.claim_history_months),
            shift_months(window.stop, -self.claim_settling_months),
        )


FIRST_WINDOW = ObservationWindow(date(2020, 1, 1), date(2020, 8, 31))
SCORING_WINDOW = ObservationWindow(date(2022, 1, 1), date(2022, 8, 31))
TRAINING_YEARS = 2
