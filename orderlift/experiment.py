"""A/B experiment configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlift.functions.times import year_month


@dataclass(frozen=True)
class Experiment:
    """Configuration of a two-arm experiment: arm labels, cohort base month and offer month.

    Labels are matched exactly. Months are either 1-12, which pools the same month across years,
    or YYYYMM values such as 202412, which distinguish between years.
    """

    control: str = "control"
    target: str = "target"
    base_month: int = 12
    offer_month: int = 1
    alpha: float = 0.05

    def __post_init__(self) -> None:
        if self.control == self.target:
            raise ValueError("the two arms need different labels")
        if self.base_month == self.offer_month:
            raise ValueError("the base month and the offer month must differ")
        for month in (self.base_month, self.offer_month):
            if (
                month < 1
                or not 1 <= month % 100 <= 12
                or (month > 12) != self.keeps_years_apart
            ):
                raise ValueError(
                    "give both months as 1 to 12, or both as numbers such as 202412"
                )
        if not 0 < self.alpha < 1:
            raise ValueError("alpha must lie between 0 and 1")

    @property
    def keeps_years_apart(self) -> bool:
        """Whether the months are in YYYYMM format."""
        return self.base_month > 12

    def month_of(self, timestamp: Column) -> Column:
        """Return the timestamp's month in the experiment's format (1-12 or YYYYMM)."""
        return year_month(timestamp) if self.keeps_years_apart else F.month(timestamp)

    @property
    def prior_month(self) -> int:
        """The month before the base month."""
        year, month = divmod(self.base_month, 100)
        if month > 1:
            return self.base_month - 1
        return (year - 1) * 100 + 12 if year else 12

    @property
    def arms(self) -> dict[str, Column]:
        """Filter condition for each arm, keyed by the suffix used in result column names."""
        return {
            "control": F.col("arm") == self.control,
            "target": F.col("arm") == self.target,
        }

    @property
    def takes_part(self) -> Column:
        """Filter condition for rows in either arm; excludes unknown and null labels."""
        return F.col("arm").isin(self.control, self.target)


JANUARY_OFFER = Experiment()
