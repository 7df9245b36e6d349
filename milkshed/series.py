"""Definitions of the four dairy series and the codes used by the statistical source."""

from dataclasses import dataclass

# Area codes for the published national total and the residual of unlisted states.
NATIONAL_TOTAL = "US"
OTHER_STATES = "OT"

# The source's two programmes: regular sample surveys and the occasional full census.
SURVEY_PROGRAMME = "SURVEY"
CENSUS = "CENSUS"

# Period labels for each grain.
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
QUARTERS = ("JAN THRU MAR", "APR THRU JUN", "JUL THRU SEP", "OCT THRU DEC")
ANNUAL_PERIOD = "YEAR"

# Codes the source publishes in place of a numeric value, keyed by reason.
SUPPRESSION_CODES = {"withheld": "(D)", "unavailable": "(NA)", "negligible": "(Z)"}


@dataclass(frozen=True)
class Series:
    """A series definition: its name, measure column and unit, and the descriptors that identify it in the source.

    A ``class_desc`` of None matches any class.
    """

    name: str
    measure: str
    unit: str
    group_desc: str
    commodity_desc: str
    class_desc: str | None
    statisticcat_desc: str
    freq_desc: str
    short_desc: str
    sector_desc: str = "ANIMALS & PRODUCTS"

    @property
    def is_monthly(self) -> bool:
        return self.freq_desc == "MONTHLY"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stage_{self.name}"


# Units and descriptors are copied verbatim from the source.
PRODUCTION = Series(
    name="production",
    measure="milk_production_lb",
    unit="LB",
    group_desc="DAIRY",
    commodity_desc="MILK",
    class_desc=None,
    statisticcat_desc="PRODUCTION",
    freq_desc="MONTHLY",
    short_desc="MILK - PRODUCTION, MEASURED IN LB",
)
YIELD = Series(
    name="yield",
    measure="milk_per_cow_lb",
    unit="LB / HEAD",
    group_desc="DAIRY",
    commodity_desc="MILK",
    class_desc=None,
    statisticcat_desc="PRODUCTION",
    freq_desc="MONTHLY",
    short_desc="MILK - PRODUCTION, MEASURED IN LB / HEAD",
)
INVENTORY = Series(
    name="inventory",
    measure="milk_cow_head",
    unit="HEAD",
    group_desc="LIVESTOCK",
    commodity_desc="CATTLE",
    class_desc="COWS, MILK",
    statisticcat_desc="INVENTORY, AVG",
    freq_desc="MONTHLY",
    short_desc="CATTLE, COWS, MILK - INVENTORY, AVG, MEASURED IN HEAD",
)
HERDS = Series(
    name="herds",
    measure="licensed_herds",
    unit="OPERATIONS",
    group_desc="LIVESTOCK",
    commodity_desc="CATTLE",
    class_desc="COWS, MILK, LICENSED HERD",
    statisticcat_desc="INVENTORY, AVG",
    freq_desc="ANNUAL",
    short_desc="CATTLE, COWS, MILK, LICENSED HERD - OPERATIONS WITH INVENTORY, AVG",
)

MONTHLY_SERIES = (PRODUCTION, YIELD, INVENTORY)
ALL_SERIES = (*MONTHLY_SERIES, HERDS)
