"""Parameters of the tax-unit and poverty rules, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class IncomeBand:
    order: int
    label: str
    low: float
    high: float | None  # None means the band is open at the top


# Income bands on poverty-unit cash income for the housing-subsidy report, half-open
# [low, high).  The labels are kept exactly as the published report writes them,
# including the third label, which has no dollar sign.
DEFAULT_BANDS: tuple[IncomeBand, ...] = (
    IncomeBand(1, "$1 - $4,999", 0, 5000),
    IncomeBand(2, "$5,000 - $9,999", 5000, 10000),
    IncomeBand(3, "10,000 - $14,999", 10000, 15000),
    IncomeBand(4, "$15,000 - $19,999", 15000, 20000),
    IncomeBand(5, "$20,000 or more", 20000, None),
)

# Reporting labels for race and Hispanic origin, keyed by the survey's race code
# (1 White, 2 Black, 3 Asian, 4 Other); Hispanic persons of any race form one group.
RACE_LABELS: tuple[tuple[int, str], ...] = (
    (1, "White (Non-Hispanic)"),
    (2, "Black (Non-Hispanic)"),
    (3, "Asian (Non-Hispanic)"),
    (4, "Other (Non-Hispanic)"),
)
HISPANIC_LABEL = "Hispanic (Any Race)"

# Filing roles inside a tax unit.
PAYER = "Payer"
SPOUSE = "Spouse"
NON_PAYER = "Non-Payer"
CLAIMED_DEPENDENT = "Claimed Dependent"

# First-matching reasons why a person stays in the family's unit.
RULE_HOUSEHOLDER = "Householder"
RULE_UNDER_18 = "Under 18"
RULE_MARRIED_SPOUSE = "Married Spouse"
RULE_UNMARRIED_SPOUSE = "Dependent Unmarried Spouse"
RULE_STUDENT = "College Student"
RULE_DISABILITY = "Person with Disability"


@dataclass(frozen=True)
class SurveyConfig:
    """Rule parameters.  Defaults describe the 2018 Pennsylvania setup."""

    state: int | None = 42  # None stands for every state
    area_low: int = 4203201  # reporting area: SPM puma codes area_low..area_high
    area_high: int = 4203211
    tax_year: int = 2018
    dependent_income_limit: int = 4300
    adult_age: int = 18
    student_age_low: int = 18
    student_age_high: int = 23
    senior_age: int = 65  # "Senior" and elderly dependents are strictly older
    eic_age_limit: int = 23
    ctc_age_limit: int = 17
    credit_child_cap: int = 3
    deep_poverty_fraction: float = 0.5
    income_factor: float = 0.97
    replicates: int = 80
    ci_low_quantile: float = 0.025
    ci_high_quantile: float = 0.975
    baseline_scenario: str = "baseline"
    reform_scenario: str = "arp"
    single_scenario: str = "alt"
    reform_scenarios: tuple[str, ...] = ("arp", "alt")
    bands: tuple[IncomeBand, ...] = field(default=DEFAULT_BANDS)
    histogram_bins: int = 30


DEFAULT_CONFIG = SurveyConfig()
