"""Tax-unit formation: from linked persons to final units and filing roles.

Every rule looks only inside one household, so persons are hash-partitioned by SERIAL
once and every window below is keyed by SERIAL first; Spark then plans no further
exchange for the whole chain.  A household holds at most 99 persons, which bounds the
per-household lists used for kinship lookups.

Apply in this order (``form_tax_units`` does it): provisional_units, reattach_students,
dependent_flags, dependency_reason, assign_roles, credit_eligibility, unit_status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxkin.config import (
    CLAIMED_DEPENDENT, DEFAULT_CONFIG, NON_PAYER, PAYER, RULE_DISABILITY, RULE_HOUSEHOLDER,
    RULE_MARRIED_SPOUSE, RULE_STUDENT, RULE_UNDER_18, RULE_UNMARRIED_SPOUSE, SPOUSE,
    SurveyConfig,
)
from taxkin.functions.keys import unit_key
from taxkin.functions.predicates import (
    disabled_nonworker, flag, known, low_income_partner, married_with_spouse, student,
)

def household_window() -> Window:
    """All persons of a household."""
    return Window.partitionBy("SERIAL")


def unit_window(unit: str = "TAXID") -> Window:
    """All members of a tax unit; SERIAL leads so household partitioning satisfies it."""
    return Window.partitionBy("SERIAL", unit)


def by_household(persons: DataFrame) -> DataFrame:
    """Hash-partition persons by household once, for every household and unit window."""
    return persons.repartition("SERIAL")


def provisional_units(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Provisional unit per family and subfamily, its size, the stays flag, and the split.

    dependent_flag is 1 for a person outside any subfamily who stays in the family's unit
    (householder, child, married spouse, low-income partner, student, disabled
    non-worker), otherwise null.  Everyone else outside a subfamily gets a unit of their
    own, key(1, PERNUM).
    """
    in_main = known(F.col("SUBFAM") == 0)
    stays = in_main & (
        known(F.col("RELATE") == 1)
        | known(F.col("age") < cfg.adult_age)
        | married_with_spouse()
        | low_income_partner(cfg)
        | student(cfg)
        | disabled_nonworker()
    )
    family_unit = unit_key(0, F.col("SUBFAM"))
    split_off = in_main & ~stays
    taxid = F.when(split_off, unit_key(1, F.col("PERNUM"))).otherwise(family_unit)
    return persons.withColumns({
        "TAXSIZE": F.count(F.lit(1)).over(Window.partitionBy("SERIAL", "FAMUNIT", "SUBFAM")),
        "dependent_flag": F.when(stays, F.lit(1)),
        "TAXID": taxid,
        "provisional_TAXID": taxid,
    })


def _housemate_value(pointer: str, value: str) -> Column:
    """``value`` of the housemate whose PERNUM equals ``pointer``; null for 0 or dangling."""
    members = F.collect_list(F.struct(F.col("PERNUM").alias("p"), F.col(value).alias("v"))).over(household_window())
    match = F.filter(members, lambda m: m["p"] == F.col(pointer))
    return F.when(F.col(pointer) != 0, F.try_element_at(match, F.lit(1))["v"])


def parent_lookup(persons: DataFrame) -> DataFrame:
    """mother_subfam and father_subfam: SUBFAM of the persons MOMLOC and POPLOC name."""
    return persons.withColumns({
        "mother_subfam": _housemate_value("MOMLOC", "SUBFAM"),
        "father_subfam": _housemate_value("POPLOC", "SUBFAM"),
    })


def reattach_students(units: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Students living with a parent join the parent's subfamily and its unit.

    The father's subfamily is taken first, then the mother's as it stands after that
    step, so the mother wins.  A dangling pointer keeps the subfamily.  Flagged students
    are re-keyed to key(0, SUBFAM) even if the parent was split off.
    """
    is_student = student(cfg)
    mom_flag = flag((F.col("MOMLOC") != 0) & is_student)
    pop_flag = flag((F.col("POPLOC") != 0) & is_student)
    after_father = units.withColumns({
        "MOM_flag": mom_flag,
        "POP_flag": pop_flag,
        "provisional_SUBFAM": F.col("SUBFAM"),
        "SUBFAM": F.coalesce(F.when(pop_flag == 1, _housemate_value("POPLOC", "SUBFAM")), F.col("SUBFAM")),
    })
    after_mother = after_father.withColumn(
        "SUBFAM",
        F.coalesce(F.when(F.col("MOM_flag") == 1, _housemate_value("MOMLOC", "SUBFAM")), F.col("SUBFAM")),
    )
    moved = (F.col("MOM_flag") == 1) | (F.col("POP_flag") == 1)
    return after_mother.withColumn(
        "TAXID", F.when(moved, unit_key(0, F.col("SUBFAM"))).otherwise(F.col("TAXID"))
    )


def dependent_flags(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """dependent_flag2 (1 dependent, 0 not) and its complement payer."""
    dependent = (
        known(F.col("age") < cfg.adult_age)
        | student(cfg)
        | (disabled_nonworker() & known(F.col("age") > cfg.adult_age - 1))
        | low_income_partner(cfg)
    )
    return persons.withColumns({
        "dependent_flag2": dependent.cast("int"),
        "payer": F.lit(1) - dependent.cast("int"),
    })


def dependency_reason(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """dependent_rule (first matching reason), flag_18 and flag_inc labels."""
    rule = (
        F.when(known(F.col("RELATE") == 1), F.lit(RULE_HOUSEHOLDER))
        .when(known(F.col("age") < cfg.adult_age), F.lit(RULE_UNDER_18))
        .when(married_with_spouse(), F.lit(RULE_MARRIED_SPOUSE))
        .when(low_income_partner(cfg), F.lit(RULE_UNMARRIED_SPOUSE))
        .when(student(cfg), F.lit(RULE_STUDENT))
        .when(disabled_nonworker(), F.lit(RULE_DISABILITY))
    )
    limit = cfg.dependent_income_limit
    return persons.withColumns({
        "dependent_rule": rule,
        "flag_18": F.when(known(F.col("age") > cfg.adult_age - 1), F.lit("Over 18")).otherwise(F.lit("Under 18")),
        "flag_inc": F.when(F.col("PINCP") > limit, F.lit("Income Earned"))
        .when(F.col("PINCP") <= limit, F.lit("No Income")),
    })


def assign_roles(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Final TAXID and payer_id, with DepHH, payer_rank and DSI_eligible.

    Within each unit payers are ranked by PERNUM: 'Payer', 'Spouse', then null;
    dependents are 'Non-Payer'.  In units of dependents only (DepHH = 1) a lone college
    student becomes a 'Claimed Dependent' in a unit of their own, and the householder and
    a married spouse are promoted to 'Payer' and 'Spouse'.
    """
    unit = unit_window("TAXID")
    rank = F.row_number().over(unit.orderBy(F.desc("payer"), F.col("PERNUM")))
    is_payer = F.col("payer") == 1
    ranked = persons.withColumns({
        "DepHH": (F.min("dependent_flag2").over(unit) == 1).cast("int"),
        "payer_rank": F.when(is_payer, rank),
        "ranked_payer_id": F.when(F.col("payer") == 0, F.lit(NON_PAYER))
        .when(is_payer & (rank == 1), F.lit(PAYER))
        .when(is_payer & (rank == 2), F.lit(SPOUSE)),
    })
    all_dependent = known(F.col("DepHH") == 1)
    claimed = all_dependent & known(F.col("dependent_rule") == RULE_STUDENT) & known(F.col("TAXSIZE") == 1)
    return ranked.withColumns({
        "reattached_TAXID": F.col("TAXID"),
        "TAXID": F.when(claimed, unit_key(1, F.col("PERNUM"))).otherwise(F.col("TAXID")),
        "DSI_eligible": claimed.cast("int"),
        "payer_id": F.when(claimed, F.lit(CLAIMED_DEPENDENT))
        .when(all_dependent & known(F.col("dependent_rule") == RULE_HOUSEHOLDER), F.lit(PAYER))
        .when(all_dependent & known(F.col("dependent_rule") == RULE_MARRIED_SPOUSE), F.lit(SPOUSE))
        .otherwise(F.col("ranked_payer_id")),
    })


def credit_eligibility(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """EIC_eligible and CTC_eligible for qualifying children, and Blind from DEYE."""
    non_payer = known(F.col("payer_id") == NON_PAYER)
    return persons.withColumns({
        "EIC_eligible": flag((F.col("age") <= cfg.eic_age_limit) & non_payer),
        "CTC_eligible": flag((F.col("age") <= cfg.ctc_age_limit) & non_payer),
        "Blind": F.when(F.col("DEYE") == 1, F.lit(1)).when(F.col("DEYE") == 2, F.lit(0)),
    })


def unit_status_expr(members: Column, spouses: Column, null_roles: Column,
                     non_payers: Column, heads: Column, payers: Column | None = None,
                     keep_claimed: bool = True) -> Column:
    """Whether a unit is exported, or the first reason it is dropped.

    With ``keep_claimed=False`` a unit headed by a claimed dependent (no Payer) is
    dropped as 'dropped_claimed_dependent' instead of being exported.
    """
    expr = (
        F.when(null_roles > 0, F.lit("dropped_null_role"))
        .when(spouses > 1, F.lit("dropped_spouses"))
        .when(non_payers == members, F.lit("dropped_all_dependents"))
        .when(heads == 0, F.lit("dropped_no_head"))
    )
    if not keep_claimed and payers is not None:
        expr = expr.when(payers == 0, F.lit("dropped_claimed_dependent"))
    return expr.otherwise(F.lit("kept"))


def _role_counts() -> dict[str, Column]:
    return {
        "members": F.count(F.lit(1)),
        "spouses": F.count_if(known(F.col("payer_id") == SPOUSE)),
        "null_roles": F.count_if(F.col("payer_id").isNull()),
        "non_payers": F.count_if(known(F.col("payer_id") == NON_PAYER)),
        "payers": F.count_if(known(F.col("payer_id") == PAYER)),
        "heads": F.count_if(known(F.col("payer_id").isin(PAYER, CLAIMED_DEPENDENT))),
    }


def unit_status(roles: DataFrame, keep_claimed: bool = True) -> DataFrame:
    """Per person: their unit's status and number of heads, and whether they are its head.

    The head of a kept unit is its 'Payer', or its 'Claimed Dependent' when it has no
    Payer (see ``unit_status_expr`` for ``keep_claimed``).
    """
    unit = unit_window("TAXID")
    counts = {k: v.over(unit) for k, v in _role_counts().items()}
    status = unit_status_expr(counts["members"], counts["spouses"], counts["null_roles"],
                              counts["non_payers"], counts["heads"], counts["payers"], keep_claimed)
    return roles.withColumns({
        "unit_status": status,
        "unit_heads": F.when(counts["payers"] > 0, counts["payers"]).otherwise(counts["heads"]),
        "is_head": known(F.col("payer_id") == PAYER)
        | (known(F.col("payer_id") == CLAIMED_DEPENDENT) & (counts["payers"] == 0)),
    })


def valid_units(roles: DataFrame, keep_claimed: bool = True) -> DataFrame:
    """One row per final TAXID: members, spouses and status (kept or why dropped)."""
    agg = roles.groupBy("SERIAL", "TAXID").agg(*[v.alias(k) for k, v in _role_counts().items()])
    return agg.select(
        "TAXID", "members", "spouses",
        unit_status_expr(F.col("members"), F.col("spouses"), F.col("null_roles"),
                         F.col("non_payers"), F.col("heads"), F.col("payers"), keep_claimed).alias("status"),
    )


def form_tax_units(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG,
                   keep_claimed: bool = True) -> DataFrame:
    """Linked persons to persons with final units, roles, credit flags and unit status."""
    return (
        by_household(persons)
        .transform(lambda d: provisional_units(d, cfg))
        .transform(lambda d: reattach_students(d, cfg))
        .transform(lambda d: dependent_flags(d, cfg))
        .transform(lambda d: dependency_reason(d, cfg))
        .transform(lambda d: assign_roles(d, cfg))
        .transform(lambda d: credit_eligibility(d, cfg))
        .transform(lambda d: unit_status(d, keep_claimed))
    )


def role_violations(roles: DataFrame) -> DataFrame:
    """Persons left without a role by the payer ranking (third and later payers)."""
    return roles.where(F.col("ranked_payer_id").isNull()).select(
        "SERIAL", "PERNUM", F.col("reattached_TAXID").alias("TAXID"),
        F.col("payer_rank").cast("int").alias("payer_rank"),
    )


class RoleCheckError(RuntimeError):
    """Some persons got no valid filing role."""


def check_roles(roles: DataFrame, strict: bool = False) -> DataFrame:
    """Role violations; in strict mode raise when there is any."""
    violations = role_violations(roles)
    if strict and not violations.isEmpty():
        raise RoleCheckError("persons without a valid filing role: third or later payers in a unit")
    return violations
