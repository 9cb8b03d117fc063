"""Reference SQL (DuckDB dialect) for the queries, as an independent statement of their results.

The statements read the raw tables registered as views under their own names and
restate each rule in plain SQL (self-joins where the library uses windows, a global
ROW_NUMBER where it uses range-partitioned numbering), so the tests can compare the two.
``REFERENCE_SQL`` maps a query name to one self-contained WITH ... SELECT statement.
"""

from __future__ import annotations

# Variables of the fixed-width extract, in codebook order; those with implied decimals
# are read as doubles.
EXTRACT_COLUMNS = [
    "YEAR", "SAMPLE", "SERIAL", "CBSERIAL", "HHWT", "STATEFIP", "GQ", "PERNUM", "PERWT",
    "FAMUNIT", "FAMSIZE", "SUBFAM", "RELATE", "RELATED", "SPLOC", "MOMLOC", "POPLOC", "AGE",
    "SEX", "MARST", "RACE", "HISPAN", "SCHOOL", "EDUCD", "EMPSTAT", "UHRSWORK", "INCTOT",
    "INCWAGE", "POVERTY", "COUNTYFIP", "PUMA",
]
DECIMAL_COLUMNS = {"HHWT", "PERWT"}
SPM_AMOUNTS = [
    "SPM_Totval", "SPM_Resources", "SPM_PovThreshold", "SPM_SnapSub", "SPM_CapHouseSub",
    "SPM_SchLunch", "SPM_EngVal", "SPM_WICval", "SPM_StTax", "SPM_CapWkCCXpns",
    "SPM_MedXpns", "SPM_ChildCareXpns",
]
INCOMES = ["PINCP", "WAGP", "SEMP", "INTP", "SSP", "RETP", "SSIP", "PAP"]


def _layout_pivot() -> str:
    cols = []
    for c in EXTRACT_COLUMNS:
        cols.append(f"max(CASE WHEN name = '{c}' THEN start_pos END) AS {c}_s")
        cols.append(f"max(CASE WHEN name = '{c}' THEN width END) AS {c}_w")
        cols.append(f"max(CASE WHEN name = '{c}' THEN decimals END) AS {c}_d")
    return ",\n    ".join(cols)


def _field(c: str) -> str:
    raw = f"CAST(substr(v.l, p.{c}_s, p.{c}_w) AS BIGINT)"
    if c in DECIMAL_COLUMNS:
        return f"CAST({raw} AS DOUBLE) / power(10, p.{c}_d) AS {c}"
    return f"{raw} AS {c}"


STUDENT = "coalesce(age BETWEEN 18 AND 23 AND SCH IN (2, 3), false)"
LOW_INCOME_PARTNER = "coalesce(SPLOC <> 0 AND PINCP BETWEEN 0 AND 4300 AND MAR BETWEEN 2 AND 5, false)"
DISABLED_NONWORKER = "coalesce(DIS = 1 AND WKHP IS NULL, false)"
MARRIED_SPOUSE = "coalesce(SPLOC <> 0 AND MAR = 1, false)"
AREA = "puma BETWEEN 4203201 AND 4203211"


def _key(k: int, x: str, t: str = "") -> str:
    p = f"{t}." if t else ""
    return f"({p}SERIAL * 100000 + {k * 10000} + {p}FAMUNIT * 100 + {x})"


# The chain from raw tables to scored persons, one CTE per stage.
CHAIN_CTES = f"""
vars AS (
  SELECT extract_id, unnest(regexp_extract_all(xml, '(?s)<var .*?</var>')) AS v FROM codebooks
),
layout AS (
  SELECT extract_id,
    regexp_extract(v, 'name="([^"]*)"', 1) AS name,
    CAST(regexp_extract(v, 'StartPos="([0-9]+)"', 1) AS INTEGER) AS start_pos,
    CAST(regexp_extract(v, 'EndPos="([0-9]+)"', 1) AS INTEGER) AS end_pos,
    CAST(regexp_extract(v, 'width="([0-9]+)"', 1) AS INTEGER) AS width,
    coalesce(TRY_CAST(nullif(regexp_extract(v, 'dcml="([0-9]+)"', 1), '') AS INTEGER), 0) AS decimals,
    nullif(trim(regexp_extract(v, '<location[^>]*/>\\s*<labl[^>]*>([^<]*)</labl>', 1)), '') AS label
  FROM vars
),
layout_row AS (
  SELECT extract_id, sum(width) AS total,
    {_layout_pivot()}
  FROM layout GROUP BY extract_id
),
clean_lines AS (
  SELECT extract_id, line, rtrim(line, ' ' || chr(13)) AS l FROM ipums_lines
),
valid_lines AS (
  SELECT c.extract_id, c.l FROM clean_lines c JOIN layout_row r USING (extract_id)
  WHERE length(c.l) > 0 AND length(c.l) = r.total AND regexp_full_match(c.l, '[0-9]+')
),
extract AS (
  SELECT DISTINCT {", ".join(_field(c) for c in EXTRACT_COLUMNS)}
  FROM valid_lines v JOIN layout_row p USING (extract_id)
),
acs_hu AS (
  SELECT DISTINCT * FROM acs_persons WHERE ST = 42 AND strpos(SERIALNO, 'HU') > 0
),
spm_once AS (SELECT DISTINCT * FROM spm_persons),
persons AS (
  SELECT e.SERIAL, e.PERNUM, a.SERIALNO, s.st, s.puma, s.age, s.race, s.hispanic, s.wt,
    e.RELATE, e.FAMUNIT, e.SUBFAM, e.FAMSIZE, e.SPLOC, e.MOMLOC, e.POPLOC, e.PERWT,
    a.MAR, a.MARHW, a.SCH, a.DIS, a.DEYE, a.WKHP, {", ".join("a." + c for c in INCOMES)},
    s.SPM_ID, {", ".join("s." + c for c in SPM_AMOUNTS)},
    [{", ".join(f"a.PWGTP{i}" for i in range(1, 81))}] AS PWGTP
  FROM acs_hu a
  JOIN extract e ON e.CBSERIAL = CAST(substr(a.SERIALNO, 1, 4) AS BIGINT) * 1000000000
                                 + CAST(right(a.SERIALNO, 7) AS BIGINT)
                AND e.PERNUM = a.SPORDER
  JOIN spm_once s ON s.serialno = a.SERIALNO AND s.sporder = a.SPORDER
),
prov AS (
  SELECT *,
    count(*) OVER (PARTITION BY SERIAL, FAMUNIT, SUBFAM) AS TAXSIZE,
    CASE WHEN SUBFAM = 0 AND (coalesce(RELATE = 1, false) OR coalesce(age < 18, false)
         OR {MARRIED_SPOUSE} OR {LOW_INCOME_PARTNER} OR {STUDENT} OR {DISABLED_NONWORKER})
         THEN 1 END AS dependent_flag
  FROM persons
),
prov2 AS (
  SELECT *, CASE WHEN SUBFAM = 0 AND dependent_flag IS NULL THEN {_key(1, "PERNUM")}
                 ELSE {_key(0, "SUBFAM")} END AS TAXID0,
    CAST(coalesce(MOMLOC <> 0, false) AND {STUDENT} AS INTEGER) AS MOM_flag,
    CAST(coalesce(POPLOC <> 0, false) AND {STUDENT} AS INTEGER) AS POP_flag
  FROM prov
),
father_step AS (
  SELECT p.*, CASE WHEN p.POP_flag = 1 AND f.PERNUM IS NOT NULL THEN f.SUBFAM ELSE p.SUBFAM END AS SUBFAM1,
    f.SUBFAM AS father_subfam
  FROM prov2 p LEFT JOIN prov2 f ON f.SERIAL = p.SERIAL AND f.PERNUM = p.POPLOC AND p.POPLOC <> 0
),
mother_step AS (
  SELECT p.*, CASE WHEN p.MOM_flag = 1 AND m.PERNUM IS NOT NULL THEN m.SUBFAM1 ELSE p.SUBFAM1 END AS SUBFAM2,
    m0.SUBFAM AS mother_subfam
  FROM father_step p
  LEFT JOIN father_step m ON m.SERIAL = p.SERIAL AND m.PERNUM = p.MOMLOC AND p.MOMLOC <> 0
  LEFT JOIN prov2 m0 ON m0.SERIAL = p.SERIAL AND m0.PERNUM = p.MOMLOC AND p.MOMLOC <> 0
),
reattached AS (
  SELECT *, CASE WHEN MOM_flag = 1 OR POP_flag = 1 THEN {_key(0, "SUBFAM2")} ELSE TAXID0 END AS TAXID1
  FROM mother_step
),
flagged AS (
  SELECT *,
    CASE WHEN coalesce(age < 18, false) OR {STUDENT} OR ({DISABLED_NONWORKER} AND coalesce(age > 17, false))
         OR {LOW_INCOME_PARTNER} THEN 1 ELSE 0 END AS dependent_flag2,
    CASE WHEN coalesce(RELATE = 1, false) THEN 'Householder'
         WHEN coalesce(age < 18, false) THEN 'Under 18'
         WHEN {MARRIED_SPOUSE} THEN 'Married Spouse'
         WHEN {LOW_INCOME_PARTNER} THEN 'Dependent Unmarried Spouse'
         WHEN {STUDENT} THEN 'College Student'
         WHEN {DISABLED_NONWORKER} THEN 'Person with Disability' END AS dependent_rule,
    CASE WHEN coalesce(age > 17, false) THEN 'Over 18' ELSE 'Under 18' END AS flag_18,
    CASE WHEN PINCP > 4300 THEN 'Income Earned' WHEN PINCP <= 4300 THEN 'No Income' END AS flag_inc
  FROM reattached
),
ranked AS (
  SELECT *, 1 - dependent_flag2 AS payer,
    CASE WHEN min(dependent_flag2) OVER (PARTITION BY TAXID1) = 1 THEN 1 ELSE 0 END AS DepHH,
    row_number() OVER (PARTITION BY TAXID1 ORDER BY dependent_flag2, PERNUM) AS rnk
  FROM flagged
),
ranked2 AS (
  SELECT *,
    CASE WHEN payer = 0 THEN 'Non-Payer' WHEN rnk = 1 THEN 'Payer' WHEN rnk = 2 THEN 'Spouse' END AS ranked_role,
    (DepHH = 1 AND coalesce(dependent_rule = 'College Student', false) AND TAXSIZE = 1) AS claimed
  FROM ranked
),
roles AS (
  SELECT *,
    CASE WHEN claimed THEN {_key(1, "PERNUM")} ELSE TAXID1 END AS TAXID,
    CAST(claimed AS INTEGER) AS DSI_eligible,
    CASE WHEN claimed THEN 'Claimed Dependent'
         WHEN DepHH = 1 AND coalesce(dependent_rule = 'Householder', false) THEN 'Payer'
         WHEN DepHH = 1 AND coalesce(dependent_rule = 'Married Spouse', false) THEN 'Spouse'
         ELSE ranked_role END AS payer_id
  FROM ranked2
),
roles2 AS (
  SELECT *,
    CASE WHEN age <= 23 AND coalesce(payer_id = 'Non-Payer', false) THEN 1 ELSE 0 END AS EIC_eligible,
    CASE WHEN age <= 17 AND coalesce(payer_id = 'Non-Payer', false) THEN 1 ELSE 0 END AS CTC_eligible,
    CASE WHEN DEYE = 1 THEN 1 WHEN DEYE = 2 THEN 0 END AS Blind
  FROM roles
),
unit_status AS (
  SELECT TAXID, count(*) AS members,
    count(*) FILTER (WHERE payer_id = 'Spouse') AS spouses,
    count(*) FILTER (WHERE payer_id IS NULL) AS null_roles,
    count(*) FILTER (WHERE payer_id = 'Non-Payer') AS non_payers,
    count(*) FILTER (WHERE payer_id = 'Payer') AS payers,
    count(*) FILTER (WHERE payer_id IN ('Payer', 'Claimed Dependent')) AS heads
  FROM roles2 GROUP BY TAXID
),
valid AS (
  SELECT TAXID, members, spouses,
    CASE WHEN null_roles > 0 THEN 'dropped_null_role' WHEN spouses > 1 THEN 'dropped_spouses'
         WHEN non_payers = members THEN 'dropped_all_dependents' WHEN heads = 0 THEN 'dropped_no_head'
         ELSE 'kept' END AS status, payers
  FROM unit_status
),
members AS (
  SELECT r.*, v.status,
    (r.payer_id = 'Payer' OR (r.payer_id = 'Claimed Dependent' AND v.payers = 0)) AS is_head
  FROM roles2 r JOIN valid v USING (TAXID)
),
heads AS (SELECT * FROM members WHERE status = 'kept' AND coalesce(is_head, false)),
spouses AS (SELECT * FROM members WHERE status = 'kept' AND payer_id = 'Spouse'),
unit_agg AS (
  SELECT TAXID,
    CAST(coalesce(sum(WAGP), 0) AS BIGINT) AS e00200, CAST(coalesce(sum(SEMP), 0) AS BIGINT) AS e00900,
    CAST(coalesce(sum(INTP), 0) AS BIGINT) AS e00300, CAST(coalesce(sum(SSP), 0) AS BIGINT) AS e02400,
    CAST(coalesce(sum(RETP), 0) AS BIGINT) AS e01500, CAST(coalesce(sum(SSIP), 0) AS BIGINT) AS ssi_ben,
    CAST(coalesce(sum(PAP), 0) AS BIGINT) AS tanf_ben, CAST(coalesce(sum(PERWT), 0) AS DOUBLE) AS wt,
    CAST(count(*) FILTER (WHERE age > 65 AND payer_id = 'Non-Payer') AS BIGINT) AS elderly_dependents,
    CAST(sum(EIC_eligible) AS BIGINT) AS EIC_working, CAST(sum(CTC_eligible) AS BIGINT) AS n24,
    CAST(count(*) FILTER (WHERE age < 6) AS BIGINT) AS nu06,
    CAST(count(*) FILTER (WHERE age < 13) AS BIGINT) AS nu13,
    CAST(count(*) FILTER (WHERE age BETWEEN 18 AND 20) AS BIGINT) AS nu1820,
    CAST(count(*) FILTER (WHERE age >= 21) AS BIGINT) AS n21,
    CAST(count(*) FILTER (WHERE payer_id = 'Non-Payer') AS BIGINT) AS XTOT,
    CAST(max(DSI_eligible) AS INTEGER) AS DSI, CAST(count(*) AS BIGINT) AS unit_size
  FROM members WHERE status = 'kept' GROUP BY TAXID
),
records AS (
  SELECT u.*, h.MAR AS MAR_p, h.MARHW AS widow_p, h.PERWT AS wt_p, h.age AS age_head,
    h.Blind AS blind_head, h.WAGP AS e00200p_working, h.SEMP AS e00900p_working,
    h.SPM_ChildCareXpns AS f2441, h.SPM_SnapSub AS snap_ben, h.SPM_CapHouseSub AS housing_ben,
    s.age AS age_spouse, s.Blind AS blind_spouse, s.WAGP AS e00200s, s.SEMP AS e00900s, s.PERWT AS wt_s,
    s.TAXID IS NOT NULL AS has_spouse
  FROM unit_agg u LEFT JOIN heads h USING (TAXID) LEFT JOIN spouses s USING (TAXID)
),
records2 AS (
  SELECT *,
    CAST(coalesce(e00200p_working, 0) + coalesce(e00200s, 0) AS BIGINT) AS e00200_working,
    CAST(coalesce(e00900p_working, 0) + coalesce(e00900s, 0) AS BIGINT) AS e00900_working,
    CAST(e00200 + e00900 + e00300 + e02400 + e01500 + ssi_ben + tanf_ben AS BIGINT) AS AGI,
    CAST(coalesce(e00200p_working, 0) + coalesce(e00200s, 0) + coalesce(e00900p_working, 0)
         + coalesce(e00900s, 0) + e00300 + e02400 + e01500 + ssi_ben + tanf_ben AS BIGINT) AS AGI_working,
    CAST(e00200 - coalesce(e00200s, 0) AS BIGINT) AS e00200p,
    CAST(e00900 - coalesce(e00900s, 0) AS BIGINT) AS e00900p,
    CAST(coalesce(wt_p, 0) + coalesce(wt_s, 0) AS DOUBLE) AS s006,
    CAST(least(EIC_working, 3) AS BIGINT) AS EIC
  FROM records
),
unit_records AS (
  SELECT *,
    CAST(CASE WHEN coalesce(MAR_p = 2 AND widow_p = 1 AND EIC >= 1, false) THEN 5
         WHEN NOT has_spouse AND coalesce(MAR_p BETWEEN 2 AND 5, false) AND XTOT >= 1 THEN 4
         WHEN NOT has_spouse THEN 1 ELSE 2 END AS INTEGER) AS MARS,
    row_number() OVER (ORDER BY TAXID) AS RECID
  FROM records2
),
current AS (
  SELECT scenario, RECID, run_id, computed_at, combined, iitax, payrolltax, aftertax_income FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario, RECID ORDER BY computed_at DESC, run_id DESC) AS rn
    FROM (SELECT DISTINCT lower(regexp_replace(scenario, '^\\s+|\\s+$', '', 'g')) AS scenario,
                 RECID, run_id, computed_at, combined, iitax, payrolltax, aftertax_income
          FROM tax_results)
  ) WHERE rn = 1
),
unit_results AS (
  SELECT k.TAXID, k.RECID,
    r.combined, r.aftertax_income, b.combined AS Base_combined, b.aftertax_income AS Base_aftertax_income
  FROM unit_records k
  LEFT JOIN current r ON r.RECID = k.TAXID AND r.scenario = 'arp'
  LEFT JOIN current b ON b.RECID = k.TAXID AND b.scenario = 'baseline'
),
attached AS (
  SELECT m.*, u.combined, u.aftertax_income, u.Base_combined, u.Base_aftertax_income
  FROM members m LEFT JOIN unit_results u ON u.TAXID = m.TAXID
),
unit_tax AS (
  SELECT SPM_ID,
    coalesce(sum(Base_combined), 0) AS base_hh_tax, coalesce(sum(combined), 0) AS reform_hh_tax
  FROM (SELECT DISTINCT SPM_ID, TAXID, Base_combined, combined FROM attached) GROUP BY SPM_ID
),
unit_missing AS (
  SELECT SPM_ID, bool_or(Base_combined IS NULL) AS base_missing, bool_or(combined IS NULL) AS reform_missing
  FROM attached GROUP BY SPM_ID
),
scored0 AS (
  SELECT a.*, t.base_hh_tax, t.reform_hh_tax,
    coalesce(SPM_SnapSub, 0) + coalesce(SPM_CapHouseSub, 0) + coalesce(SPM_SchLunch, 0)
      + coalesce(SPM_EngVal, 0) + coalesce(SPM_WICval, 0) AS inkind,
    coalesce(SPM_CapWkCCXpns, 0) + coalesce(SPM_MedXpns, 0) AS expenses
  FROM attached a JOIN unit_tax t USING (SPM_ID)
),
scored1 AS (
  SELECT *,
    CAST(coalesce(SPM_Totval, 0) - base_hh_tax + inkind - coalesce(SPM_StTax, 0) - expenses AS DOUBLE) AS base_resources,
    CAST(coalesce(SPM_Totval, 0) - reform_hh_tax + inkind - coalesce(SPM_StTax, 0) - expenses AS DOUBLE) AS reform_resources,
    CAST(coalesce(SPM_Totval, 0) * 0.97 - base_hh_tax + inkind - coalesce(SPM_StTax, 0) - expenses AS DOUBLE) AS local_base_resources
  FROM scored0
),
scored AS (
  SELECT *,
    CAST(base_resources < SPM_PovThreshold AS INTEGER) AS base_pov,
    CAST(base_resources < 0.5 * SPM_PovThreshold AS INTEGER) AS base_deeppov,
    CAST(reform_resources < SPM_PovThreshold AS INTEGER) AS reform_pov,
    CAST(reform_resources < 0.5 * SPM_PovThreshold AS INTEGER) AS reform_deeppov,
    CAST(SPM_Resources < 0.5 * SPM_PovThreshold AS INTEGER) AS SPM_deeppov,
    CASE WHEN local_base_resources < SPM_PovThreshold THEN 1 ELSE 0 END AS local_reform_pov,
    CASE WHEN hispanic = 1 THEN 'Hispanic (Any Race)'
         WHEN hispanic = 0 AND race = 1 THEN 'White (Non-Hispanic)'
         WHEN hispanic = 0 AND race = 2 THEN 'Black (Non-Hispanic)'
         WHEN hispanic = 0 AND race = 3 THEN 'Asian (Non-Hispanic)'
         WHEN hispanic = 0 AND race = 4 THEN 'Other (Non-Hispanic)' END AS race_recode,
    CASE WHEN age < 18 THEN 'Child' WHEN age > 65 THEN 'Senior' ELSE 'Adult' END AS age_recode,
    CASE WHEN SPM_Totval >= 0 AND SPM_Totval < 5000 THEN '$1 - $4,999'
         WHEN SPM_Totval >= 5000 AND SPM_Totval < 10000 THEN '$5,000 - $9,999'
         WHEN SPM_Totval >= 10000 AND SPM_Totval < 15000 THEN '10,000 - $14,999'
         WHEN SPM_Totval >= 15000 AND SPM_Totval < 20000 THEN '$15,000 - $19,999'
         WHEN SPM_Totval >= 20000 THEN '$20,000 or more' END AS inc_groups,
    CASE WHEN SPM_Totval >= 0 AND SPM_Totval < 5000 THEN 1 WHEN SPM_Totval >= 5000 AND SPM_Totval < 10000 THEN 2
         WHEN SPM_Totval >= 10000 AND SPM_Totval < 15000 THEN 3 WHEN SPM_Totval >= 15000 AND SPM_Totval < 20000 THEN 4
         WHEN SPM_Totval >= 20000 THEN 5 END AS band_order
  FROM scored1
),
single AS (
  SELECT m.*, r.combined, r.aftertax_income
  FROM members m LEFT JOIN current r ON r.RECID = m.TAXID AND r.scenario = 'alt'
  WHERE m.status = 'kept'
),
aftertax AS (
  SELECT *,
    CAST(coalesce(aftertax_income, 0) + coalesce(SPM_SnapSub, 0) + coalesce(SPM_CapHouseSub, 0)
      + coalesce(SPM_SchLunch, 0) + coalesce(SPM_EngVal, 0) + coalesce(SPM_WICval, 0)
      - coalesce(SPM_CapWkCCXpns, 0) - coalesce(SPM_MedXpns, 0) AS DOUBLE) AS reform_resources2
  FROM single
),
area AS (SELECT * FROM scored WHERE {AREA})
"""

KEY = "SERIAL, PERNUM"


def _with(select: str) -> str:
    return "WITH " + CHAIN_CTES.strip().rstrip(",") + "\n" + select.strip()


def _hist(values_cte: str, bins: int = 30) -> str:
    return f"""
, hv AS ({values_cte}),
  st AS (SELECT min(v) AS lo, max(v) AS hi FROM hv WHERE v IS NOT NULL),
  binned AS (
    SELECT CASE WHEN st.hi = st.lo THEN 1
                ELSE least(CAST(floor((v - st.lo) / ((st.hi - st.lo) / {bins})) AS BIGINT) + 1, {bins}) END AS bin
    FROM hv, st WHERE v IS NOT NULL),
  bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1}))
SELECT b.bin, st.lo + (b.bin - 1) * ((st.hi - st.lo) / {bins}) AS bin_low,
       st.lo + b.bin * ((st.hi - st.lo) / {bins}) AS bin_high,
       CAST((SELECT count(*) FROM binned x WHERE x.bin = b.bin) AS BIGINT) AS count
FROM bins b, st
"""


LAYOUT_SQL = _with("SELECT extract_id, name, start_pos, end_pos, width, decimals, label FROM layout")
EXTRACT_SQL = _with("SELECT * FROM extract")
PERSONS_SQL = _with("SELECT * FROM persons")
QUARANTINE_SQL = _with("""
SELECT c.extract_id, c.line,
  CASE WHEN r.total IS NULL THEN 'no codebook' WHEN length(c.l) <> r.total THEN 'length' ELSE 'non-digit' END AS reason
FROM clean_lines c LEFT JOIN layout_row r USING (extract_id)
WHERE length(c.l) > 0 AND (r.total IS NULL OR length(c.l) <> r.total OR NOT regexp_full_match(c.l, '[0-9]+'))""")
PROVISIONAL_UNITS_SQL = _with(f"SELECT {KEY}, TAXSIZE, dependent_flag, TAXID0 AS TAXID FROM prov2")
PARENT_LOOKUP_SQL = _with(f"SELECT {KEY}, CAST(mother_subfam AS BIGINT) AS mother_subfam, CAST(father_subfam AS BIGINT) AS father_subfam FROM mother_step")
REATTACH_SQL = _with(f"SELECT {KEY}, MOM_flag, POP_flag, SUBFAM2 AS SUBFAM, TAXID1 AS TAXID FROM reattached")
DEPENDENT_FLAGS_SQL = _with(f"SELECT {KEY}, dependent_flag2, 1 - dependent_flag2 AS payer FROM flagged")
DEPENDENCY_REASON_SQL = _with(f"SELECT {KEY}, dependent_rule, flag_18, flag_inc FROM flagged")
ASSIGN_ROLES_SQL = _with(f"SELECT {KEY}, TAXID, payer_id, DepHH, DSI_eligible FROM roles")
CHECK_ROLES_SQL = _with(f"SELECT {KEY}, TAXID1 AS TAXID, CAST(rnk AS INTEGER) AS payer_rank FROM ranked2 WHERE ranked_role IS NULL")
CREDIT_SQL = _with(f"SELECT {KEY}, EIC_eligible, CTC_eligible, Blind FROM roles2")
VALID_UNITS_SQL = _with("SELECT TAXID, members, spouses, status FROM valid")
SPOUSE_SQL = _with("SELECT TAXID, age_spouse, blind_spouse, e00200s, e00900s, wt_s FROM unit_records WHERE has_spouse")
HEAD_SQL = _with("SELECT TAXID, MAR_p, widow_p, wt_p, age_head, blind_head, e00200p_working, e00900p_working, f2441, snap_ben, housing_ben FROM unit_records")
TOTALS_SQL = _with("SELECT TAXID, e00200, e00900, e00300, e02400, e01500, ssi_ben, tanf_ben, wt FROM unit_records")
COUNTS_SQL = _with("SELECT TAXID, elderly_dependents, EIC_working, n24, nu06, nu13, nu1820, n21, XTOT, DSI, unit_size FROM unit_records")
DERIVED_SQL = _with("SELECT TAXID, e00200_working, e00900_working, AGI, AGI_working, e00200p, e00900p, s006 FROM unit_records")
FILING_STATUS_SQL = _with("SELECT TAXID, EIC, MARS FROM unit_records")
RECORD_IDS_SQL = _with("SELECT TAXID, CAST(RECID AS BIGINT) AS RECID FROM unit_records")
EXPORT_KEYS_SQL = _with("SELECT CAST(RECID AS BIGINT) AS RECID, TAXID, 2018 AS FLPDYR, MARS, XTOT, AGI, s006 FROM unit_records")
BY_FILING_STATUS_SQL = _with("""
SELECT MARS, count(*) AS units, sum(s006) AS weighted_units, CAST(sum(AGI) AS BIGINT) AS agi,
       sum(s006 * AGI) AS weighted_agi FROM unit_records GROUP BY MARS""")
ROLE_BY_MAR_SQL = _with("SELECT payer_id, MAR, count(*) AS persons FROM roles2 GROUP BY payer_id, MAR")
UNMARRIED_SPOUSES_SQL = _with("SELECT RELATE, count(*) AS persons FROM roles2 WHERE payer_id = 'Spouse' AND MAR BETWEEN 2 AND 5 GROUP BY RELATE")
FILERS_SQL = _with("""
SELECT filers, count(*) AS units FROM (
  SELECT TAXID, CAST(count(*) FILTER (WHERE payer_id IS NULL OR payer_id <> 'Non-Payer') AS BIGINT) AS filers
  FROM roles2 GROUP BY TAXID) GROUP BY filers""")
ALL_DEPENDENT_SQL = _with("SELECT dependent_rule, count(*) AS persons FROM roles2 WHERE DepHH = 1 GROUP BY dependent_rule")
UNPARTNERED_SQL = _with("""
SELECT FAMSIZE, count(*) AS n, sum(PERWT) AS m FROM persons WHERE FAMSIZE <> 1 AND SPLOC = 0 GROUP BY FAMSIZE
UNION ALL SELECT NULL, count(*), sum(PERWT) FROM persons WHERE FAMSIZE <> 1 AND SPLOC = 0""")
SUFFIX_SQL = _with("SELECT TAXID1 % 100000 AS suffix, count(*) AS persons FROM reattached GROUP BY 1")
SUBFAMILY_SQL = _with("SELECT SUBFAM2 AS SUBFAM, count(*) AS persons FROM reattached WHERE SUBFAM2 IS NOT NULL GROUP BY 1")
UNITS_WITH_CHILDREN_SQL = _with("""
SELECT n, count(*) AS units FROM (
  SELECT TAXID, CASE WHEN max(CAST(age < 18 AS INTEGER)) = 1 THEN coalesce(sum(PERWT), 0) ELSE 0 END AS n
  FROM roles2 GROUP BY TAXID) GROUP BY n""")
CURRENT_RESULTS_SQL = _with("SELECT * FROM current")
JOIN_SCENARIOS_SQL = _with("SELECT TAXID, CAST(RECID AS BIGINT) AS RECID, combined, aftertax_income, Base_combined, Base_aftertax_income FROM unit_results")
ATTACH_LEFT_SQL = _with(f"SELECT {KEY}, TAXID, SPM_ID, combined, aftertax_income, Base_combined, Base_aftertax_income FROM attached")
ATTACH_RIGHT_SQL = _with(f"SELECT {KEY}, TAXID, combined, aftertax_income FROM single")
COVERAGE_SQL = _with("""
SELECT c.scenario,
  count(*) FILTER (WHERE k.TAXID IS NOT NULL) AS units_with_result,
  (SELECT count(*) FROM unit_records) - count(*) FILTER (WHERE k.TAXID IS NOT NULL) AS units_without_result,
  count(*) FILTER (WHERE k.TAXID IS NULL) AS orphan_results
FROM current c LEFT JOIN unit_records k ON k.TAXID = c.RECID GROUP BY c.scenario""")
WINNERS_LOSERS_SQL = _with("""
SELECT scenario, category, count(*) AS units, sum(s006) AS weighted_units, sum(s006 * change) AS weighted_change FROM (
  SELECT r.scenario, k.s006, r.combined - b.combined AS change,
    CASE WHEN r.combined - b.combined < 0 THEN 'tax cut' WHEN r.combined - b.combined > 0 THEN 'tax increase'
         ELSE 'no change' END AS category
  FROM current r JOIN current b ON b.RECID = r.RECID AND b.scenario = 'baseline'
  JOIN unit_records k ON k.TAXID = r.RECID
  WHERE r.scenario IN ('arp', 'alt')) GROUP BY scenario, category""")
SPM_UNIT_TAX_SQL = _with("""
SELECT SPM_ID, 'baseline' AS scenario, base_hh_tax AS hh_tax, base_missing AS missing_tax FROM unit_tax JOIN unit_missing USING (SPM_ID)
UNION ALL
SELECT SPM_ID, 'arp', reform_hh_tax, reform_missing FROM unit_tax JOIN unit_missing USING (SPM_ID)""")
SPM_UNIT_TAX_BY_VALUE_SQL = _with("""
SELECT SPM_ID, 'baseline' AS scenario, coalesce(sum(DISTINCT Base_combined), 0) AS hh_tax FROM attached GROUP BY SPM_ID
UNION ALL
SELECT SPM_ID, 'arp', coalesce(sum(DISTINCT combined), 0) FROM attached GROUP BY SPM_ID""")
SPM_RESOURCES_SQL = _with(f"SELECT {KEY}, SPM_ID, base_hh_tax, reform_hh_tax, base_resources, reform_resources FROM scored")
POVERTY_FLAGS_SQL = _with(f"SELECT {KEY}, base_pov, base_deeppov, reform_pov, reform_deeppov, SPM_deeppov FROM scored")
HAIRCUT_SQL = _with(f"SELECT {KEY}, local_base_resources, local_reform_pov FROM scored")
CLOSED_GAP_SQL = _with(f"""
SELECT {KEY}, SPM_ID, base_resources, reform_resources,
  CASE WHEN reform_pov = 1 THEN SPM_Resources ELSE reform_resources END AS closedgap_resources,
  sum(wt) OVER (PARTITION BY SPM_ID) AS wt
FROM area""")
AFTERTAX_SQL = _with(f"""
SELECT {KEY}, TAXID, reform_resources2 AS reform_resources,
  CASE WHEN reform_resources2 < SPM_PovThreshold THEN 1 ELSE 0 END AS reform_pov FROM aftertax""")
SCORE_SQL = _with(f"""
SELECT {KEY}, TAXID, SPM_ID, puma, wt, base_hh_tax, reform_hh_tax, base_resources, reform_resources,
  base_pov, base_deeppov, reform_pov, reform_deeppov, SPM_deeppov, local_base_resources, local_reform_pov,
  race_recode, age_recode, inc_groups FROM scored""")
POVERTY_RATE_SQL = _with("""
SELECT reform_pov, weighted, weighted / sum(weighted) OVER () AS share FROM (
  SELECT CASE WHEN reform_resources2 < SPM_PovThreshold THEN 1 ELSE 0 END AS reform_pov, sum(PERWT) AS weighted
  FROM aftertax GROUP BY 1)""")
REPLICATE_TOTALS_SQL = _with("""
SELECT race_recode, base_pov, CAST(i AS INTEGER) AS replicate, CAST(sum(PWGTP[i]) AS BIGINT) AS total
FROM area, range(1, 81) t(i) GROUP BY race_recode, base_pov, i""")
REPLICATE_SHARES_SQL = _with("""
SELECT race_recode, base_pov, replicate,
  CASE WHEN sum(total) OVER (PARTITION BY race_recode, replicate) = 0 THEN NULL
       ELSE total / sum(total) OVER (PARTITION BY race_recode, replicate) END AS share
FROM (SELECT race_recode, base_pov, CAST(i AS INTEGER) AS replicate, CAST(sum(PWGTP[i]) AS BIGINT) AS total
      FROM area, range(1, 81) t(i) GROUP BY race_recode, base_pov, i)""")
REPLICATE_INTERVAL_SQL = _with("""
SELECT race_recode, base_pov, quantile_cont(share, 0.025) AS ci_low, avg(share) AS est,
  quantile_cont(share, 0.975) AS ci_high FROM (
  SELECT race_recode, base_pov, replicate,
    CASE WHEN sum(total) OVER (PARTITION BY race_recode, replicate) = 0 THEN NULL
         ELSE total / sum(total) OVER (PARTITION BY race_recode, replicate) END AS share
  FROM (SELECT race_recode, base_pov, CAST(i AS INTEGER) AS replicate, CAST(sum(PWGTP[i]) AS BIGINT) AS total
        FROM area, range(1, 81) t(i) GROUP BY race_recode, base_pov, i))
WHERE base_pov = 1 GROUP BY race_recode, base_pov""")
REPLICATE_INTERVAL_REFORM_SQL = _with("""
SELECT race_recode, reform_pov, quantile_cont(share, 0.025) AS ci_low, avg(share) AS est,
  quantile_cont(share, 0.975) AS ci_high FROM (
  SELECT race_recode, reform_pov, replicate,
    CASE WHEN sum(total) OVER (PARTITION BY race_recode, replicate) = 0 THEN NULL
         ELSE total / sum(total) OVER (PARTITION BY race_recode, replicate) END AS share
  FROM (SELECT race_recode, reform_pov, CAST(i AS INTEGER) AS replicate, CAST(sum(PWGTP[i]) AS BIGINT) AS total
        FROM area, range(1, 81) t(i) GROUP BY race_recode, reform_pov, i))
WHERE reform_pov = 1 GROUP BY race_recode, reform_pov""")
POVERTY_GAP_SQL = _with("""
SELECT sum(SPM_PovThreshold) - sum(reform_resources) AS Reform_Gap,
  sum(SPM_PovThreshold) - sum(base_resources) AS Base_Gap,
  (sum(SPM_PovThreshold) - sum(base_resources)) - (sum(SPM_PovThreshold) - sum(reform_resources)) AS Difference
FROM area""")
POVERTY_GAP_BY_UNIT_SQL = _with("""
SELECT SPM_ID, sum(SPM_PovThreshold - reform_resources) AS Reform_Gap,
  sum(SPM_PovThreshold - base_resources) AS Base_Gap,
  sum(SPM_PovThreshold - base_resources) - sum(SPM_PovThreshold - reform_resources) AS Difference
FROM area GROUP BY SPM_ID""")
WEIGHTED_CHANGE_SQL = _with("""
SELECT sum(b * w) AS base, sum(r * w) AS reform, sum(r * w) - sum(b * w) AS difference FROM (
  SELECT SPM_ID, max(base_resources) AS b, max(reform_resources) AS r, sum(wt) AS w FROM area GROUP BY SPM_ID)""")
HOUSING_SQL = _with("""
SELECT g.band_order, g.inc_groups, g.mean, g.income, g.count, 100 * g.count / sum(g.count) OVER () AS percent,
  h.share_pct AS benchmark_pct
FROM (SELECT band_order, inc_groups, sum(SPM_CapHouseSub * wt) / sum(wt) / 12 AS mean,
        sum(SPM_Totval * wt) / sum(wt) AS income, sum(wt) AS count
      FROM area WHERE SPM_CapHouseSub > 0 GROUP BY band_order, inc_groups) g
LEFT JOIN housing_benchmark h ON h.band_order = g.band_order
ORDER BY g.band_order NULLS LAST""")
RATE_BY_GROUP_SQL = _with("""
SELECT race_recode, age_recode, sum(wt) AS persons_weighted,
  CASE WHEN sum(wt) <> 0 THEN sum(wt * base_pov) / sum(wt) END AS base_rate,
  CASE WHEN sum(wt) <> 0 THEN sum(wt * reform_pov) / sum(wt) END AS reform_rate
FROM scored GROUP BY race_recode, age_recode""")
CHANGE_BY_AREA_SQL = _with("""
SELECT puma, sum(wt) AS persons_weighted,
  coalesce(sum(wt) FILTER (WHERE base_pov = 1), 0) AS base_poor,
  coalesce(sum(wt) FILTER (WHERE reform_pov = 1), 0) AS reform_poor,
  coalesce(sum(wt) FILTER (WHERE base_pov = 1 AND reform_pov = 0), 0) AS lifted,
  coalesce(sum(wt) FILTER (WHERE base_pov = 0 AND reform_pov = 1), 0) AS pushed
FROM scored GROUP BY puma""")
DEEP_POVERTY_SQL = _with("""
SELECT 'published' AS measure, coalesce(sum(wt) FILTER (WHERE SPM_deeppov = 1), 0) AS weighted_deep,
  coalesce(sum(wt) FILTER (WHERE SPM_deeppov = 1), 0) / sum(wt) AS rate FROM scored
UNION ALL SELECT 'baseline', coalesce(sum(wt) FILTER (WHERE base_deeppov = 1), 0),
  coalesce(sum(wt) FILTER (WHERE base_deeppov = 1), 0) / sum(wt) FROM scored
UNION ALL SELECT 'reform', coalesce(sum(wt) FILTER (WHERE reform_deeppov = 1), 0),
  coalesce(sum(wt) FILTER (WHERE reform_deeppov = 1), 0) / sum(wt) FROM scored""")
INVARIANTS_SQL = _with("""
SELECT 'person_count' AS "check", CAST(NULL AS BIGINT) AS TAXID,
  (SELECT count(*) FROM persons) - (SELECT count(*) FROM roles2) AS detail
WHERE (SELECT count(*) FROM persons) <> (SELECT count(*) FROM roles2)
UNION ALL
SELECT 'spans_households', TAXID, count(DISTINCT SERIAL) FROM roles2 GROUP BY TAXID HAVING count(DISTINCT SERIAL) > 1
UNION ALL
SELECT 'head_count', TAXID, count(*) FILTER (WHERE is_head) FROM members WHERE status = 'kept'
GROUP BY TAXID HAVING count(*) FILTER (WHERE is_head) <> 1""")
RACE_RECODE_SQL = _with("""
SELECT DISTINCT serialno, sporder,
  CASE WHEN hispanic = 1 THEN 'Hispanic (Any Race)'
       WHEN hispanic = 0 AND race = 1 THEN 'White (Non-Hispanic)'
       WHEN hispanic = 0 AND race = 2 THEN 'Black (Non-Hispanic)'
       WHEN hispanic = 0 AND race = 3 THEN 'Asian (Non-Hispanic)'
       WHEN hispanic = 0 AND race = 4 THEN 'Other (Non-Hispanic)' END AS race_recode
FROM spm_persons""")
AGE_RECODE_SQL = _with("""
SELECT DISTINCT serialno, sporder,
  CASE WHEN age < 18 THEN 'Child' WHEN age > 65 THEN 'Senior' ELSE 'Adult' END AS age_recode FROM spm_persons""")
INCOME_BANDS_SQL = _with("""
SELECT DISTINCT serialno, sporder,
  CASE WHEN SPM_Totval >= 0 AND SPM_Totval < 5000 THEN '$1 - $4,999'
       WHEN SPM_Totval >= 5000 AND SPM_Totval < 10000 THEN '$5,000 - $9,999'
       WHEN SPM_Totval >= 10000 AND SPM_Totval < 15000 THEN '10,000 - $14,999'
       WHEN SPM_Totval >= 15000 AND SPM_Totval < 20000 THEN '$15,000 - $19,999'
       WHEN SPM_Totval >= 20000 THEN '$20,000 or more' END AS inc_groups,
  CASE WHEN SPM_Totval >= 0 AND SPM_Totval < 5000 THEN 1 WHEN SPM_Totval >= 5000 AND SPM_Totval < 10000 THEN 2
       WHEN SPM_Totval >= 10000 AND SPM_Totval < 15000 THEN 3 WHEN SPM_Totval >= 15000 AND SPM_Totval < 20000 THEN 4
       WHEN SPM_Totval >= 20000 THEN 5 END AS band_order
FROM spm_persons""")
SERIAL_KEY_SQL = _with("""
SELECT DISTINCT 'acs' AS source, SERIALNO AS serial, CAST(SPORDER AS BIGINT) AS pernum, right(SERIALNO, 7) AS serial_recode
FROM acs_persons
UNION ALL
SELECT 'extract', CAST(CBSERIAL AS VARCHAR), PERNUM, right(CAST(CBSERIAL AS VARCHAR), 7) FROM extract""")
SOURCE_COVERAGE_SQL = _with("""
SELECT in_acs, in_extract, in_spm, count(*) AS persons FROM (
  SELECT cb, pn, bool_or(src = 'a') AS in_acs, bool_or(src = 'e') AS in_extract, bool_or(src = 's') AS in_spm FROM (
    SELECT CAST(substr(SERIALNO, 1, 4) AS BIGINT) * 1000000000 + CAST(right(SERIALNO, 7) AS BIGINT) AS cb,
           CAST(SPORDER AS BIGINT) AS pn, 'a' AS src
    FROM acs_persons WHERE ST = 42 AND strpos(SERIALNO, 'HU') > 0
    UNION ALL
    SELECT CBSERIAL, PERNUM, 'e' FROM extract WHERE STATEFIP = 42 AND (CBSERIAL // 10000000) % 100 = 0
    UNION ALL
    SELECT CAST(substr(serialno, 1, 4) AS BIGINT) * 1000000000 + CAST(right(serialno, 7) AS BIGINT),
           CAST(sporder AS BIGINT), 's'
    FROM spm_persons WHERE st = 42 AND strpos(serialno, 'HU') > 0
  ) GROUP BY cb, pn
) GROUP BY in_acs, in_extract, in_spm""")
DUPLICATES_SQL = _with("""
SELECT 'acs_persons' AS table_name, (SELECT count(*) FROM acs_persons) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM acs_persons)) AS distinct_rows,
  (SELECT count(*) FROM acs_persons) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acs_persons)) AS extra_copies
UNION ALL SELECT 'ipums_lines', (SELECT count(*) FROM ipums_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM ipums_lines)),
  (SELECT count(*) FROM ipums_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ipums_lines))
UNION ALL SELECT 'spm_persons', (SELECT count(*) FROM spm_persons), (SELECT count(*) FROM (SELECT DISTINCT * FROM spm_persons)),
  (SELECT count(*) FROM spm_persons) - (SELECT count(*) FROM (SELECT DISTINCT * FROM spm_persons))
UNION ALL SELECT 'tax_results', (SELECT count(*) FROM tax_results), (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_results)),
  (SELECT count(*) FROM tax_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_results))""")
KINSHIP_SQL = _with("""
SELECT DISTINCT * FROM (
  SELECT x.SERIAL, x.PERNUM, 'SPLOC' AS pointer, x.SPLOC AS target,
    CASE WHEN NOT EXISTS (SELECT 1 FROM extract y WHERE y.SERIAL = x.SERIAL AND y.PERNUM = x.SPLOC) THEN 'missing'
         WHEN NOT EXISTS (SELECT 1 FROM extract y WHERE y.SERIAL = x.SERIAL AND y.PERNUM = x.SPLOC AND y.SPLOC = x.PERNUM)
         THEN 'not_reciprocal' END AS problem
  FROM extract x WHERE x.SPLOC <> 0
  UNION ALL
  SELECT x.SERIAL, x.PERNUM, 'MOMLOC', x.MOMLOC,
    CASE WHEN NOT EXISTS (SELECT 1 FROM extract y WHERE y.SERIAL = x.SERIAL AND y.PERNUM = x.MOMLOC) THEN 'missing' END
  FROM extract x WHERE x.MOMLOC <> 0
  UNION ALL
  SELECT x.SERIAL, x.PERNUM, 'POPLOC', x.POPLOC,
    CASE WHEN NOT EXISTS (SELECT 1 FROM extract y WHERE y.SERIAL = x.SERIAL AND y.PERNUM = x.POPLOC) THEN 'missing' END
  FROM extract x WHERE x.POPLOC <> 0
) WHERE problem IS NOT NULL""")


def _hist_sql(values: str) -> str:
    h = _hist(values)
    return "WITH " + CHAIN_CTES.strip().rstrip(",") + h


AGE_HISTOGRAM_SQL = _hist_sql("SELECT CAST(age AS DOUBLE) AS v FROM persons")
DEPENDENT_UNIT_SIZE_HISTOGRAM_SQL = _hist_sql(
    "SELECT CAST(TAXSIZE AS DOUBLE) AS v FROM roles2 WHERE DepHH = 1 AND dependent_rule = 'Householder'")
RESOURCE_CHANGE_HISTOGRAM_SQL = _hist_sql("SELECT SPM_Resources - reform_resources AS v FROM scored")

ZIP_JOIN_SQL = "WITH " + CHAIN_CTES.strip().rstrip(",") + """,
  a AS (SELECT row_number() OVER (ORDER BY right(SERIALNO, 7), SPORDER, SERIALNO) AS row_no, SERIALNO, SPORDER
        FROM (SELECT DISTINCT SERIALNO, SPORDER FROM acs_persons WHERE ST = 42)),
  e AS (SELECT row_number() OVER (ORDER BY CBSERIAL % 10000000, PERNUM, """ + ", ".join(EXTRACT_COLUMNS) + """) AS row_no,
               CBSERIAL, PERNUM FROM extract WHERE STATEFIP = 42)
SELECT coalesce(a.row_no, e.row_no) AS row_no, a.SERIALNO, a.SPORDER, e.CBSERIAL, e.PERNUM,
  coalesce(a.SERIALNO IS NOT NULL AND e.CBSERIAL IS NOT NULL
           AND e.CBSERIAL % 10000000 = TRY_CAST(right(a.SERIALNO, 7) AS BIGINT) AND e.PERNUM = a.SPORDER, false) AS keys_agree
FROM a FULL OUTER JOIN e ON a.row_no = e.row_no"""

# Every scenario's pooled tax per poverty unit, and each person's resources under it.
SCENARIO_CTES = """,
pooled AS (
  SELECT p.SPM_ID, n.scenario, coalesce(sum(c.combined), 0) AS tax, bool_or(c.combined IS NULL) AS missing
  FROM (SELECT DISTINCT SPM_ID, TAXID, status FROM members) p
  CROSS JOIN (SELECT DISTINCT scenario FROM current) n
  LEFT JOIN current c ON c.RECID = p.TAXID AND c.scenario = n.scenario AND p.status = 'kept'
  GROUP BY p.SPM_ID, n.scenario
),
outcomes AS (
  SELECT s.wt, s.age, s.puma, s.SPM_PovThreshold, s.base_pov = 1 AS base_poor, t.scenario, t.missing,
    s.base_resources + s.base_hh_tax - t.tax AS resources,
    s.base_resources + s.base_hh_tax - t.tax < s.SPM_PovThreshold AS poor
  FROM scored s JOIN pooled t USING (SPM_ID)
),
changes AS (
  SELECT r.scenario, k.TAXID, k.AGI, k.s006, r.combined - b.combined AS change
  FROM current r JOIN current b ON b.RECID = r.RECID AND b.scenario = 'baseline'
  JOIN unit_records k ON k.TAXID = r.RECID
)
"""
COMPARE_REFORMS_SQL = _with(SCENARIO_CTES + """
SELECT scenario, coalesce(sum(wt) FILTER (WHERE poor), 0) / nullif(sum(wt), 0) AS poverty_rate,
  coalesce(sum(wt) FILTER (WHERE poor AND age < 18), 0) / nullif(sum(wt) FILTER (WHERE age < 18), 0) AS child_poverty_rate,
  coalesce(sum(wt) FILTER (WHERE base_poor AND NOT poor), 0) AS lifted,
  coalesce(sum(wt) FILTER (WHERE NOT base_poor AND poor), 0) AS pushed,
  coalesce(sum(wt) FILTER (WHERE missing), 0) AS missing,
  coalesce((SELECT sum(s006 * change) FROM changes c WHERE c.scenario = o.scenario), 0) AS tax_change
FROM outcomes o GROUP BY scenario""")
POVERTY_GAP_WEIGHTED_SQL = _with(SCENARIO_CTES + f"""
SELECT scenario, coalesce(sum(wt) FILTER (WHERE poor AND {AREA}), 0) AS poor_weighted,
  coalesce(sum(wt * (SPM_PovThreshold - resources)) FILTER (WHERE poor AND {AREA}), 0) AS weighted_gap
FROM outcomes GROUP BY scenario""")
TAX_CHANGE_BY_INCOME_SQL = _with(SCENARIO_CTES + """,
fifths AS (
  SELECT TAXID, CAST(CASE WHEN sum(s006) OVER () = 0 THEN 1 ELSE least(5, 1 + floor(5 * coalesce(sum(s006) OVER (
    ORDER BY AGI RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) / sum(s006) OVER ())) END AS INTEGER) AS fifth
  FROM unit_records
)
SELECT scenario, fifth, count(*) AS units, sum(s006) AS weighted_units, sum(s006 * change) AS weighted_change,
  sum(s006 * change) / nullif(sum(s006), 0) AS mean_change
FROM changes JOIN fifths USING (TAXID) WHERE scenario <> 'baseline' GROUP BY scenario, fifth""")
UNIT_RECORDS_BY_AREA_SQL = _with("""
SELECT h.puma, count(*) AS units, sum(s006) AS weighted_units, sum(s006 * AGI) / nullif(sum(s006), 0) AS mean_agi
FROM unit_records k JOIN (SELECT TAXID, arg_min(puma, PERNUM) AS puma FROM heads GROUP BY TAXID) h USING (TAXID)
GROUP BY h.puma""")
_REPLICATE_WEIGHTS = ", ".join(f"PWGTP{i}" for i in range(1, 81))
REFORM_EFFECT_ERROR_SQL = _with(f""",
weights AS (
  SELECT DISTINCT SERIALNO, SPORDER, unnest([PWGTP, {_REPLICATE_WEIGHTS}]) AS w, unnest(range(81)) AS i FROM acs_persons
),
people AS (
  SELECT race_recode AS grp, false AS is_all, SERIALNO, PERNUM, reform_pov - base_pov AS d FROM area
  UNION ALL SELECT 'All', true, SERIALNO, PERNUM, reform_pov - base_pov FROM area
),
effects AS (
  SELECT grp, is_all, i, count(*) AS persons, sum(w * d) / nullif(sum(w), 0) AS effect
  FROM people p JOIN weights s ON s.SERIALNO = p.SERIALNO AND s.SPORDER = p.PERNUM GROUP BY grp, is_all, i
)
SELECT f.grp AS race_recode, f.persons, f.effect AS change,
  CASE WHEN count(r.effect) = 80 THEN sqrt(4.0 / 80 * sum((r.effect - f.effect) ** 2)) END AS std_error
FROM effects f JOIN effects r ON r.grp IS NOT DISTINCT FROM f.grp AND r.is_all = f.is_all AND r.i > 0
WHERE f.i = 0 GROUP BY f.grp, f.is_all, f.persons, f.effect""")

MODELLED_TAX_SQL = _with(""",
income_tax AS (
  SELECT m.SPM_ID, m.TAXID, max(CASE WHEN m.status = 'kept' THEN c.iitax END) AS iitax
  FROM members m LEFT JOIN current c ON c.RECID = m.TAXID AND c.scenario = 'baseline' GROUP BY m.SPM_ID, m.TAXID
),
modelled AS (SELECT SPM_ID, sum(iitax) AS tax FROM income_tax GROUP BY SPM_ID HAVING count(iitax) = count(*)),
published AS (
  SELECT p.SERIALNO, p.PERNUM, p.SPM_ID, s.SPM_FedTax AS tax
  FROM persons p JOIN spm_once s ON s.serialno = p.SERIALNO AND s.sporder = p.PERNUM
)
SELECT s.band_order, s.inc_groups, sum(s.wt) AS persons_weighted,
  sum(s.wt * m.tax) / nullif(sum(s.wt), 0) AS modelled, sum(s.wt * p.tax) / nullif(sum(s.wt), 0) AS published
FROM scored s JOIN modelled m USING (SPM_ID) JOIN published p ON p.SERIALNO = s.SERIALNO AND p.PERNUM = s.PERNUM
WHERE s.SPM_ID NOT IN (SELECT SPM_ID FROM published WHERE tax IS NULL) GROUP BY s.band_order, s.inc_groups""")
RESOURCE_INEQUALITY_SQL = _with(SCENARIO_CTES + """,
needs AS (
  SELECT scenario, wt, greatest(resources, 0) / SPM_PovThreshold AS x FROM outcomes WHERE SPM_PovThreshold > 0
),
apart AS (
  SELECT a.scenario, sum(a.wt * b.wt * abs(a.x - b.x)) AS total FROM needs a JOIN needs b ON b.scenario = a.scenario GROUP BY a.scenario
)
SELECT n.scenario, sum(wt * x) / nullif(sum(wt), 0) AS mean_ratio,
  any_value(a.total) / nullif(2 * sum(wt) * sum(wt * x), 0) AS gini
FROM needs n JOIN apart a USING (scenario) GROUP BY n.scenario""")
CHILD_CREDIT_SQL = _with(""",
pooled AS (
  SELECT p.SPM_ID, n.scenario, coalesce(sum(c.combined), 0) AS tax
  FROM (SELECT DISTINCT SPM_ID, TAXID, status FROM members) p
  CROSS JOIN (SELECT DISTINCT scenario FROM current UNION SELECT 'baseline') n
  LEFT JOIN current c ON c.RECID = p.TAXID AND c.scenario = n.scenario AND p.status = 'kept'
  GROUP BY p.SPM_ID, n.scenario
),
children AS (
  SELECT t.scenario, r.region, s.wt, greatest(0, (s.SPM_PovThreshold - (s.base_resources + s.base_hh_tax - t.tax))
    / (SELECT count(*) FROM scored k WHERE k.SPM_ID = s.SPM_ID AND k.age < 18)) AS need
  FROM scored s JOIN pooled t USING (SPM_ID)
  JOIN (SELECT 'state' AS region UNION ALL SELECT 'area') r ON r.region = 'state' OR s.puma BETWEEN 4203201 AND 4203211
  WHERE s.age < 18
),
goals AS (SELECT region, coalesce(sum(wt) FILTER (WHERE need > 0), 0) / 2 AS half FROM children WHERE scenario = 'baseline' GROUP BY region),
tried AS (
  SELECT c.scenario, c.region, c.need AS amount FROM (SELECT scenario, region, need FROM children UNION SELECT scenario, region, 0 FROM children) c
  JOIN goals g USING (region)
  WHERE coalesce((SELECT sum(wt) FROM children k WHERE k.scenario = c.scenario AND k.region = c.region AND k.need > c.need), 0) <= g.half
),
amounts AS (SELECT scenario, region, min(amount) AS amount FROM tried GROUP BY scenario, region)
SELECT n.scenario, r.region, coalesce(sum(c.wt) FILTER (WHERE c.need > 0), 0) AS poor_before,
  coalesce(any_value(a.amount), 0) AS amount, coalesce(any_value(a.amount) * sum(c.wt), 0) AS cost
FROM (SELECT DISTINCT scenario FROM current) n CROSS JOIN (SELECT 'state' AS region UNION ALL SELECT 'area') r
LEFT JOIN children c ON c.scenario = n.scenario AND c.region = r.region
LEFT JOIN amounts a ON a.scenario = n.scenario AND a.region = r.region
GROUP BY n.scenario, r.region""")
EXPORT_GATE_SQL = _with("""
SELECT "check", failures, failures = 0 AS passed FROM (
  SELECT 'invalid_role' AS "check", (SELECT count(*) FROM ranked2 WHERE ranked_role IS NULL) AS failures
  UNION ALL SELECT 'person_count', CAST((SELECT count(*) FROM persons) <> (SELECT count(*) FROM roles2) AS BIGINT)
  UNION ALL SELECT 'spans_households', (SELECT count(*) FROM (
    SELECT TAXID FROM roles2 GROUP BY TAXID HAVING count(DISTINCT SERIAL) > 1))
  UNION ALL SELECT 'head_count', (SELECT count(*) FROM (
    SELECT TAXID FROM members WHERE status = 'kept' GROUP BY TAXID HAVING count(*) FILTER (WHERE is_head) <> 1))
  UNION ALL SELECT 'row_count_gap', abs((SELECT count(*) FROM (SELECT DISTINCT SERIALNO, SPORDER FROM acs_persons WHERE ST = 42))
    - (SELECT count(*) FROM extract WHERE STATEFIP = 42)))""")
# The same chain for every state; taxes are pooled by poverty unit, which lies in one state.
ALL_STATES_SQL = _with("""
SELECT a.ST AS st, count(*) AS persons,
  (SELECT count(DISTINCT m.TAXID) FROM members m JOIN acs_hu b ON b.SERIALNO = m.SERIALNO AND b.SPORDER = m.PERNUM
   WHERE m.status = 'kept' AND b.ST = a.ST) AS units,
  sum(s.wt) AS persons_weighted, sum(s.wt * s.base_pov) / nullif(sum(s.wt), 0) AS base_rate,
  sum(s.wt * s.reform_pov) / nullif(sum(s.wt), 0) AS reform_rate
FROM scored s JOIN acs_hu a ON a.SERIALNO = s.SERIALNO AND a.SPORDER = s.PERNUM GROUP BY a.ST""").replace("WHERE ST = 42 AND", "WHERE")

REFERENCE_SQL: dict[str, str] = {
    "modelled_tax_check": MODELLED_TAX_SQL,
    "resource_inequality": RESOURCE_INEQUALITY_SQL,
    "credit_to_halve_child_poverty": CHILD_CREDIT_SQL,
    "export_gate": EXPORT_GATE_SQL,
    "simulate_all_states": ALL_STATES_SQL,
    "compare_reforms": COMPARE_REFORMS_SQL,
    "poverty_gap_weighted": POVERTY_GAP_WEIGHTED_SQL,
    "tax_change_by_income": TAX_CHANGE_BY_INCOME_SQL,
    "unit_records_by_area": UNIT_RECORDS_BY_AREA_SQL,
    "reform_effect_error": REFORM_EFFECT_ERROR_SQL,
    "codebook_layout": LAYOUT_SQL,
    "decode_ipums_extract": EXTRACT_SQL,
    "extract_quarantine": QUARANTINE_SQL,
    "link_survey_files": PERSONS_SQL,
    "serial_key": SERIAL_KEY_SQL,
    "zip_join": ZIP_JOIN_SQL,
    "source_coverage_check": SOURCE_COVERAGE_SQL,
    "duplicate_record_report": DUPLICATES_SQL,
    "kinship_pointer_check": KINSHIP_SQL,
    "race_recode": RACE_RECODE_SQL,
    "age_recode": AGE_RECODE_SQL,
    "income_bands": INCOME_BANDS_SQL,
    "provisional_tax_units": PROVISIONAL_UNITS_SQL,
    "parent_lookup": PARENT_LOOKUP_SQL,
    "reattach_students": REATTACH_SQL,
    "dependent_flags": DEPENDENT_FLAGS_SQL,
    "dependency_reason": DEPENDENCY_REASON_SQL,
    "assign_roles": ASSIGN_ROLES_SQL,
    "check_roles": CHECK_ROLES_SQL,
    "credit_eligibility": CREDIT_SQL,
    "valid_units": VALID_UNITS_SQL,
    "spouse_projection": SPOUSE_SQL,
    "unit_head_attributes": HEAD_SQL,
    "unit_income_totals": TOTALS_SQL,
    "unit_member_counts": COUNTS_SQL,
    "unit_derived_income": DERIVED_SQL,
    "filing_status": FILING_STATUS_SQL,
    "dense_record_ids": RECORD_IDS_SQL,
    "tax_unit_export": EXPORT_KEYS_SQL,
    "tax_units_by_filing_status": BY_FILING_STATUS_SQL,
    "role_by_marital_status": ROLE_BY_MAR_SQL,
    "unmarried_spouses": UNMARRIED_SPOUSES_SQL,
    "filers_per_unit": FILERS_SQL,
    "all_dependent_reasons": ALL_DEPENDENT_SQL,
    "unpartnered_counts": UNPARTNERED_SQL,
    "age_histogram": AGE_HISTOGRAM_SQL,
    "dependent_unit_size_histogram": DEPENDENT_UNIT_SIZE_HISTOGRAM_SQL,
    "unit_suffix_counts": SUFFIX_SQL,
    "subfamily_counts": SUBFAMILY_SQL,
    "unit_invariant_check": INVARIANTS_SQL,
    "units_with_children": UNITS_WITH_CHILDREN_SQL,
    "load_scenario_results": CURRENT_RESULTS_SQL,
    "results_stream_upsert": CURRENT_RESULTS_SQL,
    "join_scenarios": JOIN_SCENARIOS_SQL,
    "attach_units_left": ATTACH_LEFT_SQL,
    "attach_units_right": ATTACH_RIGHT_SQL,
    "scenario_result_coverage": COVERAGE_SQL,
    "reform_winners_losers": WINNERS_LOSERS_SQL,
    "spm_unit_tax": SPM_UNIT_TAX_SQL,
    "spm_unit_tax_by_value": SPM_UNIT_TAX_BY_VALUE_SQL,
    "spm_resources": SPM_RESOURCES_SQL,
    "poverty_flags": POVERTY_FLAGS_SQL,
    "income_haircut": HAIRCUT_SQL,
    "closed_gap_resources": CLOSED_GAP_SQL,
    "aftertax_resources": AFTERTAX_SQL,
    "score_scenarios": SCORE_SQL,
    "poverty_rate": POVERTY_RATE_SQL,
    "replicate_totals": REPLICATE_TOTALS_SQL,
    "replicate_shares": REPLICATE_SHARES_SQL,
    "replicate_interval": REPLICATE_INTERVAL_SQL,
    "replicate_interval_reform": REPLICATE_INTERVAL_REFORM_SQL,
    "poverty_gap": POVERTY_GAP_SQL,
    "poverty_gap_by_unit": POVERTY_GAP_BY_UNIT_SQL,
    "weighted_resource_change": WEIGHTED_CHANGE_SQL,
    "housing_subsidy_report": HOUSING_SQL,
    "poverty_rate_by_group": RATE_BY_GROUP_SQL,
    "poverty_change_by_area": CHANGE_BY_AREA_SQL,
    "deep_poverty_rates": DEEP_POVERTY_SQL,
    "resource_change_histogram": RESOURCE_CHANGE_HISTOGRAM_SQL,
}
