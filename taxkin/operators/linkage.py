"""Linking the census person file, the decoded extract and the poverty research file.

All three files are joined on one person key, (census serial number, person number),
so each input is shuffled once and the two joins share the partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.functions.keys import census_serial_number, serial_suffix
from taxkin.functions.predicates import in_state
from taxkin.operators.dedupe import unique_by_key
from taxkin.operators.numbering import dense_row_numbers
from taxkin.operators.prefilter import key_bitmap, with_possible_partner

log = logging.getLogger(__name__)

INCOMES = ["PINCP", "WAGP", "SEMP", "INTP", "SSP", "RETP", "SSIP", "PAP"]
ACS_PERSON_COLUMNS = ["MAR", "MARHW", "SCH", "DIS", "DEYE", "WKHP", *INCOMES]
EXTRACT_PERSON_COLUMNS = [
    "RELATE", "FAMUNIT", "SUBFAM", "FAMSIZE", "SPLOC", "MOMLOC", "POPLOC", "PERWT",
]
SPM_AMOUNTS = [
    "SPM_Totval", "SPM_Resources", "SPM_PovThreshold", "SPM_SnapSub", "SPM_CapHouseSub",
    "SPM_SchLunch", "SPM_EngVal", "SPM_WICval", "SPM_StTax", "SPM_CapWkCCXpns",
    "SPM_MedXpns", "SPM_ChildCareXpns",
]
SPM_PERSON_COLUMNS = ["st", "puma", "age", "race", "hispanic", "wt", "SPM_ID", *SPM_AMOUNTS]

PERSON_COLUMNS = [
    "SERIAL", "PERNUM", "SERIALNO", "st", "puma", "age", "race", "hispanic", "wt",
    *EXTRACT_PERSON_COLUMNS, *ACS_PERSON_COLUMNS, "SPM_ID", *SPM_AMOUNTS, "PWGTP",
]


def replicate_columns(cfg: SurveyConfig = DEFAULT_CONFIG) -> list[str]:
    return [f"PWGTP{i}" for i in range(1, cfg.replicates + 1)]


def housing_unit(serialno: str) -> F.Column:
    """The serial marks a housing unit ("HU", case-sensitive), not group quarters."""
    return F.coalesce(F.col(serialno).contains("HU"), F.lit(False))


def state_housing_acs(
    acs: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, keep: list[str] | None = None
) -> DataFrame:
    """The state's census housing-unit person rows, identical repeats once."""
    rows = acs.where(in_state("ST", cfg) & housing_unit("SERIALNO"))
    return unique_by_key(rows, ["SERIALNO", "SPORDER"], "acs_persons", keep=keep)


def link_persons(
    acs: DataFrame,
    extract: DataFrame,
    spm: DataFrame,
    cfg: SurveyConfig = DEFAULT_CONFIG,
    carry: Mapping[str, str] | None = None,
    amounts: Sequence[str] = (),
    households: DataFrame | None = None,
) -> DataFrame:
    """One row per person of the state's housing units found in all three files.

    ``extract`` is the decoded extract (repeated records allowed).  Each file is cut down to
    the state's households before anything is moved: the census file by its state code, the
    other two by a bitmap of the households found there.  A person of these households with two
    different rows in one file fails the job; other rows are not compared.  Columns come
    unchanged from their source; the 80 replicate weights become the array ``PWGTP``.  ``carry`` maps names of further columns to the
    census columns they hold; ``amounts`` names further columns of the poverty file.
    ``households``, a ``key_bitmap`` of census serial numbers, narrows the work to those households;
    a few others may come along.
    """
    carry = dict(carry or {})
    census_serial = census_serial_number(F.col("SERIALNO"))
    if households is not None:
        acs = with_possible_partner(acs, census_serial, households)
    elif cfg.state is not None:
        households = key_bitmap(acs.where(in_state("ST", cfg) & housing_unit("SERIALNO")), census_serial)
    if households is not None:
        extract = with_possible_partner(extract, F.col("CBSERIAL"), households)
        spm = with_possible_partner(spm, census_serial_number(F.col("serialno")), households)
    acs_rows = state_housing_acs(acs, cfg, keep=[*ACS_PERSON_COLUMNS, *replicate_columns(cfg), *carry.values()])
    acs_side = acs_rows.select(
        census_serial.alias("_cb"),
        F.col("SPORDER").cast("long").alias("_pn"),
        "SERIALNO",
        *ACS_PERSON_COLUMNS,
        F.array(*[F.col(c) for c in replicate_columns(cfg)]).alias("PWGTP"),
        *[F.col(c).alias(name) for name, c in carry.items()],
    )
    # Serials of group quarters have a 1 before the seven digits of the serial number.
    in_housing_unit = F.col("CBSERIAL") % F.lit(1_000_000_000) < F.lit(10_000_000)
    ext = unique_by_key(extract.where(in_housing_unit), ["CBSERIAL", "PERNUM"], "decoded extract")
    ext_side = ext.select(
        F.col("CBSERIAL").alias("_cb"),
        F.col("PERNUM").alias("_pn"),
        F.col("SERIAL"),
        F.col("PERNUM"),
        *EXTRACT_PERSON_COLUMNS,
    )
    spm_rows = unique_by_key(spm.where(housing_unit("serialno")), ["serialno", "sporder"], "spm_persons",
                             keep=[*SPM_PERSON_COLUMNS, *amounts])
    spm_side = spm_rows.select(
        census_serial_number(F.col("serialno")).alias("_cb"),
        F.col("sporder").cast("long").alias("_pn"),
        F.col("serialno").alias("_spm_serialno"),
        *SPM_PERSON_COLUMNS, *amounts,
    )
    joined = (
        acs_side.join(ext_side, ["_cb", "_pn"])
        .join(spm_side, ["_cb", "_pn"])
        .where(F.col("_spm_serialno") == F.col("SERIALNO"))
    )
    return joined.select(*PERSON_COLUMNS, *carry, *amounts)


def serial_keys(acs: DataFrame, extract: DataFrame) -> DataFrame:
    """Seven-character serial suffix from both files: source, serial, pernum, serial_recode."""
    # Rows equal in (SERIALNO, SPORDER) are copies, so the key alone identifies a row.
    acs_rows = acs.select("SERIALNO", "SPORDER").distinct()
    acs_part = acs_rows.select(
        F.lit("acs").alias("source"),
        F.col("SERIALNO").alias("serial"),
        F.col("SPORDER").cast("long").alias("pernum"),
    )
    ext_part = extract.select(
        F.lit("extract").alias("source"),
        F.col("CBSERIAL").cast("string").alias("serial"),
        F.col("PERNUM").cast("long").alias("pernum"),
    )
    both = acs_part.unionByName(ext_part)
    return both.withColumn("serial_recode", serial_suffix(F.col("serial")))


def zip_join(acs: DataFrame, extract: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pair the state's census rows and extract records by position, flagging key disagreement.

    Each side is numbered 1..n in its serial-digit order (ties broken by the remaining
    columns); rows are paired on that number up to the larger count.
    """
    # Rows equal in (SERIALNO, SPORDER) are copies, so that key is a total tie-break.
    acs_rows = acs.where(F.col("ST") == cfg.state).select("SERIALNO", "SPORDER").distinct()
    digits = F.right(F.col("SERIALNO"), F.lit(7))
    acs_order = [digits, F.col("SPORDER"), F.col("SERIALNO")]
    a = dense_row_numbers(acs_rows, acs_order, name="row_no")
    ext_rows = extract.where(F.col("STATEFIP") == cfg.state)
    ext_order = [F.col("CBSERIAL") % F.lit(10_000_000), F.col("PERNUM")] + [
        F.col(c) for c in ext_rows.columns if c not in ("PERNUM",)
    ]
    e = dense_row_numbers(ext_rows, ext_order, name="row_no", keep=["CBSERIAL", "PERNUM"])
    paired = a.join(e, "row_no", "full_outer")
    agree = (
        F.col("SERIALNO").isNotNull()
        & F.col("CBSERIAL").isNotNull()
        & ((F.col("CBSERIAL") % F.lit(10_000_000)) == digits.try_cast("long"))
        & (F.col("PERNUM") == F.col("SPORDER"))
    )
    return paired.select(
        "row_no", "SERIALNO", "SPORDER", "CBSERIAL", "PERNUM",
        F.coalesce(agree, F.lit(False)).alias("keys_agree"),
    )


@dataclass(frozen=True)
class RowCounts:
    acs_rows: int
    extract_rows: int

    @property
    def differ(self) -> bool:
        return self.acs_rows != self.extract_rows


def zip_row_counts(zipped: DataFrame) -> RowCounts:
    """Row counts of the two sides of ``zip_join``; logs a warning when they differ."""
    r = zipped.agg(
        F.count("SERIALNO").alias("a"), F.count("CBSERIAL").alias("e")
    ).first()
    counts = RowCounts(int(r["a"]), int(r["e"]))
    if counts.differ:
        log.warning("positional pairing: %d census rows but %d extract records",
                    counts.acs_rows, counts.extract_rows)
    return counts


def source_coverage(
    acs: DataFrame, extract: DataFrame, spm: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Persons of the state's housing units by which of the three files hold them.

    A person is (census serial number, person number).  The three key sets are unioned
    and grouped once, instead of being full-outer-joined.
    """
    acs_keys = acs.where((F.col("ST") == cfg.state) & housing_unit("SERIALNO")).select(
        census_serial_number(F.col("SERIALNO")).alias("_cb"),
        F.col("SPORDER").cast("long").alias("_pn"),
        F.lit(1).alias("a"), F.lit(0).alias("e"), F.lit(0).alias("s"),
    )
    ext_keys = extract.where(
        (F.col("STATEFIP") == cfg.state)
        # the digit group CBSERIAL div 10^7 mod 100 is 0 for housing units
        & ((F.col("CBSERIAL") % F.lit(1_000_000_000)) < F.lit(10_000_000))
    ).select(
        F.col("CBSERIAL").alias("_cb"),
        F.col("PERNUM").cast("long").alias("_pn"),
        F.lit(0).alias("a"), F.lit(1).alias("e"), F.lit(0).alias("s"),
    )
    spm_keys = spm.where((F.col("st") == cfg.state) & housing_unit("serialno")).select(
        census_serial_number(F.col("serialno")).alias("_cb"),
        F.col("sporder").cast("long").alias("_pn"),
        F.lit(0).alias("a"), F.lit(0).alias("e"), F.lit(1).alias("s"),
    )
    persons = (
        acs_keys.unionByName(ext_keys).unionByName(spm_keys)
        .groupBy("_cb", "_pn")
        .agg(
            (F.max("a") == 1).alias("in_acs"),
            (F.max("e") == 1).alias("in_extract"),
            (F.max("s") == 1).alias("in_spm"),
        )
    )
    return persons.groupBy("in_acs", "in_extract", "in_spm").agg(F.count(F.lit(1)).alias("persons"))
