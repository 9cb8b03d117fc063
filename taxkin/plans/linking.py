"""Reports on the raw inputs and their linkage, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.functions.recodes import age_recode as age_group
from taxkin.functions.recodes import income_band_label, income_band_order
from taxkin.functions.recodes import race_recode as race_group
from taxkin.operators import diagnostics, linkage
from taxkin.plans.inputs import SurveyInputs
from taxkin.sources.codebook import LAYOUT_COLUMNS


def codebook_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout table of every extract's codebook: positions, widths, decimals, labels."""
    return SurveyInputs(spark, data_dir).layout.select(*LAYOUT_COLUMNS)


def decode_ipums_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded extract records, columns in codebook order."""
    return SurveyInputs(spark, data_dir).extract


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that do not fit their codebook: extract_id, line, reason."""
    return SurveyInputs(spark, data_dir).decoded.quarantine


def link_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person table for the state's housing units, from the three survey files."""
    return SurveyInputs(spark, data_dir).persons


def serial_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-character serial suffixes of census and extract persons."""
    inputs = SurveyInputs(spark, data_dir)
    return linkage.serial_keys(inputs.acs, inputs.extract)


def zip_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional pairing of the state's census rows and extract records.

    Different row counts are logged as a warning, since pairs then drift apart.
    """
    inputs = SurveyInputs(spark, data_dir)
    zipped = linkage.zip_join(inputs.acs, inputs.extract, inputs.cfg)
    linkage.zip_row_counts(zipped)
    return zipped


def source_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing-unit persons by which of the three files hold them."""
    inputs = SurveyInputs(spark, data_dir)
    return linkage.source_coverage(inputs.acs, inputs.extract, inputs.spm, inputs.cfg)


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and extra copies of each raw input."""
    inputs = SurveyInputs(spark, data_dir)
    return diagnostics.duplicate_report({
        "acs_persons": inputs.acs,
        "ipums_lines": inputs.lines,
        "spm_persons": inputs.spm,
        "tax_results": inputs.tax_results,
    })


def kinship_pointer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinship pointers that name nobody in the household or are not returned."""
    return diagnostics.kinship_pointer_check(SurveyInputs(spark, data_dir).extract)


def _spm_once(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows equal in (serialno, sporder) are copies: the key alone picks one row.
    return SurveyInputs(spark, data_dir).spm.dropDuplicates(["serialno", "sporder"])


def race_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race and Hispanic origin reporting group per research-file person."""
    return _spm_once(spark, data_dir).select("serialno", "sporder", race_group().alias("race_recode"))


def age_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child, Adult or Senior per research-file person."""
    return _spm_once(spark, data_dir).select("serialno", "sporder", age_group().alias("age_recode"))


def income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income band of each research-file person's poverty-unit cash income."""
    return _spm_once(spark, data_dir).select(
        "serialno", "sporder",
        income_band_label().alias("inc_groups"),
        income_band_order().alias("band_order"),
    )
