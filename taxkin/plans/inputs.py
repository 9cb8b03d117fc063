"""The survey job's inputs and derived tables, built lazily from one data folder.

Each property is a DataFrame plan, not data; Spark prunes the columns and rows a report
does not need.  Jobs that run several reports write the shared tables first (see
``jobs``) and read them back instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.functions.keys import census_serial_number
from taxkin.functions.predicates import in_area
from taxkin.functions.recodes import age_recode, income_band_label, income_band_order, race_recode
from taxkin.operators import linkage, poverty, records, scenarios, units
from taxkin.operators.prefilter import key_bitmap, with_possible_partner
from taxkin.sources import tables
from taxkin.sources.codebook import codebook_layout
from taxkin.sources.files import list_files
from taxkin.sources.fixed_width import DecodedExtract, Field, decode_fixed_width, layout_fields

# Parsed codebook layouts by the codebook table's files, their sizes and modification times.  A layout is
# metadata that decides the decoded schema; a changed file gets a new key.
_LAYOUT_CACHE: dict[tuple, dict[int, list[Field]]] = {}


def _file_signature(spark: SparkSession, path: str) -> tuple:
    return tuple(list_files(spark, path))


def score_persons(
    roles: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, poverty_unit: Sequence[str] = ("SPM_ID",)
) -> DataFrame:
    """Persons with pooled taxes, resources, poverty flags and recodes under baseline and reform."""
    attached = scenarios.attach_units_left(roles, current, cfg)
    pooled = poverty.pooled_unit_tax(attached, {"base": "Base_combined", "reform": "combined"}, unit=poverty_unit)
    return (
        poverty.spm_resources(pooled)
        .transform(lambda d: poverty.poverty_flags(d, cfg))
        .transform(lambda d: poverty.income_haircut(d, cfg))
        .withColumns({
            "race_recode": race_recode(),
            "age_recode": age_recode(cfg=cfg),
            "inc_groups": income_band_label(cfg=cfg),
            "band_order": income_band_order(cfg=cfg),
            "missing_tax": F.col("base_missing_tax") | F.col("reform_missing_tax"),
        })
    )


@dataclass
class SurveyInputs:
    spark: SparkSession
    data_dir: str
    cfg: SurveyConfig = DEFAULT_CONFIG

    def use(self, name: str, df: DataFrame) -> "SurveyInputs":
        """Replace a derived table (e.g. ``persons``) with ``df``, such as a written copy."""
        self.__dict__[name] = df
        return self

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def acs(self) -> DataFrame:
        return self.table(tables.ACS_PERSONS)

    @cached_property
    def spm(self) -> DataFrame:
        return self.table(tables.SPM_PERSONS)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table(tables.IPUMS_LINES)

    @cached_property
    def codebooks(self) -> DataFrame:
        return self.table(tables.CODEBOOKS)

    @cached_property
    def tax_results(self) -> DataFrame:
        return self.table(tables.TAX_RESULTS)

    @cached_property
    def housing_benchmark(self) -> DataFrame:
        return self.table(tables.HOUSING_BENCHMARK)

    @cached_property
    def layout(self) -> DataFrame:
        return codebook_layout(self.codebooks)

    @cached_property
    def layout_fields(self) -> dict[int, list[Field]]:
        key = _file_signature(self.spark, tables.table_path(self.data_dir, tables.CODEBOOKS))
        if key not in _LAYOUT_CACHE:
            _LAYOUT_CACHE[key] = layout_fields(self.layout)
        return _LAYOUT_CACHE[key]

    @cached_property
    def decoded(self) -> DecodedExtract:
        return decode_fixed_width(self.lines, self.layout, self.layout_fields)

    @cached_property
    def extract(self) -> DataFrame:
        return self.decoded.records

    @cached_property
    def extract_rows(self) -> DataFrame:
        """Decoded extract rows before removing repeats; linking dedupes them by key."""
        return self.decoded.rows

    def persons_with(self, carry: Mapping[str, str] | None = None, amounts: Sequence[str] = ()) -> DataFrame:
        """Linked persons with further columns of the census and poverty files."""
        return linkage.link_persons(self.acs, self.extract_rows, self.spm, self.cfg, carry, amounts)

    @cached_property
    def persons(self) -> DataFrame:
        return linkage.link_persons(self.acs, self.extract_rows, self.spm, self.cfg)

    @cached_property
    def roles(self) -> DataFrame:
        return units.form_tax_units(self.persons, self.cfg)

    @cached_property
    def unit_records(self) -> DataFrame:
        return records.unit_records(self.roles, self.cfg)

    @cached_property
    def current(self) -> DataFrame:
        return scenarios.current_results(self.tax_results)

    @cached_property
    def scored(self) -> DataFrame:
        return score_persons(self.roles, self.current, self.cfg)

    def scored_area(self, carry: Mapping[str, str] | None = None) -> DataFrame:
        """Scored persons of the reporting area, with further census columns as in ``persons_with``.

        Only households that share a poverty unit with somebody in the area are linked, formed
        into tax units and pooled: the others can't change the area's figures.
        """
        area_units = key_bitmap(self.spm.where(in_area(self.cfg)), F.col("SPM_ID"))
        sharing = with_possible_partner(self.spm, F.col("SPM_ID"), area_units)
        households = key_bitmap(sharing, census_serial_number(F.col("serialno")))
        persons = linkage.link_persons(self.acs, self.extract_rows, self.spm, self.cfg, carry, households=households)
        scored = score_persons(units.form_tax_units(persons, self.cfg), self.current, self.cfg)
        return scored.where(in_area(self.cfg))
