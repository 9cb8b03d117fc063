"""Fixed-width extract lines to typed records, laid out by the extract's codebook.

The layout (a few dozen variables per codebook) decides the output schema, so it is
read once on the driver, like a file footer; the lines themselves are only touched by
column expressions on the executors.  Lines that do not fit the layout are quarantined
unchanged with a reason instead of being dropped or partly decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ALL_DIGITS = r"\A[0-9]+\z"  # "$" would also match before a final line feed


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int
    decimals: int


@dataclass
class DecodedExtract:
    records: DataFrame  # one row per distinct decoded record
    quarantine: DataFrame  # malformed lines with extract_id and reason
    rows: DataFrame  # every valid line decoded, repeats included


def _fields_by_extract(layout: DataFrame) -> dict[int, list[Field]]:
    rows = sorted(layout.collect(), key=lambda r: (r["extract_id"], r["var_order"]))
    out: dict[int, list[Field]] = {}
    for r in rows:
        out.setdefault(r["extract_id"], []).append(
            Field(r["name"], int(r["start_pos"]), int(r["width"]), int(r["decimals"]))
        )
    return out


def _field_sql(f: Field) -> str:
    """SQL for one field: its digits as a long, scaled by 10^-decimals when it has decimals."""
    raw = f"CAST(substring(_line, {f.start}, {f.width}) AS BIGINT)"
    if f.decimals > 0:
        raw = f"CAST({raw} AS DOUBLE) / {10.0 ** f.decimals!r}"
    return f"{raw} AS `{f.name}`"


def _tiles_record(flist: Sequence[Field], record_length: int) -> bool:
    """The fields cover positions 1..record_length exactly once."""
    covered = sorted((f.start, f.start + f.width - 1) for f in flist)
    pos = 1
    for start, end in covered:
        if start != pos:
            return False
        pos = end + 1
    return pos == record_length + 1


def _all_digits(flist: Sequence[Field], record_length: int):
    """Every field is all digits: one check of the whole line when the fields tile it."""
    if _tiles_record(flist, record_length):
        return F.col("_line").rlike(_ALL_DIGITS)
    return F.concat(*[F.substring(F.col("_line"), f.start, f.width) for f in flist]).rlike(_ALL_DIGITS)


def layout_fields(layout: DataFrame) -> dict[int, list[Field]]:
    """The layout read to the driver: fields per extract id, in codebook order."""
    return _fields_by_extract(layout)


def decode_fixed_width(
    lines: DataFrame, layout: DataFrame, fields: dict[int, list[Field]] | None = None
) -> DecodedExtract:
    """Decode ``lines`` (line, extract_id) with ``layout`` (see ``codebook_layout``).

    Trailing spaces and carriage returns are stripped and empty lines skipped.  A line is
    valid when its length equals the sum of the widths and every field is all digits.
    Records hold one row per distinct decoded record, columns in codebook order; the
    quarantine holds extract_id, the unchanged line and a reason ('length', 'non-digit'
    or 'no codebook').  ``fields`` may pass the layout already read (``layout_fields``).
    Extracts that share a layout are decoded together, in one pass over the lines.
    """
    if fields is None:
        fields = _fields_by_extract(layout)
    cleaned = lines.select(
        F.col("extract_id").cast("long").alias("extract_id"),
        F.col("line"),
        F.expr("trim(TRAILING ' \\r' FROM line)").alias("_line"),
    ).where(F.length("_line") > 0)

    decoded_parts = []
    reasons = F.lit("no codebook")
    by_layout: dict[tuple[Field, ...], list[int]] = {}
    for extract_id, flist in fields.items():
        by_layout.setdefault(tuple(flist), []).append(extract_id)
    for flist, extract_ids in by_layout.items():
        record_length = sum(f.width for f in flist)
        ok_length = F.length("_line") == record_length
        ok_digits = _all_digits(flist, record_length)
        is_this = F.col("extract_id").isin(extract_ids)
        reasons = (
            F.when(is_this & ~ok_length, F.lit("length"))
            .when(is_this & ~ok_digits, F.lit("non-digit"))
            .when(is_this, F.lit(None).cast("string"))
            .otherwise(reasons)
        )
        part = cleaned.where(is_this & ok_length & ok_digits).selectExpr(*[_field_sql(f) for f in flist])
        decoded_parts.append(part)

    if decoded_parts:
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), decoded_parts)
    else:
        rows = cleaned.limit(0).select()
    quarantine = (
        cleaned.select("extract_id", "line", reasons.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return DecodedExtract(records=rows.dropDuplicates(), quarantine=quarantine, rows=rows)


def read_fixed_width_files(spark, path: str, extract_id: int) -> DataFrame:
    """Extract lines from text files as (line, extract_id), ready for ``decode_fixed_width``."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.lit(extract_id).cast("long").alias("extract_id")
    )
