"""Hand-worked households for the unit rules (made-up persons, not survey records).

Unless noted: DIS 2, DEYE 2, MARHW 2, PERWT 10, PINCP = WAGP, other incomes 0, WKHP 40
when WAGP > 0 and null otherwise.
"""

from pyspark.sql import types as T

from taxkin.operators.linkage import PERSON_COLUMNS

# SERIAL, PERNUM, RELATE, FAMUNIT, SUBFAM, SPLOC, MOMLOC, POPLOC, age, MAR, SCH, WAGP,
# expected TAXID, expected payer_id
HOUSEHOLDS = [
    (1, 1, 1, 1, 0, 2, 0, 0, 45, 1, 1, 30000, 100100, "Payer"),
    (1, 2, 2, 1, 0, 1, 0, 0, 43, 1, 1, 20000, 100100, "Spouse"),
    (1, 3, 3, 1, 0, 0, 2, 1, 23, 5, 2, 3000, 100100, "Non-Payer"),
    (1, 4, 3, 1, 0, 0, 2, 1, 5, 5, 2, None, 100100, "Non-Payer"),
    (2, 1, 1, 1, 0, 0, 0, 0, 50, 3, 1, 18000, 200100, "Payer"),
    (2, 2, 3, 1, 0, 0, 1, 0, 24, 5, 2, 12000, 210102, "Payer"),
    (2, 3, 3, 1, 0, 0, 1, 0, 18, 5, 1, 12000, 210103, "Payer"),
    (2, 4, 3, 1, 0, 0, 1, 0, 12, 5, 2, None, 200100, "Non-Payer"),
    (3, 1, 1, 1, 0, 0, 0, 0, 70, 2, 1, 0, 300100, "Payer"),
    (3, 2, 3, 1, 1, 0, 1, 0, 44, 3, 1, 25000, 300101, "Payer"),
    (3, 3, 9, 1, 1, 0, 2, 0, 10, 5, 2, None, 300101, "Non-Payer"),
    (3, 4, 9, 1, 0, 0, 2, 0, 19, 5, 2, 0, 300101, "Non-Payer"),
    (4, 1, 1, 1, 0, 0, 0, 0, 21, 5, 2, 5000, 400100, "Payer"),
    (4, 2, 11, 2, 0, 0, 0, 0, 22, 5, 3, 4000, 410202, "Claimed Dependent"),
    (5, 1, 1, 1, 0, 0, 0, 0, 40, 2, 1, 22000, 500100, "Payer"),
    (5, 2, 3, 1, 0, 0, 1, 0, 17, 5, 2, 0, 500100, "Non-Payer"),
    (5, 3, 3, 1, 0, 0, 1, 0, 13, 5, 2, None, 500100, "Non-Payer"),
    (5, 4, 3, 1, 0, 0, 1, 0, 6, 5, 2, None, 500100, "Non-Payer"),
    (5, 5, 3, 1, 0, 0, 1, 0, 2, 5, None, None, 500100, "Non-Payer"),
    (6, 1, 1, 1, 0, 2, 0, 0, 30, 5, 1, 28000, 600100, "Payer"),
    (6, 2, 11, 1, 0, 1, 0, 0, 29, 5, 1, 4300, 600100, "Non-Payer"),
    (7, 1, 1, 1, 0, 2, 0, 0, 30, 5, 1, 28000, 700100, "Payer"),
    (7, 2, 11, 1, 0, 1, 0, 0, 29, 5, 1, 4301, 710102, "Payer"),
    (8, 1, 1, 1, 0, 2, 0, 0, 67, 1, 1, 0, 800100, "Non-Payer"),
    (8, 2, 2, 1, 0, 1, 0, 0, 60, 1, 1, 15000, 800100, "Payer"),
    (8, 3, 11, 2, 0, 0, 0, 0, 15, 5, 2, 0, 800200, "Non-Payer"),
]

# Exceptions to the defaults: (SERIAL, PERNUM) -> column overrides.
OVERRIDES = {(5, 1): {"MARHW": 1}, (8, 1): {"DIS": 1}}

# RECID, TAXID, MARS, XTOT, EIC, n24, nu06, nu13, elderly_dependents, DSI, unit_size,
# e00200, e00200p, e00200s, s006
EXPECTED_RECORDS = [
    (1, 100100, 2, 2, 2, 1, 1, 1, 0, 0, 4, 53000, 33000, 20000, 20.0),
    (2, 200100, 4, 1, 1, 1, 0, 1, 0, 0, 2, 18000, 18000, 0, 10.0),
    (3, 210102, 1, 0, 0, 0, 0, 0, 0, 0, 1, 12000, 12000, 0, 10.0),
    (4, 210103, 1, 0, 0, 0, 0, 0, 0, 0, 1, 12000, 12000, 0, 10.0),
    (5, 300100, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 10.0),
    (6, 300101, 4, 2, 2, 1, 0, 1, 0, 0, 3, 25000, 25000, 0, 10.0),
    (7, 400100, 1, 0, 0, 0, 0, 0, 0, 0, 1, 5000, 5000, 0, 10.0),
    (8, 410202, 1, 0, 0, 0, 0, 0, 0, 1, 1, 4000, 4000, 0, 10.0),
    (9, 500100, 5, 4, 3, 4, 1, 2, 0, 0, 5, 22000, 22000, 0, 10.0),
    (10, 600100, 4, 1, 0, 0, 0, 0, 0, 0, 2, 32300, 32300, 0, 10.0),
    (11, 700100, 1, 0, 0, 0, 0, 0, 0, 0, 1, 28000, 28000, 0, 10.0),
    (12, 710102, 1, 0, 0, 0, 0, 0, 0, 0, 1, 4301, 4301, 0, 10.0),
    (13, 800100, 1, 1, 0, 0, 0, 0, 1, 0, 2, 15000, 15000, 0, 10.0),
]

_TYPES = {
    "SERIAL": T.LongType(), "PERNUM": T.LongType(), "SERIALNO": T.StringType(),
    "st": T.IntegerType(), "puma": T.IntegerType(), "age": T.IntegerType(),
    "race": T.IntegerType(), "hispanic": T.IntegerType(), "wt": T.DoubleType(),
    "PERWT": T.DoubleType(), "PWGTP": T.ArrayType(T.IntegerType()),
}
_INTS = {"MAR", "MARHW", "SCH", "DIS", "DEYE", "WKHP"}
_LONGS = {"RELATE", "FAMUNIT", "SUBFAM", "FAMSIZE", "SPLOC", "MOMLOC", "POPLOC", "SPM_ID",
          "PINCP", "WAGP", "SEMP", "INTP", "SSP", "RETP", "SSIP", "PAP"}


def person_schema() -> T.StructType:
    fields = []
    for c in PERSON_COLUMNS:
        if c in _TYPES:
            t = _TYPES[c]
        elif c in _INTS:
            t = T.IntegerType()
        elif c in _LONGS:
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


def person_rows(rows=HOUSEHOLDS, overrides=OVERRIDES):
    out = []
    for r in rows:
        serial, pernum, relate, famunit, subfam, sploc, momloc, poploc, age, mar, sch, wagp = r[:12]
        d = {c: None for c in PERSON_COLUMNS}
        d.update(
            SERIAL=serial, PERNUM=pernum, RELATE=relate, FAMUNIT=famunit, SUBFAM=subfam,
            SPLOC=sploc, MOMLOC=momloc, POPLOC=poploc, age=age, MAR=mar, SCH=sch, WAGP=wagp,
            DIS=2, DEYE=2, MARHW=2, PERWT=10.0, wt=10.0, PINCP=wagp,
            SEMP=0, INTP=0, SSP=0, RETP=0, SSIP=0, PAP=0,
            WKHP=40 if (wagp or 0) > 0 else None, SPM_ID=serial * 100 + famunit,
            SERIALNO=f"2018HU{serial:07d}", st=42, puma=4203201, race=1, hispanic=0,
            FAMSIZE=1, PWGTP=[10] * 80,
        )
        d.update(overrides.get((serial, pernum), {}))
        out.append(tuple(d[c] for c in PERSON_COLUMNS))
    return out


def persons_df(spark, rows=HOUSEHOLDS, overrides=OVERRIDES):
    return spark.createDataFrame(person_rows(rows, overrides), person_schema())
