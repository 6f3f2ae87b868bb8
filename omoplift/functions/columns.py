"""Scalar column helpers shared by the extracts, terminology and loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from omoplift.schemas import LOCAL_CONCEPT_FLOOR, SEX_CODES


def null_of(data_type: DataType | str) -> Column:
    """A typed NULL, for target columns the loads leave empty."""
    return F.lit(None).cast(data_type)


def asc_last(*names: str | Column) -> list[Column]:
    """Ascending sort orders with nulls last, the order every id ranking uses."""
    out = []
    for name in names:
        col = F.col(name) if isinstance(name, str) else name
        out.append(col.asc_nulls_last())
    return out


def repair_interval(start: str, end: str) -> tuple[Column, Column]:
    """Swap reversed dates: keep (start, end) when start <= end, else (end, start).

    A null on either side is "not <=", so (d, null) becomes (null, d) and (null, d) becomes (d, null).
    That is why this is not least/greatest, which would skip the null.
    """
    ordered = F.col(start) <= F.col(end)
    keep = F.coalesce(ordered, F.lit(False))
    return (
        F.when(keep, F.col(start)).otherwise(F.col(end)),
        F.when(keep, F.col(end)).otherwise(F.col(start)),
    )


def decode_sex(col: str) -> Column:
    """Sex code of a unit segment to the local gender code; any other value or null gives null."""
    expr = None
    for code, label in SEX_CODES.items():
        expr = (F.when(F.col(col) == code, F.lit(label)) if expr is None
                else expr.when(F.col(col) == code, F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def clean_cell(col: str | Column) -> Column:
    """Clean one mapping-sheet cell: trim edge white space (any Unicode space), then edge double quotes."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.btrim(trimmed, F.lit('"'))


def is_integer_text(col: str | Column) -> Column:
    """True when the text is a base-10 integer that fits a BIGINT."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[+-]?[0-9]+$") & c.try_cast("bigint").isNotNull()


def is_local_concept(col: str = "concept_id") -> Column:
    """Local concepts are those numbered from the local floor upwards."""
    return F.col(col) >= F.lit(LOCAL_CONCEPT_FLOOR)


def strip_dots(col: str | Column) -> Column:
    """Diagnosis code without its dots: 'K35.8' becomes 'K358'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit("."), F.lit(""))


# The micro sign (U+00B5) and the Greek small mu (U+03BC) print alike; unit names use either for "micro".
MICRO_SIGN = "\u00b5"
GREEK_MU = "\u03bc"


def unit_spelling_key(col: str | Column) -> Column:
    """A unit name without the differences that do not change the unit: edge white space (any Unicode space), case,
    and micro sign against Greek mu. 'µmol/L', 'μmol/L' and ' mmol/l' become 'μmol/l', 'μmol/l' and 'mmol/l'."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.translate(trimmed, MICRO_SIGN, GREEK_MU))


def month_start(col: str | Column) -> Column:
    """First day of the month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
