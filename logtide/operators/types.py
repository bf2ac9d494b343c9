"""Which types the cells of an all-text layer fit, against the types that the layer declares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import numbers, text
from logtide.schemas import CLEANSED

#: Types a column of text can be read as, narrowest first; text always fits.
CONVERSIONS = {"int": numbers.to_int, "bigint": numbers.to_bigint, "double": numbers.to_double}

#: The logged time has a layout of its own and is text until it is parsed.
DECLARED_TYPES = {
    field.name: "string" if field.name == "datetime" else field.dataType.simpleString() for field in CLEANSED.fields
}


def cell_profile(records: DataFrame) -> DataFrame:
    """Per column: its cells that hold a value, and of these the ones that do not read as int, bigint and double.

    Cells are stripped as in the cleansed layer; NULL and empty cells hold no
    value.  One pass over the records reduces all columns together.
    """
    counts = []
    for name in records.columns:
        cell = text.blank_to_null(F.col(f"`{name}`").cast("string"))
        misfits = [F.count_if(cell.isNotNull() & convert(cell).isNull()).alias(kind) for kind, convert in CONVERSIONS.items()]
        counts.append(F.struct(F.lit(name).alias("column_name"), F.count(cell).alias("n_cells"), *misfits))
    return records.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def inferred_type() -> F.Column:
    """The narrowest type that every cell of a profiled column fits; text for a column without values."""
    fits = F.when(F.col("n_cells") == 0, F.lit("string"))
    for kind in CONVERSIONS:
        fits = fits.when(F.col(kind) == 0, F.lit(kind))
    return fits.otherwise(F.lit("string"))


def inferred_schema(records: DataFrame) -> T.StructType:
    """The inferred type of every column of ``records``."""
    found = {row.column_name: row.kind for row in cell_profile(records).select("column_name", inferred_type().alias("kind")).collect()}
    return T.StructType([T.StructField(name, T.DataType.fromDDL(found[name])) for name in records.columns])


def type_drift(records: DataFrame, declared: dict[str, str] | None = None) -> DataFrame:
    """Per column of all-text ``records``: declared and inferred type, and the cells that do not read as declared."""
    declared = DECLARED_TYPES if declared is None else declared
    wanted = F.create_map(*[F.lit(x) for item in declared.items() for x in item])
    misfits = F.lit(0).cast("long")
    for kind in CONVERSIONS:
        misfits = F.when(F.col("declared_type") == kind, F.col(kind)).otherwise(misfits)
    return (
        cell_profile(records)
        .withColumn("declared_type", F.coalesce(wanted[F.col("column_name")], F.lit("string")))
        .select("column_name", "declared_type", inferred_type().alias("inferred_type"), misfits.alias("n_misfits"))
        .withColumn("fits", F.col("n_misfits") == 0)
    )
