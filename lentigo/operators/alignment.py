"""Making one table's schema fit another's. Only schemas are consulted, never rows."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from lentigo.functions.names import clean_name
from lentigo.functions.sql import quoted, with_expressions


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` exactly the columns of ``schema``, in its order. Those it lacks are filled with 0."""
    present = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(field.name)
                if field.name in present
                else f"CAST(0 AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in schema
        )
    )


def align_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns that ``schema`` also has to its types. A value that does not fit fails the job."""
    wanted = {field.name: field.dataType for field in schema}
    casts = {
        field.name: _strict_cast(field.name, field.dataType, wanted[field.name])
        for field in df.schema
        if wanted.get(field.name, field.dataType) != field.dataType
    }
    return with_expressions(df, casts)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its clean form; fail if two then differ in case at most."""
    names = [clean_name(name) for name in df.columns]
    uses = Counter(name.lower() for name in names)
    colliding = [
        old for old, new in zip(df.columns, names, strict=True) if uses[new.lower()] > 1
    ]
    if colliding:
        raise ValueError(f"columns collide once their names are cleaned: {colliding}")
    return df.toDF(*names)


def _strict_cast(name: str, source: DataType, target: DataType) -> str:
    """A cast that fails on overflow, bad text and lost fractions, with ANSI mode on or off."""
    value = quoted(name)
    cast = f"try_cast({value} AS {target.simpleString()})"
    drops_fraction = isinstance(source, FractionalType) and isinstance(
        target, IntegralType
    )
    fits = (
        f"{cast} <=> {value}"
        if drops_fraction
        else f"{value} IS NULL OR {cast} IS NOT NULL"
    )
    message = f"concat('{clean_name(name)} holds ', {value}, ', which is no {target.simpleString()}')"
    return f"IF({fits}, {cast}, raise_error({message}))"
