"""Reading ';'-delimited files with Spark's CSV reader and binding their columns.

This is the direct route for well-formed files: Spark's reader splits the
files across tasks, takes the header from each file, and either infers
column types (two extra passes) or applies a declared schema (none).
Columns are then bound to the schema by position. For dirty deliveries,
whose lines must be checked and set aside one by one, use
``cuvee.sources.delimited`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cuvee.functions.cells import name_key
from cuvee.spec import WINE, FeatureSpec


class BindError(ValueError):
    """A table whose columns do not bind to the schema by position."""


def declared_schema(spec: FeatureSpec = WINE, extra: int = 0) -> T.StructType:
    """All-double schema in file order, the grade last, plus ``extra`` string columns.

    The grade is read as a double so that a label written as '5.0' is kept;
    ``bind_columns`` checks that it is whole.
    """
    fields = [T.StructField(c, T.DoubleType()) for c in spec.columns]
    fields += [T.StructField(f"extra_{i}", T.StringType()) for i in range(extra)]
    return T.StructType(fields)


def read_delimited(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ';'-delimited text with a header line from ``uri``.

    Without ``schema`` the column types are inferred from the values, as a
    header-based reader with inference does; with one, nothing is inferred
    and the read stays lazy.
    """
    reader = spark.read.option("header", True).option("sep", ";")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(uri)


def bind_columns(df: DataFrame, spec: FeatureSpec = WINE, keep_extra: bool = False,
                 n_bound: int | None = None) -> DataFrame:
    """Give column i the i-th schema column name, whatever the header said.

    Strict binding (``keep_extra=False``) needs exactly the schema's width;
    lenient binding names the first columns and keeps later ones under their
    own names. Either way a schema name found at another position is an
    error, since renaming by position would then mislabel a column silently.
    ``n_bound`` binds only the first columns (the features of unlabelled files).
    """
    names = list(spec.columns[: n_bound or spec.width])
    header = df.columns
    if len(header) < len(names) or (not keep_extra and len(header) != len(names)):
        raise BindError(f"expected {'at least ' if keep_extra else ''}{len(names)} columns, "
                        f"found {len(header)}: {header}")
    keys = [name_key(h) for h in header[: len(names)]]
    for pos, name in enumerate(spec.header_names[: len(names)]):
        key = name_key(name)
        if key in keys and keys[pos] != key:
            raise BindError(f"column {name!r} is at position {keys.index(key)}, "
                            f"expected {pos}")
    return df.toDF(*names, *header[len(names):])
