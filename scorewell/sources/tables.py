"""Declared schemas for the course tables and readers that enforce them.

Reading with a declared schema keeps a column of hex student IDs a string,
lets Parquet prune columns and push filters, and fails fast when an input
lacks a column a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COST_COLUMNS = [f"col_{i}" for i in range(1, 25)]

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "salary_train": _schema(("ID", _L), ("country", _S), ("state", _S), ("city", _S),
                            ("role", _S), ("salary_average", _D)),
    "salary_test": _schema(("ID", _L), ("country", _S), ("state", _S), ("city", _S),
                           ("role", _S)),
    "salary_truth": _schema(("ID", _L), ("salary_average", _D)),
    "cost_of_living": _schema(("country", _S), ("state", _S), ("city", _S),
                              *[(c, _D) for c in COST_COLUMNS]),
    "country_facts": _schema(("country", _S), ("gdp_ppp", _D), ("tech_score", _D)),
    "submissions": _schema(("student_id", _S), ("ID", _L), ("salary_average", _D),
                           ("submitted_at", _TS)),
    "vote_cases": _schema(("case_id", _L), ("labels", T.ArrayType(_S))),
    "vector_pairs": _schema(("pair_id", _L), ("dimension", _I), ("v1", T.ArrayType(_D)),
                            ("v2", T.ArrayType(_D))),
    "labelled_points": _schema(("point_id", _L), ("dataset_id", _L), ("kind", _S),
                               ("split", _S), ("features", T.ArrayType(_D)),
                               ("label", _S), ("target", _D)),
    "student_answers": _schema(("student_id", _S), ("question", _S), ("case_id", _L),
                               ("answer", _S), ("prob", _D)),
    "gradebook_lines": _schema(("sheet", _S), ("line_no", _I), ("line", _S)),
    "country_series": _schema(("series_id", _L), ("payload", _S)),
    "national_series": _schema(("series_id", _L), ("payload", _S)),
    "events": _schema(("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
                      ("value", _D), ("props", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table under ``data_dir`` with its declared schema.

    A table without one of the declared columns is an error; the schema alone
    would read it as nulls.
    """
    path = table_path(data_dir, name)
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> DataFrame:
    """Raise a clear error when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def nan_to_null(col: Column | str) -> Column:
    """NaN means missing in uploaded predictions; Spark needs it as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV with a header row; an empty field is missing.

    Pass a schema wherever it is known: inference costs a pass over the data
    and turns a column of numeric-looking IDs into numbers.
    """
    reader = spark.read.option("header", True).option("emptyValue", None).option("nullValue", "")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
