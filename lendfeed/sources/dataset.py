"""Read-only input tables. A dataset is a folder with a ``<name>.parquet`` for each feed and stored table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from lendfeed import schemas

TABLE_SCHEMAS = {
    "txn_workbooks": schemas.WORKBOOKS,
    "txn_rows": schemas.TXN_ROWS,
    "account_map": schemas.ACCOUNT_MAP,
    "active_snapshot": schemas.SNAPSHOT,
    "snapshot_history": schemas.SNAPSHOT,
    "loan_workbooks": schemas.WORKBOOKS,
    "loan_rows": schemas.LOAN_ROWS,
    "loan_stage": schemas.LOAN_STAGE,
    "funnel_rows": schemas.FUNNEL_ROWS,
    "funnel_stage": schemas.FUNNEL_STAGE,
    "loan_control": schemas.LOAN_CONTROL,
}


def table_location(sf_dir: str, name: str) -> str:
    return f"{sf_dir}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one table from a dataset using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_location(sf_dir, name))


def read_external(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a Parquet path, or a catalog table if ``source`` has no slash, and cast it to ``schema``.

    Only the free-text remarks column may be missing, since older loan sheets did not have it.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    if "remarks" not in df.columns:
        df = df.withColumn("remarks", lit(None))
    if missing_columns := sorted(
        set(schema.names) - {name.lower() for name in df.columns}
    ):
        raise ValueError(f"{source} lacks the columns {missing_columns}")
    return df.select([col(field.name).cast(field.dataType) for field in schema])


def cast_to_schema(
    df: DataFrame, required: StructType, optional: Iterable[StructField] = ()
) -> DataFrame:
    """Cast the declared columns, fill missing optional ones with null and keep any other columns at the end."""
    input_columns = {name.lower(): name for name in df.columns}
    field_exprs = [(field, f"`{field.name}`") for field in required]
    field_exprs += [
        (field, f"`{field.name}`" if field.name.lower() in input_columns else "NULL")
        for field in optional
    ]
    casts = {
        field.name.lower(): f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field, expr in field_exprs
    }
    return df.selectExpr(
        *casts.values(),
        *[f"`{input_columns[name]}`" for name in input_columns if name not in casts],
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")
