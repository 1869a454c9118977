"""Validated loads for rows that bypassed the CSV checks and may therefore exceed column length limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import tables
from starmill.loads.steps import InputRejectedError, StagedResult, Step, run_steps
from starmill.operators.conform import conform_schema, flag_overlong_text
from starmill.sources.warehouse import Warehouse


def load_valid_rows(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    schema: StructType,
    all_or_none: bool = False,
    job: str = "load_fitting_rows",
) -> None:
    """Overwrite a table with the rows that conform to its schema, and its quarantine table with the rest.

    With `all_or_none`, a single invalid row fails the load and the table keeps its existing rows.
    """
    layer, _, table_name = table.partition(".")

    def stage() -> StagedResult:
        flagged_df = flag_overlong_text(conform_schema(df, schema))
        valid, rejected = warehouse.stage_split(
            table, flagged_df, F.isnotnull("bad_column"), schema, flagged_df.schema
        )
        quarantined = {tables.unfit_rows(table_name): rejected}
        counts = {
            "rows_read": valid.row_count + rejected.row_count,
            "rows_rejected": rejected.row_count,
        }
        if all_or_none and rejected.row_count:
            raise InputRejectedError(
                f"{rejected.row_count} rows have text too long for {table}",
                StagedResult(quarantined, **counts),
            )
        return StagedResult({table: valid, **quarantined}, valid.row_count, **counts)

    warehouse.create_missing({table: schema})
    run_steps(warehouse, job, [Step(layer, table_name, stage)])
