"""A warehouse's registers, and the unified view that reports and searches read.

Different publishers may use the same file name. Jobs that track multiple publishers or folders therefore keep
their own registers alongside the shared one, with an extra column identifying each row's source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from registerflow.sources.tables import REGISTER_KEY, SCHEMAS
from registerflow.sources.warehouse import Register, Warehouse


def publisher_registers(warehouse: Warehouse) -> Register:
    """Return the register loaded by the weekly refresh, which includes each publisher's `url`."""
    return _get_register_with_owner(warehouse, "publisher_registers", "url")


def get_folder_register(warehouse: Warehouse) -> Register:
    """Return the register loaded by the download folder watcher, which includes each file's `folder`."""
    return _get_register_with_owner(warehouse, "folder_register", "folder")


def read_served_listings(
    warehouse: Warehouse, initial_df: DataFrame | None = None
) -> DataFrame | None:
    """Union all registers, or return None if none exist. `initial_df` replaces the shared register until it is written.

    Keys found in several registers are resolved by precedence: shared, publisher, then folder. Each register
    has its own id sequence, so ids from the last two are remapped to distinct negative numbers.
    """
    shared_register = warehouse.register()
    other_registers = [publisher_registers(warehouse), get_folder_register(warehouse)]
    served_df = shared_register.read() if shared_register.exists() else initial_df
    for index, register in enumerate(other_registers):
        if register.exists():
            register_df = (
                register.read()
                .drop("url", "folder")
                .withColumn("id", -(col("id") * len(other_registers) + index))
            )
            served_df = (
                register_df
                if served_df is None
                else served_df.unionByName(
                    register_df.join(served_df, REGISTER_KEY, "left_anti")
                )
            )
    return served_df


def _get_register_with_owner(
    warehouse: Warehouse, table_name: str, owner_col: str
) -> Register:
    return Register(
        warehouse.spark,
        warehouse.path(table_name),
        f"{owner_col} STRING, {SCHEMAS['decision_register']}",
    )
