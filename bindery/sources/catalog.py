"""Parquet tables registered in the Spark catalog so they can be queried by name in SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from bindery.functions.columns import sql_text
from bindery.operators import merge
from bindery.sources.files import Folder

_BASE_LOCATION_PROPERTY = "'bindery.home'"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class CatalogTable:
    """The catalog table ``schema.table``, with data files stored under ``location``.

    Spark does not support UPDATE or DELETE on Parquet tables. :meth:`replace` writes to a new
    directory and then switches the table location, so the change is atomic for readers.
    """

    def __init__(self, spark: SparkSession, schema: str, table: str, location: str):
        self._spark = spark
        self._schema = _quote_identifier(schema)
        self._location = Folder(spark, location).path
        self._folder = f"{self._location}/{table}"
        self.name = f"{self._schema}.{_quote_identifier(table)}"

    def _new_folder(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def create_if_missing(self, columns_ddl: str) -> None:
        """Create the schema and an empty table with the given DDL columns, unless they exist.

        Raises ``ValueError`` if the table already exists under a different base location.
        """
        sql = self._spark.sql
        base_location = sql_text(self._folder)
        schema_location = sql_text(f"{self._location}/_schema")
        sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION {schema_location}")
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            f"LOCATION {sql_text(self._new_folder())} TBLPROPERTIES ({_BASE_LOCATION_PROPERTY} = {base_location})"
        )
        if (
            sql(f"SHOW TBLPROPERTIES {self.name} ({_BASE_LOCATION_PROPERTY})")
            .first()
            .value
            != self._folder
        ):
            raise ValueError(
                f"{self.name} exists already, and not under {self._location}"
            )

    def read(self) -> DataFrame:
        """Read the table by its catalog name."""
        return self._spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.select(self.read().columns).write.insertInto(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        new_location = self._new_folder()
        df.to(self.read().schema).write.parquet(new_location)
        self._spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_text(new_location)}"
        )
        self._spark.catalog.refreshTable(self.name)

    def update_where(
        self, condition: Column, using: DataFrame | None = None, **values: Column
    ) -> None:
        """Update columns on the matching rows. See :meth:`delete_where` for ``using``."""
        self.replace(merge.update_where(self._joined(using), condition, **values))

    def delete_where(self, condition: Column, using: DataFrame | None = None) -> None:
        """Delete the matching rows.

        The condition may also reference columns of ``using``, which is left-joined on the columns
        it shares with the table and must be unique on those join keys.
        """
        self.replace(merge.delete_where(self._joined(using), condition))

    def _joined(self, using: DataFrame | None) -> DataFrame:
        df = self.read()
        if using is None:
            return df
        return df.join(
            using, [name for name in using.columns if name in df.columns], "left"
        )
