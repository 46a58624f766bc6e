"""Sets of stored tables that are replaced together.

New contents are written to folders of their own. Then a switch is written: a small
numbered table that says which folder each table has from now on. Readers take the last
complete switch, so they see all old tables or all new ones, wherever a job stops. Old
folders stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.sinks import exists, folders


class StoredTables:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _last_switch(self) -> tuple[int, dict[str, str]]:
        """The highest number in use, and the folders of the last complete switch."""
        switches = f"{self.path}/switches"
        numbers = sorted(map(int, folders(self.spark, switches)), reverse=True)
        last = next((n for n in numbers if exists(self.spark, f"{switches}/{n:09d}/_SUCCESS")), None)
        rows = [] if last is None else self.spark.read.parquet(f"{switches}/{last:09d}").collect()
        return max(numbers, default=0), {r["name"]: r["folder"] for r in rows}

    def names(self) -> list[str]:
        return sorted(self._last_switch()[1])

    def read(self, name: str) -> DataFrame | None:
        """The table as of now, or None if there is none of that name."""
        folder = self._last_switch()[1].get(name)
        return None if folder is None else self.spark.read.parquet(f"{self.path}/{folder}")

    def read_all(self) -> dict[str, DataFrame]:
        """All tables as of one switch."""
        return {name: self.spark.read.parquet(f"{self.path}/{folder}") for name, folder in self._last_switch()[1].items()}

    def replace(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store the tables and switch to all of them at once; others stay as they are.

        A table may be made from its own stored contents. If another job has switched since
        this one started, this one fails and changes nothing.
        """
        last, current = self._last_switch()
        run = uuid.uuid4().hex
        new = {name: f"tables/{name}/{run}" for name in tables}
        for name, df in tables.items():
            df.write.parquet(f"{self.path}/{new[name]}")
        if self._last_switch() != (last, current):
            raise RuntimeError(f"the tables at {self.path} were replaced by another job meanwhile")
        rows = self.spark.createDataFrame(sorted((current | new).items()), "name string, folder string")
        rows.coalesce(1).write.mode("error").parquet(f"{self.path}/switches/{last + 1:09d}")
        return {name: self.spark.read.schema(df.schema).parquet(f"{self.path}/{new[name]}") for name, df in tables.items()}
