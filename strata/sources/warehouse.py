"""Stored tables of the three layers, as ordinary tables of Spark's catalog.

Each refresh saves a table's new content as a table of its own and then points a view at it, so
a load that fails or stops leaves the former content readable. Replaced contents are dropped by
:meth:`Warehouse.free_replaced`. Readers use the view, which is also published as
``<layer>.<table>``.

Two kinds of change add to the current content instead of replacing it:

* delivered lines keep the file and line number they came from. A line that the table has
  already is left out when lines are appended, so repeating an append that stopped half-way
  completes it, and only the partitions of the delivered files are read for that;
* a merge replaces whole partitions. Their new rows are saved first and then moved in, so a
  merge that stopped is finished by the next one, and other partitions keep their files.

Catalogs that live as long as their session (Spark's default) lose the names, not the files,
when it ends. A warehouse meant to last needs a lasting one, such as a Hive metastore.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.session import shared_dir, ts_literal
from strata.sources.tables import conform_table, table_scan

VERSION = "strata.version"


class Warehouse:
    """Tables of the bronze, silver and gold layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"strata_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    @classmethod
    def default(cls, spark: SparkSession) -> "Warehouse":
        """The warehouse in the cluster's shared folder (``spark.checkpoint.dir``)."""
        return cls(spark, f"{shared_dir(spark)}/strata-warehouse")

    # ----------------------------------------------------------------- versions
    def _version_behind(self, view: str) -> str | None:
        """Name of the saved content that a view reads."""
        if not self.spark.catalog.tableExists(view):
            return None
        found = self.spark.sql(f"SHOW TBLPROPERTIES {view}").where(F.col("key") == VERSION).first()
        return found and found["value"]

    def current(self, layer: str, table: str) -> str | None:
        """Name of the table's current content, or None before its first load."""
        return self._version_behind(f"{self.database}.{layer}_{table}")

    def exists(self, layer: str, table: str) -> bool:
        return self.current(layer, table) is not None

    def _saved(self, pattern: str) -> list[str]:
        """Names of saved contents that match a pattern, oldest first."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.database} LIKE '{pattern}'").collect()
        return sorted(f"{self.database}.{r.tableName}" for r in rows if "__" in r.tableName)

    def save(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        schema: T.StructType | None = None,
        metrics: dict[str, Column] | None = None,
        accept: Callable[[dict], None] | None = None,
        keep: Column | None = None,
    ) -> tuple[str, int]:
        """Save a new content without showing it; returns its name and number of rows.

        ``metrics`` are aggregate expressions observed over the input in the same pass as the
        write; ``accept`` receives them and may raise to abandon the load; ``keep`` filters the
        rows written after the metrics are taken.
        """
        seen = Observation(f"seen_{uuid.uuid4().hex[:8]}")
        if metrics:
            df = df.observe(seen, *[e.alias(n) for n, e in metrics.items()])
        df = _stored_columns(df if keep is None else df.where(keep), layer, table, schema)
        part = _part_column(df, layer, table)
        name = f"{self.database}.{layer}_{table}__{time.time_ns():020d}"
        columns = [f for f in df.schema.fields if f.name != part] + [f for f in df.schema.fields if f.name == part]
        listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        self.spark.sql(f"CREATE TABLE {name} ({listed}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
                       + (f" PARTITIONED BY (`{part}`)" if part else ""))
        rows = self._insert(df, name, part)
        if accept is not None:
            accept(dict(seen.get) if metrics else {})
        return name, rows

    def _insert(self, df: DataFrame, name: str, part: str | None, overwrite: bool = False) -> int:
        """Write rows to a saved content; returns their number.

        Delivered lines are moved first, so that those of one file end up in few files. Other
        partitions, such as order months, are few and hold much: each task writes its rows of
        each, as moving the whole table would cost more than it saves.
        """
        written = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        if part == "file_name":
            df = df.hint("rebalance", F.col(part))
        # Counted last: adaptive execution may drop what comes before the exchange of an empty input.
        df = df.select(*self.spark.table(name).columns).observe(written, F.count(F.lit(1)).alias("rows"))
        df.write.insertInto(name, overwrite=overwrite)
        # A stream writes from a session of its own, which leaves this one's list of files as it was.
        self.spark.catalog.refreshTable(name)
        return int(written.get["rows"])

    def show(self, layer: str, table: str, name: str, columns: list[str]) -> None:
        """Make a saved content the current one, and publish it as ``<layer>.<table>``."""
        body = f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/_published/{layer}'")
        for view in (f"{self.database}.{layer}_{table}", f"{layer}.{table}"):
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{VERSION}' = '{name}') AS {body}")

    def free_replaced(self, keep_days: float = 7, now: dt.datetime | None = None) -> list[str]:
        """Drop contents that were replaced or abandoned and are older than ``keep_days``.

        Contents that a table or a published name still reads stay. Returns the dropped names.
        """
        now = now or dt.datetime.now()
        views = [r.tableName for r in self.spark.sql(f"SHOW VIEWS IN {self.database}").withColumnRenamed("viewName", "tableName").collect()]
        used = {self._version_behind(f"{self.database}.{v}") for v in views}
        used |= {self._version_behind(v.replace("_", ".", 1)) for v in views}
        dropped = []
        for name in self._saved("*__*"):
            saved_at = dt.datetime.fromtimestamp(int(name.split("__")[1]) / 1e9)
            if name.split("__pending")[0] not in used and now - saved_at >= dt.timedelta(days=keep_days):
                self.spark.sql(f"DROP TABLE {name}")
                dropped.append(name)
        return dropped

    def storage(self, tables: list[tuple[str, str]]) -> DataFrame:
        """Rows that tables show beside rows in all their files, replaced contents included.

        Returns ``layer, table_name, rows, stored_rows``; the two counts are equal once replaced
        contents are freed.
        """
        found = []
        for layer, table in tables:
            files = self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/{layer}_{table}__*")
            found.append((layer, table, self.read(layer, table).count(), files.count()))
        return self.spark.createDataFrame(found, "layer string, table_name string, rows bigint, stored_rows bigint")

    # ----------------------------------------------------------------- content
    def replace(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None, **options) -> int:
        """Replace a table's whole content once it is saved; returns the rows. Options as in :meth:`save`."""
        name, rows = self.save(df, layer, table, schema, **options)
        self.show(layer, table, name, (schema or df.schema).fieldNames())
        return rows

    def append(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> int:
        """Add rows to a table without clearing it; returns the rows added. A rerun adds them again."""
        name = self.current(layer, table)
        if name is None:
            return self.replace(df, layer, table, schema)
        df = _stored_columns(df, layer, table, schema)
        return self._insert(df, name, _part_column(df, layer, table))

    def append_lines(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> int:
        """Add delivered lines (``file_name``, ``line_no``, ...) that the table doesn't have yet.

        Takes rows that are cheap to read twice. Only partitions of the delivered files are read. A
        stored row without a line number tells that its whole file is there.
        """
        name = self.current(layer, table)
        if name is None:
            return self.append(df, layer, table, schema)
        files = [r[0] for r in df.select("file_name").where("file_name IS NOT NULL").distinct().collect()]
        if not files:
            return 0
        # An append that stopped may have left files in a partition that the catalog doesn't list.
        quoted = " ".join("PARTITION (file_name='{}')".format(f.replace("\\", "\\\\").replace("'", "\\'")) for f in files)
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {quoted}")
        self.spark.catalog.refreshTable(name)
        known = self.spark.table(name).where(F.col("file_name").isin(files)).select("file_name", "line_no")
        whole = known.where("line_no IS NULL").select("file_name").distinct()
        df = df.join(known, ["file_name", "line_no"], "left_anti").join(whole, "file_name", "left_anti")
        return self.append(df, layer, table, schema)

    def replace_parts(self, df: DataFrame, parts: list[str], layer: str, table: str) -> None:
        """Replace the named partitions of a table by ``df``, which holds all their rows.

        ``df`` may derive from the table itself (:meth:`stored`).
        """
        name = self.current(layer, table)
        part = _part_column(df, layer, table)
        marks = self.spark.createDataFrame([(p,) for p in parts], f"{part} string")
        rows = df.withColumn("__kept", F.lit(True)).unionByName(marks.withColumn("__kept", F.lit(False)), allowMissingColumns=True)
        # The catalog lists this table only once it is complete.
        rows.write.saveAsTable(f"{name}__pending{time.time_ns():020d}")
        self.finish_parts(layer, table)

    def finish_parts(self, layer: str, table: str) -> None:
        """Move saved partitions in, also those of a merge that stopped before it did."""
        name = self.current(layer, table)
        for pending in self._saved(f"{name.split('.')[1]}__pending*") if name else []:
            rows = self.spark.table(pending)
            part = _part_column(rows, layer, table)
            self._insert(rows.where("__kept"), name, part, overwrite=True)
            emptied = rows.groupBy(part).agg(F.bool_or("__kept").alias("any")).where("NOT any").collect()
            for row in emptied:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({part} = '{row[0]}')")
            self.spark.sql(f"DROP TABLE {pending}")

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Current content of a table; without one, no rows of ``schema``."""
        if self.exists(layer, table):
            df = table_scan(self.spark, f"{self.database}.{layer}_{table}")
            return conform_table(df, schema) if schema is not None else df
        if schema is None:
            raise FileNotFoundError(f"table {layer}.{table} has no content")
        return self.spark.createDataFrame([], schema)

    def stored(self, layer: str, table: str) -> DataFrame:
        """Current content with the columns that readers don't see, such as its partition."""
        self.finish_parts(layer, table)
        return self.spark.table(self.current(layer, table))


def _stored_columns(df: DataFrame, layer: str, table: str, schema: T.StructType | None) -> DataFrame:
    """Rows in the declared columns, and those that the table keeps beside them."""
    if schema is None:
        return df
    hidden = schemas.hidden_columns(layer, table)
    brought = T.StructType([f for f in schemas.FEED_LINES if hidden.get(f.name, "") is None])
    return conform_table(df, T.StructType([*schema, *brought])).withColumns({n: F.expr(e) for n, e in hidden.items() if e})


def _part_column(df: DataFrame, layer: str, table: str) -> str | None:
    """The column that a table is partitioned by, if any: its own choice, else the delivered file."""
    part = next(iter(schemas.hidden_columns(layer, table)), "file_name")
    return part if part in df.columns and len(df.columns) > 1 else None


def stamp_load_time(df: DataFrame, loaded_at, col: str = "dwh_create_date") -> DataFrame:
    """Add one load time to every row, as a ``timestamp_ntz`` literal fixed for the run."""
    return df.withColumn(col, ts_literal(loaded_at))
