"""Keyed Parquet tables under one root folder, written by Spark.

A table is a folder with a partition for each month of its date column, or with
one partition for all rows. Spark writes new partitions aside and puts them in
place of the old ones when the whole write has succeeded; other partitions stay.

A table may start from a Parquet folder outside the store, its base, which is read
and never written; a month that the store holds takes the place of the base's.

One job at a time may write a table. Where a job writes several tables, a run that
was stopped between them is made good by running it again.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.functions.dates import month_of

MONTH = "month"
ALL = "all"


class TableBusyError(RuntimeError):
    """Another job is writing the table."""


class TableStore:
    """A folder of keyed tables. `month_layout` maps a table name to the date
    column its months derive from, `bases` to the folder it starts from.
    `take_over` lets a job write tables whose last writer was killed."""

    def __init__(self, spark: SparkSession, root: str, month_layout: dict | None = None,
                 bases: dict | None = None, take_over: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.month_layout = dict(month_layout or {})
        self.bases = {name: path for name, path in (bases or {}).items() if self._file(path)[0].exists(self._file(path)[1])}
        self.take_over = take_over
        self._held: set[str] = set()
        self._schemas: dict[str, T.StructType] = {}

    def _file(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def months(self, name: str) -> list[str]:
        """The months of a table that the store itself holds."""
        fs, folder = self._file(f"{self.root}/{name}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n.removeprefix(f"{MONTH}=") for n in names if n.startswith(f"{MONTH}="))

    @contextmanager
    def writing(self, name: str):
        """Keep other jobs from writing a table, from the first read that a
        write depends on to its end."""
        if name in self._held:
            yield
            return
        fs, mark = self._file(f"{self.root}/_writers/{name}")
        try:
            fs.create(mark, self.take_over).close()
        except Py4JJavaError as exc:
            raise TableBusyError(f"another job writes {name}; if it was killed, open the store with take_over") from exc
        self._held.add(name)
        try:
            yield
        finally:
            self._held.remove(name)
            fs.delete(mark, False)

    # -- reading -------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self.bases or bool(self.months(name))

    def schema(self, name: str) -> T.StructType:
        if name not in self._schemas:
            months = self.months(name)
            path = f"{self.root}/{name}/{MONTH}={months[0]}" if months else self.bases[name]
            self._schemas[name] = self.spark.read.parquet(path).schema
        return self._schemas[name]

    def read(self, name: str, months: list[str] | None = None, from_month: str | None = None) -> DataFrame:
        """Current rows of a table, or only those of the given months.

        `from_month` leaves out partitions of earlier months; the base may still
        give earlier rows, which the caller's own filter on the date removes.
        """
        reader, held = self.spark.read.schema(self.schema(name)), self.months(name)
        wanted = [m for m in held if m == ALL or (months is None or m in months) and (not from_month or m >= from_month)]
        frames = []
        if wanted:
            rows = reader.parquet(*[f"{self.root}/{name}/{MONTH}={m}" for m in wanted])
            # Without the rows that only hold a partition, see replace_months.
            frames.append(rows.where(reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNotNull() for c in rows.columns])))
        if name in self.bases and (name in self.month_layout or not held):
            frames.append(self._base_rows(name, reader.parquet(self.bases[name]), held, months))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], self.schema(name))

    def _base_rows(self, name: str, base: DataFrame, replaced: list[str], months: list[str] | None) -> DataFrame:
        if months:
            day = F.col(self.month_layout[name])
            first, last = (F.lit(f"{m}-01").cast("date") for m in (min(months), max(months)))
            # The plain range reaches the scan and skips row groups.
            base = base.where((day >= first) & (day <= F.last_day(last)) & month_of(day).isin(months))
        if replaced:
            month = month_of(F.col(self.month_layout[name]))
            base = base.where(month.isNull() | ~month.isin(replaced))
        return base

    # -- writing -------------------------------------------------------------------
    def months_in(self, name: str, rows: DataFrame) -> list[str]:
        """The partitions of table `name` that `rows` belong to, a set bounded by
        the calendar."""
        if name not in self.month_layout:
            return [ALL]
        months = rows.select(month_of(F.col(self.month_layout[name]))).distinct().collect()
        return sorted(r[0] for r in months if r[0] is not None)

    def _laid_out(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn(MONTH, month_of(F.col(self.month_layout[name])) if name in self.month_layout else F.lit(ALL))

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        # Rebalancing groups rows by month, and adaptive execution splits a large
        # month over several tasks and merges small ones.
        rows.hint("rebalance", MONTH).sortWithinPartitions(MONTH).write.mode(mode) \
            .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(f"{self.root}/{name}")

    def replace_months(self, name: str, rows: DataFrame, months: list[str]) -> None:
        """Put `rows`, which may read the table itself, in place of the given
        months. They must hold the complete new content of these months.

        Spark replaces only partitions that get a row. So each month gets one of
        nulls, which reading leaves out, and a month may lose all its rows.
        """
        kept = self.spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in months or [ALL]])).alias(MONTH))
        with self.writing(name):
            self._write(name, self._laid_out(name, rows).unionByName(kept, allowMissingColumns=True), "overwrite")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace schema and rows of a table, creating it if absent. `rows` may
        read the table itself."""
        with self.writing(name):
            months = set(self.months(name))
            if name in self.bases:
                months |= set(self.months_in(name, self.spark.read.parquet(self.bases[name])))
            self.replace_months(name, rows, sorted(months))
            self._schemas.pop(name, None)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows, creating the table if absent."""
        with self.writing(name):
            if name in self.bases:  # months that the store takes over need the base's rows too
                months = self.months_in(name, rows)
                self.replace_months(name, self.read(name, months if name in self.month_layout else None).unionByName(rows), months)
            elif self.exists(name):
                self._write(name, self._laid_out(name, rows), "append")
            else:
                self.replace(name, rows)
