"""The four source tables shared by all analyses."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelbook.sources.layouts import CREW, LAYOUTS, PEOPLE, RATINGS, TITLES, TableLayout
from reelbook.sources.tables import read_rows, serialize_list_columns
from reelbook.storage.versions import resolve_current_dir


class Catalogue:
    """The titles, ratings, crew and people tables, with unique ids and list columns as strings.

    Tables are loaded lazily, so a job requires only the tables that it reads.
    """

    def __init__(self, open_table: Callable[[TableLayout], DataFrame]) -> None:
        self._open_table = open_table
        self._tables: dict[TableLayout, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalogue:
        """Read Parquet tables from a plain directory, or from the latest snapshot at call time.

        List columns may be strings, or arrays as published by the loaders.
        """
        return cls(partial(read_rows, spark, resolve_current_dir(spark, data_dir)))

    @classmethod
    def of(cls, tables: Mapping[TableLayout, DataFrame]) -> Catalogue:
        """Create a catalogue from DataFrames. List columns may be strings or arrays."""

        def open_table(layout: TableLayout) -> DataFrame:
            if layout not in tables:
                raise LookupError(f"the catalogue has no table {layout.table}")
            return serialize_list_columns(tables[layout], layout)

        return cls(open_table)

    def table(self, layout: TableLayout) -> DataFrame:
        """Return the table for ``layout``, loading it on first access."""
        if layout not in self._tables:
            self._tables[layout] = self._open_table(layout)
        return self._tables[layout]

    @property
    def titles(self) -> DataFrame:
        """One row per title."""
        return self.table(TITLES)

    @property
    def ratings(self) -> DataFrame:
        """One row per rated title."""
        return self.table(RATINGS)

    @property
    def crew(self) -> DataFrame:
        """One row per title, with its directors and writers."""
        return self.table(CREW)

    @property
    def people(self) -> DataFrame:
        """One row per person."""
        return self.table(PEOPLE)

    def cached(
        self,
        partitions: int | None = None,
        level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    ) -> Catalogue:
        """Return a copy that is eagerly cached on the executors, for repeated analyses.

        If ``partitions`` is set, every table is first repartitioned and sorted by id, so that joins
        on the id need neither a shuffle nor a sort. Caching prevents predicate pushdown to the
        source files, so cache tables that have only the columns you need.
        """
        tables = {}
        for layout in LAYOUTS:
            table = self.table(layout)
            if partitions:
                table = table.repartition(partitions, layout.key).sortWithinPartitions(
                    layout.key
                )
            tables[layout] = table.persist(level)
            tables[layout].count()
        return Catalogue(tables.__getitem__)

    def unpersist(self) -> None:
        """Unpersist the tables persisted by ``cached``."""
        for layout in LAYOUTS:
            self.table(layout).unpersist()

    def create_views(self, prefix: str = "") -> None:
        """Register the tables as temporary views, such as ``<prefix>title_basics``."""
        for layout in LAYOUTS:
            self.table(layout).createOrReplaceTempView(prefix + layout.table)
