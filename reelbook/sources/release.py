"""Reader for a catalogue release: a directory of four TSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelbook.operators.ordering import with_presorted_row_number
from reelbook.sources.layouts import LAYOUTS, LINES_SCHEMA, TableLayout
from reelbook.sources.parsing import parse_lines
from reelbook.storage import files
from reelbook.storage.versions import resolve_current_dir


class Release:
    """Reader for the files of a release. The constructor raises an error listing all missing files.

    Each input may be a plain or gzipped text file, a directory of such part files, or a Parquet
    table ``<table>_lines.parquet`` with one row of ``line_no`` and ``raw_line`` per line.
    """

    def __init__(
        self,
        spark: SparkSession,
        release_dir: str,
        layouts: Sequence[TableLayout] = LAYOUTS,
    ) -> None:
        self.spark = spark
        self.layouts = tuple(layouts)
        resolved_dir = resolve_current_dir(spark, release_dir)
        self._paths = {
            layout: _find_file(spark, resolved_dir, layout) for layout in layouts
        }
        self._lines: dict[TableLayout, DataFrame] = {}
        missing_files = [
            layout.file for layout, path in self._paths.items() if path is None
        ]
        if missing_files:
            raise FileNotFoundError(
                f"the release in {release_dir} lacks {', '.join(missing_files)}"
            )

    def text(self, layout: TableLayout) -> DataFrame:
        """Read the source file directly into a single ``raw_line`` column."""
        if self._is_line_table(layout):
            return self.lines(layout).select("raw_line")
        return self.spark.read.schema("raw_line string").text(self._paths[layout])

    def lines(self, layout: TableLayout) -> DataFrame:
        """Return the ``line_no`` and ``raw_line`` of every line.

        A text file is read and numbered only once, and the result is reused. Part files in a
        directory are treated as a single file, ordered by file name.
        """
        if self._is_line_table(layout):
            return self.spark.read.schema(LINES_SCHEMA).parquet(self._paths[layout])
        if layout not in self._lines:
            raw_df = self.text(layout).select(
                "_metadata.file_path", "_metadata.file_block_start", "raw_line"
            )
            numbered_df = with_presorted_row_number(
                raw_df, ["file_path", "file_block_start"], "line_no"
            )
            self._lines[layout] = numbered_df.select(*LINES_SCHEMA.names)
        return self._lines[layout]

    def parsed(self, layout: TableLayout) -> DataFrame:
        """Parse the numbered data lines into typed columns and a rejection ``reason``."""
        return parse_lines(self.lines(layout), layout)

    def _is_line_table(self, layout: TableLayout) -> bool:
        return self._paths[layout].endswith(".parquet")


def _find_file(spark: SparkSession, folder: str, layout: TableLayout) -> str | None:
    candidate_names = (
        layout.file,
        f"{layout.file}.gz",
        f"{layout.table}_lines.parquet",
    )
    candidate_paths = (files.child(folder, name) for name in candidate_names)
    return next((path for path in candidate_paths if files.exists(spark, path)), None)
