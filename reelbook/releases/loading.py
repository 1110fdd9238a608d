"""Three release load modes: quarantine malformed lines, tolerate them, or reject the release."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from reelbook.operators.combine import union_all
from reelbook.releases.quarantine import QUARANTINE_TABLE, find_malformed_lines
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, PEOPLE, RATINGS, TITLES, TableLayout
from reelbook.sources.parsing import is_valid_line, parse_lines, split_list_columns
from reelbook.sources.release import Release
from reelbook.storage.scratch import materialize
from reelbook.storage.snapshots import Snapshot, publishing

RELEASE_TABLE = "release"

# The columns that the headline rankings read.
RANKING_COLUMNS = {
    TITLES: ("tconst", "title_type", "genres", "start_year"),
    RATINGS: ("tconst", "average_rating", "num_votes"),
    CREW: ("tconst", "directors", "writers"),
    PEOPLE: ("nconst", "primary_name"),
}


class ReleaseValidationError(ValueError):
    """Raised when a release has malformed lines.

    ``report`` is the ``validate_files`` result for all of its files.
    """

    def __init__(self, failed_files: Sequence[Row], report: DataFrame) -> None:
        details = "; ".join(
            f"{file.file_name} has {file.bad_lines} bad line(s), "
            f"the first at line {file.first_bad_line_no}"
            for file in failed_files
        )
        super().__init__(f"release refused: {details}")
        self.report = report


def parse_typed_table(
    release: Release, layout: TableLayout, observation: Observation | None = None
) -> DataFrame:
    """Return one row per valid line of a file, with lists as arrays. Duplicates are preserved.

    ``observation`` collects the file's metrics for ``validate_files`` while the table is written.
    """
    lines = release.parsed(layout)
    if observation is not None:
        lines = lines.observe(observation, *_line_count_aggregates())
    return split_list_columns(
        lines.filter(is_valid_line()).select(*layout.columns), layout
    )


def load_validated(
    release: Release, output_dir: str | None
) -> dict[TableLayout, DataFrame]:
    """Publish each file's typed table together with a quarantine table of malformed lines."""
    tables = {
        layout.table: parse_typed_table(release, layout) for layout in release.layouts
    }
    with publishing(release.spark, output_dir) as snapshot:
        stored = snapshot.write_all(
            {**tables, QUARANTINE_TABLE: find_malformed_lines(release)}
        )
    return {layout: stored[layout.table] for layout in release.layouts}


def parse_lenient_table(release: Release, layout: TableLayout) -> DataFrame:
    """Parse a file's ranking columns, keeping the readable fields of malformed lines."""
    parsed = parse_lines(release.text(layout).filter(col("raw_line") != ""), layout)
    if layout == PEOPLE:
        parsed = parsed.filter(isnotnull("primary_name"))
    return parsed.select(*RANKING_COLUMNS[layout])


def load_lenient(release: Release, output_dir: str | None) -> Catalogue:
    """Publish the ranking columns and return a catalogue that doesn't re-read the release files.

    Malformed lines aren't rejected: missing fields and invalid numbers become null, and extra
    fields are ignored. Duplicate ids are preserved, so they count more than once in a ranking.
    """
    tables = {
        layout.table: parse_lenient_table(release, layout) for layout in release.layouts
    }
    with publishing(release.spark, output_dir) as snapshot:
        stored = snapshot.write_all(tables)
    return Catalogue.of({layout: stored[layout.table] for layout in release.layouts})


def validate_files(
    release: Release, observations: Mapping[TableLayout, Observation] | None = None
) -> DataFrame:
    """Report each file's data and malformed line counts, first malformed line and pass status.

    Files with ``observations``, collected while writing their ``parse_typed_table`` result, aren't
    read again.
    """

    def get_file_counts(layout: TableLayout) -> DataFrame:
        file_name = lit(layout.table).alias("file_name")
        if observations and layout in observations:
            metrics = [
                lit(v).cast("long").alias(k)
                for k, v in observations[layout].get.items()
            ]
            return release.spark.range(0, 1, 1, 1).select(file_name, *metrics)
        return release.parsed(layout).select(file_name, *_line_count_aggregates())

    counts = union_all(map(get_file_counts, release.layouts))
    return counts.withColumn("passed", col("bad_lines") == 0)


def load_strict(
    release: Release, output_dir: str | None, name: str | None = None
) -> DataFrame:
    """Publish the typed tables if every line is valid, and return the ``validate_files`` report.

    Otherwise publish nothing and raise ``ReleaseValidationError`` listing every failed file. The
    snapshot records the release's ``name``. Either way each line is parsed once.
    """
    with publishing(release.spark, output_dir) as snapshot:
        report = materialize(
            validate_files(release, _write_until_invalid(release, snapshot))
        )
        failed = (
            report.filter(~col("passed"))
            .orderBy("file_name")
            .take(len(release.layouts))
        )
        if failed:
            snapshot.discard()
            raise ReleaseValidationError(failed, report)
        release_name = release.spark.sql(
            "SELECT string(?) AS release_name", args=[name]
        )
        snapshot.write(RELEASE_TABLE, release_name)
    return report


def _write_until_invalid(
    release: Release, snapshot: Snapshot
) -> dict[TableLayout, Observation]:
    """Write typed tables until a file has a malformed line, and return the observations so far.

    Files with the fewest columns go first, to minimize wasted writes if validation fails.
    """
    observations = {}
    for layout in sorted(release.layouts, key=lambda layout: len(layout.fields)):
        observations[layout] = Observation()
        snapshot.write(
            layout.table, parse_typed_table(release, layout, observations[layout])
        )
        if observations[layout].get["bad_lines"]:
            break
    return observations


def _line_count_aggregates() -> list[Column]:
    return [
        count("*").alias("data_lines"),
        count("reason").alias("bad_lines"),
        F.min(when(~is_valid_line(), col("line_no"))).alias("first_bad_line_no"),
    ]
