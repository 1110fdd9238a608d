"""Schemas for the four catalogue tables, their release files, and the update and timing logs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelbook.functions.fields import FIELD_SEPARATOR, INT, RATING, TEXT


@dataclass(frozen=True)
class Field:
    """A table column. ``heading`` is its name in the release file's header line."""

    name: str
    heading: str
    data_type: DataType = TEXT
    required: bool = False
    is_list: bool = False


@dataclass(frozen=True)
class TableLayout:
    """The layout of a catalogue table and its release file. The first field is the primary key."""

    table: str
    file: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [field.name for field in self.fields]

    @property
    def list_columns(self) -> list[str]:
        """The columns that hold comma-separated lists."""
        return [field.name for field in self.fields if field.is_list]

    @property
    def header(self) -> str:
        """The header line of the release file."""
        return FIELD_SEPARATOR.join(field.heading for field in self.fields)

    @property
    def schema(self) -> StructType:
        """The schema of the stored table, with list columns as strings."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


# File names and column headers follow the published release format.
TITLES = TableLayout(
    "title_basics",
    "title.basics.tsv",
    (
        Field("tconst", "tconst", required=True),
        Field("title_type", "titleType"),
        Field("primary_title", "primaryTitle"),
        Field("original_title", "originalTitle"),
        Field("is_adult", "isAdult", INT, required=True),
        Field("start_year", "startYear", INT),
        Field("end_year", "endYear", INT),
        Field("runtime_minutes", "runtimeMinutes", INT),
        Field("genres", "genres", is_list=True),
    ),
)
RATINGS = TableLayout(
    "title_ratings",
    "title.ratings.tsv",
    (
        Field("tconst", "tconst", required=True),
        Field("average_rating", "averageRating", RATING, required=True),
        Field("num_votes", "numVotes", INT, required=True),
    ),
)
CREW = TableLayout(
    "title_crew",
    "title.crew.tsv",
    (
        Field("tconst", "tconst", required=True),
        Field("directors", "directors", is_list=True),
        Field("writers", "writers", is_list=True),
    ),
)
PEOPLE = TableLayout(
    "name_basics",
    "name.basics.tsv",
    (
        Field("nconst", "nconst", required=True),
        Field("primary_name", "primaryName"),
        Field("birth_year", "birthYear", INT),
        Field("death_year", "deathYear", INT),
        Field("primary_profession", "primaryProfession", is_list=True),
        Field("known_for_titles", "knownForTitles", is_list=True),
    ),
)
LAYOUTS = (TITLES, RATINGS, CREW, PEOPLE)

LINES_SCHEMA = StructType().add("line_no", LongType()).add("raw_line", TEXT)

UPDATES_TABLE = "rating_updates"
UPDATES_SCHEMA = (
    StructType()
    .add("update_id", LongType())
    .add("tconst", TEXT)
    .add("average_rating", RATING)
    .add("num_votes", INT)
    .add("published_at", TimestampNTZType())
    .add("received_at", TimestampNTZType())
)

TIMINGS_TABLE = "task_timings"
TIMINGS_SCHEMA = (
    StructType()
    .add("timing_id", LongType())
    .add("run_id", LongType())
    .add("variant_name", TEXT)
    .add("task_name", TEXT)
    .add("trial_no", INT)
    .add("started_at", TimestampNTZType())
    .add("elapsed_ms", DoubleType())
)
