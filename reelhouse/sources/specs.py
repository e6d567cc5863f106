"""Table specifications for the seven catalogue dumps.

Each spec says how one raw tab-separated dump maps to its clean, typed table:
the raw header names in file order, the clean column names, how each field is
typed, the table's key and how many files its published copy is hashed into.
Everything else in the package (readers, cleaners, publishers, reference SQL)
is driven from these specs, so the seven tables are described exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

# Field kinds. Every raw field is text; the kind says what the clean column is.
TEXT = "text"            # kept byte for byte
INT = "int"              # optional minus sign and digits within 32-bit range
DECIMAL = "decimal"      # decimal numeral with a point, as a double
FLAG = "flag"            # '1' is true, '0' is false, anything else NULL
LIST = "list"            # comma-separated items, empty items kept
CHARACTERS = "characters"  # ["A","B"] character list, escapes left as they are

SPARK_TYPES = {
    TEXT: "string",
    INT: "int",
    DECIMAL: "double",
    FLAG: "boolean",
    LIST: "array<string>",
    CHARACTERS: "array<string>",
}


@dataclass(frozen=True)
class Field:
    raw: str     # header name in the dump
    clean: str   # column name in the published table
    kind: str = TEXT

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class TableSpec:
    name: str                  # published table name
    raw_name: str              # raw dump table name
    dump_file: str             # file name of the public gzip dump
    fields: tuple[Field, ...]
    key: tuple[str, ...]       # clean key columns
    files: int                 # output files the published copy is hashed into
    comment: str

    @property
    def raw_columns(self) -> list[str]:
        return [f.raw for f in self.fields]

    @property
    def clean_columns(self) -> list[str]:
        return [f.clean for f in self.fields]

    @property
    def first(self) -> Field:
        return self.fields[0]

    def field(self, clean_or_raw: str) -> Field:
        for f in self.fields:
            if clean_or_raw in (f.clean, f.raw):
                return f
        raise KeyError(clean_or_raw)

    @property
    def clean_ddl(self) -> str:
        return ", ".join(f"`{f.clean}` {f.spark_type}" for f in self.fields)

    @property
    def raw_ddl(self) -> str:
        return ", ".join(f"`{f.raw}` string" for f in self.fields)


NAME_BASICS = TableSpec(
    name="name_basics",
    raw_name="name_basics_raw",
    dump_file="name.basics.tsv.gz",
    fields=(
        Field("nconst", "nconst"),
        Field("primaryName", "primary_name"),
        Field("birthYear", "birth_year", INT),
        Field("deathYear", "death_year", INT),
        Field("primaryProfession", "primary_profession", LIST),
        Field("knownForTitles", "known_for_titles", LIST),
    ),
    key=("nconst",),
    files=3,
    comment="People: name, birth and death year, professions and best-known titles",
)

TITLE_AKAS = TableSpec(
    name="title_akas",
    raw_name="title_akas_raw",
    dump_file="title.akas.tsv.gz",
    fields=(
        Field("titleId", "title_id"),
        Field("ordering", "ordering", INT),
        Field("title", "title"),
        Field("region", "region"),
        Field("language", "language"),
        Field("types", "types"),
        Field("attributes", "attributes"),
        Field("isOriginalTitle", "is_original_title", FLAG),
    ),
    key=("title_id", "ordering"),
    files=2,
    comment="Alternative titles: localized title, region, language and original-title flag",
)

TITLE_BASICS = TableSpec(
    name="title_basics",
    raw_name="title_basics_raw",
    dump_file="title.basics.tsv.gz",
    fields=(
        Field("tconst", "tconst"),
        Field("titleType", "title_type"),
        Field("primaryTitle", "primary_title"),
        Field("originalTitle", "original_title"),
        Field("isAdult", "is_adult", FLAG),
        Field("startYear", "start_year", INT),
        Field("endYear", "end_year", INT),
        Field("runtimeMinutes", "runtime_minutes", INT),
        Field("genres", "genres", LIST),
    ),
    key=("tconst",),
    files=2,
    comment="Titles: type, primary and original title, adult flag, years, runtime and genres",
)

TITLE_CREW = TableSpec(
    name="title_crew",
    raw_name="title_crew_raw",
    dump_file="title.crew.tsv.gz",
    fields=(
        Field("tconst", "tconst"),
        Field("directors", "directors", LIST),
        Field("writers", "writers", LIST),
    ),
    key=("tconst",),
    files=1,
    comment="Crew: director and writer person ids per title",
)

TITLE_EPISODE = TableSpec(
    name="title_episode",
    raw_name="title_episode_raw",
    dump_file="title.episode.tsv.gz",
    fields=(
        Field("tconst", "tconst"),
        Field("parentTconst", "parent_tconst"),
        Field("seasonNumber", "season_number", INT),
        Field("episodeNumber", "episode_number", INT),
    ),
    key=("tconst",),
    files=1,
    comment="Episodes: parent series, season number and episode number",
)

TITLE_PRINCIPALS = TableSpec(
    name="title_principals",
    raw_name="title_principals_raw",
    dump_file="title.principals.tsv.gz",
    fields=(
        Field("tconst", "tconst"),
        Field("ordering", "ordering", INT),
        Field("nconst", "nconst"),
        Field("category", "category"),
        Field("job", "job"),
        Field("characters", "characters", CHARACTERS),
    ),
    key=("tconst", "ordering"),
    files=3,
    comment="Credits: person, category, job and characters played per title",
)

TITLE_RATINGS = TableSpec(
    name="title_ratings",
    raw_name="title_ratings_raw",
    dump_file="title.ratings.tsv.gz",
    fields=(
        Field("tconst", "tconst"),
        Field("averageRating", "average_rating", DECIMAL),
        Field("numVotes", "num_votes", INT),
    ),
    key=("tconst",),
    files=1,
    comment="Ratings: mean user rating and vote count per title",
)

CATALOGUE = (NAME_BASICS, TITLE_AKAS, TITLE_BASICS, TITLE_CREW, TITLE_EPISODE,
             TITLE_PRINCIPALS, TITLE_RATINGS)
BY_NAME = {spec.name: spec for spec in CATALOGUE}
BY_RAW_NAME = {spec.raw_name: spec for spec in CATALOGUE}


def spec_for(name: str) -> TableSpec:
    """Look a spec up by its clean or raw table name."""
    if name in BY_NAME:
        return BY_NAME[name]
    return BY_RAW_NAME[name]


# The daily feed of rating changes. It has no header lines or ragged lines and
# its day and arrival time are already typed.
FEED_RAW_NAME = "ratings_feed"
FEED_RAW_DDL = ("dump_day date, landed_at timestamp, tconst string, "
                "averageRating string, numVotes string")
