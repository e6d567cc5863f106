"""Reading and writing raw catalogue dumps.

A snapshot is a folder holding the seven raw tables. Each table is a Parquet
copy of the dump (every field a string, exactly as a text reader with quoting
off returns it) named ``<raw_name>.parquet``, a folder of gzip tab-separated
text named ``<raw_name>`` with one header line per file, or the public dump
file itself (``name.basics.tsv.gz`` and so on); ``fmt="auto"`` takes the
first of these that exists.

Text is read against a declared all-string schema: no inference pass, no
quote handling (an unclosed leading double quote is data), and the NULL
marker left as text for the cleaning rules. Spark's CSV source returns an
empty field as NULL, like the missing trailing fields of a cut-short line;
cleaning treats empty and NULL alike, so the clean tables are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from reelhouse.functions.cleaning import NULL_MARKER
from reelhouse.sources import specs

# A NULL marker that never occurs in text, so that the reader turns no field
# into NULL by its value and the NULL marker reaches the cleaning rules.
_NEVER = "\u0000\u0001never-null\u0001\u0000"

# Options that make Spark's CSV source read and write plain tab-separated text:
# tabs only, no quoting or escaping, no trimming, empty stays empty.
TSV_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parquet_path(base: str, raw_name: str) -> str:
    return f"{base.rstrip('/')}/{raw_name}.parquet"


def tsv_path(base: str, raw_name: str) -> str:
    return f"{base.rstrip('/')}/{raw_name}"


def read_raw(spark: SparkSession, base: str, raw_name: str, fmt: str = "auto") -> DataFrame:
    """One raw table of a snapshot, every field as text. ``fmt`` is
    "parquet", "tsv" (a folder of text files), "dump" (the public dump file)
    or "auto", which tries them in that order."""
    if raw_name == specs.FEED_RAW_NAME:
        if fmt not in ("parquet", "auto"):
            raise ValueError("the ratings feed is read from Parquet")
        return spark.read.parquet(parquet_path(base, raw_name))
    spec = specs.spec_for(raw_name)
    if fmt == "parquet":
        return spark.read.schema(spec.raw_ddl).parquet(parquet_path(base, raw_name))
    if fmt == "tsv":
        return read_tsv(spark, tsv_path(base, raw_name), spec)
    if fmt == "dump":
        return read_tsv(spark, f"{base.rstrip('/')}/{spec.dump_file}", spec)
    if fmt == "auto":
        for candidate in ("parquet", "tsv", "dump"):
            try:
                return read_raw(spark, base, raw_name, candidate)
            except AnalysisException:
                continue
        raise AnalysisException(f"no {raw_name} in {base} as Parquet, text folder or {spec.dump_file}")
    raise ValueError(f"unknown dump format {fmt!r}")


def locate_raw(spark: SparkSession, base: str, raw_name: str, fmt: str = "auto") -> tuple[str, str]:
    """The storage of one raw table as (format, path), format being
    "parquet" or "tsv"; with "auto", the first layout that exists."""
    spec = specs.spec_for(raw_name)
    paths = {"parquet": ("parquet", parquet_path(base, raw_name)),
             "tsv": ("tsv", tsv_path(base, raw_name)),
             "dump": ("tsv", f"{base.rstrip('/')}/{spec.dump_file}")}
    for candidate in (("parquet", "tsv", "dump") if fmt == "auto" else (fmt,)):
        try:
            read_raw(spark, base, raw_name, candidate)
            return paths[candidate]
        except AnalysisException:
            continue
    raise AnalysisException(f"no {raw_name} in {base}")


def read_tsv(spark: SparkSession, path: str, spec: specs.TableSpec,
             header: bool = True, quoted: bool = False, null_marker: str | None = None) -> DataFrame:
    """Tab-separated text (plain or compressed, chosen by file extension)
    against the spec's positional all-string schema.

    ``header`` leaves out the first line of each file. ``quoted`` turns
    double quotes into CSV quoting, which lets an unclosed quote swallow the
    rest of its line, so it is off by default. ``null_marker`` makes the
    reader return NULL for fields equal to it; by default such fields come
    back as text and cleaning decides."""
    options = dict(TSV_OPTIONS)
    if quoted:
        options.pop("quote")
        options.pop("escape")
    return (spark.read.schema(spec.raw_ddl)
            .options(**options)
            .option("header", str(header).lower())
            .option("nullValue", _NEVER if null_marker is None else null_marker)
            .option("emptyValue", "")
            .csv(path))


def read_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header names and types inferred from the data. This costs an extra pass
    over the files and a single bad value turns a column into text, so it is
    only for exploring a dump; the cleaning jobs use declared schemas."""
    return (spark.read.options(**TSV_OPTIONS)
            .option("header", "true")
            .option("inferSchema", "true")
            .option("nullValue", NULL_MARKER)
            .csv(path))


def read_by_header(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A dump with the columns that its own header names, in its order, every
    field as text: ``<name>.parquet`` or a folder ``<name>`` of tab-separated
    files. No catalogue table is needed for ``name``."""
    try:
        return spark.read.parquet(parquet_path(base, name))
    except AnalysisException:
        return (spark.read.options(**TSV_OPTIONS).option("header", "true").option("nullValue", _NEVER)
                .option("emptyValue", "").csv(tsv_path(base, name)))


def write_tsv(df: DataFrame, path: str, compression: str = "gzip",
              files: int | None = None) -> None:
    """Write a raw table as tab-separated text with a header line per file.

    A NULL field is written as the NULL marker and every other field byte for
    byte: no quotes, escapes or trimming are added and an empty field stays
    empty. Existing output at ``path`` is replaced."""
    out = df if files is None else df.repartition(files)
    (out.write.mode("overwrite")
        .options(**TSV_OPTIONS)
        .option("header", "true")
        .option("quoteAll", "false")
        .option("escapeQuotes", "false")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("compression", compression)
        .csv(path))


def raw_tables_exist(spark: SparkSession, base: str, raw_names, fmt: str = "auto") -> list[str]:
    """Names of the raw tables that cannot be opened or hold no files; empty
    when all can be read. Only file listings are touched, no data."""
    missing = []
    for name in raw_names:
        try:
            if not read_raw(spark, base, name, fmt).inputFiles():
                missing.append(name)
        except AnalysisException:
            missing.append(name)
    return missing
