"""Named catalog tables over raw dumps and published Parquet.

A raw dump is registered as a text table (``USING csv`` with tab separator,
quoting off and the header line skipped, or ``USING parquet`` for a Parquet
copy of the dump); a published table is a typed ``USING parquet`` table with
an explicit location and codec. Both carry a comment. Loads replace a typed
table's rows with ``INSERT OVERWRITE`` semantics, by column position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import specs


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def recreate_table(spark: SparkSession, name: str) -> None:
    """Drop the table if present, so what follows starts clean."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_text_table(spark: SparkSession, name: str, spec: specs.TableSpec, path: str,
                      fmt: str = "tsv", comment: str | None = None) -> None:
    """Register raw dump data at ``path`` as a table of text columns."""
    comment = comment or f"Raw dump {spec.dump_file}: every field as text"
    if fmt == "parquet":
        source = f"USING parquet LOCATION '{_quote(path)}'"
    else:
        source = ("USING csv OPTIONS (sep '\\t', quote '', escape '', header 'true', "
                  "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
                  f"nullValue '\\u0000', emptyValue '', path '{_quote(path)}')")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.raw_ddl}) {source} COMMENT '{_quote(comment)}'")


def create_parquet_table(spark: SparkSession, name: str, spec: specs.TableSpec, path: str,
                         codec: str = "snappy", comment: str | None = None) -> None:
    """Create an empty, typed Parquet table with the spec's clean schema."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.clean_ddl}) USING parquet "
              f"OPTIONS (compression '{codec}') LOCATION '{_quote(path)}' "
              f"COMMENT '{_quote(comment or spec.comment)}'")


def reload_text_table(spark: SparkSession, name: str, spec: specs.TableSpec, path: str,
                      fmt: str = "tsv", comment: str | None = None) -> None:
    """Point a text table at a new snapshot's data, replacing what it read."""
    recreate_table(spark, name)
    create_text_table(spark, name, spec, path, fmt, comment)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace the rows of ``table`` with ``df``, matching columns by position."""
    df.write.insertInto(table, overwrite=True)
