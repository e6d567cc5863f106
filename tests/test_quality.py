"""Raw-data quality reports against reference SQL and on hand-made rows."""

import pytest

from reelhouse.plans import quality
from reelhouse.sources import specs
from tests.support import assert_matches_sql, snapshot

CASES = [
    (quality.raw_row_quarantine_job, quality.RAW_ROW_QUARANTINE_SQL),
    (quality.quote_sensitive_rows, quality.QUOTE_SENSITIVE_ROWS_SQL),
    (quality.inferred_column_types, quality.INFERRED_COLUMN_TYPES_SQL),
    (quality.character_list_variants_job, quality.CHARACTER_LIST_VARIANTS_SQL),
    (quality.empty_list_items, quality.EMPTY_LIST_ITEMS_SQL),
    (quality.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    (quality.dangling_references_job, quality.DANGLING_REFERENCES_SQL),
]


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, snap, job, sql):
    raw_dir = snapshot(snap)
    assert_matches_sql(job(spark, raw_dir), raw_dir, sql)


def test_quarantine_reasons_on_hand_made_rows(spark):
    cols = specs.TITLE_RATINGS.raw_columns
    # rows made up for the test, malformed on purpose
    rows = [("tconst", "averageRating", "numVotes"),   # header line
            ("tt1", "7,4", "12,480"),                   # two bad values
            ("tt2", "8.0", "10"), ("tt2", "8.0", "10"),  # exact repeat
            ("tt3", "6.1", None),                       # cut short
            ("tt4", "\\N", "")]                         # markers are not bad values
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = sorted(tuple(r) for r in quality.quarantine_findings(raw, specs.TITLE_RATINGS).collect())
    assert got == sorted([
        ("title_ratings_raw", "tconst", "header", "tconst", "tconst"),
        ("title_ratings_raw", "tt1", "bad_value", "averageRating", "7,4"),
        ("title_ratings_raw", "tt1", "bad_value", "numVotes", "12,480"),
        ("title_ratings_raw", "tt2", "repeat", None, "2"),
        ("title_ratings_raw", "tt3", "short", "numVotes", None),
    ])


def test_inferred_types_on_hand_made_columns(spark):
    cols = specs.TITLE_RATINGS.raw_columns
    # rows made up for the test
    rows = [("tt1", "7.5", "10"), ("tt2", "\\N", "3000000000"), ("tt3", "", "-4")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column_name: (r.inferred_type, r.declared_type, r.nonconforming)
           for r in quality.column_type_profile(raw, specs.TITLE_RATINGS).collect()}
    assert got == {"tconst": ("string", "string", 0), "averageRating": ("double", "double", 0),
                   "numVotes": ("bigint", "int", 1)}
