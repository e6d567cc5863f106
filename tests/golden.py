"""A small hand-made catalogue with ties, orphans, NULL lists, stray quotes and
bad numbers, plus the answers the analyses must give on it. The names and
titles are invented for the tests."""

from __future__ import annotations

import os

from reelhouse.sources import specs

T = "\t"

NAME_BASICS = [
    "nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles",
    "nm1\tAda Vale\t1950\t\\N\tactress,producer\ttt1,tt2,tt9",
    "nm2\tBo Reed\t\\N\t\\N\tdirector\ttt1",
    "nm3\tCy Moss\t1970\t2020\tactor\t\\N",
    "nm4\tDi Park\t1980\t\\N\t\ttt2",
    "nm5\t\"Ed Lark\t19x0\t\\N\twriter,actor\ttt3,tt3,tt4",
    "nm6\tFlo Wynn\t1990\t\\N\tactor\ttt5",
]

TITLE_AKAS = [
    "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle",
    "tt1\t1\tLe Port\t\\N\t\\N\toriginal\t\\N\t1",
    "tt1\t2\t\"Harbor\"\tUS\ten\tworking\t\\N\t0",
    "tt1\t3\t港\tJP\tja\t\\N\tliteral title\t\\N",
]

TITLE_BASICS = [
    "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
    "tt1\ttvSeries\tHarbor\tLe Port\t0\t2001\t2003\t45\tDrama,Crime",
    "tt2\ttvEpisode\tPilot\tPilote\t0\t2001\t\\N\t44\tDrama",
    "tt3\ttvEpisode\t\"Tide\t\"Marée\t0\t2001\t\\N\t\\N\t\\N",
    "tt4\ttvEpisode\tGem\tJoyau\t0\t2002\t\\N\t46\tDrama,,Crime",
    "tt5\ttvEpisode\tLost\tPerdu\t1\t\\N\t\\N\t\\N\tDrama",
]

TITLE_CREW = [
    "tconst\tdirectors\twriters",
    "tt1\tnm2\tnm5,nm1",
    "tt2\tnm2,nm4\t\\N",
    "tt3\t\\N\t\\N",
]

TITLE_EPISODE = [
    "tconst\tparentTconst\tseasonNumber\tepisodeNumber",
    "tt2\ttt1\t1\t1",
    "tt3\ttt1\t1\t2",
    "tt4\ttt1\t2\t1",
    "tt5\ttt1\t\\N\t\\N",
    "tt6\ttt8\t1\t1",
    "tt7\ttt1\t2\t2",
]

TITLE_PRINCIPALS = [
    "tconst\tordering\tnconst\tcategory\tjob\tcharacters",
    "tt1\t1\tnm1\tactress\t\\N\t[\"Mara\",\"Mara, older\"]",
    "tt1\t2\tnm3\tactor\t\\N\t[\"Guard [voice]\"]",
    "tt1\t3\tnm5\tactor\t\\N\t[\"Al \\\"Ace\\\" Roy\"]",
    "tt1\t4\tnm2\tdirector\tseries director\t\\N",
    "tt2\t1\tnm6\tactor\t\\N\t[\"Host|Judge\"]",
    "tt4\t1\tnm5\tactor\t\\N\t[]",
]

TITLE_RATINGS = [
    "tconst\taverageRating\tnumVotes",
    "tt1\t7.0\t1000",
    "tt2\t8.0\t200",
    "tt3\t8.0\t200",
    "tt4\t9.5\t50",
    "tt6\t6.0\t5",
    "tt7\t7.5\t200",
]

LINES = {
    "name_basics_raw": NAME_BASICS,
    "title_akas_raw": TITLE_AKAS,
    "title_basics_raw": TITLE_BASICS,
    "title_crew_raw": TITLE_CREW,
    "title_episode_raw": TITLE_EPISODE,
    "title_principals_raw": TITLE_PRINCIPALS,
    "title_ratings_raw": TITLE_RATINGS,
}

PERFORMER_RATINGS = [
    ("nm1", "Ada Vale", ("actress", "producer"), 7.5, 1200),
    ("nm5", "\"Ed Lark", ("writer", "actor"), 8.5, 450),
]

TOP_EPISODES = [
    ("tt2", "tt1", 1, 1, 8.0, 200, "Le Port", "Pilote"),
    ("tt3", "tt1", 1, 2, 8.0, 200, "Le Port", "\"Marée"),
    ("tt6", "tt8", 1, 1, 6.0, 5, None, None),
]

# tconst, directors, writers, actor, actress, director
CREW_COUNTS = [
    ("tt1", 1, 2, 2, 1, 1),
    ("tt2", 2, None, 1, None, None),
    ("tt3", None, None, None, None, None),
]


def write_text_snapshot(folder: str) -> str:
    """Write the catalogue as plain tab-separated dumps, one folder per table."""
    for raw_name, lines in LINES.items():
        os.makedirs(os.path.join(folder, raw_name), exist_ok=True)
        with open(os.path.join(folder, raw_name, "part-0.tsv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def write_parquet_snapshot(spark, text_folder: str, folder: str) -> str:
    """Turn the text snapshot into raw Parquet tables of strings."""
    from reelhouse.sources import dumps
    for raw_name in LINES:
        df = dumps.read_raw(spark, text_folder, raw_name, fmt="tsv")
        df.coalesce(1).write.mode("overwrite").parquet(dumps.parquet_path(folder, raw_name))
    return folder


def spec_names():
    return [s.raw_name for s in specs.CATALOGUE]
