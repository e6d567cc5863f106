"""reelhouse: a Spark-native film and television catalogue engine.

It turns raw tab-separated snapshots of people, titles, alternative titles,
crews, episodes, credits and ratings into clean, typed Parquet tables, keeps a
daily feed of rating changes, and answers questions over either the raw dumps
or the published tables. All work is expressed with Spark's DataFrame API.
"""

__version__ = "0.1.0"
