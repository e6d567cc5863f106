"""Jobs: ingest and publishing, analyses, summaries, quality reports, the
rating feed, the collaboration network, estimates and text matching."""
