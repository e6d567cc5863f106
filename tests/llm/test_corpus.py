"""Operators that compare documents, vectors or pages with each other, on small
tables made up for the tests."""

import base64
import hashlib
import os

import numpy as np

from reelhouse.llm import decontamination, exact_search, near_duplicates, web_archive

RNG = np.random.default_rng(11)


def words(n):
    return ["".join(RNG.choice(list("abcdefgh"), 6)) for _ in range(n)]


def edited(text, *places):
    out = text.split()
    for place in places:
        out[place] = "changed"
    return " ".join(out)


def plain_classes(texts):
    """Classes by comparing all pairs."""
    bags = {}
    for i, text in texts.items():
        features, counts = np.unique(near_duplicates.shingles(near_duplicates.word_hashes(text or "")), return_counts=True)
        bags[i] = dict(zip(features.tolist(), counts.tolist(), strict=True))
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            common = sum(min(n, bags[b].get(s, 0)) for s, n in bags[a].items())
            total = sum(bags[a].values()) + sum(bags[b].values()) - common
            if a < b and common >= 0.8 * total:
                low, high = sorted((label[a], label[b]))
                label = {i: low if own == high else own for i, own in label.items()}
    return label


def test_near_duplicates_match_all_pairs(spark):
    base, other = " ".join(words(200)), " ".join(words(90))
    texts = {1: base, 2: base.upper().replace(" ", "  ,"), 3: edited(base, 50), 4: edited(base, 50, 90, 130), 5: edited(base, 10, 170, 190, 120),
             6: other, 7: edited(other, 0), 8: None, 9: "", 10: "two words", 11: "Two words!", 12: "two more", 13: "again and " * 300,
             14: "again and " * 290, 15: other[:200]}
    texts |= {20 + i: edited(base, 20 + 4 * i, 21 + 4 * i) for i in range(30)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, base, "x")], "doc_id long, text string, node string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == plain_classes(texts)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({*got.values()})
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeated_rows_and_shared_ids_keep_every_text_once(spark):
    copy, other, third = ("one two three four five six seven", "eight nine ten eleven twelve thirteen", "a text that nobody else has written")
    rows = [(1, copy), (1, copy), (2, copy), (2, other), (3, third), (3, third), (None, copy), (None, "only here and without any id")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, copy), (2, other), (3, third), rows[-1]], key=str)


def test_signatures_estimate_weighted_similarity():
    features = RNG.integers(1, 2**62, 80).astype(np.uint64)
    a, b = RNG.integers(1, 9, 80), RNG.integers(1, 9, 80)
    signatures = near_duplicates.bag_signatures(np.tile(features, 2), np.concatenate([a, b]), np.repeat([0, 1], 80), 2, size=4000)
    assert abs((signatures[0] == signatures[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_benchmark_passages_are_found(spark):
    items = {1: " ".join(words(40)), 2: " ".join(words(15)), 3: "too short", 4: None}
    around = lambda passage: " ".join([*words(30), passage, *words(30)])
    docs = {1: around(items[1]), 2: around(edited(items[1].upper(), 0) + ","), 3: around(items[1][:120]), 4: around(items[2]) + " " + items[1],
            5: items[2], 6: around("too short"), 7: None, 8: "", 9: "Too short!"}
    table = lambda rows, name: spark.createDataFrame([(i, t, 0) for i, t in rows.items()], f"{name} long, text string, start int")
    found = decontamination.benchmark_matches(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (4, 1), (4, 2), (5, 2), (9, 3)}
    assert {r.doc_id: r.start for r in found if r.item_id == 1 and r.similarity == 1} == {1: 30, 4: 75}
    clean = decontamination.drop_contaminated(table(docs, "doc_id"), table(items, "item_id"))
    assert sorted(r.doc_id for r in clean.collect()) == [3, 6, 7, 8]


def test_no_passage_that_is_similar_enough_is_missed(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    items = [[word() for _ in range(40)] for _ in range(2500)]
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(row)) for i, row in enumerate(rows)], f"{name} long, text string")
    changed = table([[word() for _ in range(4)] + item[4:] for item in items], "doc_id")  # 32 of 40 shingles in common
    found = decontamination.benchmark_matches(changed, table(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]


def test_contaminated_texts_go_whatever_their_id(spark):
    passage, clean, other = (" ".join(words(n)) for n in (20, 30, 40))
    docs = spark.createDataFrame([(None, f"see {passage}"), (None, clean), (5, passage), (5, other)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {(r.doc_id, r.text) for r in decontamination.drop_contaminated(docs, items).collect()} == {(None, clean), (5, other)}


def test_exact_search_matches_plain_ranking(spark):
    vectors = RNG.normal(size=(60, 5)).round(2)
    vectors[20:45] = vectors[20]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [1.0, None]), (92, [float("nan")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = exact_search.exact_top_k(table.where("vec_id % 10 = 0"), table, k=7).collect()
    whole = np.floor(1024 * vectors).astype(int)
    expected = [(q, rank, i, whole[q] @ whole[i]) for q in range(0, 60, 10) for rank, i in
                enumerate(sorted((i for i in range(60) if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:7], 1)]
    assert sorted(map(tuple, got)) == expected
    few = exact_search.exact_top_k(table.where("vec_id = 0"), table.where("vec_id < 3"), k=7)
    assert few.count() == 2 and exact_search.exact_top_k(table.limit(0), table).count() == 0


def test_archived_pages_come_back(spark, scratch):
    body = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(1, "http://a/ b", body), (2, None, body), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x" * 100000), (None, "f", "y")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    captures = web_archive.assemble_captures(web_archive.read_records(spark, f"{scratch}/warc")).collect()
    got = {c.metadata.split("\r\n")[0].removeprefix("page: "): c for c in captures}
    assert len(captures) == 6 and got["1"].uri == "http://a/%20b" and "GET http://a/%20b" in got["1"].request
    assert got["1"].response.record_type == "revisit" and "refers-to-page: 2" in got["1"].metadata and got["1"].response.payload is None
    assert got["2"].response.record_type == "response" and bytes(got["2"].response.payload).decode() == body
    for page_id, _, html in pages[:5]:
        data = (html or "").encode()
        response = got[str(page_id)].response
        assert (response.payload_bytes, response.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())


def test_archives_keep_every_content_of_an_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_BYTES", 5000)
    pages = [(1, "u", "shared"), (1, "v", "own"), (2, "w", "shared"), (2, "w", "shared"), (None, "x", "shared"),
             *[(i, "y", f"{i} " * 900) for i in range(10, 22)]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    web_archive.write_archives(table, f"{scratch}/warc")
    assert len([name for name in os.listdir(f"{scratch}/warc") if name.endswith(".gz")]) > 5
    captures = web_archive.assemble_captures(web_archive.read_records(spark, f"{scratch}/warc")).collect()
    assert sorted(c.uri for c in captures if c.response.record_type == "revisit") == ["u"] and len(captures) == len(pages)
    kept = sorted(bytes(c.response.payload).decode() for c in captures if c.response.payload is not None)
    assert kept == sorted(html for _, url, html in pages if url != "u")
    web_archive.write_archives(table.limit(0), f"{scratch}/none")
    assert web_archive.read_records(spark, f"{scratch}/none").count() == 0
