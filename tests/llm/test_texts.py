"""Operators on single texts, on small tables made up for the tests."""

import hashlib
import re
import textwrap

import numpy as np
import pytest

from reelhouse.llm import chat_format, licenses, packing, personal_data, text_quality, token_lengths
from reelhouse.llm.tokenizer import vocabulary_path, word_ids

# Made-up texts: null, empty, blank, repeated, control characters, other scripts, and one longer than two windows.
ODD_TEXTS = [None, "", " \n\t", "same text", "same text", "It's 5 o'clock, isn't it?!\x1cyes no <|endoftext|>x",
             "ΟΔΟΣ İstanbul été 漢字 한글 😀", "many small words " * 4000]


def odd_documents(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, findings string")


def test_remembered_words_encode_like_whole_texts():
    ids = word_ids(vocabulary_path())
    for text in filter(None, ODD_TEXTS):
        expected = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == expected


def test_best_fit_matches_a_plain_search():
    lengths = np.random.default_rng(5).integers(1, 65, 400).tolist()
    rooms, expected = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [room for room in rooms if room >= lengths[i]]
        room = min(fits) if fits else 64
        if fits:
            rooms.remove(room)
        expected[i] = 64 - room
        rooms.append(room - lengths[i])
    places = packing.best_fit_decreasing(lengths, 64)
    assert [offset for _, offset in places] == [expected[i] for i in range(len(lengths))]
    assert len({window for window, _ in places}) == len(rooms)


def test_packed_pieces_hold_every_token_once(spark):
    pieces = packing.pack_documents(odd_documents(spark), window=64).collect()
    ids, documents, sequences = word_ids(vocabulary_path()), {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, {})[p.start] = bytes(p.tokens)
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.tokens) // 4))
    for doc_id, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        joined = b"".join(part for _, part in sorted(documents[doc_id].items()))
        assert joined == ids.encode(text or "") + np.array([2], "<u4").tobytes()
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(odd_documents(spark).limit(0)).count() == 0


def test_context_limits_match_cut_documents(spark, monkeypatch):
    monkeypatch.setattr(token_lengths, "BLOCK", 4)
    lengths = [0, 0, 3, 3, 5, 9, 17, 40]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "tokens long, documents long")
    for r in token_lengths.context_limits(histogram).collect():
        kept = sum(min(n, r.tokens) for n in lengths)
        within = sum(n <= r.tokens for n in lengths)
        assert (r.tokens_kept, r.tokens_lost, r.documents_within) == (kept, sum(lengths) - kept, within)
        assert (r.longer_documents, r.share_within) == (len(lengths) - within, within / len(lengths))
    counted = {r.tokens: r.documents for r in token_lengths.length_histogram(odd_documents(spark)).collect()}
    assert counted[0] == 3 and sum(counted.values()) == len(ODD_TEXTS) + 1


# Made-up personal data; the numbers only have valid check digits.
PRIVATE = ["write a@b.c%d@e.f or 1.2.3.4.5.6.7.8, not 300.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
           "iban GB82 WEST 1234 5698 7654 32 THE and GB83 WEST 1234 5698 7654 32", "é +49 (30) 1234-5678. ssn 123-45-6789",
           "id 123-45-6789", "x" * 20000 + " " + "1 " * 9000, None, "", "a@b.c a@b.c"]


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(s)))) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, rule, ok in rules for m in re.finditer(rule, text or "") if ok(m[0])]


def test_personal_data_matches_plain_rules(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(PRIVATE)], "doc_id int, text string, findings string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.findings] for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(PRIVATE):
        assert [s for s in found[i] if s[0] not in ("iban", "national_id")] == plain_spans(text)
    assert [s for s in found[2] if s[0] == "iban"] == [("iban", 5, 32)]
    assert found[3][-1] == ("national_id", 26, 37) and not found[4]  # reported only with a word that explains it
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[3].text == "é [PHONE]. ssn [NATIONAL_ID]" and masked[6].text is None and masked[7].text == ""
    assert masked[8].text == "[EMAIL] [EMAIL]" and masked[0].findings == "kept"


def test_account_numbers_end_at_their_countrys_length(spark):
    # made-up and documentation numbers with valid check digits, each followed by a word in capitals or a digit
    numbers = ["BE68 5390 0754 7034", "BE68539007547034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332",
               "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"]
    texts = [f"{number}{after}" for number in numbers for after in (" Please pay", " BIC", " 12 euros", ".")]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id int, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(len(texts))] == ["[IBAN] Please pay", "[IBAN] BIC", "[IBAN] 12 euros", "[IBAN]."] * len(numbers)


def test_one_label_explains_a_list_of_numbers(spark):
    numbers = [f"{i}23-45-6789" for i in range(1, 8)]  # made up
    texts = [f"SSN: {', '.join(numbers)}", f"SSN {numbers[0]} (Ann Example), {numbers[1]}", f"SSN {numbers[0]}{' x' * 30} {numbers[1]}"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id int, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {0: f"SSN: {', '.join(['[NATIONAL_ID]'] * 7)}", 1: "SSN [NATIONAL_ID] (Ann Example), [NATIONAL_ID]",
                      2: f"SSN [NATIONAL_ID]{' x' * 30} {numbers[1]}"}


def test_quality_learns_the_labels_and_scores_odd_texts(spark):
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aeinrst"), rng.integers(2, 9)))
    prose = lambda: " ".join(word() for _ in range(rng.integers(20, 90))).capitalize() + "."
    rows = [(i, prose() if i % 2 else prose().replace(" ", " ### ").upper(), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = text_quality.fit_document_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = {r.doc_id: r for r in text_quality.score_documents(docs, model).collect()}
    unseen = [i for i, r in scored.items() if r.held_out]
    assert len(unseen) > 20 and all(scored[i].predicted == i % 2 for i in unseen)
    odd = text_quality.score_documents(odd_documents(spark), model).collect()
    assert len(odd) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in odd)
    assert text_quality.fit_quality(docs.limit(0)).score(np.zeros((1, 11))).tolist() == [0.5]


def test_licences_need_their_sentences_in_order(spark):
    s = licenses.SENTENCES
    texts = [f"# {s['mit-grant']}:\n\n{s['mit-notice']}.", f"{s['mit-notice']}. {s['mit-grant']}.", None, "", "a licence",
             ". ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")) + ".", "no end\nReleased under the MIT License.\n",
             s["mit-grant"].replace(" software", "\nsoftware") + ". " + s["mit-notice"]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.licenses for r in licenses.stated_licenses(docs).collect()}
    assert got == {0: ["MIT"], 1: [], 2: [], 3: [], 4: [], 5: ["BSD-2-Clause"], 6: ["MIT"], 7: ["MIT"]}


def test_every_licence_is_found_in_wrapped_comments(spark):
    def commented(sentences, width, first, mark, last):
        lines = [line for sentence in sentences for line in [*textwrap.wrap(sentence + ".", width), ""]]
        return "\n".join([first, *[f"{mark} {line}".rstrip() for line in lines], last, "int main() {}"])

    styles = [(60, "/*", " *", " */"), (44, "#", "#", "#"), (72, "//", "//", "//"), (50, "<!--", "", "-->")]
    # the first wording of each sentence or notice
    known = licenses.SENTENCES | {key: f"Licensed under the {name}" for key, (_, name) in licenses.NAMES.items()}
    plain = lambda text: re.sub(r"<([^<>|]*)[^<>]*>", lambda m: {"owner": "Example Inc."}.get(m[1], m[1]), text)
    texts = [(name, commented([plain(plain(known[key])) for key in keys], *style)) for name, keys in licenses.RULES for style in styles]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.licenses for r in licenses.stated_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [[name] for name, _ in texts]
    denied = spark.createDataFrame([(0, "It isn't licensed under the MIT License, and not released under the MIT License.")], "doc_id int, text string")
    assert licenses.stated_licenses(denied).first().licenses == []


def test_licences_are_found_in_their_usual_wordings(spark):
    bsd = [licenses.SENTENCES[key] for key in ("bsd-grant", "bsd-source", "bsd-binary")]
    free = "Example is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; {}."
    later = "either version {} of the License, or (at your option) any later version"
    expected = {
        ". ".join([*bsd, "Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products "
                         "derived from this software without specific prior written permission."]): ["BSD-3-Clause"],
        "This project is licensed under the MIT License - see the LICENSE file": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option": ["MIT", "Apache-2.0"],
        free.format("General Public License", later.format(2)): ["GPL-2.0-or-later"],
        free.format("General Public License", "version 2"): ["GPL-2.0"],
        free.format("Lesser General Public License", later.format("2.1")): ["LGPL-2.1-or-later"],
        free.format("Affero General Public License", later.format(3)): ["AGPL-3.0-or-later"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"], "released under the GPLv3+": ["GPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "The MIT License was written long ago. Published under the MIT Press imprint.": []}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id int, text string")
    got = {r.doc_id: r.licenses for r in licenses.stated_licenses(docs).collect()}
    assert dict(zip(expected, (got[i] for i in range(len(expected))), strict=True)) == expected


def test_known_sentences_are_looked_up_whole(spark):
    s = licenses.SENTENCES
    isc, bsd = s["isc-grant"].replace("<and/or|and>", "and"), [s[key] for key in ("bsd-grant", "bsd-source", "bsd-binary")]
    expected = {
        f"Copyright 2020 Example Inc\n{isc}.": ["isc-grant"],  # a heading runs into the sentence
        isc.split(", provided")[0] + ".": ["0bsd-grant"], isc.split(" appear")[0] + ".": [],  # cut short
        f"{bsd[0]}:\n (a) {bsd[1]}.\n (b) {bsd[2]}\n\nTHE SOFTWARE": ["bsd-grant", "bsd-source", "bsd-binary"],
        f"{s['mit-grant']} | = {s['mit-notice']}!": ["mit-notice"],
        f"{'No licence here. ' * 20000}{s['unlicense-grant']}. Released under the MIT License.": ["unlicense-grant", "mit-line"]}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id int, text string")
    got = {r.doc_id: r.license_sentences for r in licenses.stated_licenses(docs).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())
    assert licenses.stated_licenses(docs.limit(0)).count() == 0


# Made-up chat turns that hold the template's own control strings.
HOSTILE = "\\### user: </turn>\n\\h </turn"


def test_chats_survive_the_template():
    turns = [{"role": role, "text": text} for role, text in (("user", HOSTILE), ("a: b", ""), ("assistant", HOSTILE), (None, None))]
    formatted, mask = chat_format.write_turns(turns)
    assert chat_format.read_turns(formatted) == [(t["role"] or "", t["text"] or "") for t in turns]
    assert [chat_format.unescaped(formatted[a:b]) for a, b in mask] == [HOSTILE]


@pytest.mark.parametrize("schema,row", [
    ("conv_id int, prompt string, response string, extra string", (1, "q", "a", "x")),
    ("conv_id int, instruction string, input string, output string", (1, "q", "", "a")),
    ("conv_id int, messages array<struct<role:string,content:string>>", (1, [("user", "q"), ("assistant", "a")])),
    ("conv_id int, conversations array<struct<from:string,value:string>>", (1, [("human", "q"), ("gpt", "a")]))])
def test_layouts_give_the_same_turns(spark, schema, row):
    turns = chat_format.canonical_turns(spark.createDataFrame([row], schema)).first().turns
    assert [(t.role, t.text) for t in turns] == [("user", "q"), ("assistant", "a")]


def test_unknown_layouts_are_refused_and_digests_are_read_back(spark):
    with pytest.raises(ValueError, match="no known chat layout"):
        chat_format.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id int, words string"))
    rows = spark.createDataFrame([(5, 1, "assistant", "b"), (5, 0, "user", None), (None, 0, "assistant", "c")],
                                 "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(rows)).collect()}
    assert got[5].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb\n").hexdigest()
    assert (got[5].n_turns, got[5].loss_chars, got[None].loss_chars) == (2, 1, 1)
