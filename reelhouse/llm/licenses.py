"""Licences that documents state, with Spark's own functions only.

Texts are cut into normalised sentences, which a table maps to the identifiers
of known licence sentences. Patterns find what no table can list: sentences that
hold a name, and short notices within other sentences. A licence is recognised by
rules over the resulting sequence of identifiers, so a licence text counts only
with its sentences complete and in order.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of public licence texts, by identifier. <a|b|> stands for one of several wordings, here also for none, and
# <owner> for any name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
                  "the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                  "disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
                       "<acknowledgement|acknowledgment>",
    "bsd-names": "Neither the <name of|names of|name> <owner> nor the names of <its|their|any|other|the> contributors may be used to "
                 "endorse or promote products derived from this software without <specific|> prior written permission",
    "bsd-author": "The <name|names> of <owner> may not be used to endorse or promote products derived from this software without "
                  "<specific|> prior written permission",
    "isc-grant": "Permission to use, copy, modify, <and/or|and> distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                     "compliance with the License",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                 "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                 "later version",
    "0bsd-grant": "Permission to use, copy, modify, <and/or|and> distribute this software for any purpose with or without fee is hereby "
                  "granted",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
}
LATER = "<or any later version|or at your option any later version|or later|or newer>"
FOUNDATION = "<as published by the Free Software Foundation|>"


def gnu_names(short: str, kind: str, version: str) -> str:
    return (f"<GNU|> <{kind} Public License|{short}> <{short}|> {FOUNDATION} <either|> "
            f"<version {version}|version {version.removesuffix('.0')}> <only|> <of the License|> {FOUNDATION}")


def commons_names(short: str, long: str, version: str) -> str:
    return f"<CC {short}|Creative Commons {short}|Creative Commons {long}> <license|> <CC {short}|> <version {version}>"


# Licence and its names in notices such as "Licensed under the ...", by identifier.
NAMES = {
    "mit-line": ("MIT", "<MIT|Expat|MIT X11|MIT/Expat>"),
    "apache-line": ("Apache-2.0", "<Apache|Apache Software|ASL> <license|public license|> <version 2.0|version 2>"),
    "bsd-4-line": ("BSD-4-Clause", "<BSD 4-Clause|4-Clause BSD|four-clause BSD|original BSD>"),
    "bsd-3-line": ("BSD-3-Clause", "<BSD 3-Clause|3-Clause BSD|three-clause BSD|new BSD|modified BSD|revised BSD>"),
    "bsd-2-line": ("BSD-2-Clause", "<BSD 2-Clause|2-Clause BSD|two-clause BSD|simplified BSD|FreeBSD>"),
    "isc-line": ("ISC", "ISC"), "unlicense-line": ("Unlicense", "Unlicense"), "zlib-line": ("Zlib", "<zlib|zlib/libpng>"),
    "mpl-2-line": ("MPL-2.0", "<Mozilla Public License|MPL> <MPL|> <version 2.0|version 2>"),
    "epl-2-line": ("EPL-2.0", "<Eclipse Public License|EPL> <EPL|> <version 2.0|version 2>"),
    "bsl-line": ("BSL-1.0", "<Boost Software License|BSL> <BSL|> <version 1.0|version 1>"),
    **{f"{short.lower()}-{version.removesuffix('.0')}{'-later' if later else ''}-line":
       (f"{short}-{version}{'-or-later' if later else ''}", f"{gnu_names(short, kind, version)} {later}")
       for short, kind, versions in (("AGPL", "Affero General", ["3.0"]), ("LGPL", "<Lesser|Library> General", ["2.1", "2.0", "3.0"]),
                                     ("GPL", "General", ["2.0", "3.0"]))
       for version in versions for later in (LATER, "")},
    **{f"cc-{short.lower()}{'' if version == '4.0' else '-3'}-line": (f"CC-{short}-{version}", commons_names(short, long, version))
       for short, long in (("BY-NC-SA", "Attribution <NonCommercial|Non-Commercial> <ShareAlike|Share Alike>"),
                           ("BY-NC-ND", "Attribution <NonCommercial|Non-Commercial> <NoDerivatives|NoDerivs|No Derivatives|No Derivs>"),
                           ("BY-SA", "Attribution <ShareAlike|Share Alike>"), ("BY-NC", "Attribution <NonCommercial|Non-Commercial>"),
                           ("BY-ND", "Attribution <NoDerivatives|NoDerivs|No Derivatives|No Derivs>"), ("BY", "Attribution"))
       for version in ("4.0", "3.0")},
    "cc0-line": ("CC0-1.0", "<CC0|Creative Commons Zero|Creative Commons CC0> <version 1.0|version 1|universal|>"),
}
# Licence and the sentences that state it, in order. Rules are tried as listed;
# a rule that continues an earlier one stands before it.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    *[("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", names)) for names in ("bsd-names", "bsd-author")],
    *[("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", names)) for names in ("bsd-names", "bsd-author")],
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)), ("0BSD", ("0bsd-grant",)), ("Apache-2.0", ("apache-header",)), ("GPL-3.0-or-later", ("gpl-grant",)),
    ("Unlicense", ("unlicense-grant",)), *[(name, (key,)) for key, (name, _) in NAMES.items()],
)
#: Every known sentence contains one of these.
HINTS = r"(?i)licen[sc]e|permission|redistribut|unencumbered|creative\s+commons|apache|mozilla|\b(?:cc|mit|expat|isc|zlib|[al]?gpl|[em]pl|bsl)|bsd\b"
#: A sentence may be part of a longer one, but not of one that denies it.
NOT_DENIED = "(?<! not| never|n t)"
#: What stands before the name of a licence in a notice; a further name may follow the last one.
NOTICE = (r"(?:(?: (?:licen[sc]ed|released|distributed|available|published|provided|covered|offered|shared|(?:re)?distribute it|modify it)"
          r"(?: to you)? under| subject to| spdx licen[sc]e identifier|\G(?: licen[sc]e)?(?: or| and))"
          r"(?: the| a| an| either| both| of| terms| conditions| and){0,8})")


#: Punctuation before white space or an empty line, comment marks aside, ends a sentence. STOP stands for it in a normalised text,
#: MARK before the identifier of a known sentence.
SENTENCE_END = r"[.:;!?][\"')\]]*(?=\s|$)|\n[^\p{L}\p{N}\n]*(?=\n)"
STOP, MARK = "|", "="


def sentences(text: Column) -> Column:
    """Sentences of a text: words in lower case between single spaces. Line breaks,
    comment marks and punctuation go, so wrapped and commented texts read like
    plain ones. A + after a number is "or later"."""
    stops = F.regexp_replace(F.translate(text, STOP, " "), SENTENCE_END, f" {STOP} ")
    later = F.regexp_replace(F.lower(stops), r"(?<=[0-9])\+", " or later")
    return F.split(F.trim(F.regexp_replace(later, rf"[^\p{{L}}\p{{N}}{STOP}]+", " ")), rf"[ {STOP}]*\{STOP}[ {STOP}]*")


def wordings(sentence: str) -> list[str]:
    """A known sentence in each of its wordings."""
    parts = re.split("<(.*?)>", sentence)
    return ["".join(words) for words in product(*[part.split("|") if i % 2 else [part] for i, part in enumerate(parts)])]


def marked(text: Column) -> Column:
    """The normalised text with known sentences replaced by their marked identifiers.

    Known sentences are cut by the same rule as the text, and the last piece of
    each stands for it. In a text, a heading or a list label may run into a
    sentence, so the sentence's last words are looked up. The word version, or
    a v, before a number goes."""
    known = [(F.element_at(sentences(F.lit(f"{wording}.")), -2), key) for key, sentence in SENTENCES.items() if "<owner>" not in sentence
             for wording in wordings(sentence)]
    table = F.create_map(*[part for words, key in known for part in (words, F.lit(key))])
    lengths = F.sort_array(F.array_distinct(F.array(*[F.size(F.split(words, " ")) for words, _ in known])), asc=False)

    def looked_up(sentence: Column) -> Column:
        words = F.split(sentence, " ")
        last = lambda n: F.array_join(F.slice(words, F.size(words) - n + 1, n), " ")
        fitting = F.filter(lengths, lambda n: n <= F.size(words))
        n = F.get(F.filter(fitting, lambda n: F.map_contains_key(table, last(n))), F.lit(0))
        return F.coalesce(F.concat(F.array_join(F.slice(words, 1, F.size(words) - n), " "), F.lit(f" {MARK}"), F.try_element_at(table, last(n))),
                          sentence)

    # few sentences end on a word that a known one ends on
    final = lambda words: F.substring_index(words, " ", -1)
    ends = F.array_distinct(F.array(*[final(words) for words, _ in known]))
    replaced = F.transform(sentences(text), lambda words: F.when(F.array_contains(ends, final(words)), looked_up(words)).otherwise(words))
    joined = F.concat(F.lit(" "), F.array_join(replaced, " "), F.lit(" "))
    return F.regexp_replace(joined, "(?: +v(?:ersion)? ?|(?<=[gme]pl)v?)(?=[0-9])", " ")


def pattern_of(sentence: str) -> str:
    """Pattern of a known sentence or name in a normalised text, a space before each word."""
    marks = {"<": "(?:", ">": ")", "|": "|", "owner": r"(?: \S+){1,20}?", "license": " licen[sc]e"}
    pattern = "".join(marks.get(part, f" {part}") for part in re.findall(r"[<>|]|[^\W_]+", sentence.lower()))
    return re.sub(" version(?= [0-9])", "", pattern)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences and notices in ``text``, in order."""
    named = {key: pattern_of(sentence) for key, sentence in SENTENCES.items() if "<owner>" in sentence}
    names = {key: pattern_of(name) for key, (_, name) in NAMES.items()}
    known = f"{NOT_DENIED}(?:{'|'.join(named.values())}|{NOTICE}(?:{'|'.join(names.values())}))(?= (?!press ))|{MARK}[^ ]+"
    found = F.regexp_extract_all(marked(text), F.lit(known), F.lit(0))
    patterns = named | {key: NOTICE + name for key, name in names.items()}
    return F.transform(found, lambda match: F.coalesce(
        F.when(F.startswith(match, F.lit(MARK)), F.substring(match, 2, 100)),
        *[F.when(match.rlike(f"^(?:{p})$"), F.lit(key)) for key, p in patterns.items()]))


def stated_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id; licenses, the distinct licences whose
    rules match, as listed in RULES; and license_sentences, the identifiers of
    all known sentences in text order. A document without any, or with a null
    or empty text, has empty lists. Other columns are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ids = F.when(text.rlike(HINTS), sentence_ids(text)).otherwise(F.array()).cast("array<string>")
    listed = docs.select("doc_id", ids.alias("license_sentences"))
    # rules read the sequence as text; what an earlier rule has used is not read again
    sequence = F.concat(F.lit(";"), F.array_join(F.transform("license_sentences", lambda key: F.concat(key, F.lit(";"))), ""))
    matched = F.aggregate(
        F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"{key};" for key in keys)).alias("keys")) for name, keys in RULES]),
        F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("names")),
        lambda state, rule: F.when(
            F.contains(state["rest"], F.concat(F.lit(";"), rule["keys"])),
            F.struct(F.replace(state["rest"], F.concat(F.lit(";"), rule["keys"]), F.lit(";;")).alias("rest"),
                     F.array_union(state["names"], F.array(rule["name"])).alias("names"))).otherwise(state),
        lambda state: state["names"])
    return listed.select("doc_id", F.when(F.size("license_sentences") > 0, matched).otherwise(F.array()).cast("array<string>").alias("licenses"),
                         "license_sentences")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states."""
    return stated_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
