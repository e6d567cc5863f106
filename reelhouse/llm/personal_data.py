"""Finding and masking personal data, with Spark's own functions only.

Regular expressions propose spans, checksums and number ranges confirm them,
and words near a span raise its score. A kind whose pattern alone proves
little needs such a word before it is reported.

The patterns use possessive repeats and start only where a run of their
characters starts (or where the last match ended), so a long run of digits or
letters costs time in proportion to its length, and no stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.rows import unused_name

#: Characters before a span in which a context word counts.
CONTEXT_CHARS = 48
#: Most characters between two spans of a list; what explains the first explains the second, too.
LIST_GAP = 8
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid Luhn check digit: from the
    right, every second digit is doubled and its own digits are summed."""
    digits = digits_of(value)
    count = F.length(digits)

    def term(i: Column) -> Column:
        digit = F.substring(digits, count - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(0), count - 1), F.lit(0), lambda total, i: total + term(i))
    return total % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number with its country and check digits moved to the
    end, and letters written as 10 to 35, leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, "[^A-Z0-9]", "")
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def step(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(char.rlike("[0-9]"), rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + letter) % 97

    return F.aggregate(turned, F.lit(0), step) == 1


def digit_count(value: Column, least: int, most: int) -> Column:
    return F.length(digits_of(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes a span, what confirms it (a
    function of the matched text), its score without context, and the words
    that raise the score. ``holds`` is a string that every match contains."""

    name: str
    pattern: str
    confirm: object
    score: float
    context: str
    holds: str = ""


#: Countries by the length of their account numbers (IBAN), those that use the format without being registered included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def iban_pattern() -> str:
    """Account numbers written together or in groups of four. Each ends at its
    country's length, so the next word is never taken for a part of it."""
    by_length = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
                 + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, countries in IBAN_COUNTRIES.items()]
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(by_length)})\b"


OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write to|e-mail", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, "ip|address|host|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+",
         lambda v: digit_count(v, 16, 19) & passes_luhn(v), 0.8, "card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: digit_count(v, 8, 15), 0.6, "phone|call|tel|fax|mobile", "+"),
    Kind("iban", iban_pattern(), passes_mod97, 0.8, "iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda v: F.lit(True), 0.3, "ssn|social security", "-"),
)
#: Characters of the blocks that a text is cut into for masking.
BLOCK_CHARS = 1000
SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in text order. The parts between matches
    have the lengths that place each match. The characters before a match,
    earlier matches included, are carried along to look for context words. The
    running positions, each with 1 for context or 0, are gathered as text,
    which is far cheaper to extend than an array."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    matches = F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("before"))
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))

    def place(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["before"])
        listed = F.endswith(acc["starts"], F.lit(":1,")) & (F.length(m["before"]) <= LIST_GAP)
        explained = listed | last(acc["tail"], m["before"]).rlike(rf"(?i)\b(?:{kind.context})")
        return F.struct((start + F.length(m["value"])).cast("bigint").alias("at"), last(acc["tail"], m["before"], m["value"]).alias("tail"),
                        F.concat(acc["starts"], start.cast("string"), F.when(explained, ":1,").otherwise(":0,")).alias("starts"))

    starts = F.aggregate(
        matches, F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("tail"), F.lit("").alias("starts")), place,
        lambda acc: F.split(F.rtrim(acc["starts"], F.lit(",")), ","))
    placed = F.filter(F.arrays_zip(starts.alias("start"), matches.alias("match")),
                      lambda m: F.coalesce(kind.confirm(m["match"]["value"]), F.lit(False)))
    start = lambda m: F.substring_index(m["start"], ":", 1).cast("bigint")
    scored = F.transform(placed, lambda m: F.struct(
        F.lit(kind.name).alias("kind"), start(m).alias("start"), (start(m) + F.length(m["match"]["value"])).alias("end"),
        F.when(F.endswith(m["start"], F.lit(":1")), F.least(F.lit(1.0), F.lit(kind.score + CONTEXT_BONUS)))
        .otherwise(F.lit(kind.score)).alias("score")))
    reported = F.filter(scored, lambda s: s["score"] >= MIN_SCORE)
    return (F.when(F.contains(text, F.lit(kind.holds)) & (F.size(found) > 0), reported)
            .otherwise(F.array()).cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "findings") -> DataFrame:
    """Add ``into``: every span of personal data in the whole text, as kind,
    start, end (code points, end exclusive) and score from 0 to 1, by kind as
    listed in KINDS, then by start. Spans of different kinds may overlap. A
    null or empty text has none; an existing column named ``into`` is
    replaced, all others stay as they are."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumn(into, F.concat(*[spans_of(content, kind) for kind in KINDS]))


def masked(text: Column, findings: Column) -> Column:
    """``text`` with every found span replaced by its kind in square brackets;
    overlapping spans become one, named for the one that starts first.

    Finding a place in a text means walking there from its start. So the text is
    first cut into blocks, and what stands between two spans is read from the
    blocks that it lies in. The time grows with the text, not with its square."""
    ordered = F.array_sort(F.transform(findings, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    # one entry for each span that starts behind all spans before it: the end of those, its start, its name
    entry = lambda at, start, name: F.concat_ws(":", at, start, name)
    entries = F.aggregate(
        ordered, F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("list")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["list"])
            .otherwise(F.concat(acc["list"], entry(acc["at"], s["start"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("],"))))).alias("list")),
        lambda acc: F.split(F.concat(acc["list"], entry(acc["at"], F.length(text), F.lit(""))), ","))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))

    def piece(blocks: Column, entry: Column) -> Column:
        field = F.split(entry, ":")
        start, end = field[0].cast("int"), field[1].cast("int")
        first = F.floor(start / BLOCK_CHARS).cast("int")
        around = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1), "")
        return F.concat(F.substr(around, start - first * BLOCK_CHARS + 1, end - start), field[2])

    # as a field of an array's only element, the blocks are cut once and not for every span
    both = F.transform(F.array(F.struct(blocks.alias("blocks"), entries.alias("entries"))),
                       lambda b: F.array_join(F.transform(b["entries"], lambda e: piece(b["blocks"], e)), ""))
    return F.when(F.size(findings) > 0, both[0]).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in text masked, all other columns as they
    are. A null text stays null."""
    findings = unused_name(docs, "findings")
    found = find_personal_data(docs, into=findings)
    return found.withColumn("text", masked(F.col("text"), F.col(findings))).select(*docs.columns)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many spans of each main kind, a digest of those spans,
    and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    main = ("email", "ip", "card", "phone")
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in main]
    return found.select("doc_id", *counts, F.sha2(listed(of(*main)), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
