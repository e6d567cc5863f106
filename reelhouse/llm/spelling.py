"""Spelling variants: words of a corpus that are one edit apart.

The vocabulary is read as a finite-state acceptor. Composed with a transducer that
makes exactly one edit, and with the acceptor again, it accepts all pairs of words
that differ by one inserted, deleted or replaced character. The composed machine
copies a common beginning, makes its edit, and copies the rest.

So it is walked in two parts. States that many words pass through, few and near the
start, make their edits by a join on what remains. Every other state reached from
them is a partition of its own: its words fit one task, which builds their minimal
acceptor and enumerates the pairs that the machine accepts from there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.parquet import stored

#: A-Z, a-z and U+00C0 to U+00FF in UTF-8.
WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shortest word, and fewest occurrences, that count as spelling.
LENGTH, OCCURRENCES = 5, 3
#: A word's form must occur this many times as often as the word.
TIMES = 2
#: Most words that one task enumerates pairs of.
TASK_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000


def words_in(text: str | None) -> list[bytes]:
    """The words of a whole text in UTF-8, with A-Z in lower case."""
    return WORD.findall((text or "").encode("utf-8", "replace").translate(LOWER))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(words_in(text.as_py()))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts = Counter()
    yield counted()


def vocabulary(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences over all whole texts of ``docs``."""
    counts = docs.select(F.col("text").cast("string")).mapInArrow(_count_words, "word string, n long")
    return (counts.where(F.length("word") >= LENGTH).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= OCCURRENCES))


class Acceptor:
    """The minimal acceptor of some words, composed with one edit and itself.

    A state is the set of rests that lead from it to acceptance. Words whose
    rests are alike share the state, which is what makes the acceptor minimal."""

    def __init__(self, words: Iterable[str]):
        self.start = frozenset(words)
        self._arcs: dict[frozenset, dict[str, frozenset]] = {}
        self._edits: dict[frozenset, list[tuple[str, str]]] = {}

    def arcs(self, state: frozenset) -> dict[str, frozenset]:
        """The next state for each character."""
        if state not in self._arcs:
            after = defaultdict(list)
            for rest in state:
                if rest:
                    after[rest[0]].append(rest[1:])
            self._arcs[state] = {c: frozenset(rests) for c, rests in after.items()}
        return self._arcs[state]

    def edits(self, state: frozenset) -> list[tuple[str, str]]:
        """Pairs of rests from ``state`` that differ in their first character only,
        or by the first character of the first one."""
        if state not in self._edits:
            arcs = list(self.arcs(state).items())
            pairs = []
            for i, (c, after) in enumerate(arcs):
                # in a row of equal characters, the last one counts as the extra one
                pairs += [(c + rest, rest) for rest in after & state if rest[:1] != c]
                for d, other in arcs[i + 1:]:
                    pairs += [(c + rest, d + rest) for rest in after & other]
            self._edits[state] = pairs
        return self._edits[state]

    def pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words exactly one edit apart, once."""
        open_states = [("", self.start)]
        while open_states:
            copied, state = open_states.pop()
            for a, b in self.edits(state):
                yield copied + a, copied + b
            open_states += [(copied + c, after) for c, after in self.arcs(state).items() if len(after) > 1]


def _near_in_partition(words: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in its partition: how many, and the best one."""
    counts = dict(zip(words["word"], words["n"], strict=True))
    near, best = Counter(), {}
    for a, b in Acceptor(counts).pairs():
        for word, other in ((a, b), (b, a)):
            near[word] += 1
            offer = (-counts[other], other)
            if word not in best or offer < best[word]:
                best[word] = offer
    return pd.DataFrame([(w, near[w], -best[w][0], best[w][1]) for w in near], columns=["word", "n_near", "form_n", "form"])


def _with_depth(words: DataFrame, task_words: int) -> DataFrame:
    """Adds ``depth``: how many characters lead to the first state of a word that at
    most ``task_words`` words pass through."""
    beginnings = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("length"))
    beginnings = beginnings.select("word", "length", F.expr("left(word, length)").alias("beginning"))
    # there are at most (characters of all words / task_words) of them
    busy = stored(beginnings.groupBy("beginning").count().where(F.col("count") > task_words).select("beginning"), "busy-beginnings")
    depth = beginnings.join(busy, "beginning").groupBy("word").agg((F.max("length") + 1).alias("depth"))
    return words.join(depth, "word", "left").withColumn("depth", F.coalesce("depth", F.lit(0)))


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with any word one edit away:
    n_near, how many there are, and form, the one of largest form_n (ties: the
    first in character order)."""
    placed = stored(_with_depth(words, task_words), "vocabulary")
    inside = (placed.withColumn("state", F.expr("left(word, depth)")).groupBy("state")
              .applyInPandas(_near_in_partition, "word string, n_near long, form_n long, form string"))

    # edits at the busy states: a word without its character there, and where that was
    cut = placed.where("depth > 0").select("word", "n", F.explode(F.expr("sequence(1, least(depth, length(word)))")).alias("at"))
    cut = cut.select("word", "n", "at", F.expr("substr(word, at, 1)").alias("gone"),
                     F.expr("concat(left(word, at - 1), substr(word, at + 1))").alias("rest"))
    member = F.struct("word", "n")
    # alike but for the character at one place, so no more of them than there are letters
    replaced = cut.groupBy("at", "rest").agg(F.collect_list(member).alias("a")).where(F.size("a") > 1)
    replaced = (replaced.select("a", F.explode("a").alias("b")).select("b", F.explode("a").alias("a"))
                .where(F.col("a.word") != F.col("b.word")))
    shorter = words.select(F.col("word").alias("rest"), F.struct("word", "n").alias("b"))
    removed = (cut.where(F.expr("substr(word, at + 1, 1) != gone")).select("rest", member.alias("a")).join(shorter, "rest"))
    both_ways = removed.select("a", "b").unionByName(removed.select(F.col("b").alias("a"), F.col("a").alias("b")))
    outside = replaced.select("a", "b").unionByName(both_ways).select(
        F.col("a.word").alias("word"), F.lit(1).cast("long").alias("n_near"), F.col("b.n").alias("form_n"), F.col("b.word").alias("form"))

    best = F.min(F.struct((-F.col("form_n")).alias("before"), "form"))
    return (inside.unionByName(outside).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.before")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Each occurs at least twice as often as the one
    before, so chains are short; every round doubles the steps taken at once."""
    roots, moved = stored(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.select("word", "root")
    return roots


def spelling_variants(docs: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """Every word of the ``text`` column with its likely spelling.

    Words are runs of Latin letters of at least LENGTH characters that occur
    OCCURRENCES times or more in all texts together. Returns word; form, the most
    common word one edit away if it is at least TIMES as common, else NULL; root,
    the last word reached by following forms, or the word itself; n, the word's
    occurrences; n_near, the number of words one edit away; form_n, the form's
    occurrences. Null and empty texts have no words, repeated rows count as often
    as they occur, and other columns are ignored."""
    words = stored(vocabulary(docs), "vocabulary")
    near = near_words(words, task_words)
    likelier = F.col("form_n") >= TIMES * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(likelier, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likelier, F.col("form_n")).alias("form_n")), "spelling")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
