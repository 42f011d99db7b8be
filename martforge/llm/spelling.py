"""Spelling variants of corpus words, by finite-state composition.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
All near pairs are what the vocabulary's minimal acceptor, composed with a transducer that
makes one edit and with the acceptor again, accepts. The composition is split by the state
it starts in: one edit leaves the first or the second half of a word unchanged, so words are
grouped by length and half, and only the other half is composed. Groups hold a small part
of the vocabulary, which grows far more slowly than the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import Workspace

SHORTEST, LEAST_OCCURRENCES, DOMINANCE = 6, 5, 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_EMITTED_ROWS = 50_000


class Acceptor:
    """The minimal automaton that accepts exactly the given words (sorted, distinct); it starts in state 0."""

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, int]] = [{}]
        self.final = [False]
        known: dict[tuple, int] = {}
        path, last = [0], ""

        def fold(depth: int) -> None:
            """Replace finished states by equal known ones."""
            while len(path) > depth + 1:
                state = path.pop()
                same = known.setdefault((self.final[state], *self.edges[state].items()), state)
                self.edges[path[-1]][last[len(path) - 1]] = same

        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            fold(shared)
            for letter in word[shared:]:
                self.edges[path[-1]][letter] = len(self.edges)
                path.append(len(self.edges))
                self.edges.append({})
                self.final.append(False)
            self.final[path[-1]] = True
            last = word
        fold(0)

    def common(self, p: int, q: int, skip: str = "") -> Iterator[str]:
        """What both states accept, without strings that begin with ``skip``."""
        todo = [(p, q, "")]
        while todo:
            p, q, read = todo.pop()
            if self.final[p] and self.final[q]:
                yield read
            other = self.edges[q]
            for letter, state in self.edges[p].items():
                if letter in other and (read or letter != skip):
                    todo.append((state, other[letter], read + letter))

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that one edit turns into each other, once; a shorter word comes first."""
        todo = [(0, "")]
        while todo:
            state, read = todo.pop()
            steps = list(self.edges[state].items())
            for i, (letter, to) in enumerate(steps):
                todo.append((to, read + letter))
                for rest in self.common(state, to, letter):  # a letter added to a run counts at its end
                    yield read + rest, read + letter + rest
                for other, there in steps[i + 1 :]:
                    for rest in self.common(to, there):
                        yield read + letter + rest, read + other + rest


def _near_in_group(length: int, head: str, tail: str, counts: dict[str, int]) -> Iterator[tuple[str, int, int, str]]:
    """For each word with near words in its group: the word, their number, and the most frequent one.

    The words share ``head`` or ``tail`` and have ``length`` letters or one more.
    """
    near: dict[str, list] = {}
    rests = sorted(w[len(head) : len(w) - len(tail)] for w in counts)
    for a, b in Acceptor(rests).one_edit_apart():
        if len(head) + len(a) + len(tail) != length or (tail and len(b) > len(a) and b.startswith(a)):
            continue  # found in the group of longer words, or of words with the same first half
        a, b = head + a + tail, head + b + tail
        for word, other in ((a, b), (b, a)):
            best = (-counts[other], other)
            if word in near:
                near[word][0] += 1
                near[word][1] = min(near[word][1], best)
            else:
                near[word] = [1, best]
    for word, (n, (minus, other)) in near.items():
        yield word, n, -minus, other


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose group after group of sorted rows."""
    found, group, counts = [], None, {}

    def finish() -> None:
        if len(counts) > 1:
            length, first, half = group
            found.extend(_near_in_group(length, half if first else "", "" if first else half, counts))

    def rows() -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                          ["word", "n_near", "near_n", "near"])

    for batch in batches:
        for *key, word, n in zip(*(batch[c].to_pylist() for c in ("length", "first", "half", "word", "n"))):
            if key != group:
                finish()
                group, counts = key, {}
                if len(found) >= _EMITTED_ROWS:
                    yield rows()
                    found.clear()
            counts[word] = n
    finish()
    yield rows()


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word of at least six letters occurs (``word``, ``n``); A-Z count as a-z."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}"), F.lit(0))
    spelt = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return spelt.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number ``n_near``, and the most frequent, ``near`` with ``near_n``.

    ``words`` has distinct ``word`` values and their count ``n``; of equally frequent near
    words the first in code-point order is given.
    """
    size = F.length("word")
    groups = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where(f"length >= {SHORTEST}")
    groups = groups.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first")).withColumn(
        "half", F.expr("if(first, left(word, length div 2), right(word, length - length div 2))"))
    key = ["length", "first", "half"]
    near = groups.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compose, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.minus")).alias("near_n"), "best.near")


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """Follow forms to the last. Each step is five times as frequent, so a few doublings reach it."""
    roots = work.stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").head(1):
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every common word of a corpus with its usual spelling.

    Words are runs of letters (A-Z, a-z, U+00C0 to U+00FF) of at least six, occurring at
    least five times in the ``text`` of all rows, repeated ones included; null texts have
    none. ``form`` is the word's most frequent near word, if at least five times as frequent,
    else null; ``root`` is where forms lead in the end, or the word itself. Also returns the
    counts ``n``, ``n_near`` and ``form_n``. No words give no rows.
    """
    work = Workspace(documents.sparkSession, "spelling")
    words = work.stage(count_words(documents).where(F.col("n") >= LEAST_OCCURRENCES), "words")
    usual = F.col("near_n") >= DOMINANCE * F.col("n")
    known = work.stage(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(known.where("form is not null"), work)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
