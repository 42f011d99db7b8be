"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Test questions and answers are cut into windows of ten words. The automaton holds
all windows as sequences of word numbers and finds every occurrence in one pass
over a document's words. Word positions lead back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from martforge.llm.tables import Workspace, read_table

WINDOW = 10
#: Windows in one automaton (about 100 MB); a larger benchmark is searched in several passes.
MOST_WINDOWS = 200_000

#: A-Z in lower case, and a space for every other ASCII character that isn't a letter or digit.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_RESULTS = [
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
]
_CARRIED = [("hits", pa.binary()), ("items", pa.list_(pa.string()))]
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text: ASCII letters and digits, and all characters beyond ASCII."""
    return (text or "").encode().translate(_PLAIN).split()


def item_windows(text: str | None, window: int) -> list[tuple[bytes, ...]]:
    """All runs of ``window`` words of a test item; a shorter item is one run, an empty one none."""
    words = plain_words(text)
    return [tuple(words[i : i + window]) for i in range(max(1, len(words) - window + 1))] if words else []


def _build(items: list[tuple[str, str]], window: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Numbers for the words of test items, and the automaton of their windows."""
    owners: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        for run in item_windows(text, window):
            owners.setdefault(run, set()).add(item)
    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for run, names in owners.items():
        automaton.add_word(tuple(numbers.setdefault(w, len(numbers) + 1) for w in run), (len(run), names))
    automaton.make_automaton()
    return numbers, automaton


def _passages(text: str, hit: np.ndarray) -> list[dict]:
    """Where runs of hit words begin and end in the original text, in characters."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    return [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in edges.reshape(-1, 2)]


def _scan(items: Broadcast, window: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over all texts; ``hits`` and ``items`` carry what earlier passes found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = _build(items.value, window)
        for batch in batches:
            kept = [name for name in batch.schema.names if name not in ("hits", "items")]
            earlier = zip(batch["hits"].to_pylist(), batch["items"].to_pylist(), strict=True) if "hits" in batch.schema.names else repeat((None, ()))
            found = []
            for text, (hits, names) in zip(batch["text"].to_pylist(), earlier):
                words, names = plain_words(text), set(names)
                hit = np.frombuffer(hits, np.int8).copy() if hits else np.zeros(len(words), np.int8)
                coded = tuple(map(numbers.get, words, repeat(0)))
                for end, (length, owners) in automaton.iter(coded) if numbers and any(coded) else ():
                    hit[end - length + 1 : end + 1] = 1
                    names |= owners
                passages = _passages(text, hit) if last and names else []
                found.append((len(words), int(hit.sum()), sorted(names), passages) if last else (hit.tobytes(), sorted(names)))
            fields = _RESULTS if last else _CARRIED
            added = [pa.array(column, kind) for column, (_, kind) in zip(zip(*found, strict=True), fields, strict=True)] if found else [pa.array([], kind) for _, kind in fields]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *added], [*kept, *(name for name, _ in fields)])

    return scan


def _item_groups(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Test items in groups with a bounded number of words, one partition at a time."""
    group, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = len(plain_words(text))
        if size and size + words > MOST_WINDOWS:
            yield group
            group, size = [], 0
        if words:
            group.append((item or "", text))
            size += words
    yield group


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document what it shares with test items.

    ``documents`` needs ``text`` and keeps all its columns, except that columns named
    like the results are replaced; ``benchmark`` needs ``item_id`` and ``text``. The results:
    ``n_words``; ``n_hit``, the words inside shared windows; ``items``, the sorted ids
    of the items with a shared window; ``passages``, where shared passages lie in the
    text, in characters. Null and empty texts have no words and no items. Items without
    words never match; an item with a null id counts as the item "".
    """
    work = Workspace(documents.sparkSession, "decontamination")
    found = documents.drop("n_words", "n_hit", "items", "passages", "hits")
    columns, groups = found.schema, _item_groups(benchmark)
    group = next(groups)
    while group is not None:
        items, group = documents.sparkSession.sparkContext.broadcast(group), next(groups, None)
        last = group is None
        added = from_arrow_schema(pa.schema(_RESULTS if last else _CARRIED))
        found = found.mapInArrow(_scan(items, window, last), StructType([*columns.fields, *added.fields]))
        found = found if last else work.stage(found, "pass")  # one automaton in memory at a time
    return found


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the ``benchmark`` table."""
    found = find_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
