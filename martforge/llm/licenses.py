"""Licence scan of texts by ordered signature rules, in DataFrame operations.

A text is reduced to its words. Only texts with one of the rules' keywords are looked
at, and only the rules whose keyword occurs are tried. Detections that lie inside
another one of the same or a higher class are suppressed, so "lesser general public
license" does not also count as the general one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.license_rules import Rule, license_rules
from martforge.llm.tables import read_table

#: Phrases that are always counted and labelled.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: How sure a detection of each class is.
CONFIDENCE = {1: 1.0, 2: 0.8, 3: 0.4}
#: Label of a licence that is only mentioned by some name; it goes when a rule knows the licence.
UNKNOWN = "named-license"
_OPEN, _CLOSE = "\x01", "\x02"


def spaced_words(text: Column) -> Column:
    """The words of a text (letters, digits, characters beyond ASCII), each between single spaces."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _spaces(words: Column) -> Column:
    return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _detections(words: Column, rules: Sequence[Rule]) -> Column:
    """Where each rule whose keyword occurs matches: ``(start, -end, rank, level, label)``, in order."""
    table = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in vars(r).items())) for r in rules))
    keywords = "|".join(sorted({r.keyword for r in rules}))

    def places(rule: Column) -> Column:
        marked = F.regexp_replace(words, rule["pattern"], F.lit(f"{_OPEN}$0{_CLOSE}"))
        pieces = F.split(marked, _OPEN)
        found = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

        def step(so_far: Column, piece: Column) -> Column:
            length = _spaces(F.substring_index(piece, _CLOSE, 1)) + 1
            span = F.struct((so_far["at"] - 1).cast("int").alias("start"), (so_far["at"] - 1 + length).cast("int").alias("end"))
            closed = F.contains(piece, F.lit(_CLOSE))
            return F.struct(
                (so_far["at"] + _spaces(piece)).cast("int").alias("at"),
                F.when(closed, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"),
            )

        spans = F.aggregate(pieces, found, step)["spans"]
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("end"), rule["rank"].alias("rank"), rule["level"].alias("level"), rule["label"].alias("label")
        ))

    present = F.array_distinct(F.regexp_extract_all(words, F.lit(f"(?<= )({keywords})(?= )")))
    tried = _bound(present, lambda found: F.filter(table, lambda rule: F.array_contains(found, rule["keyword"])))
    return F.array_sort(F.flatten(F.transform(tried, places)))


def _unsuppressed(found: Column) -> Column:
    """Labels of the detections that no other one of the same or a higher class contains, and the highest class."""
    start = F.struct(*(F.lit(-1).alias(f"end{i}") for i in (1, 2, 3)), F.lit(9).alias("level"), F.array().cast("array<string>").alias("labels"))

    def step(seen: Column, one: Column) -> Column:
        reach = F.greatest(*(F.when(one["level"] >= i, seen[f"end{i}"]).otherwise(-1) for i in (1, 2, 3)))
        free = reach < -one["end"]
        return F.struct(
            *(F.when(one["level"] == i, F.greatest(seen[f"end{i}"], -one["end"])).otherwise(seen[f"end{i}"]).alias(f"end{i}") for i in (1, 2, 3)),
            F.when(free, F.least(seen["level"], one["level"])).otherwise(seen["level"]).alias("level"),
            F.when(free, F.array_union(seen["labels"], F.array(one["label"]))).otherwise(seen["labels"]).alias("labels"),
        )

    return F.aggregate(found, start, step)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add the licences that each text names or quotes.

    Needs ``text``; all columns stay, those named like the results are replaced. The
    results: ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of base
    phrases and the first words of the first and the last one, counted from 0; ``base_labels``
    and ``labels``, sorted arrays without and with what the rules found; ``score``, how
    sure the surest detection is, 0 without one. Null and empty texts have no words.
    """
    rules = license_rules() if rules is None else rules
    results = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    documents = documents.drop(*results, "_words", "_seen")
    columns = documents.columns
    words = F.col("_words")
    phrases = f"(?:{'|'.join(BASE_PHRASES)})"
    keywords = "|".join(sorted({r.keyword for r in rules} | {"license", "cc"}))
    named = words.rlike(f"(?i)(?<= )(?:{keywords})(?= )")
    none = F.lit(None).cast("struct<end1:int,end2:int,end3:int,level:int,labels:array<string>>")
    read = documents.withColumn("_words", spaced_words(F.col("text").cast("string")))
    read = read.withColumns({
        "n_words": F.when(words == "  ", 0).otherwise(_spaces(words) - 1).cast("long"),
        "n_base": F.when(named, F.regexp_count(words, F.lit(f"(?i)(?<= ){phrases}(?= )"))).otherwise(0).cast("long"),
        "_seen": F.when(named, _bound(F.lower(words), lambda lowered: _unsuppressed(_detections(lowered, rules)))).otherwise(none),
    })
    place = lambda before: F.when(F.col("n_base") > 0, _spaces(F.regexp_extract(words, f"(?is)^({before}) {phrases}(?= )", 1)).cast("long"))
    base = F.array_compact(F.array(*(F.when(words.rlike(f"(?i)(?<= ){p}(?= )"), F.lit(label)) for p, label in BASE_PHRASES.items())))
    empty = F.array().cast("array<string>")
    found = F.when(F.col("_seen.level") < 3, F.array_remove("_seen.labels", UNKNOWN)).otherwise(F.coalesce("_seen.labels", empty))
    read = read.withColumn("base_labels", F.when(F.col("n_base") > 0, F.array_sort(F.array_distinct(base))).otherwise(empty))
    sure = F.element_at(F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair)), F.col("_seen.level"))
    return read.select(
        *columns, "n_words", "n_base", place(".*?").alias("first_word"), place(".*").alias("last_word"), "base_labels",
        F.array_sort(F.array_union("base_labels", found)).alias("labels"),
        F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.col("n_base") > 0, CONFIDENCE[2]).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in all documents."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text").withColumns({name: F.concat_ws(",", name) for name in ("base_labels", "labels")})
