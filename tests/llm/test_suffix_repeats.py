"""Removal of repeated byte strings on made-up texts, against a version that looks at every string."""

import random

import pytest

from martforge.llm.suffix_repeats import LENGTH, remove_repeated_bytes


def expected(rows):
    """Removed spans and kept bytes per row; rows hold distinct ids or repeat each other."""
    seen, out = set(), {}
    for doc_id, text in sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            if string in seen:
                gone.update(range(at, at + LENGTH))
            seen.add(string)
        out[doc_id] = gone, bytes(b for i, b in enumerate(data) if i not in gone)
    return out


def check(rows, found):
    wanted = expected(rows)
    for row in found:
        data = next(((t or "") for i, t in rows if i == row.doc_id), "").encode()
        gone, kept = wanted.get(row.doc_id, (set(), data))
        spans = [(s.start, s.end) for s in row.spans]
        assert {i for a, b in spans for i in range(a, b)} == gone, row.doc_id
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        assert (bytes(row.kept), row.n_bytes) == (kept, len(data))


def texts():
    r = random.Random(5)

    def prose(n):
        return "".join(r.choices("abcde é\n", k=n))

    base, line, passage = prose(900), prose(130), prose(260)
    return [
        (10, base), (3, base[:400] + "X" + base[401:]), (4, None), (5, ""), (6, "short"), (7, prose(50) + passage + prose(80)),
        (8, passage + passage[:150]), (9, passage[20:180]), (11, "-" * 700), (12, "a" + "-" * 300), (13, "\0" * 90), (14, base[:99]),
        (15, base[:100]), (16, prose(9000) + base[200:500]), (17, "ab" * 200), (18, "ba" * 120), (10, base), (None, "no id " + base),
        (19, "\0" * 250), (20, prose(40) + "\0" * 120), *((i, prose(r.randint(0, 60)) + line + prose(40)) for i in range(30, 60)),
    ]


@pytest.mark.parametrize("most_sorted", [20_000, 4])
def test_every_repeated_string_is_removed(spark, most_sorted):
    rows = texts()
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int").repartition(5)
    found = [r for r in remove_repeated_bytes(documents, most_sorted).collect()]
    assert len(found) == len(rows)
    check([r for r in rows if r[0] is not None], [r for r in found if r.doc_id is not None])
    assert [r.spans for r in found if r.doc_id is None] == [[]]


def test_shared_ids_and_no_rows(spark):
    text = texts()[0][1]
    rows = remove_repeated_bytes(spark.createDataFrame([(1, text), (1, "other " + text), (1, "third")], "doc_id long, text string")).collect()
    assert sorted(sum(s.end - s.start for s in r.spans) for r in rows)[:2] == [0, 0] and sum(r.n_bytes for r in rows) > 0
    assert max(sum(s.end - s.start for s in r.spans) for r in rows) == len(text.encode())
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
