"""Spelling variants among made-up words, against comparing every word with every other."""

import random
import re
from collections import Counter

from martforge.llm.spelling import Acceptor, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    forms, rows = {}, set()
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None, len(others)
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.add((word, form, root, counts[word], n_near, counts.get(form)))
    return rows


def test_minimal_acceptor_pairs():
    r = random.Random(1)
    words = sorted({"".join(r.choices("ab", k=r.randint(0, 6))) for _ in range(60)})
    acceptor = Acceptor(words)
    pairs = list(acceptor.one_edit_apart())
    assert len(pairs) == len(set(pairs))
    assert {frozenset(p) for p in pairs} == {frozenset((a, b)) for a in words for b in words if near(a, b)}
    assert len(set(Acceptor(["xa", "ya"]).edges[0].values())) == 1


def test_variants(spark):
    r = random.Random(2)
    words = ["".join(r.choices("abéÉ", k=r.choice([5, 6, 7, 8]))) for _ in range(150)]
    texts = [" ".join(r.choices(words, weights=[1 / (i + 1) ** 2 for i in range(150)], k=900)) for _ in range(8)]
    chain = ["letters"] * 130 + ["leters"] * 26 + ["Leterz"] * 5  # each five times the next
    texts += [None, "", "42 ×÷", ",".join(chain), "q" * 3000, *["q" * 2999 + " " + "q" * 3000] * 6]
    rows = [tuple(x) for x in spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(texts)
    assert {"leterz": "letters", "leters": "letters"}.items() <= {x[0]: x[2] for x in rows}.items()


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
