"""Spelling variants against brute force, on words made up for the test."""

import random
from collections import Counter

from wattledger.llm.saving import SavedTables
from wattledger.llm import spelling


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_brute_force(spark):
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abcé", k=draw.randint(5, 8))) for _ in range(700)} | {"aaaaa", "aaaaaa", "ababab", "bababa", "babab"})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = {tuple(r) for r in spelling.near_words(table, SavedTables(spark, "test")).collect()}
    assert found == {(a, b) for a in words for b in words if differ_by_one(a, b)}


def test_forms_and_roots(spark):
    counts = {"colour": 40, "color": 90, "colur": 4, "coluur": 3, "colours": 20, "grey": 50, "gray": 9, "lonely": 3, "seldom": 2, "éclair": 6, "eclair": 3}
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 2)]
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert found == {
        "color": (None, "color", 90, 2, None),
        "colour": ("color", "color", 40, 4, 90),
        "colours": ("colour", "color", 20, 1, 40),
        "colur": ("color", "color", 4, 3, 90),
        "coluur": ("colour", "color", 3, 2, 40),
        "lonely": (None, "lonely", 3, 0, None),
        "éclair": (None, "éclair", 6, 1, None),
        "eclair": ("éclair", "éclair", 3, 1, 6),
    }


def test_letter_runs(odd_documents, documents):
    texts = ["Don't STOP", "ÀÉ×x 12ab_c", "", None]
    runs = [r[0] for r in documents(texts).select(spelling.letter_runs()).collect()]
    assert runs == [["don", "t", "stop"], ["ÀÉ×x", "ab", "c"], [], None]
    words = odd_documents.selectExpr("explode(array(text)) AS word", "n_words AS n", "n_chars AS form")
    assert [tuple(r) for r in spelling.group_spelling_variants(words).collect()] == [("a b c d e f g", None, "a b c d e f g", 3, 0, None)]
    assert spelling.group_spelling_variants(words.limit(0)).count() == 0


def test_pivots_are_disjoint_and_rare():
    assert spelling.choose_pivots([(1, "ab", 0), (2, "bc", 1), (3, "cd", 2)]) == (0, 2)
    assert spelling.choose_pivots([(1, "ab", 4), (1, "bc", 5), (3, "cd", 0), (2, "xy", 8)]) == (4, 8)
    assert Counter(spelling.choose_pivots([(5, "aa", 0), (5, "aa", 1), (5, "aa", 2), (5, "aa", 3)])) == Counter((0, 2))
