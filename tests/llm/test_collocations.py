"""Collocations against brute force, on words made up for the test."""

import random
import re
from collections import Counter, defaultdict

from wattledger.llm import collocations

LEAST, LISTED = 6, 40


def brute_force(rows):
    counts, n_words, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n_words[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= LEAST}
        gone = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= found[p[i : i + k]]}
        listed = []
        for p, a in frequent.items():
            if p not in gone:
                score, k = min((1000 * a * n_words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:LISTED], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n_words[lang], -score))
    return sorted(out)


def found_in(docs):
    return sorted(tuple(r) for r in collocations.find_collocations(docs, LEAST, LISTED).collect())


def test_collocations_equal_brute_force(documents):
    draw = random.Random(2)
    words = ["Of", "the", "é", "a\xa0b", "tea", "Pot", "kettle", "on"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", " ", ", ", ".\n"]) for _ in range(n))
    rows = [(text(draw.randint(0, 60)) + "a very fixed phrase here " * (i % 3), draw.choice(["en", "fr", "", None]), "s") for i in range(60)]
    rows += [(t, "en", None) for t in (None, "", " \n.", "tea " * 3000, "one")]
    found = found_in(documents(rows))
    assert found == brute_force([r[:2] for r in rows]) and len(found) > 50


def test_odd_and_empty_tables(odd_documents):
    rows = [(r.text, r.lang) for r in odd_documents.collect()]
    assert found_in(odd_documents) == brute_force(rows)
    assert found_in(odd_documents.limit(0)) == []


def test_scores_are_exact_beyond_64_bits(spark):
    """Counts of a corpus far larger than the test's, given as a table."""
    a, n, left, right = 3 * 10**12 + 1, 10**15 + 7, 5 * 10**12 + 3, 4 * 10**12 + 9
    cuts = spark.createDataFrame([(a, n, left, right)], "a bigint, n_words bigint, l bigint, r bigint")
    assert cuts.select(collocations.score()).first()[0] == 1000 * a * n // (left * right)
