"""The corpus operators against brute force, on small rows and on odd ones."""

import hashlib
import os
import random
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattledger.llm import fingerprints, language, labelled_pages, line_quality, main_text, mixing, near_duplicates, packing, passages, quotations, site_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words):
    """Made-up words."""
    draw = random.Random(f"words {seed}")
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("operator", [
    passages.remove_repeated_passages, line_quality.judge_documents, site_lines.remove_widespread_lines,
    near_duplicates.find_near_duplicates, fingerprints.fingerprint_with_edits,
    lambda d: language.identify_languages(d, language.learn_languages(d)),
    lambda d: mixing.mix_sources(d.select("doc_id", "source", mixing.word_count().alias("size"))),
])
def test_odd_and_empty_tables(odd_documents, operator):
    assert operator(odd_documents).count() == odd_documents.count()
    assert operator(odd_documents.limit(0)).count() == 0


def test_near_duplicates_link_what_brute_force_links(documents):
    base, rows = prose(1, 120).split(), []
    for i in range(90):
        words, draw = list(base), random.Random(i)
        for _ in range(i % 4):
            words[draw.randrange(len(words))] = f"changed{i}"
        rows.append(" ".join(words).upper() if i % 7 == 0 else "\n".join(words))
    rows += [prose(i, 40) for i in range(20)] + ["one two", "ONE  two", "", None]
    sets = []
    for text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.find_near_duplicates(documents(rows)))
    assert [found[i].component_id for i in range(len(rows))] == group
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]


def test_near_duplicates_of_four_fifths_go(spark, documents):
    words = prose(1, 104)
    alike, other = (" ".join([*words.split()[:-n], *prose(n, n).split()]) for n in (10, 13))
    for text, kept in ((alike, 1), (other, 2)):
        assert corpus_pipeline.keep_one_of_near_duplicates(spark, documents([words, text]), "").count() == kept


def test_near_duplicates_leave_nothing_but_their_result_on_disk(documents):
    found = near_duplicates.find_near_duplicates(documents([prose(1, 40), prose(1, 40), prose(2, 40)]))
    tables = {os.path.dirname(urlparse(file).path) for file in found.inputFiles()}
    assert len(tables) == 1 and os.listdir(os.path.dirname(*tables)) == [os.path.basename(*tables)]
    assert sorted(r.component_id for r in found.collect()) == [0, 0, 2]


def test_one_of_several_equal_rows_stays(spark, documents):
    rows = documents([prose(1, 40), prose(1, 40), prose(2, 40)])
    nameless = rows.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = rows.unionByName(rows.where("doc_id < 1")).unionByName(nameless.withColumn("text", F.lit(prose(3, 40)))).unionByName(nameless.withColumn("text", F.lit(prose(3, 40))))
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in found.collect()) == [(False, 0, prose(1, 40)), (False, 2, prose(2, 40)), (True, None, prose(3, 40))]
    assert found.columns == docs.columns


def test_languages_of_held_out_texts(documents):
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    make = lambda lang, i: " ".join("".join(random.Random(f"{lang}{i}{k}").choices(alphabets[lang], k=5)) for k in range(12))
    rows = [(make(lang, i), lang, None) for i in range(40) for lang in alphabets]
    model = language.learn_languages(documents(rows[:60]))
    found = by_id(language.identify_languages(documents([*rows[60:], "123 !"]), model))
    assert np.mean([found[i].lang_pred == row[1] for i, row in enumerate(rows[60:])]) > 0.95
    assert found[60].lang_pred == "und" and found[60].score == 0


def test_filtered_languages_are_predicted_once(documents):
    docs = documents([("abc abd", "aa", None), ("xyz xyw", "bb", None)])
    found = corpus_pipeline.keep_known_languages(docs.sparkSession, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.lang for r in found.orderBy("doc_id").collect()] == ["aa", "bb"]


def test_codewords_differ():
    for n in (2, 4, 6, 7, 40):
        code = language.codewords(n)
        assert len({tuple(row) for row in code.tolist()}) == n and (abs(code.sum(0)) < n).all()


def test_packing_uses_every_piece_once():
    draw = np.random.default_rng(5)
    for size in (0, 1, 30, 5000):
        histogram = np.bincount(np.minimum(256, draw.lognormal(4, 1, size).astype(int) + 1), minlength=257)
        plan, used = packing.plan_sequences(histogram), Counter()
        for lengths, repeat in plan:
            assert sum(lengths) <= 256
            for length in lengths:
                used[length] += repeat
        assert used == Counter({i: int(n) for i, n in enumerate(histogram) if n})
        if size == 5000:
            assert sum(n for _, n in plan) <= 1.01 * (histogram * np.arange(257)).sum() / 256 + 1


def test_pieces_of_frequent_lengths_are_ranked_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 10)
    pieces = spark.range(700).selectExpr("id AS doc_id", "0 AS piece", "IF(id < 600, 64, id % 50 + 1) AS length")
    found = packing.pack_pieces(pieces, 64)
    ends = Counter()
    for r in found.orderBy("sequence_id", "offset").collect():
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert sum(ends.values()) == 600 * 64 + 2 * sum(range(1, 51)) and max(ends.values()) == 64


def test_packed_tokens_give_the_texts_back(odd_documents, documents):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ends = documents([(None, None, None)] * 20 + ["a <|endoftext|> b", "<|endoftext|><|endoftext", "'S it\u2019s  \r\n x"]).where("doc_id >= 20")
    odd_documents = odd_documents.unionByName(ends)
    pieces = packing.cut_documents(odd_documents, os.path.join(folder, packing.RANKS_FILE)).where("doc_id <> 7").cache()
    rows = sorted(packing.pack_pieces(pieces).collect(), key=lambda r: (r.doc_id, r.piece))
    texts = by_id(odd_documents)
    for doc_id in {r.doc_id for r in rows}:
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == doc_id])
        assert ids.tolist() == [*tokenizer.encode(texts[doc_id].text or "", add_special_tokens=False).ids, 0]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= packing.CAPACITY


def test_quality_figures(documents):
    rows = ["Menu | Home | About\n" + prose(1, 30) + ".\n" + prose(2, 12) + ".", "a b c d e f a b c d e g", "THIS!! IS!! LOUD!! " * 9, "x y\nx y\n\n\nx y z w.", "Click here now, please do.\n" + prose(3, 40)]
    found = by_id(line_quality.judge_documents(documents(rows)))
    assert [found[i].n_dup_lines for i in range(5)] == [0, 0, 0, 1, 0]
    assert [found[i].n_repeat_words for i in range(5)] == [0, 10, 27, 0, 0]
    assert [found[i].kept for i in range(5)] == [True, False, False, False, True]
    assert found[0].text == rows[0].split("\n", 1)[1] and found[4].text == rows[4].split("\n", 1)[1]


def test_mix_comes_near_its_targets(documents):
    rows = [(prose(i, 1 + i * 7 % 60), None, f"s{i % 4}" if i % 9 else None) for i in range(400)]
    sizes = documents(rows).select("doc_id", "source", mixing.word_count().alias("size"))
    found = mixing.mix_sources(sizes).collect()
    total, taken, targets = sum(r.size for r in found), Counter(), {}
    for r in found:
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.target <= 2 * r.source_size
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(taken[s] == pytest.approx(t, rel=0.02) for s, t in targets.items())


def test_mixed_sources_reach_their_weights(spark, documents):
    docs = documents([(prose(i, 20 + i % 30), None, f"s{i % 3}") for i in range(600)])
    words = lambda df: {r[0]: r[1] for r in df.groupBy("source").agg(F.sum(mixing.word_count())).collect()}
    before, after = words(docs), words(corpus_pipeline.mix_source_weights(spark, docs, ""))
    # Of 1.5 times all words, the weights 3, 1, 2 give the first source more than two copies; the others share the rest.
    total = sum(before.values())
    rest = 1.5 * total - 2 * before["s0"]
    assert [after[s] for s in ("s0", "s1", "s2")] == pytest.approx([2 * before["s0"], rest / 3, rest * 2 / 3], rel=0.02)


def test_passages_are_cut_from_all_but_the_first_document(documents):
    passage = prose("passage", 80)
    rows = [f"{prose(i, 50 + i)} {passage} {prose(-i - 1, 60)}" for i in range(6)] + [prose(99, 100)]
    found = by_id(passages.remove_repeated_passages(documents(rows)))
    assert found[0].text == rows[0] and found[6].text == rows[6]
    for i in range(1, 6):
        assert passage not in found[i].text and found[i].removed
        assert set(WORD.findall(found[i].text)) >= set(rows[i].split()) - set(passage.split())


def test_chunks_of_several_documents_are_no_passage(documents):
    words = prose("scattered", 120).split()
    pieces = [f"{prose(i, 20)} {' '.join(words[i : i + 11])} {prose(-i - 1, 20)}" for i in range(110)]
    found = by_id(passages.remove_repeated_passages(documents([*pieces, " ".join(words)])))
    assert found[110].text == " ".join(words) and not found[110].removed


def test_copied_texts_go_whole(documents):
    rows = [prose(i, 12 + i) for i in range(40)]
    found = by_id(passages.remove_repeated_passages(documents(rows * 2)))
    assert all(found[i].text == rows[i] and found[40 + i].text == "" for i in range(40))


def test_widespread_lines_go(documents):
    line = "Brought to you by everybody."
    rows = [(f"{prose(i, 30)}\n{line}\n{prose(-i - 1, 30)}", "en", f"s{i}") for i in range(12)]
    rows += [(f"{prose(i, 30)}\nOnly three sites say this.", "en", f"s{i % 3}") for i in range(50, 70)] + [(line, "en", "s1")]
    found = by_id(site_lines.remove_widespread_lines(documents(rows)))
    assert all(found[i].text == rows[i][0].replace(line + "\n", "") for i in range(12))
    assert all(found[i].text == rows[i][0] for i in range(12, len(rows)))


def test_short_pages_lose_header_and_footer_and_copies_stay(documents):
    header, footer = "Welcome to the pages of our large family.", "All rights reserved."
    article = "\n".join(prose(f"article {i}", 12) for i in range(4))
    rows = [(f"{header}\nPage {i}.\n{footer}", "en", f"s{i}") for i in range(12)]
    rows += [(f"{header}\n{prose(i, 60)}\n{footer}", "en", f"s{i}") for i in range(12)]
    rows += [(f"{header}\n{article}\nCopy {i}.\n{footer}", "en", f"s{i}") for i in range(12)] + [(article, "en", f"s{i}") for i in range(12)]
    found = by_id(site_lines.remove_widespread_lines(documents(rows)))
    assert [found[i].text for i in range(12)] == [f"Page {i}." for i in range(12)]
    assert [found[i].text for i in range(12, 24)] == [prose(i, 60) for i in range(12)]
    assert [found[i].text for i in range(24, 48)] == [f"{article}\nCopy {i}." for i in range(12)] + [article] * 12
    short = by_id(site_lines.remove_widespread_lines(documents(rows[:12])))
    assert [short[i].text for i in range(12)] == [f"Page {i}." for i in range(12)]


def test_likeness_estimates_weighted_jaccard(documents):
    one = prose(1, 900)
    other = " ".join(one.split()[:600]) + " " + prose(2, 300)
    samples = fingerprints.with_samples(documents([one, other, one]), "text", ["doc_id"]).withColumnRenamed("samples", "s")
    pairs = samples.alias("x").join(samples.alias("y"), F.expr("x.doc_id = 0")).select("y.doc_id", F.col("x.s").alias("a"), F.col("y.s").alias("b"))
    found = {r[0]: r[1] for r in pairs.select("doc_id", fingerprints.likeness("a", "b")).collect()}
    assert found[0] == found[2] == 1 and found[1] == pytest.approx(0.5, abs=0.15)


def test_likeness_with_a_very_frequent_pair(documents):
    words = prose(1, 200)
    rows = [words + " again" * 1001, words + " again again"]
    one, other = (Counter(zip(x.split(), x.split()[1:], strict=False)) for x in rows)
    samples = fingerprints.with_samples(documents(rows), "text", ["doc_id"]).withColumnRenamed("samples", "s")
    pair = samples.alias("x").join(samples.alias("y"), F.expr("x.doc_id < y.doc_id"))
    found = pair.select(fingerprints.likeness("x.s", "y.s")).first()[0]
    assert found == pytest.approx((one & other).total() / (one | other).total(), abs=0.1)


def test_fingerprints_with_edits_equal_plain_python(documents):
    """Every column; likenesses within the error of an estimate."""
    texts = [prose(i % 9, 40 + 30 * i) + " é\n again" * i for i in range(24)] + [None, "", "one", "two words", "x " * 3000]
    pairs = lambda text: Counter(zip(words := WORD.findall(text), [*words[1:], None], strict=False))
    exact = lambda a, b: (pairs(a) & pairs(b)).total() / ((pairs(a) | pairs(b)).total() or 1) if a.strip() or b.strip() else 1
    found, errors = by_id(fingerprints.fingerprint_with_edits(documents(texts))), []
    for i, text in enumerate(texts):
        text, after, row = text or "", texts[i - 1] or "", found[i]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [row.near_edited - exact(text, edited), row.near_next - exact(text, after)]
    assert np.abs(errors).max() < 0.2 and np.abs(errors).mean() < 0.05 and abs(np.mean(errors)) < 0.02


def test_block_model_on_other_pages():
    model = main_text.train_block_model(labelled_pages.labelled_pages(200))
    pairs = [(a, b) for page, labels in labelled_pages.labelled_pages(60, seed=9) for a, b in zip(model.decode(main_text.read_blocks(page, model.known)[1]), labels, strict=True)]
    assert np.mean([a == b for a, b in pairs]) > 0.97
    for odd in ("", "<", "<p", "</p></p>", "<div>" * 5000 + "x", "<script>var a = '<p>'", "a &amp;&nbsp;b"):
        main_text.read_blocks(odd, model.known)


def test_articles_without_a_telling_container():
    """The pages are made up for the test, in layouts that the training pages don't write."""
    model = main_text.train_block_model(labelled_pages.labelled_pages())
    lines = ["Council approves bridge", "The council met on Tuesday evening to discuss the new bridge over the river.",
             "Residents had asked for a safer crossing, since the old one closed two years ago after a flood.",
             "Work should begin in spring, and the road will stay open."]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{x}</p>" for x in lines[1:])
    menu = '<a href="/">Home</a> <a href="/n">News</a>'
    for page in (
        f'<div id="top">{menu}</div><div id="bodyContent">{article}</div><div id="bottom">© 2024 Example</div>',
        f"<div><div><ul><li>{menu}</li></ul></div><div><div>{article}</div></div></div>",
        f"<table><tr><td>{menu}</td></tr><tr><td>{article}</td></tr></table>",
        f'{article}<p><a href="/a">Next story</a></p>',
    ):
        texts, features = main_text.read_blocks(f"<body>{page}</body>", model.known)
        assert [t for t, main in zip(texts, model.decode(features), strict=True) if main] == lines


def test_elements_without_an_end_keep_the_text_after_them():
    texts = lambda page: main_text.read_blocks(page, {})[0]
    assert texts('<p>One</p><svg width="9" /><p>Two</p><svg><text>icon</text></svg><p>Three</p>') == ["One", "Two", "Three"]
    assert texts("<p>One</p><iframe src='x'><p>Two</p>") == ["One", "Two"]
    assert texts("<p>One</p><script>var a = '<p>Two</p>'") == ["One"]


def test_conversations_follow_quotations(spark):
    """The messages are made up for the test."""
    first, second = "Shall we meet at noon?\nBring the plans.", "Noon is fine.\n\n> Shall we meet at noon?\n> Bring the plans."
    third = "See you!\n\n> Noon is fine.\n>\n> > Shall we meet at noon?\n> > Bring the plans."
    rows = spark.createDataFrame([(5, 1, first), (3, 2, second), (9, 3, third), (4, 4, "> unknown words"), (6, 5, None)], "message_id int, sent int, text string")
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in quotations.build_conversations(rows).collect()}
    assert found == {5: (5, 0, None, first), 3: (5, 1, 5, "Noon is fine."), 9: (5, 2, 3, "See you!"), 4: (4, 0, None, ""), 6: (6, 0, None, None)}


def test_quoted_passage_finds_its_message(spark):
    """The messages are made up for the test."""
    texts = ["Hello all,\nthe lift is broken.", "Thanks for asking.\nHello Jo,", "See below.\nIt works again.", "Hello all,\nThanks for asking.\nIt works again.\nBye!"]
    reply = "Good news.\n\n> Hello all,\n> Thanks for asking.\n> It works again."
    rows = spark.createDataFrame([(i, i, text) for i, text in enumerate([*texts, reply])], "message_id int, sent int, text string")
    assert [tuple(r) for r in quotations.link_quotations(rows).collect()] == [(4, 3)]
