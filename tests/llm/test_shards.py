"""Shards: near equal sizes, gapless slots, equal texts together."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from wattledger.llm import shards


def check_places(rows, n=8):
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(n))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return [sizes[i] for i in range(n)]


def place(docs, n=8):
    sized = docs.withColumn("size", shards.text_size())
    return shards.assign_shards(sized, F.col("text"), F.col("size"), n).collect()


def test_sizes_are_near_equal_and_equal_texts_stay_together(spark, documents):
    draw = random.Random(3)
    texts = ["x" * draw.randint(0, 300) + str(i) for i in range(6000)]
    found = place(documents(texts + texts[:2000]))
    sizes = check_places(found)
    assert len(found) == 8000 and max(sizes) < 1.01 * min(sizes)
    shard_of = defaultdict(set)
    for r in found:
        shard_of[r.text].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())


def test_a_text_that_fills_several_shards_is_divided(documents):
    texts = ["the same text again and again"] * 3000 + [None] * 3000 + [f"text number {i}" for i in range(1000)]
    sizes = check_places(place(documents(texts)))
    assert max(sizes) < 1.02 * min(sizes)


def test_odd_rows(odd_documents):
    found = place(odd_documents)
    check_places(found)
    assert len(found) == odd_documents.count() and {r.n_words for r in found} == {"x", None}
    assert place(odd_documents.limit(0)) == []


def test_places_do_not_depend_on_how_rows_are_read(documents):
    docs = documents([f"text {i % 700}" for i in range(1000)])
    places = lambda rows: sorted((r.doc_id, r.shard, r.slot) for r in rows)
    assert places(place(docs)) == places(place(docs.repartition(7)))


def test_written_shards_hold_every_document(spark, documents, tmp_path):
    docs = documents([f"text {i}" for i in range(100)])
    shards.write_shards(docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.text for r in back.collect()) == sorted(r.text for r in docs.collect())
    assert back.select("shard").distinct().count() == 4
