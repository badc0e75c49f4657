"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them in the same columns;
the last returns token ids and their places. ``run`` writes every stage's result to the shared
checkpoint folder, so a failure costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.language import UNKNOWN, identify_languages, learn_languages
from wattledger.llm.mixing import mix_sources, repeat_documents, word_count
from wattledger.llm.near_duplicates import find_near_duplicates
from wattledger.llm.packing import RANKS_FILE, cut_documents, pack_pieces
from wattledger.llm.saving import SavedTables
from wattledger.llm.site_lines import remove_widespread_lines
from wattledger.session import configure

# Documents at least this similar are near duplicates. At exactly that similarity, fewer equal
# coordinates of 32 than ``SIGNATURE_MATCHES`` have a probability of 3 in 100,000.
SIMILARITY_PERCENT = 80
SIGNATURE_MATCHES = 16
# Words of the mix as a share of all words, and copies of a document at most.
MIX_SHARE = 1.5
MOST_COPIES = 2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told clearly, with that language in ``lang``.

    Texts without a letter go, and so do those that fit two languages alike. Where no document
    is labelled, nothing can be told and every document stays.
    """
    configure(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous"))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return remove_widespread_lines(docs).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one of several equal rows."""
    kept = find_near_duplicates(docs, SIMILARITY_PERCENT, SIGNATURE_MATCHES).where("kept").groupBy(F.col("doc_id").alias("_id"))
    found = docs.join(kept.agg(F.count("*").alias("_rows")), F.col("doc_id").eqNullSafe(F.col("_id")))
    # Hardly any id is there twice, so the texts of most documents need no comparison.
    repeated = found.where("_rows > 1").dropDuplicates(["doc_id", "text"])
    return found.where("_rows = 1").unionByName(repeated).select(*docs.columns)


def mix_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents twice, once or not at all, so that the words of each source reach its target weight."""
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    return repeat_documents(docs, mix_sources(sizes, share=MIX_SHARE, most=MOST_COPIES).select("doc_id", "copies"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces, with the sequence and the offset where each belongs."""
    pieces = cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return pack_pieces(SavedTables(spark, "pipeline-packing").save(pieces, "pieces"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_source_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    saved = SavedTables(spark, "corpus-pipeline")
    docs, last = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), None
    for name, stage in STAGES:
        docs = saved.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if last:
            saved.remove(last)
        last = name.replace(" ", "-")
    return docs
