"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit, a binary classifier over hashed byte
trigrams predicts which half of the languages a text belongs to. The language whose codeword
loses least over all bits wins, with a logistic loss that weighs each bit by its margin, so one
wrong bit doesn't decide. Two languages that lose nearly the same make the text ambiguous.

The classifiers' weights are log-odds of trigram frequencies, counted over every labelled
document: one pass, summed in each task before the shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.text_arrays import LOWER, text_blocks

UNKNOWN = "und"
BUCKETS = 1 << 14
# Below this score, the best language isn't told apart from the next one.
AMBIGUOUS = 0.6

# Letters as they are, everything else as a space; bytes of other scripts count as letters.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams with a letter, and where each text's begin."""
    data = _LETTERS[data].astype(np.uint32)
    # A space before and after each text shows which letters begin and end it.
    data = np.insert(data, offsets, 32) if len(data) else np.full(len(offsets), 32, np.uint32)
    a, b, c = data[:-2], data[1:-1], data[2:]
    gram = (a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(2654435761) >> np.uint32(18)
    worth = (b != 32) & ((a != 32) | (c != 32))
    at = np.flatnonzero(worth)
    return gram[at], np.searchsorted(at, offsets + np.arange(len(offsets)))


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: all splits of few languages, else a spread-out random code."""
    if languages <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1)][1:]
        return np.array(splits, np.float32).T.reshape(languages, -1)
    draw, best = np.random.Generator(np.random.PCG64(3)), None
    for _ in range(200):
        code = draw.choice(np.array([-1, 1], np.float32), (languages, int(np.ceil(10 * np.log2(languages)))))
        code = code[:, abs(code.sum(0)) < languages]
        apart = (code @ code.T - 2 * code.shape[1] * np.eye(languages)).max()
        if best is None or apart < best[0]:
            best = apart, code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (a row each) and the bits' classifiers (a weight per trigram bucket)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``) whose language isn't null.

    What the driver gets is one sum per language and trigram bucket, whatever the corpus size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, data, offsets in text_blocks(batch.column(0)):
                grams, bounds = _trigrams(data, offsets)
                for i, j, lang in zip(bounds[:-1], bounds[1:], langs[first:], strict=False):
                    sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    sums[lang] += np.bincount(grams[i:j], minlength=BUCKETS)
        for lang, found in sums.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at, "n": found[at]})

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sums = rows.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, found["lang"].to_numpy(str)) if languages else [], found["bucket"].astype(int)] = found["n"]
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((len(languages), 0), np.float32), np.zeros((BUCKETS, 0), np.float32))
    # Each language weighs the same, however many documents it has.
    share = (counts + counts.sum(0) * 1e-3 + 1e-2) / (counts.sum(1, keepdims=True) + 1)
    share /= share.sum(1, keepdims=True)
    code = codewords(len(languages))
    ones = (code > 0).T @ share / (code > 0).sum(0)[:, None]
    others = (code < 0).T @ share / (code < 0).sum(0)[:, None]
    return LanguageModel(languages, code, np.log(ones / others).T.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, read from the whole ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0 and isn't ambiguous. Columns
    of these three names are replaced; rows and all other columns stay as they are.
    """

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            langs, scores = [], []
            for first, data, offsets in text_blocks(column):
                grams, bounds = _trigrams(data, offsets)
                total = np.zeros((len(offsets) - 1, model.code.shape[1]), np.float64)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    # One classifier at a time: all weights of all trigrams together would take 50 times the text's memory.
                    for bit, weights in enumerate(np.ascontiguousarray(model.weights.T)):
                        total[filled, bit] = np.add.reduceat(weights[grams], bounds[filled], dtype=np.float64)
                margins = total / np.sqrt(np.maximum(np.diff(bounds), 1))[:, None]
                loss = np.logaddexp(0, -margins[:, None, :] * model.code).sum(2)
                odds = np.exp(loss.min(1, keepdims=True) - loss) if model.languages else np.ones((len(loss), 1))
                has_letter = np.diff(np.searchsorted(np.flatnonzero((_LETTERS[data] != 32) & (data < 128)), offsets)) > 0
                for i in np.flatnonzero(~has_letter):
                    has_letter[i] = any(map(str.isalpha, (column[first + int(i)].as_py() or "")))
                best = odds.argmax(1)
                known = has_letter & (len(model.languages) > 0)
                langs += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                scores.append(np.where(known, 1 / odds.sum(1), 0))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"]
            )

    # A filter on the result would predict a deterministic function once more, with a second Python worker per task.
    found = F.arrow_udf(predict, "lang string, score double").asNondeterministic()("text")
    return (
        docs.withColumn("lang_pred", found)
        .withColumn("score", F.col("lang_pred.score"))
        .withColumn("lang_pred", F.col("lang_pred.lang"))
        .withColumn("ambiguous", (F.col("lang_pred") != UNKNOWN) & (F.col("score") < AMBIGUOUS))
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
