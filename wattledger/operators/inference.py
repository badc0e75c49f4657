"""Running an extraction model once per document, with per-row errors and timing.

The model is pluggable: ``extractor_factory`` is called once per partition on the executor
(one client per partition) and returns an object with ``extract(content, request) -> str``
giving the reply text. A failure marks that document's row only. Documents are spread with
``repartition(parallelism)`` and sent through Arrow batches (``mapInArrow``).

The default extractor needs no model: it reads the text layer of a PDF (the strings shown
by text operators), for documents whose text is embedded. Images have no text layer and
get an error row.
"""

from __future__ import annotations

import re
import sys
import time
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Objects of a PDF file by number, the strings that a text operator shows, and escapes within them.
_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b(.*?)endobj", re.S)
_STREAM = re.compile(rb"^(.*?)stream\r?\n(.*)endstream", re.S)
_STRING = rb"\((?:[^()\\]|\\.)*\)"
_SHOWN = re.compile(rb"(" + _STRING + rb")\s*(?:Tj|'|\")|\[((?:[^\]\\(]|" + _STRING + rb")*)\]\s*TJ", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r?\n|.)", re.S)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r\n": b""}


def _unescape(match: re.Match) -> bytes:
    code = match[1]
    return bytes([int(code, 8) & 255]) if code.isdigit() else _ESCAPED.get(code, code)


def _page_contents(objects: dict[int, bytes], number: int, seen: set[int]) -> Iterator[int]:
    """Numbers of the content streams of all pages below object ``number``, in page order."""
    body = objects.get(number, b"")
    if number in seen:
        return
    seen.add(number)
    kids = re.search(rb"/Kids\s*\[(.*?)\]", body, re.S)
    if kids:
        for kid in re.findall(rb"(\d+)\s+\d+\s+R", kids[1]):
            yield from _page_contents(objects, int(kid), seen)
    elif contents := re.search(rb"/Contents\s*(\[.*?\]|\d+\s+\d+\s+R)", body, re.S):
        yield from map(int, re.findall(rb"(\d+)\s+\d+\s+R", contents[1]))


def pdf_text(content: bytes) -> str:
    """The text layer of a PDF: one line per text operator, page by page.

    Content streams may be Flate-compressed; strings are in WinAnsi encoding. Pages without text add nothing.
    """
    objects = {int(number): body for number, body in _OBJECT.findall(content)}
    roots = [int(n) for n in re.findall(rb"/Pages\s+(\d+)\s+\d+\s+R", content)]
    lines = []
    for number in [n for root in roots for n in _page_contents(objects, root, set())]:
        stream = _STREAM.search(objects.get(number, b""))
        if not stream:
            continue
        data = stream[2]
        if b"/FlateDecode" in stream[1]:
            data = zlib.decompressobj().decompress(data)
        for single, several in _SHOWN.findall(data):
            shown = b"".join(_ESCAPE.sub(_unescape, s[1:-1]) for s in re.findall(_STRING, single or several, re.S))
            lines.append(shown.decode("cp1252", errors="replace"))
    return "\n".join(lines)


class PdfTextLayerExtractor:
    """Returns the text layer of PDFs; anything without one is an error."""

    model_id = "pdf-text-layer"

    def extract(self, content: bytes, request: dict) -> str:
        if request.get("format") != "pdf":
            raise ValueError("no text layer in an image")
        text = pdf_text(content or b"")
        if not text.strip():
            raise ValueError("no text layer found")
        return text


EXTRACTED_SCHEMA = "path string, reply_text string, duration_ms int, error string, model_used string"
_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("reply_text", pa.string()), ("duration_ms", pa.int32()),
     ("error", pa.string()), ("model_used", pa.string())]
)


def batch_extract(
    requests: DataFrame, extractor_factory: Callable[[], object] = PdfTextLayerExtractor, parallelism: int | None = None
) -> DataFrame:
    """One extraction per request row (needs ``path``, ``format``, request parameters and ``content``)."""
    cols = ["path", "block_type", "format", "prompt_version", "temperature", "max_tokens", "content"]
    df = requests.select(*cols)
    if parallelism:
        df = df.repartition(parallelism)

    def run(batches):
        extractor = extractor_factory()
        model = getattr(extractor, "model_id", type(extractor).__name__)
        for batch in batches:
            out = {"path": [], "reply_text": [], "duration_ms": [], "error": [], "model_used": []}
            # One document at a time: a batch holds up to the session's maxBytesPerBatch of them.
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                started = time.perf_counter()
                text, error = None, None
                try:
                    request = {k: row[k] for k in cols if k != "content"}
                    text = extractor.extract(row["content"], request)
                except Exception as exc:  # the failure belongs to this document only
                    error = f"{type(exc).__name__}: {exc}"
                out["path"].append(row["path"])
                out["reply_text"].append(text)
                out["duration_ms"].append(int((time.perf_counter() - started) * 1000))
                out["error"].append(error)
                out["model_used"].append(model)
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)

    # Ship this module's code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return df.mapInArrow(run, EXTRACTED_SCHEMA)
