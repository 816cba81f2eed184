"""Token counts of whole texts under a SentencePiece model.

Only lengths leave the workers.  A text is cut at single spaces between two
other characters: no piece of the vocabulary crosses such a space, and the
model puts the same mark before a text's first word as for a space, so the
parts' counts add up to the whole text's.  Parts recur, so their counts are
kept and only new parts are encoded, about a megabyte at a time.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
CUT = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")
BATCH_BYTES, KEPT_PARTS = 1 << 20, 1 << 18


def safe_to_cut(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece holds a space after another character and a text
    starts as if after a space."""
    inner = any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size()))
    return not inner and model.encode("a a", out_type=str) == 2 * model.encode("a", out_type=str)


def _parts(text: str) -> list[str]:
    if "  " in text or MARK in text or text[:1] == " " or text[-1:] == " ":
        return CUT.split(text)
    return text.split(" ") if text else []


def _by_bytes(texts: list[str]):
    """Consecutive groups of texts of about BATCH_BYTES together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BATCH_BYTES:
            yield group
            group, size = [], 0
    yield group


def _counter(proto: bytes):
    def run(batches):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        parts_of = _parts if safe_to_cut(model) else lambda text: [text]
        known: dict[str, int] = {}
        for batch in batches:
            lengths = []
            for group in _by_bytes([t or "" for t in batch.column("text").to_pylist()]):
                parts = [parts_of(text) for text in group]
                if len(known) > KEPT_PARTS:
                    known.clear()
                new = list({p for own in parts for p in own if p not in known})
                known.update(zip(new, map(len, model.encode(new, num_threads=1))))
                lengths += [sum(map(known.__getitem__, own)) for own in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(lengths, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    The tokens are those the library gives for the whole text, without begin
    or end tokens and without truncation; a null text counts as empty, which
    has none.  Repeated rows are counted each.  The model file is read once,
    where this is called, and travels with the tasks.
    """
    with open(model_file, "rb") as f:
        proto = f.read()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(_counter(proto), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
