"""Encode and decode whole texts with a byte-level BPE vocabulary file.

The driver compiles the vocabulary file into a ``TokenAutomaton`` and broadcasts it (its size follows the
vocabulary, not the data).  Encoding is a narrow map over the texts.  Ids are stored as little-endian
unsigned 32-bit integers in one binary value, the form that training shards use.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.llm.automaton import TokenAutomaton

CACHED_PIECES = 400_000

#: Characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Pieces between white space, which the vocabulary's own split pattern never crosses.
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: The split pattern of the vocabulary: contractions, letters, numbers, other marks, white space.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


class TextEncoder:
    """Texts to ids and back, with the ids of recent pieces kept."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton
        self.labels = [automaton.labels.get(i, b"") for i in range(max(automaton.labels) + 1)]
        self.pieces: dict[str, bytes] = {}
        marks = sorted(automaton.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the strings of special tokens become those tokens."""
        cut = [self._cut(text) for text in texts]
        missing = {piece for pieces in cut for piece in pieces}.difference(self.pieces)
        if len(self.pieces) + len(missing) > CACHED_PIECES:
            self.pieces.clear()
            missing = {piece for pieces in cut for piece in pieces}
        self._learn([piece for piece in missing if piece not in self.automaton.special])
        for mark, number in self.automaton.special.items():
            self.pieces[mark] = np.uint32(number).tobytes()
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def _cut(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return PIECE.findall(text)
        parts = self.special.split(text)
        return [piece for n, part in enumerate(parts) for piece in ([part] if n % 2 else PIECE.findall(part))]

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        split = [WORD.findall(piece) for piece in pieces]
        words = list({word for found in split for word in found})
        ids = dict(zip(words, self.automaton.encode_words([word.encode() for word in words]), strict=True))
        for piece, found in zip(pieces, split, strict=True):
            self.pieces[piece] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))

    def decode(self, ids: bytes) -> str:
        """The text that the labels spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    docs: DataFrame, vocabulary: str, text: str = "text", id_column: str = "doc_id", decode: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per document: id, ``ids`` (binary), the columns to ``carry``, and ``decoded``, the text spelt by the ids, if asked for.

    Null texts count as empty and have no ids.  Repeated rows give repeated results.
    """
    slim = docs.select(F.col(id_column), F.col(text), *carry)
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(TokenAutomaton.from_file(vocabulary)))
    kept = "".join(f", `{field.name}` {field.dataType.simpleString()}" for field in slim.schema[2:])
    schema = f"`{id_column}` {slim.schema[0].dataType.simpleString()}, ids binary{kept}" + ", decoded string" * decode

    def blocks(batches):
        coder = encoder.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids = coder.encode([value or "" for value in rows.column(1).to_pylist()])
                columns = [rows.column(0), pa.array(ids, pa.binary()), *rows.columns[2:]]
                if decode:
                    columns.append(pa.array([coder.decode(x) for x in ids], pa.string()))
                yield pa.record_batch(columns, [id_column, "ids", *carry, "decoded"][: len(columns)])

    return slim.mapInArrow(blocks, schema)


def token_report(docs: DataFrame, vocabulary: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document: id, number of tokens, and SHA-256 of the ids and of the text decoded from them."""
    return encode_texts(docs, vocabulary, text, id_column, decode=True).select(
        id_column,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
