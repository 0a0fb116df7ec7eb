"""SentencePiece ids of whole texts with the source bytes that each piece covers."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.word_encoding import CACHED_WORDS, by_bytes

# Spaces (or the mark that stands for one) with the visible run after them, or the visible run that starts a text.
CHUNK = re.compile("[ ▁]+[^ ▁]*|[^ ▁]+")

ENCODED_DDL = "ids binary, starts binary, ends binary, decoded string"
ENCODED = pa.struct([("ids", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary()), ("decoded", pa.string())])


class PieceEncoder:
    """Encodes texts and maps every piece back to the text's own bytes.

    The model's compiled character map rewrites the longest prefix it knows at
    each step and tells which source character every normalised character comes from.
    Where the model neither trims nor joins spaces, maps no character and has no piece with a
    space after a visible character, texts are cut before spaces and each distinct cut is encoded once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._joins = any("▁" in p.lstrip("▁") for p in pieces)
        self._size = np.array([1 if model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)], np.int64)
        # Pieces that are one byte of a longer character, or of unknown length.
        self._partial = np.array([model.is_unknown(i) or model.is_byte(i) and int(p[3:-1], 16) > 127
                                  for i, p in enumerate(pieces)])
        self._marks = np.array([p.count("▁") for p in pieces], np.int64)
        self._words: dict[str, bytes] = {}
        self._begin, self._end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))

    def _ids(self, text: str, plain: bool) -> bytes:
        if not plain or self._joins:
            return np.array(self._model.encode(text), "<u4").tobytes()
        if len(self._words) > CACHED_WORDS // 2:
            self._words.clear()
        first, *rest = CHUNK.findall(text) or [""]
        words = [first, *(w[1:] for w in rest)]  # the model itself puts a space before what it encodes
        new = list(set(words).difference(self._words))
        for word, ids in zip(new, self._model.encode(new, num_threads=1)):
            self._words[word] = array("I", ids or ([self._space] if text else [])).tobytes()
        return b"".join(map(self._words.__getitem__, words))

    @property
    def _space(self) -> int:
        return self._model.piece_to_id("▁")

    def _spans(self, text: str, normal: str, offsets: list[int], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end source byte of each piece; the bytes of one character share its span."""
        char_at = np.append(0, np.cumsum([len(c.encode()) for c in text])).astype(np.int64)
        source = char_at[np.minimum(np.append(np.asarray(offsets[: len(normal)], np.int64), len(text)), len(text))]
        char_of = np.repeat(np.arange(len(normal)), [len(c.encode()) for c in normal])
        sizes = self._size[ids]
        unknown = ids == self._model.unk_id()
        if unknown.any():
            sizes[unknown] = [len(p.encode()) for p, u in zip(self._model.encode(text, out_type=str), unknown) if u]
        ends = np.minimum(np.cumsum(sizes), len(char_of))
        begins = np.minimum(ends - sizes, len(char_of) - 1)
        return source[char_of[begins]], source[char_of[np.maximum(ends - 1, 0)] + 1]

    def encode(self, text: str | None) -> tuple[bytes, bytes, bytes, str]:
        """(ids with begin and end id, first bytes, end bytes, decoded text) of a text."""
        text = text or ""
        normal = self._model.normalize(text)
        plain = normal == "▁" + text.replace(" ", "▁")
        ids = self._ids(text, plain)
        codes = np.frombuffer(ids, "<u4")
        if plain and "▁" not in text and not self._partial[codes].any():  # every piece is a run of source characters
            sizes = self._size[codes]
            ends = np.cumsum(sizes - 2 * self._marks[codes]) - 1
            starts = np.append(0, ends[:-1])[: len(ends)]
        elif text:
            starts, ends = self._spans(text, *self._model.normalize(text, with_offsets=True), codes)
        else:
            starts = ends = codes
        framed = self._begin + ids + self._end
        decoded = self._model.decode(np.frombuffer(framed, "<u4").tolist())
        return framed, starts.astype("<u4").tobytes(), ends.astype("<u4").tobytes(), decoded


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, ids, starts, ends, decoded.

    ``ids`` are those of the sentencepiece library with begin and end id. ``starts`` and ``ends`` give
    the UTF-8 bytes of the text that each piece between these two covers. All three are
    little-endian unsigned 32-bit integers. ``decoded`` is the library's text for the ids.
    Null and empty texts have the begin and end id alone.
    """

    @F.arrow_udf(ENCODED_DDL)
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(model)
        for column in columns:
            rows = [own.encode(text) for run in by_bytes(column) for text in run]
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * 4, ENCODED)], fields=list(ENCODED))

    return docs.select(F.col(id_column), encode(F.col(text_column)).alias("e")).select(id_column, "e.*")
