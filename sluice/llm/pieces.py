"""Segment text into the pieces of a SentencePiece vocabulary, and join them again.

The vocabulary was made by merging neighbours, best score first, and a text's pieces are
those that this order leaves. They are found without merging. An Aho-Corasick automaton
over all pieces reports, at every position of a text, the pieces that end there, longest
first. In one pass each position keeps the piece that ends the text up to there: the
first one whose neighbour, the piece kept where it starts, merging would leave apart from
it. Of all segmentations exactly one has only such neighbours.

Characters that no piece covers fall back to byte pieces, which makes decoding exact for
every text. ``ahocorasick`` and ``sentencepiece`` are needed where a model is loaded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from sluice.llm.tables import read_table

#: Segmented words that a Python process remembers in each of two generations, and the longest word remembered.
REMEMBERED, LONGEST = 200_000, 32
#: Pairs of pieces remembered.
PAIRS = 1 << 17
#: Characters encoded before their rows are passed on.
SLICE = 1 << 20
_MARKS = ",."
#: Stands for the piece before a text, and for one after a character that no piece covers.
_NONE = -1
_WORD_END = re.compile("(?<=[^ ])(?= )")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class PieceModel:
    """Pieces of a SentencePiece model file in the order in which merging makes them, with encoder and decoder."""

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.byte_ids, self.raw = [0] * 256, [b""] * m.vocab_size()
        texts = {}
        for i in range(m.vocab_size()):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self.byte_ids[value], self.raw[i] = i, bytes([value])
            elif not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i)):
                text = piece.replace("▁", " ")
                self.raw[i], texts[text] = text.encode(), i
        # When each piece is made: single characters are there from the start.
        self.made = {t: -1 if len(t) == 1 else -m.get_score(i) for t, i in texts.items()}
        #: Per piece what its last characters, and its first ones, are part of in turn until the piece is whole.
        self.ends = {t: (t,) for t in texts if len(t) == 1}
        self.begins = dict(self.ends)
        for text in sorted(texts, key=self.made.__getitem__):
            for cut in range(1, len(text)):
                a, b = text[:cut], text[cut:]
                if a in self.ends and b in self.ends and self._apart(a, b) >= self.made[text]:
                    self.ends[text], self.begins[text] = (*self.ends[b], text), (*self.begins[a], text)
                    break
        self.automaton = ahocorasick.Automaton()
        self.size = [0] * m.vocab_size()
        for text in self.ends:
            self.size[texts[text]] = len(text)
            self.automaton.add_word(text, texts[text])
        self.automaton.make_automaton()
        names = {i: t for t, i in texts.items()}
        # Text can be cut between a word and the blanks after it if no piece holds both.
        self.cuts = not any(a != " " and b == " " for t in texts for a, b in zip(t, t[1:], strict=False))
        # A comma or full stop after a letter stands alone if no piece holds the two.
        self.splits_marks = not any(a.isalpha() and b in _MARKS for t in texts for a, b in zip(t, t[1:], strict=False))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        #: Whether merging leaves two neighbours apart, for the pairs met last.
        self.stands = lru_cache(PAIRS)(lambda a, b: self._apart(names[a], names[b]) == inf)

    def _apart(self, a: str, b: str) -> float:
        """When merging would join two neighbouring pieces, or parts of them, across their border.

        The parts at the border grow in the order of merging. What they form together is
        made if its turn comes before either grows; of equal turns the leftmost comes first.
        """
        made, x, y = self.made, self.ends[a], self.begins[b]
        i = j = 0
        while True:
            joint = made.get(x[i] + y[j], inf)
            next_x = made[x[i + 1]] if i + 1 < len(x) else inf
            next_y = made[y[j + 1]] if j + 1 < len(y) else inf
            if joint < next_x and joint <= next_y or next_x == next_y == inf:
                return joint
            if next_x <= next_y:
                i += 1
            else:
                j += 1

    def _segment(self, text: str) -> bytes:
        stands, size = self.stands, self.size
        kept = [_NONE] * (len(text) + 1)  # per position the piece that ends there
        for end, piece in self.automaton.iter(text):
            end += 1
            if kept[end] == _NONE:
                before = kept[end - size[piece]]
                if before == _NONE or stands(before, piece):
                    kept[end] = piece
        found, at = [], len(text)
        while at:
            piece = kept[at]
            if piece == _NONE:
                found += [self.byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "replace"))]
                at -= 1
            else:
                found.append(piece)
                at -= size[piece]
        found.reverse()
        return array("i", found).tobytes()

    def _word(self, word: str) -> bytes:
        """A word's ids, remembered for the next time."""
        ids = self.older.get(word)
        if ids is None:
            if self.splits_marks and word[-1] in _MARKS and word[-2:-1].isalpha():
                ids = (self.known.get(word[:-1]) or self._word(word[:-1])) + self._segment(word[-1])
            else:
                ids = self._segment(word)
        if len(word) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; none for a null or empty text. A blank is put before the first word."""
        if not text:
            return np.zeros(0, "<i4")
        text = " " + text
        if not self.cuts:
            words = [text]
        elif "  " in text:
            words = _WORD_END.split(text)
        else:
            words = [" " + w for w in text[1:].split(" ")]
        return np.frombuffer(b"".join([self.known.get(w) or self._word(w) for w in words]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of piece ids."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_loaded: dict[str, PieceModel] = {}


def _model(model_file: str) -> PieceModel:
    """The model of a file, built once per Python process."""
    if model_file not in _loaded:
        _loaded[model_file] = PieceModel(model_file)
    return _loaded[model_file]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of rows whose texts have about ``SLICE`` bytes together."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype("int64"))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE)))
        yield at, to
        at = to


def with_piece_ids(docs: DataFrame, model_file: str, column: str = "piece_ids", restored: str | None = None) -> DataFrame:
    """Add each whole text's piece ids as an array; null and empty texts get an empty one.

    With ``restored`` a column of that name tells whether the ids decode to exactly the
    text. Columns of these names are replaced; all others pass through. Rows are passed on
    in slices, so memory doesn't grow with the number of rows.
    """
    added = [StructField(column, ArrayType(IntegerType()), True)] + ([StructField(restored, BooleanType(), True)] if restored else [])
    kept = [i for i, c in enumerate(docs.columns) if c.lower() not in {f.name.lower() for f in added}]
    text_at = docs.columns.index("text")
    names = [docs.columns[i] for i in kept] + [f.name for f in added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in batches:
            for a, b in _slices(batch.column(text_at)):
                part = batch.slice(a, b - a)
                texts = part.column(text_at).to_pylist()
                ids = [model.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype("int32")
                columns = [part.column(i) for i in kept] + [pa.ListArray.from_arrays(ends, np.concatenate(ids).astype("int32"))]
                if restored:
                    columns.append(pa.array([model.decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)]))
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(encode, StructType([docs.schema.fields[i] for i in kept] + added))


def with_decoded_text(encoded: DataFrame, model_file: str, ids: str = "piece_ids", column: str = "text") -> DataFrame:
    """Add the text that an array of piece ids stands for; a null array gives null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        model = _model(model_file)
        return pd.Series([None if r is None else model.decode(np.asarray(r)) for r in rows], dtype=object)

    return encoded.withColumn(column, decode(F.col(ids)))


def piece_model_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file in a folder of public tokenizers; by default TOKENIZER_DIR names it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    model_file = piece_model_file(tokenizer_dir)
    docs = with_piece_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file, restored="restored")
    return docs.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "restored")
