"""Token-id files: documents as flat arrays of unsigned integers with an offset index.

A dataset is a folder of part pairs. ``<part>.ids`` holds the ids of its
documents back to back as little-endian unsigned integers (16 bits if the
vocabulary allows, else 32). ``<part>.idx`` holds one more 64-bit integer than
the part has documents: where each document starts in the part, then the part's
length in ids. ``<part>.docs`` lists the document ids as an Arrow stream. Parts hold ascending ranges of document ids, and the start of a part in
the whole dataset is the prefix sum of the parts before it, so a trainer can map
the files into memory and jump to any token.

Every task writes its part under a name of its own and returns that name. Only
returned parts belong to the dataset, so a task that is lost and repeated
leaves no double.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table
from sluice.workspace import new_workspace

#: Word encodings remembered by a Python process before it starts afresh.
REMEMBERED = 1_500_000
#: A single blank between two other characters; byte-level tokenizers never join what lies before it to what follows.
_BLANK = re.compile(r"(?<=\S) (?=\S)")


def _bare(word: str) -> str:
    """The word without a comma or full stop after its last letter, which the tokenizer splits off too."""
    return word[:-1] if word[-1:] in (",", ".") and word[-2:-1].isalpha() else word


_encoders: dict[tuple[str, str], WordEncoder] = {}


def _encoder(tokenizer_file: str, kind: str) -> WordEncoder:
    """The encoder of a file, kept by a Python process from task to task."""
    if (tokenizer_file, kind) not in _encoders:
        _encoders[tokenizer_file, kind] = WordEncoder(tokenizer_file, kind)
    return _encoders[tokenizer_file, kind]


class WordEncoder:
    """Encode texts with a byte-level tokenizer, asking it for each distinct word once.

    The tokenizer splits a text before every blank that precedes a word, so a
    text's ids are those of its blank-led words in turn. Texts with runs of
    blanks are cut only where a single blank stands between two words.
    """

    def __init__(self, tokenizer_file: str, kind: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = np.dtype(kind)
        self.known: dict[str, bytes] = {}
        self._learn({",", "."})
        self.marks = {m: self.known[m] for m in ",."}

    def _learn(self, words: set[str]) -> None:
        found = self.tokenizer.encode_batch_fast(list(words), add_special_tokens=False)
        for word, e in zip(words, found, strict=True):
            self.known[word] = np.asarray(e.ids, self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed integers."""
        if not text:
            return b""
        first, *rest = _BLANK.split(text) if "  " in text else text.split(" ")
        words = [first, *[" " + w for w in rest]]
        new = set(words).difference(self.known)
        if len(self.known) + 2 * len(new) > REMEMBERED:
            self.known.clear()
            new = set(words)
        if new:
            self._learn({_bare(w) for w in new}.difference(self.known))
            for w in new.difference(self.known):
                self.known[w] = self.known[w[:-1]] + self.marks[w[-1]]
        return b"".join(map(self.known.__getitem__, words))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's URI or plain path."""
    return fs.FileSystem.from_uri(uri if urlparse(uri).scheme else f"file://{uri}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int = 0) -> DataFrame:
    """Write every document's ids in ascending ``doc_id`` order and return the parts.

    A null text counts as empty; each document ends with ``end_id``. Null ids come
    first, repeated ids keep all their rows. The result has one row per part:
    ``part``, ``name``, ``n_docs``, ``n_ids`` and ``base``, the ids before it.
    """
    from tokenizers import Tokenizer

    kind = "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file, kind), np.asarray([end_id], kind).tobytes()
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, starts, at, ids_out, part = uuid.uuid4().hex, [0], 0, None, -1
        doc_ids: list[pa.Array] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if ids_out is None:
                ids_out, part = store.open_output_stream(f"{path}/{name}.ids"), batch.column("part")[0].as_py()
            doc_ids.append(batch.column("doc_id"))
            for text in batch.column("text"):
                packed = encoder.encode(text.as_py() or "") + end
                ids_out.write(packed)
                at += len(packed) // encoder.kind.itemsize
                starts.append(at)
        if ids_out is None:
            return
        ids_out.close()
        with store.open_output_stream(f"{path}/{name}.idx") as out:
            out.write(np.asarray(starts, "<i8").tobytes())
        with store.open_output_stream(f"{path}/{name}.docs") as out:
            column = pa.chunked_array(doc_ids).combine_chunks()
            table = pa.table({"doc_id": column})
            with pa.ipc.new_stream(out, table.schema) as writer:
                writer.write_table(table)
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_docs": len(starts) - 1, "n_ids": at}], schema=_PART)

    written = (
        docs.select("doc_id", "text")
        .repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(write, "part int, name string, n_docs long, n_ids long")
        .toPandas()
        .sort_values("part")
    )
    written["base"] = written["n_ids"].cumsum() - written["n_ids"]
    written["kind"] = kind
    rows = [tuple(x.item() if isinstance(x, np.generic) else x for x in r) for r in written.itertuples(index=False)]
    return spark.createDataFrame(rows, "part int, name string, n_docs long, n_ids long, base long, kind string")


_PART = pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])


def map_ids(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A part's ids: mapped into memory where files are local, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Read a dataset back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document.

    The checksum covers the document's ids as little-endian 32-bit integers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        for frame in frames:
            for p in frame.itertuples():
                ids = map_ids(store, f"{path}/{p.name}.ids", p.kind)
                with store.open_input_file(f"{path}/{p.name}.idx") as f:
                    starts = np.frombuffer(f.read(), "<i8")
                with store.open_input_file(f"{path}/{p.name}.docs") as f:
                    doc_ids = pa.ipc.open_stream(f).read_all().column("doc_id").to_pandas(integer_object_nulls=True)
                crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pd.DataFrame(
                    {"doc_id": doc_ids, "start": starts[:-1] + p.base, "n_tokens": np.diff(starts), "ids_crc32": np.asarray(crcs, "int64")}
                )

    count = max(1, parts.count())
    return parts.repartition(count).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list what the files hold.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default TOKENIZER_DIR names it.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_workspace(spark, "token-files")
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file), folder)
