"""SentencePiece ids of whole texts, and back, by distinct chunks.

When no piece of a model reaches across a white-space marker, the pieces of a
text are those of its marked words one after another.  Each distinct marked
word is then segmented once for a worker's table and its ids are joined back
by position; most words of a corpus repeat, so little text is segmented.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

MARKER = "▁"
# A run of white-space markers with what follows it; line feeds stand alone.
_CHUNK = re.compile(f"[ {MARKER}]*[^ {MARKER}\n]+|[ {MARKER}]+|\n")
# Marked words kept with their ids by each Python worker.
TABLE_SIZE = 1_000_000
_TOGETHER = 200


class PieceEncoder:
    """Encodes texts with a SentencePiece model exactly as the library does."""

    def __init__(self, model_file: str, table_size: int = TABLE_SIZE):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunked = self._chunks_are_independent()
        self.table_size = table_size
        self._clear()

    def _chunks_are_independent(self) -> bool:
        """Whether segmenting chunk by chunk gives the ids of the whole text.

        It does if no piece continues past a marker or holds a line feed, and
        the model neither rewrites characters nor drops or merges blanks.
        """
        model = self.model
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        crossing = any("\n" in p or MARKER in p.lstrip(MARKER) for p in pieces)
        probe = "a  ﬁＡ é "
        kept = model.decode(model.encode(probe)) == probe
        self.lead = model.encode("\n")
        return not crossing and kept and len(self.lead) == 2 and model.encode_as_pieces("\n")[0] == MARKER

    def _clear(self) -> None:
        """Start a new table of the 32-bit ids of each chunk."""
        self.table: dict[str, bytes] = {"\n": np.array(self.lead[1:], np.int32).tobytes()}

    def _segment(self, chunks: list[str]) -> None:
        """Add chunks to the table, segmenting many in one call.

        Behind a line feed a chunk is segmented without a marker of its own,
        and no chunk but the line feed has that id, so it parts the ids.
        """
        for start in range(0, len(chunks), _TOGETHER):
            group = chunks[start:start + _TOGETHER]
            ids = np.array(self.model.encode("\n" + "\n".join(group)), dtype=np.int32)
            ends = np.append(np.flatnonzero(ids == self.lead[1]), len(ids)).tolist()
            if len(ends) != len(group) + 1:
                raise ValueError("the model doesn't keep line feeds apart")
            data = ids.tobytes()
            for chunk, before, end in zip(group, ends, ends[1:]):
                self.table[chunk] = data[4 * before + 4:4 * end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin or end ids."""
        if not self.chunked:
            return [np.array(ids, dtype=np.int32) for ids in self.model.encode(texts, num_threads=1)]
        # The library marks the start of a text that isn't empty.
        chunks = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        known = set().union(*chunks)
        new = known - self.table.keys()
        if len(self.table) + len(new) > self.table_size:
            self._clear()
            new = known - self.table.keys()
        if new:
            self._segment(list(new))
        get = self.table.__getitem__
        return [np.frombuffer(b"".join(map(get, row)), dtype=np.int32) for row in chunks]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.model.decode(row.tolist()) for row in ids]


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """One encoder for each model and Python worker."""
    return PieceEncoder(model_file)


def slices(sizes: Iterator[int], limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``limit``."""
    start, total, row = 0, 0, -1
    for row, size in enumerate(sizes):
        total += size or 0
        if total >= limit:
            yield start, row + 1
            start, total = row + 1, 0
    if start <= row:
        yield start, row + 1


def _with(df: DataFrame, *added: tuple[str, DataType]) -> StructType:
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added)])


def _list_array(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def encode_pieces(df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids",
                  decoded_col: str | None = None) -> DataFrame:
    """Add the SentencePiece ids of ``text_col`` as an array column.

    Whole texts are encoded; a NULL or empty text has no ids.  With
    ``decoded_col``, the text that the ids stand for is added too, decoded
    where they are made.  All columns are kept; existing columns with the
    added names are replaced.  ``model_file`` must be readable under the same
    path on every worker.
    """
    added = [(ids_col, ArrayType(IntegerType()))] + ([(decoded_col, StringType())] if decoded_col else [])
    df = df.drop(*(name for name, _ in added))
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            texts = batch.column(at)
            for a, b in slices((len(t.as_py() or "") for t in texts), 4 << 20):
                ids = encoder.encode([t or "" for t in texts.slice(a, b - a).to_pylist()])
                new = [_list_array(ids)] + ([pa.array(encoder.decode(ids), pa.string())] if decoded_col else [])
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, *new],
                                                 names=[*batch.schema.names, *(name for name, _ in added)])

    return df.mapInArrow(run, _with(df, *added))


def decode_pieces(df: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids of ``ids_col`` stand for.

    No ids, or NULL, give an empty text.  An existing column ``text_col`` is
    replaced.
    """
    df = df.drop(text_col)
    at = df.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            for a, b in slices((len(x) if x.is_valid else 0 for x in batch.column(at)), 1 << 20):
                part = batch.slice(a, b - a)
                texts = encoder.decode([x.values.to_numpy() if x.is_valid else np.empty(0, np.int32)
                                        for x in part.column(at)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text_col])

    return df.mapInArrow(run, _with(df, (text_col, StringType())))
