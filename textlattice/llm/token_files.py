"""Token-id files compressed by Re-Pair grammars.

Documents are written in id order as blocks of token ids.  In each block,
frequent pairs of neighbouring ids are replaced by new symbols, again and
again; the block stores the rules and the number of ids every symbol expands
to, so any stretch of a document is decoded without expanding the rest.
Blocks are rows of Parquet files: writing them is atomic, and they can lie in
any store that Spark reads.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .pieces import slices

BLOCK_IDS = 1 << 21
ROUNDS = 6
LEAST_USES = 16
_SYMBOLS = 1 << 16
_SIGNS = ".,!?;:#*$%&|()"
# Word runs kept with their ids by each Python worker.
TABLE_SIZE = 1_000_000
_TEXT_SLICE = 4 << 20
_TOGETHER = 200
_PAIR_SLOTS_LOG = 20


class WordEncoder:
    """Encodes texts with a ``tokenizers`` model that drops white space.

    Such a model treats every run between blanks by itself, so each distinct
    run is encoded once and its ids are joined back by position.
    """

    def __init__(self, tokenizer_file: str, table_size: int = TABLE_SIZE):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_file(tokenizer_file)
        self.size = self.model.get_vocab_size(with_added_tokens=True)
        if self.size >= _SYMBOLS:
            raise ValueError(f"the vocabulary must have fewer than {_SYMBOLS} ids")
        # Ids that end a word, for models whose vocabulary marks them.
        suffix = getattr(self.model.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.size, dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in self.model.get_vocab().items() if token.endswith(suffix)]] = True
        self.table_size = table_size
        self._forget()

    def _forget(self) -> None:
        # The number of each known run, and where its ids lie.
        self.table: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the runs, each encoded by itself, and how many each has."""
        found = [e.ids for e in self.model.encode_batch_fast(runs, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint16), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_words(self, runs: list[str], parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The same for runs of known ``parts`` (a word, or a word and signs), many encoded as one text.

        The ids of a part reach up to one that ends a word.  A group in which
        the tokenizer finds other parts is encoded run by run.
        """
        starts = range(0, len(runs), _TOGETHER)
        texts = [" ".join(runs[i:i + _TOGETHER]) for i in starts]
        found = []
        for i, encoded in zip(starts, self.model.encode_batch_fast(texts, add_special_tokens=False)):
            ids, last = np.array(encoded.ids, dtype=np.uint16), np.cumsum(parts[i:i + _TOGETHER])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            found.append((ids, np.diff(ends[last - 1], prepend=0)) if len(ends) == last[-1]
                         else self._encode_runs(runs[i:i + _TOGETHER]))
        return found

    def _add(self, runs: pa.Array) -> None:
        """Add new runs to the table."""
        words = pc.ascii_rtrim(runs, _SIGNS)
        signs = pc.not_equal(pc.binary_length(words), pc.binary_length(runs)).to_numpy(zero_copy_only=False)
        plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & self.ends_word.any()
        together, alone = np.flatnonzero(plain), np.flatnonzero(~plain)
        ids, sizes = zip(*self._encode_words(runs.take(pa.array(together)).to_pylist(), 1 + signs[together]),
                         self._encode_runs(runs.take(pa.array(alone)).to_pylist()))
        order, sizes = np.concatenate([together, alone]), np.concatenate(sizes)
        at = np.empty((2, len(runs)), dtype=np.int64)
        at[:, order] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        self.table.update(zip(runs.to_pylist(), range(len(self.table), len(self.table) + len(runs))))
        self.ids = np.concatenate([self.ids, *ids])
        self.starts, self.sizes = np.concatenate([self.starts, at[0]]), np.concatenate([self.sizes, at[1]])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """All ids of each text, as 16-bit numbers."""
        # The model lowers letters itself; done first, it leaves fewer distinct runs.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        runs = pc.ascii_split_whitespace(lowered)
        coded = runs.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.table) + len(distinct) > self.table_size:
            self._forget()
        new = np.fromiter((run not in self.table for run in distinct), bool, len(distinct))
        if new.any():
            self._add(coded.dictionary.filter(pa.array(new)))
        number = np.fromiter(map(self.table.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        # From the ids of known runs to those of the texts, by position.
        starts, sizes = self.starts[number], self.sizes[number]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
        last = np.cumsum(runs.value_lengths().to_numpy())
        return np.split(ids, np.concatenate([[0], ends])[last[:-1]])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker."""
    return WordEncoder(tokenizer_file)


def compress(ids: np.ndarray, counts: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: ``(symbols, symbols per document, rules)``.

    Each round counts all neighbouring pairs inside documents, gives the most
    frequent ones a symbol and replaces them from left to right.  Symbols
    count up from ``vocabulary``; ``rules`` has the pair of each.
    """
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    last = np.zeros(len(symbols), dtype=bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    free, slots = _SYMBOLS - vocabulary, 1 << _PAIR_SLOTS_LOG
    for round_ in range(ROUNDS):
        if len(symbols) < 2 or free <= 0:
            break
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        # Pairs are counted by hash; one of each slot can be replaced.  Those
        # across two documents go to a slot of their own that isn't.
        slot = ((pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _PAIR_SLOTS_LOG)).astype(np.intp)
        slot[last[:-1]] = slots
        uses = np.bincount(slot, minlength=slots + 1)[:slots]
        often = np.flatnonzero(uses >= LEAST_USES)
        # Later rounds find pairs of pairs; each gets its share of symbols.
        often = often[np.argsort(-uses[often], kind="stable")[:max(1, free // (ROUNDS - round_))]]
        if not len(often):
            break
        owner = np.zeros(slots + 1, dtype=np.uint32)
        owner[slot] = pairs
        number = np.full(slots + 1, -1, dtype=np.int32)
        number[often] = np.arange(len(often))
        chosen = owner[often]
        where = np.flatnonzero(number[slot] >= 0)
        where = where[owner[slot[where]] == pairs[where]]
        # Of overlapping pairs, every other one is replaced.
        at = np.arange(len(where))
        start = np.maximum.accumulate(np.where(np.diff(where, prepend=-2) > 1, at, 0))
        where = where[(at - start) % 2 == 0]
        symbols[where] = vocabulary + sum(map(len, rules)) + number[slot[where]]
        last[where] |= last[where + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[where + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1))
        free -= len(chosen)
    sizes = np.zeros(len(counts), dtype=np.int64)
    ends = np.flatnonzero(last) + 1
    sizes[counts > 0] = np.diff(ends, prepend=0)
    return symbols.astype(np.uint16), sizes, np.concatenate(rules).astype(np.uint16)


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids every symbol stands for."""
    lengths = np.ones(vocabulary + len(rules), dtype=np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[vocabulary + i] = lengths[a] + lengths[b]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    lengths = expansion_lengths(rules, vocabulary)
    starts = np.cumsum(lengths) - lengths
    flat = np.empty(int(lengths.sum()), dtype=np.uint16)
    flat[:vocabulary] = np.arange(vocabulary)
    for i, (a, b) in enumerate(rules.tolist(), start=vocabulary):
        middle = starts[i] + lengths[a]
        flat[starts[i]:middle] = flat[starts[a]:starts[a] + lengths[a]]
        flat[middle:starts[i] + lengths[i]] = flat[starts[b]:starts[b] + lengths[b]]
    sizes = lengths[symbols]
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[symbols] - ends + sizes, sizes)]


def expand_slice(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, vocabulary: int,
                 start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of what ``symbols`` stand for."""
    ends = np.cumsum(lengths[symbols])
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, vocabulary)[start - before:stop - before]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the ids to ``path`` in id order.

    Whole texts are encoded, ``end_id`` is appended to each; a NULL text is
    empty.  A NULL id sorts first, rows with equal ids by a hash of the text.
    Other columns are not written.  ``path`` must be new.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        rows, parts, size, before = [], [], 0, 0
        end = np.array([end_id], dtype=np.uint16)

        def packed() -> pa.RecordBatch:
            counts = np.array([len(p) for p in parts], dtype=np.int64)
            symbols, sizes, rules = compress(np.concatenate(parts), counts, encoder.size)
            lengths = expansion_lengths(rules, encoder.size)[encoder.size:]
            return pa.RecordBatch.from_pydict({
                "shard": [shard], "before": [before], "n_ids": [size], "vocabulary": [encoder.size], "ids": [rows],
                "counts": [counts], "sizes": [sizes], "rules": [rules.tobytes()],
                "lengths": [lengths.astype(np.uint32).tobytes()], "symbols": [symbols.tobytes()]}, schema=schema)

        for batch in batches:
            texts = batch.column(1).fill_null("")
            for a, b in slices(pc.binary_length(texts).to_pylist(), _TEXT_SLICE):
                for row, ids in zip(batch.column(0).slice(a, b - a).to_pylist(),
                                    encoder.encode(texts.slice(a, b - a))):
                    parts.append(np.concatenate([ids, end]))
                    rows.append(row)
                    size += len(parts[-1])
                    if size >= BLOCK_IDS:
                        yield packed()
                        rows, parts, size, before = [], [], 0, before + size
        if rows:
            yield packed()

    id_type = docs.schema[id_col].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([
        ("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("vocabulary", pa.int32()),
        ("ids", pa.list_(to_arrow_type(id_type))), ("counts", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
        ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    ordered.select("id", "text").mapInArrow(
        run, "shard int, before long, n_ids long, vocabulary int, "
             f"ids array<{id_type.simpleString()}>, counts array<long>, sizes array<long>, "
             "rules binary, lengths binary, symbols binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of ``path``: ``id_col, start, n_tokens, token_ids``.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds
    unsigned little-endian 32-bit numbers.
    """
    files = spark.read.parquet(path)
    # A shard is what one task wrote, so there are as many as it had tasks.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("total")).select(
        "shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                vocabulary, counts = get("vocabulary").as_py(), get("counts").values.to_numpy()
                rules = np.frombuffer(get("rules").as_py(), dtype=np.uint16).reshape(-1, 2)
                symbols = np.frombuffer(get("symbols").as_py(), dtype=np.uint16)
                ids = expand(symbols, rules, vocabulary).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(counts)])
                data = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [get("ids").values, pa.array(ends[:-1] + get("start").as_py()), pa.array(counts), data],
                    names=[id_col, "start", "n_tokens", "token_ids"])

    kind = files.schema["ids"].dataType.elementType.simpleString()
    return files.join(F.broadcast(shards), "shard").select(
        "vocabulary", (F.col("shard_start") + F.col("before")).alias("start"), "ids", "counts", "rules", "symbols"
    ).mapInArrow(run, f"`{id_col}` {kind}, start long, n_tokens long, token_ids binary")
