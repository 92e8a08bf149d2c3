"""Token counts of the sections of a document.

A whole document is encoded once.  The character span of every token is then
joined to the spans of the sections, so that counts add up to the tokens of
the document.  A token that reaches over a border is allocated by a rule:

* ``first``: to the section its first byte lies in;
* ``most``: to the section that holds most of its bytes, the earlier of two;
* ``split``: to each section by its share of the bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How the byte-level vocabulary's tokenizer cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most", "split")


@lru_cache(maxsize=2)
def byte_encoder(rank_file: str, pattern: str = PATTERN):
    """A byte-level encoder and the byte length of each of its tokens."""
    import tiktoken
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), lengths


def allocate(token_ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; ``borders`` are the ends of the sections, in bytes."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(borders, starts, side="right")
    last = np.searchsorted(borders, token_ends - 1, side="right")
    counts = np.bincount(first[first == last], minlength=len(borders)).astype(np.float64)
    for i in np.flatnonzero(first != last):
        sections = np.arange(first[i], last[i] + 1)
        share = (np.minimum(borders[sections], token_ends[i])
                 - np.maximum(np.concatenate([[0], borders])[sections], starts[i]))
        if rule == "split":
            counts[sections] += share / share.sum()
        else:
            counts[sections[0 if rule == "first" else int(np.argmax(share))]] += 1
    return counts


def section_token_counts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                         rule: str = "most") -> DataFrame:
    """Tokens of every line of every document, ``rule`` deciding at borders.

    Returns ``id_col, section, start, length`` (in characters; a section is a
    line with its line feed) and ``n_tokens``.  The counts of a document add
    up to its number of tokens.  A NULL or empty text has no sections.  Rows
    aren't combined, and other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = byte_encoder(rank_file)
        for batch in batches:
            rows, sections, starts, sizes, counts = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                if not (text := text.as_py()):
                    continue
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                borders = np.flatnonzero(data == 10) + 1
                if not len(borders) or borders[-1] < len(data):
                    borders = np.append(borders, len(data))
                ends = np.cumsum(lengths[encoder.encode_to_numpy(text, disallowed_special=())])
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)[borders - 1]])
                rows.append(np.full(len(borders), row))
                sections.append(np.arange(len(borders)))
                starts.append(characters[:-1])
                sizes.append(np.diff(characters))
                counts.append(allocate(ends, borders, rule))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows)))]
                    + [pa.array(np.concatenate(x)) for x in (sections, starts, sizes, counts)],
                    names=[id_col, "section", "start", "length", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, section long, start long, length long, n_tokens double")
