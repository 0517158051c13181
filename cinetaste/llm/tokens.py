"""Token ids of whole texts with a public tokenizer file, each distinct word encoded once.

Spark splits texts into words; tasks look each word's ids up and put them together by position.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ids inside a task: little-endian unsigned 32-bit numbers.
IDS = np.dtype("<u4")
#: A word begins at a space before a visible character. BPE never merges across that place, so
#: words can be encoded alone. Special tokens open with "<", and blanks before them stay with them.
WORD_START = r"(?U)(?= [^\s<])"


def words(text: Column) -> Column:
    """The words of a text with the space before each; joined, they are the text. Null counts as empty."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), WORD_START)


def load(path: str):
    """A tokenizer without truncation and padding."""
    # Spark runs one task per core; threads inside a task would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from words to their ids as bytes."""
    tokenizer = load(path)
    return lambda new: [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)]


class Known:
    """Words met so far with their ids, in Arrow arrays: about 40 bytes a word, ``limit`` words at most."""

    def __init__(self, limit: int = 1_500_000):
        self.limit = limit
        self.words = pa.array([], pa.string())
        self.size, self.pool = np.zeros(0, np.int32), np.zeros(0, IDS)
        self.start = np.zeros(0, np.int64)

    def look_up(self, words: pa.StringArray, ids_of: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, ...]:
        """Start and number of each word's ids in a pool, and the pool. ``ids_of`` gives those of new words."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        parts = ids_of(new.to_pylist())
        fresh = np.fromiter(map(len, parts), np.int32, len(parts)) // IDS.itemsize
        size, pool = np.concatenate([self.size, fresh]), np.concatenate([self.pool, np.frombuffer(b"".join(parts), IDS)])
        start = np.concatenate([self.start, len(self.pool) + np.cumsum(fresh, dtype=np.int64) - fresh])
        place = at.fill_null(-1).to_numpy()
        place = np.where(place < 0, len(self.words) + np.cumsum(place < 0) - 1, place)
        if len(self.words) + len(new) <= self.limit:
            self.words, self.size, self.start, self.pool = pa.concat_arrays([self.words, new]), size, start, pool
        return start[place], size[place], pool


@lru_cache(maxsize=1)
def remembered(path: str) -> tuple[Callable[[list[str]], list[bytes]], Known]:
    """The encoder and the words met so far, kept for all tasks that a worker runs."""
    return encoder(path), Known()


def forget() -> None:
    """Let go of tokenizer and words that earlier tasks left in a worker which now does other work."""
    remembered.cache_clear()
    pa.default_memory_pool().release_unused()


def joined_ids(column: pa.ListArray, ids_of: Callable[[list[str]], list[bytes]], known: Known,
               slice_words: int = 700_000) -> Iterator[np.ndarray]:
    """The ids of every row of ``column``, a list of words per row.

    ``ids_of`` is asked once for each word of a slice that ``known`` lacks.
    """
    ends = column.offsets.to_numpy()
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_words, "right")) - 1)
        coded = column.values.slice(ends[first], ends[last] - ends[first]).dictionary_encode()
        start, size, pool = known.look_up(coded.dictionary, ids_of)
        order = coded.indices.to_numpy()
        each = size[order]
        after = np.concatenate([[0], np.cumsum(each)])
        ids = pool[np.repeat(start[order] - after[:-1], each) + np.arange(after[-1])]
        cut = after[ends[first:last + 1] - ends[first]]
        yield from (ids[a:b] for a, b in zip(cut, cut[1:]))
        first = last
