"""Encoding whole texts with a byte-level BPE tokenizer file.

Byte-level BPE never merges across the space in front of a word, so the ids
of a text are the ids of its space-separated pieces put together. Each Python
worker remembers the ids of the pieces it has met and asks the tokenizer only
for new ones, in one batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space belongs to the piece after it unless another white space follows.
PIECE_START = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r" (?!\S)")
REMEMBERED_PIECES = 250_000  # about 65 MB, which a worker keeps between tasks
REMEMBERED_LENGTH = 48
ENCODED_AT_ONCE = 256  # an encoding takes far more memory than its ids
SPACE = "\u0120"  # how byte-level tokens write a space


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        size = self.vocabulary_size()
        self.begins_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE) for i in range(size)])

    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space in front of it.

        The words are encoded as one text, which costs half as much as one by one.
        Only the first id of a word begins with a space.
        """
        found = []
        for i in range(0, len(words), ENCODED_AT_ONCE):
            some = words[i : i + ENCODED_AT_ONCE]
            ids = np.array(self._ids([" " + " ".join(some)])[0], "<u4")
            starts = np.flatnonzero(self.begins_word[ids])
            if len(starts) != len(some):
                found += [np.array(x, "<u4").tobytes() for x in self._ids([" " + w for w in some])]
                continue
            data, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            found += [data[a:b] for a, b in zip(cuts, cuts[1:])]
        return found

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_split(self, pieces: pa.ListArray) -> list[bytes]:
        """The ids of each text, given as its pieces."""
        heads = [np.array(x, "<u4").tobytes() for x in self._ids(pc.list_element(pieces, 0).to_pylist())]
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist takes over ten times as long
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self._encode_words(new)))
        ids = pa.array([self.known[w] for w in distinct], pa.binary()).take(coded.indices)
        if len(self.known) > REMEMBERED_PIECES:
            forget = new
        else:
            forget = [w for w in new if len(w) > REMEMBERED_LENGTH]
        for w in forget:
            del self.known[w]
        # The ids of all pieces lie one after the other; those of the first piece of a text have a space too many.
        at = np.frombuffer(ids.buffers()[1], "<i4", len(ids) + 1)
        data = memoryview(ids.buffers()[2] or b"")
        ends = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return [head + data[a:b] for head, a, b in zip(heads, at[ends[:-1] + 1].tolist(), at[ends[1:]].tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null or empty text has none."""
        out = [b""] * len(texts)
        spaced = [bool(t and SPACE_RUN.search(t)) for t in texts]
        plain = [i for i, s in enumerate(spaced) if texts[i] and not s]
        rest = [i for i, s in enumerate(spaced) if s]
        for where, split in (
            (plain, lambda: pc.split_pattern(pa.array([texts[i] for i in plain], pa.string()), " ")),
            (rest, lambda: pa.array([PIECE_START.split(texts[i]) for i in rest], pa.list_(pa.string()))),
        ):
            if where:
                for i, ids in zip(where, self._encode_split(split())):
                    out[i] = ids
        return out


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it lives as long as the worker."""
    return TextEncoder(path)


def batches_of_text(texts: list, max_chars: int = 1_000_000):
    """Index ranges of `texts` holding about `max_chars` characters, at least one text each."""
    start, chars = 0, 0
    for i, t in enumerate(texts):
        chars += len(t or "")
        if chars >= max_chars:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def lists_of_rows(batch: pa.RecordBatch, max_bytes: int = 2_000_000) -> Iterator[tuple[list, list]]:
    """The columns (doc_id, text) of `batch` as lists, with about `max_bytes` of text at a time.

    So only few texts are in memory twice, and their frequent words are looked up once.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // max_bytes)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield batch.column(0).slice(a, b - a).to_pylist(), batch.column(1).slice(a, b - a).to_pylist()
