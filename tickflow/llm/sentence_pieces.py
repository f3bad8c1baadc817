"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer reads normalised text and writes pieces. Its arcs are the
pieces of the vocabulary, and byte pieces for characters that have none.

In a unigram model the piece scores are the arc weights, and the best-scored path
gives the ids. In a byte-pair model scores only order the merges. There the
states remember the last piece, and an arc is open if merging would leave the
last piece and the new one apart as they are, and closed otherwise. Only the
segmentation that the merges make has all its arcs open; it is found by trying
long pieces first, without running merges over the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tokenizing import REMEMBERED_LENGTH, batches_of_text, default_tokenizer
from tickflow.sources.files import read_landed

SPACE = "▁"  # stands for a space in pieces
# No piece has a space after another character, so paths meet before each space.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED_UNITS = 800_000
REMEMBERED_PAIRS = 2_000_000


class PieceTransducer:
    """Normaliser, pieces and byte fallback of a byte-pair or unigram SentencePiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = SentencePieceProcessor(model_file=path)
        stored = ModelProto.FromString(model.serialized_model_proto())
        if stored.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only byte-pair and unigram models are supported")
        self.weighted = stored.trainer_spec.model_type == TrainerSpec.UNIGRAM
        self.normalise = model.normalize
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        ordinary = [
            i for i in range(len(self.pieces))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        if self.weighted and any(p.type == ModelProto.SentencePiece.USER_DEFINED for p in stored.pieces):
            raise ValueError("unigram models with user-defined pieces are not supported")
        if not self.weighted and any(SPACE in self.pieces[i].lstrip(SPACE) for i in ordinary):
            raise ValueError("pieces that span words are not supported")
        self.ids = {self.pieces[i]: i for i in ordinary}
        self.scores = {self.pieces[i]: model.get_score(i) for i in ordinary}
        self.weights = {piece: np.float32(score) for piece, score in self.scores.items()}
        self.unknown_weight = np.float32(min(self.scores.values(), default=0)) - np.float32(10)
        self.longest: dict[str, int] = {}  # piece length by the first three characters
        for piece in self.ids:
            self.longest[piece[:3]] = max(len(piece), self.longest.get(piece[:3], 0))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_values = {i: b for b, i in enumerate(self.bytes) if model.is_byte(i)}
        self.written = [
            bytes([self.byte_values[i]]) if i in self.byte_values else piece.encode() for i, piece in enumerate(self.pieces)
        ]
        self.unknown = model.unk_id()
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost of equals, until none are left."""
        parts = list(text)
        scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            for left in range(max(i - 1, 0), min(i + 1, len(scores))):
                scores[left] = self.scores.get(parts[left] + parts[left + 1], -np.inf)
        return parts

    def is_open(self, one: str, other: str) -> bool:
        """Whether the arc for `other` is open after the piece `one`, which is empty at the start."""
        pair = (one, other)
        if (found := self.apart.get(pair)) is None:
            found = self.merged(one + other) == [p for p in pair if p]
            if len(self.apart) < REMEMBERED_PAIRS:
                self.apart[pair] = found
        return found

    def shortest_path(self, unit: str) -> list[str]:
        """The pieces on the path that costs nothing; a character without a piece is one of its own.

        Only one open path leads to a position, so one that leads no further is
        closed for good. Long pieces are tried first, as they are seldom wrong.
        """
        path, at, closed = [""], 0, set()
        while at < len(unit):
            longest = self.longest.get(unit[at : at + 3], 2)
            for end in range(min(len(unit), at + longest), at, -1):
                piece = unit[at:end]
                if (piece in self.ids or end == at + 1) and end not in closed and self.is_open(path[-1], piece):
                    path.append(piece)
                    at = end
                    break
            else:
                if not at:
                    raise ValueError(f"no path through {unit!r}")
                closed.add(at)
                at -= len(path.pop())
        return path[1:]

    def best_scored_path(self, text: str) -> list[str]:
        """The pieces with the greatest sum of scores; of equals, those with the longest last piece.

        Sums are rounded to single precision from the start of the text on, as in
        the reference library, since that can decide between equals.
        """
        best, came_from = [np.float32(0)] + [np.float32(-np.inf)] * len(text), [0] * (len(text) + 1)
        for at in range(len(text)):
            longest = self.longest.get(text[at : at + 3], 2)
            for end in range(at + 1, min(len(text), at + longest) + 1):
                weight = self.weights.get(text[at:end], self.unknown_weight if end == at + 1 else None)
                if weight is not None and best[at] + weight > best[end]:
                    best[end], came_from[end] = best[at] + weight, at
        path, end = [], len(text)
        while end:
            path.append(text[came_from[end] : end])
            end = came_from[end]
        return path[::-1]

    def path_ids(self, path: list[str]) -> bytes:
        """The ids of some pieces; a run of unknown characters is one id if there are no byte pieces."""
        found: list[int] = []
        for piece in path:
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_values:
                found += [self.bytes[b] for b in piece.encode()]
            elif found[-1:] != [self.unknown]:
                found.append(self.unknown)
        return np.array(found, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; none for a null or empty text."""
        if self.weighted:
            return self.path_ids(self.best_scored_path(self.normalise(text) if text else ""))
        ids = []
        for unit in UNIT.findall(self.normalise(text) if text else ""):
            if (found := self.known.get(unit)) is None:
                found = self.path_ids(self.shortest_path(unit))
                if len(unit) <= REMEMBERED_LENGTH and len(self.known) < REMEMBERED_UNITS:
                    self.known[unit] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of some ids; the space that normalising puts in front is removed."""
        parts = map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(parts).decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def transducer(path: str) -> PieceTransducer:
    """The worker's transducer for a model file; it lives as long as the worker."""
    return PieceTransducer(path)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of `docs` (doc_id, text); texts are encoded whole.

    `decoded` is the text that the ids give back; it differs where the text has
    the space sign of the pieces itself, or what the normaliser changes. A null
    text is an empty one; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model_file)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in batches_of_text(texts):
                ids = [pieces.encode(t) for t in texts[a:b]]
                columns = [doc_ids.slice(a, b - a), pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return wanted.mapInArrow(encode, "doc_id long, ids binary, decoded string")


def corpus_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every one of `documents`: number and checksum of ids, and the decoded text's digest."""
    encoded = encode_pieces(read_landed(spark, data_dir, "documents"), default_tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.length("decoded").cast("long").alias("decoded_chars"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
