"""Pack tokenized documents into training sequences of several lengths.

Each document becomes its byte-level BPE ids and an end id.  Whole 2048-id windows of
a long document are sequences of their own.  What remains is routed to the shortest
tier (256, 512, 1024 or 2048 ids) that holds it.  Tiers are packed from long to
short: a piece opens a window of its tier's length, the gap is filled with the longest
pieces of shorter tiers that fit, and then with the head of one that doesn't.  So
sequences are full, but for the last one of each task.  The sequences of a block are dealt
into step groups so that each group has about the same attention cost.

Each task packs its own rows, block by block, and shuffles nothing.  A task that is run again
gives the same sequences.  Null and empty texts have the end id alone; repeated rows are
packed each time; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from kiln import session
from kiln.llm.text import table

WINDOW = 2048
TIERS = (256, 512, 1024, WINDOW)
END_ID = 1
BLOCK_TOKENS = 1_000_000
STEP_SEQUENCES = 16
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = (
    "doc_id {id}, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long, sequence_length long, step_group long"
)

Piece = tuple[object, int, np.ndarray, int]  # doc_id, start, ids, ids of the whole document


def load_encoder(tokenizer_dir: str):
    """The byte-level BPE with 50,256 ids, and the ids that its JSON file adds for whole markers in a text."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(texts: Iterator[str], tokenizer_dir: str) -> Iterator[list[int]]:
    """The ids of each text; the few texts that are too much for the fast encoder go through the exact, slower one."""
    fast, exact = load_encoder(tokenizer_dir), None
    for text in texts:
        try:
            yield fast.encode(text, allowed_special="all")
        except ValueError:
            exact = exact or Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
            yield exact.encode(text, add_special_tokens=False).ids


class Packer:
    """Packs pieces of up to one window; ``sequences`` collects what is complete."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = {n: [] for n in range(1, WINDOW + 1)}
        self.lengths = 0  # bit n is set while there are pieces of n ids
        self.waiting = 0
        self.sequences: list[list[Piece]] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % WINDOW
        for start in range(0, whole, WINDOW):
            self.sequences.append([(doc_id, start, ids[start : start + WINDOW], len(ids))])
        if whole < len(ids):
            self._put((doc_id, whole, ids[whole:], len(ids)))

    def _put(self, piece: Piece) -> None:
        n = len(piece[2])
        self.by_length[n].append(piece)
        self.lengths |= 1 << n
        self.waiting += n

    def _take(self, n: int) -> Piece:
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths ^= 1 << n
        self.waiting -= n
        return piece

    def pack(self, last: bool) -> None:
        """Fill windows, longest pieces first; keep what can't fill one unless this is the last call."""
        while self.lengths:
            longest = self.lengths.bit_length() - 1
            tier = next(t for t in TIERS if t >= longest)
            if self.waiting < tier and not last:
                return
            window = tier if self.waiting >= tier else WINDOW
            sequence = [self._take(longest)]
            gap = window - longest
            while gap and self.lengths:
                fitting = self.lengths & ((2 << gap) - 1)
                if fitting:
                    piece = self._take(fitting.bit_length() - 1)
                else:
                    doc_id, start, ids, n = self._take((self.lengths & -self.lengths).bit_length() - 1)
                    piece = (doc_id, start, ids[:gap], n)
                    self._put((doc_id, start + gap, ids[gap:], n))
                sequence.append(piece)
                gap -= len(piece[2])
            self.sequences.append(sequence)


def step_groups(sequences: list[list[Piece]]) -> list[int]:
    """A group per sequence: by falling attention cost, dealt to and fro over the groups."""
    groups = -(-len(sequences) // STEP_SEQUENCES)
    cost = [sum(len(p[2]) ** 2 for p in s) for s in sequences]
    out = [0] * len(sequences)
    for place, i in enumerate(sorted(range(len(sequences)), key=lambda i: -cost[i])):
        lap, seat = divmod(place, groups)
        out[i] = groups - 1 - seat if lap % 2 else seat
    return out


def _packed(tokenizer_dir: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer()
        next_sequence = next_group = TaskContext.get().partitionId() << 36
        held = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, next_group
            packer.pack(last)
            rows: list[tuple] = []
            groups = step_groups(packer.sequences)
            for sequence, group in zip(packer.sequences, groups):
                offset, total = 0, sum(len(p[2]) for p in sequence)
                length = total if total & (total - 1) == 0 else WINDOW
                for doc_id, start, ids, n in sequence:
                    rows.append((doc_id, start, len(ids), ids.tobytes(), n, next_sequence, offset, length, next_group + group))
                    offset += len(ids)
                next_sequence += 1
            next_group += max(groups, default=-1) + 1
            packer.sequences = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            texts = (text or "" for text in batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), token_ids(texts, tokenizer_dir)):
                ids.append(END_ID)
                packer.add(doc_id, np.frombuffer(array("I", ids), "<u4"))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from flush(False)
                    held = 0
        yield from flush(True)

    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document; ``ids`` holds its ids as little-endian 32-bit numbers.

    ``sequence_length`` is the length to pad to: the sequence's own at a power of two, else 2048.
    ``tokenizer_dir`` is a folder that every executor can open, by default TOKENIZER_DIR.
    """
    session.ship_library(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema["doc_id"].dataType
    schema = SCHEMA.format(id=id_type.simpleString())
    numbers = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"]
    arrow = pa.schema([("doc_id", to_arrow_type(id_type)), *[(n, pa.binary() if n == "ids" else pa.int64()) for n in numbers]])
    return docs.select("doc_id", "text").mapInArrow(_packed(folder, arrow), schema)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step_group"
    )
