"""Exact encoding and decoding with a SentencePiece model of the merge type.

The encoder never replays the merges of a whole text.  An Aho-Corasick
automaton lists the pieces that start at each position; the encoder takes the
longest one that is compatible with the piece before it, steps back when none
is, and remembers positions that cannot be reached.  Two pieces are compatible
if merging their joined text again gives exactly those two.  A sequence whose
neighbours are all compatible is the one that merging would give, because a
first merge across a boundary would also happen with the two pieces alone.

Pieces hold spaces only in front, so a text falls apart at its spaces and
words repeat: each worker keeps a bounded store of encoded words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import Optional

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from staywise.llm.shingles import small_batches
from staywise.llm.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
MAX_STORED = 400_000


class PieceCodec:
    """Encoder and decoder over the piece table of one model.

    Supports merge-type models that leave characters as they are, put one
    space before the text and fall back to bytes.
    """

    def __init__(self, model: bytes):
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        if table.normalize(" Ａ  b ") != f"{SPACE * 2}Ａ{SPACE * 2}b{SPACE}":
            raise ValueError("the model must keep characters and spaces and put one space first")
        names = [table.id_to_piece(i) for i in range(table.get_piece_size())]
        self.bytes = {i: int(n[3:5], 16) for i, n in enumerate(names) if table.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model must fall back to bytes")
        special = {i for i in range(len(names)) if table.is_control(i) or table.is_unknown(i)}
        self.silent = {i for i in special if table.is_control(i)}
        self.names = [" ⁇ " if table.is_unknown(i) else n for i, n in enumerate(names)]
        self.ids = {n: i for i, n in enumerate(names) if i not in special and i not in self.bytes}
        self.plain = frozenset(self.ids.values())
        self.scores = {n: table.get_score(i) for n, i in self.ids.items()}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.by_word = not any(SPACE in n.lstrip(SPACE) for n in self.ids)
        self.by_line = not any("\n" in n for n in self.ids)
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            if len(name) > 1:
                self.automaton.add_word(name, len(name))
        self.automaton.make_automaton()
        self.compatible: dict = {}
        self.words: dict = {}
        self.line_starts: dict = {}

    def merge(self, text: str) -> list[str]:
        """Plain merging of a short text: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            known = [s for s in joined if s is not None]
            if not known:
                break
            at = joined.index(max(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: Optional[str], piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (or start a text)."""
        known = self.compatible.get((before, piece))
        if known is None:
            wanted = [piece] if before is None else [before, piece]
            known = self.merge("".join(wanted)) == wanted
            if len(self.compatible) >= MAX_STORED:
                self.compatible.clear()
            self.compatible[before, piece] = known
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text with escaped spaces."""
        if not text:
            return []
        ends = [[at] for at in range(1, len(text) + 1)]  # every character can stand alone, at worst as bytes
        if len(text) > 1:
            for last, length in self.automaton.iter(text):
                ends[last - length + 1].append(last + 1)
        failed = bytearray(len(text) + 1)
        taken: list[tuple[int, int]] = []
        pieces: list[str] = []
        known, fits = self.compatible.get, self.fits
        at, before, options = 0, None, ends[0]
        option = len(options) - 1
        while True:
            while option >= 0:
                end = options[option]
                if not failed[end]:
                    piece = text[at:end]
                    if known((before, piece)) or fits(before, piece):
                        break
                option -= 1
            else:
                failed[at] = 1
                at, option = taken.pop()
                pieces.pop()
                before, options = pieces[-1] if pieces else None, ends[at]
                option -= 1
                continue
            taken.append((at, option))
            pieces.append(piece)
            if end == len(text):
                return pieces
            at, before, options = end, piece, ends[end]
            option = len(options) - 1

    def piece_ids(self, text: str) -> list[int]:
        out: list[int] = []
        for piece in self.split(text):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return out

    def surface(self, ids: list[int]) -> str:
        """The text of some ids, with the space that encoding puts first."""
        if self.plain.issuperset(ids):
            return "".join([self.names[i] for i in ids]).replace(SPACE, " ")
        out = bytearray()
        for i in ids:
            if i in self.bytes:
                out.append(self.bytes[i])
            elif i not in self.silent:
                out += self.names[i].replace(SPACE, " ").encode()
        return out.decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        return self.surface(ids).removeprefix(" ")

    def _stored(self, store: dict, prefix: str, word: str) -> tuple[str, int, str]:
        ids = self.piece_ids(prefix + word)
        entry = (",".join(map(str, ids)), len(ids), self.surface(ids))
        if len(store) >= MAX_STORED:
            store.clear()
        if len(word) < 100:
            store[word] = entry
        return entry

    def encoded_parts(self, text: str) -> Iterator[tuple[str, int, str]]:
        """Ids (joined by commas), their number and their text, for consecutive parts of ``text``."""
        if not text:
            return
        if not self.by_word:
            yield self._stored({}, SPACE, text.replace(" ", SPACE))
            return
        newline = self._stored({}, "", "\n")
        for number, line in enumerate(text.split("\n") if self.by_line else [text]):
            if number:
                yield newline
            if "  " in line or SPACE in line or (not number and line[:1] == " "):
                escaped = SPACE * (not number) + line.replace(" ", SPACE)
                for run in re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", escaped):
                    yield self._stored({}, "", run)
                continue
            first, *rest = line.split(" ")
            if not number:
                yield self.words.get(first) or self._stored(self.words, SPACE, first)
            elif first:
                yield self.line_starts.get(first) or self._stored(self.line_starts, "", first)
            get, add, words = self.words.get, self._stored, self.words
            yield from [get(word) or add(words, SPACE, word) for word in rest]

    def encode(self, text: str) -> list[int]:
        return [int(i) for part in self.encoded_parts(text) for i in part[0].split(",")]


_CODECS: dict[str, PieceCodec] = {}


def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each worker process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def encode_documents(docs: DataFrame, model_path: str, with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns per input row ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas), ``decoded_sha256`` and, if asked for,
    ``ids``.  A null text counts as empty and has no tokens.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model.value)
        for batch in small_batches(batches):
            counts, ids_hashes, text_hashes, ids = [], [], [], []
            for value in batch.column("text"):
                parts = list(codec.encoded_parts(value.as_py() or ""))
                joined = ",".join([p[0] for p in parts])
                decoded = "".join([p[2] for p in parts]).removeprefix(" ")
                counts.append(sum([p[1] for p in parts]))
                ids_hashes.append(hashlib.sha256(joined.encode()).hexdigest())
                text_hashes.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    ids.append(np.fromiter(map(int, joined.split(",")), np.int32, counts[-1]) if joined else np.zeros(0, np.int32))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())]
            if with_ids:
                ends = np.cumsum([0, *counts]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def tokenize_documents(spark: SparkSession, folder: str, model_path: Optional[str] = None) -> DataFrame:
    """Token counts and digests of every document, with the model in TOKENIZER_DIR unless another is given."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_documents(read_table(spark, folder, "documents"), path)
