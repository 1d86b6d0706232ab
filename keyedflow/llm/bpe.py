"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

Reads vocabularies with word-end tokens (``</w>``): text is normalised to lower case, split
into letters, digits and signs, and each piece is encoded on its own. An encoding is the one
that merging in rank order gives exactly when every two neighbouring tokens are compatible,
that is when merging the pair's own characters gives the pair again. So the encoder takes the longest
token that fits at each place, then shorter ones while it isn't compatible with the one before, and steps back when none is left.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm.columns import read_documents
from keyedflow.session import ship_to_executors

#: Added to a piece's last byte, as the vocabulary has tokens of their own for the ends of words.
LAST = 256
#: Runs of text that an encoder remembers; beyond this number, those not seen for longest go.
CACHED_RUNS = 100_000

#: Characters that Python takes for white space and the vocabulary for signs.
SIGNS_TO_PYTHON_SPACE = regex.compile("[\x1c-\x1f]")
PIECES = regex.compile(r"[\p{L}]+|[\p{N}]|'s|'t|'re|'ve|'m|'ll|'d|[^\s\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def _ended(piece: str) -> str:
    return piece[:-1] + chr(ord(piece[-1]) + LAST)


class Codec:
    """An encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        to_bytes = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}

        def key(token: str) -> str:
            text = token.removesuffix(suffix)
            return _ended(text.translate(to_bytes)) if text and text != token else token.translate(to_bytes)

        self.ids = {key(t): i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(key(a), key(b)): n for n, (a, b) in enumerate(merges)}
        #: By token that merging can give: the rank of its last merge and the two tokens merged; -1 for single bytes.
        self.made = {t: (-1, t, t) for t in self.ids if len(t) == 1}
        for (a, b), n in self.rank.items():
            if a in self.made and b in self.made and a + b not in self.made and self._apart(a, b, n):
                self.made[a + b] = n, a, b
        self.compatible = lru_cache(maxsize=200_000)(self._apart)

        #: By beginning of a token: the longest token that it begins with.
        self.longest = {"": ""}
        self.trie = ahocorasick.Automaton()
        for token in self.made:
            self.trie.add_word(token, True)
            for end in range(1, len(token) + 1):
                start = token[:end]
                if start not in self.longest:
                    self.longest[start] = start if start in self.made else self.longest[start[:-1]]
        self.reach = max(map(len, self.made), default=0)

        names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        # Arrow keeps these as one run of bytes and a table of offsets into it.
        self.names = pa.array([(names.get(i, "") + " ").encode() for i in range(max(names) + 1)], pa.binary())

    def _apart(self, left: str, right: str, limit: int | None = None) -> bool:
        """Whether merges below a rank (by default all) leave two neighbouring tokens apart.

        Takes their own merges back, the latest first, and looks for an earlier one across their border.
        """
        rank, made = self.rank, self.made
        limit = len(rank) if limit is None else limit
        while rank.get((left, right), limit) >= limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = made[left], made[right]
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                left, limit = left_end, left_rank
            else:  # of equal merges that overlap, the one further left comes first
                right, limit = right_start, right_rank + 1
        return False

    def encode_piece(self, piece: str) -> list[str]:
        """The tokens of one piece, given as a character per byte with LAST added to the last."""
        longest, reach, prefix_length, compatible = self.longest, self.reach, self.trie.longest_prefix, self.compatible
        path: list[str] = []
        at, dead_ends = 0, set()
        while at < len(piece):
            ahead = piece[at:at + reach]
            token = longest[ahead[:prefix_length(ahead)]]
            while not token or at + len(token) in dead_ends or path and not compatible(path[-1], token):
                if not token:
                    if not path:
                        raise ValueError("the vocabulary lacks a symbol of the text")
                    dead_ends.add(at)
                    token = path.pop()
                    at -= len(token)
                token = longest[token[:-1]]
            path.append(token)
            at += len(token)
        return path

    def encode_run(self, run: str) -> bytes:
        """The ids of a run of text without special tokens, as little-endian 32-bit integers."""
        # Python would choose a capital sigma's lower case by its place.
        text = run.lower() if run.isascii() else unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        tokens: list[str] = []
        for piece in [text] if text.isalpha() and text.isascii() else PIECES.findall(text):
            tokens += self.encode_piece(_ended(piece if piece.isascii() else piece.encode().decode("latin-1")))
        return b"".join(map(self.ids.__getitem__, tokens))

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' names, separated by spaces, in UTF-8: copied from one table by offset."""
        if not len(ids):
            return b""
        _, ends, text = self.names.take(pa.array(ids)).buffers()
        return text[:np.frombuffer(ends, dtype=np.int32)[len(ids)] - 1].to_pybytes()


class TextEncoder:
    """Encodes whole texts, remembering the runs between white space that it saw last."""

    def __init__(self, codec: Codec):
        self.codec, self.encode_run = codec, lru_cache(maxsize=CACHED_RUNS)(codec.encode_run)

    def __call__(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null and empty texts. Special tokens in the text keep their ids."""
        text = text or ""
        split = (lambda t: regex.split(r"\s+", t)) if SIGNS_TO_PYTHON_SPACE.search(text) else str.split
        out, at = [], 0
        for m in self.codec.special_pattern.finditer(text) if "<|" in text else ():
            out += map(self.encode_run, split(text[at:m.start()]))
            out.append(self.codec.special[m[0]])
            at = m.end()
        out += map(self.encode_run, split(text[at:]))
        return np.frombuffer(b"".join(out), dtype="<u4")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """One encoder per process, so that what it remembers serves the following tasks too."""
    return TextEncoder(Codec(path))


def _tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents with ``n_tokens`` and ``ids`` (array of int) in place of ``text``.

    ``tokenizer`` is a vocabulary file that every executor has at this path; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    ship_to_executors(docs.sparkSession)
    rest = [c for c in docs.columns if c not in ("text", "n_tokens", "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(_tokenizer_path(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [encoder(t) for t in rows.column("text").to_pylist()]
                counts = np.array([len(i) for i in ids], dtype=np.int64)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in rest), pa.array(counts), lists], names=[*rest, "n_tokens", "ids"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest, "text").mapInArrow(encode, f"{fields}, n_tokens long, ids array<int>")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    ship_to_executors(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(_tokenizer_path(tokenizer))
        for batch in batches:
            counts, id_sums, text_sums = [], [], []
            for text in batch.column("text"):
                ids = encoder(text.as_py())
                counts.append(len(ids))
                id_sums.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_sums.append(hashlib.sha256(encoder.codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again."""
    return token_digests(read_documents(spark, data_dir))
