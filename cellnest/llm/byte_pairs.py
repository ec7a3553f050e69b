"""Byte-pair encoding of whole documents and back, with long unsplit text encoded as a tree.

A tokenizer splits text into words before it merges bytes, so ordinary text is
encoded word by word.  Text without such splits (base64, one endless line of
letters) would be a single huge word.  It is halved until the parts are short,
the parts are encoded in parallel, and neighbours are joined: a window of tokens
around the join is encoded anew and grows until it begins and ends with tokens
that the two sides already have.  A sequence in which every two neighbouring
tokens encode to themselves is the encoding of its bytes, so the join is exact.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from cellnest.llm.common import documents

TOKENIZER = "byte_bpe_50k.json"
# How the tokenizer splits text into words: contractions, letters, digits, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text without a blank for this many characters is looked at word by word.
LONG_TEXT = 1 << 15
# Words are halved until no part is longer than this many bytes.
PART_BYTES = 1 << 13
WINDOW = 4
# Encoded documents are handed over once they have this many tokens together.
BATCH_TOKENS = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class ByteBpe:
    """A byte-level vocabulary: token bytes by id, and the ids of special tokens."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a byte-level BPE tokenizer file whose ids are in the order of its merges."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        return cls(ranks, special)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special": self.special}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens=self.special)

    def encode(self, text: str, threads: int = 1) -> list[int]:
        """Token ids of the whole text; the strings of special tokens become those tokens."""
        ids: list[int] = []
        start = 0
        while len(text) - start > LONG_TEXT:
            cut = _safe_cut(text, start + LONG_TEXT // 2, start + LONG_TEXT)
            if cut < 0:
                # Nothing splits here: take all text up to the next safe cut, however far.
                cut = _safe_cut(text, start + LONG_TEXT, len(text), first=True)
                cut = len(text) if cut < 0 else cut
                ids += self._encode_unsplit(text[start:cut], threads)
            else:
                ids += self._encoding.encode(text[start:cut], allowed_special="all")
            start = cut
        return ids + self._encoding.encode(text[start:], allowed_special="all")

    def _encode_unsplit(self, text: str, threads: int) -> list[int]:
        for token, token_id in self.special.items():
            if token in text:
                before, after = text.split(token, 1)
                return self._encode_unsplit(before, threads) + [token_id] + self._encode_unsplit(after, threads)
        ids: list[int] = []
        for _, (begin, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text):
            word = text[begin:end].encode()
            ids += self.encode_word(word, threads)
        return ids

    def encode_word(self, word: bytes, threads: int = 1, part: int = PART_BYTES) -> list[int]:
        """Encode bytes that no rule splits, however many."""
        parts = [word]
        while len(parts[0]) > part:
            parts = [half for p in parts for half in (p[: len(p) // 2], p[len(p) // 2 :])]
        encode = self._encoding._encode_single_piece
        if threads > 1 and len(parts) > 1:
            with ThreadPoolExecutor(threads) as pool:
                encoded = list(pool.map(encode, parts))
        else:
            encoded = [encode(p) for p in parts]
        while len(encoded) > 1:
            encoded = [self._join(*encoded[i : i + 2]) for i in range(0, len(encoded), 2)]
        return encoded[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of both sides' bytes together."""
        window = WINDOW
        while True:
            a, b = left[-window:], right[:window]
            middle = self._encoding._encode_single_piece(self._encoding.decode_bytes(a + b))
            # A side that lies wholly in the window needs no agreement.
            begins = len(a) == len(left) or middle[0] == a[0]
            ends = len(b) == len(right) or middle[-1] == b[-1]
            if begins and ends:
                return left[: len(left) - len(a)] + middle + right[len(b) :]
            window *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special ones included; bytes that aren't UTF-8 become U+FFFD."""
        return self._encoding.decode(ids, errors="replace")


def _safe_cut(text: str, low: int, high: int, first: bool = False) -> int:
    """A place in ``text[low:high]`` between a letter or digit and a blank, where words always end; -1 if none.

    The last such place, or the first.
    """
    at = text.find(" ", low, high) if first else text.rfind(" ", low, high)
    while at >= 0:
        if at > low and text[at - 1].isascii() and text[at - 1].isalnum():
            return at
        at = text.find(" ", at + 1, high) if first else text.rfind(" ", low, at)
    return -1


def _code(bpe: ByteBpe, rest: list[str], threads: int, keep_ids: bool):
    names = [*rest, "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, tokens, coded = 0, 0, []
            for row, value in enumerate(batch.column("text"), 1):
                ids = bpe.encode(value.as_py() or "", threads)
                tokens += len(ids)
                digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
                coded.append((len(ids), digest, hashlib.sha256(bpe.decode(ids).encode()).hexdigest(), ids if keep_ids else None))
                if row == len(batch) or tokens >= BATCH_TOKENS:
                    counts, digests, decoded, every = zip(*coded)
                    columns = [batch.column(c).slice(first, row - first) for c in rest]
                    columns += [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                    columns += [pa.array(every, pa.list_(pa.int32()))] * keep_ids
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    first, tokens, coded = row, 0, []

    return run


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str | None = None, ids: bool = True, threads: int = 1) -> DataFrame:
    """Encode each document's whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, digests of the ids and of the decoded
    text, and the ``ids`` themselves if wanted.  A null text counts as empty and
    has no tokens.  The vocabulary is read once, by the driver, and sent along.
    ``threads`` encode the parts of one long word side by side.
    """
    bpe = ByteBpe.from_file(path or tokenizer_path())
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids
    return source.mapInArrow(_code(bpe, ["doc_id"], threads, ids), schema)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return encode_documents(documents(spark, sf_dir), ids=False)
