"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

The tokens of a text are those that applying the merges in order of rank
gives, found without applying them: for every prefix of a word, the last
token of the prefix's encoding is unique.  It is the token that ends there,
is an encoding by itself, and is compatible with the last token of the prefix
before it.  Two tokens are compatible when no merge across their border would
have come before the merges that made them.  An automaton over the vocabulary
names the tokens that end at each place; following the last tokens back from
the end of the word gives the ids.

The vocabulary file describes byte-level BPE with an end-of-word mark and
lower-casing, in the JSON format of the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from brewlake.llm.tables import keyed_texts, schema_with_id, table, text_bytes

VOCABULARY = "word_bpe_49k.json"
END_OF_WORD = "</w>"
#: Stands for the end-of-word mark inside the automaton; no byte maps to it.
END = "\0"
#: Contractions, runs of letters, single digits, runs of other signs.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Signs outside ranges whose letters were all assigned long ago, and
#: controls that not every library takes for white space.
UNSETTLED = re.compile("[\\x1C-\\x1F\\u0530-\\u05CF\\u05EB-\\u061F\\u0700-\\u08FF\\u0C00-\\u0DFF\\u0E80-\\u1DFF\\u2070-\\u209F"
                       "\\u20C0-\\u20FF\\u2C00-\\u2FFF\\u9FF0-\\uABFF\\uD7A4-\\uF8FF\\U00010000-\\U0001F2FF\\U0001F650-\\U0010FFFF]")
#: Entries a cache holds before it starts anew.
CACHE = 150_000
#: The rank of a merge that doesn't exist.
NEVER = float("inf")


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte: bytes that print as
    themselves in Latin-1 do so, the others follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, definition: str):
        self._definition = definition
        data = json.loads(definition)
        model = data["model"]
        inner = lambda token: token.removesuffix(END_OF_WORD) + END if token.endswith(END_OF_WORD) and token != END_OF_WORD else token
        self.ids = {inner(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.texts = {i: token for token, i in [*model["vocab"].items(), *self.special.items()]}
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(inner, merge if isinstance(merge, list) else merge.split(" "))
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
        self.signs = str.maketrans({chr(b): sign for b, sign in enumerate(byte_signs())})
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._fits: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def __reduce__(self):
        return shared_bpe, (self._definition,)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each place of a word.  A token that
        its own merges would not make is never part of an encoding."""
        found = ahocorasick.Automaton()
        for token in sorted(self.ids, key=len):
            if self._is_sign(token) or token in self.parts and self.compatible(*self.parts[token], made=self.rank[self.parts[token]]):
                found.add_word(token, token)
        found.make_automaton()
        return found

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @staticmethod
    def _is_sign(token: str) -> bool:
        return len(token) == 1 or len(token) == 2 and token[1] == END

    def _made(self, token: str) -> int:
        """Rank of the merge that makes a token; -1 for a single sign."""
        return self.rank[self.parts[token]] if token in self.parts else -1

    def compatible(self, left: str, right: str, made: float = NEVER) -> bool:
        """Whether the two stay apart until merge ``made``.  Their merges are
        undone from the latest on; at each moment the two signs or tokens at
        the border must not merge before one of them is used up."""
        left_until = right_until = made
        while True:
            rank = self.rank.get((left, right), NEVER)
            if rank < left_until and rank <= right_until:
                return False
            left_made, right_made = self._made(left), self._made(right)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left, left_until = self.parts[left][1], left_made
            else:
                right, right_until = self.parts[right][0], right_made

    def encode_word(self, word: str) -> list[int]:
        """Ids of one piece, given as the signs of its bytes."""
        end, fits = len(word) + 1, self._fits
        last: list[str | None] = [None] * (end + 1)
        last[0] = ""
        for at, token in self.automaton.iter(word + END):
            at += 1
            if last[at] is None:
                before = last[at - len(token)]
                if before is not None and at != end - 1:
                    fit = fits.get((before, token)) if before else True
                    if fit is None:
                        if len(fits) >= CACHE:
                            fits.clear()
                        fit = fits[before, token] = self.compatible(before, token)
                    if fit:
                        last[at] = token
        ids = []
        while end:
            ids.append(self.ids[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def _piece(self, piece: str) -> bytes:
        """Ids of a lower-case piece as little-endian 32-bit integers."""
        if len(self._pieces) >= CACHE:
            self._pieces.clear()
        signs = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.signs)
        ids = self.encode_word(signs)
        packed = self._pieces[piece] = pack(f"<{len(ids)}I", *ids)
        return packed

    def _word(self, word: str) -> bytes:
        """Ids of what stands between white space; pieces never reach across."""
        if len(self._words) >= CACHE:
            self._words.clear()
        known = self._pieces.get
        packed = self._words[word] = b"".join([known(p) or self._piece(p) for p in PIECE.findall(lowered(word))])
        return packed

    def _settled_pieces(self, part: str) -> list[bytes]:
        """Pieces of a text with signs that newer Unicode versions may class
        anew: the tokenizers library, whose tables decide, cuts it."""
        clean = self.library.normalizer.normalize_str(part)
        words = (self.encode_word(signs) for signs, _ in self.library.pre_tokenizer.pre_tokenize_str(clean))
        return [pack(f"<{len(ids)}I", *ids) for ids in words]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.  Names of special tokens in it give those."""
        ids, known = [], self._words.get
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                ids.append(pack("<I", self.special[part]))
            elif UNSETTLED.search(part):
                ids.extend(self._settled_pieces(part))
            elif part:
                ids.extend([known(word) or self._word(word) for word in part.split()])
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's texts of the tokens, between spaces, with the
        end-of-word marks."""
        return " ".join([self.texts[i] for i in ids.tolist()])


def lowered(text: str) -> str:
    """Composed (NFC) text with each character lower-cased by itself, so a
    capital sigma doesn't depend on its place in the word."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def shared_bpe(definition: str) -> Bpe:
    """One encoder for all tasks of a Python process."""
    return Bpe(definition)


def load(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> Bpe:
    """The vocabulary ``name`` in a folder that the driver can read
    ($TOKENIZER_DIR unless given); tasks get its content from the driver."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return shared_bpe(file.read())


def encoded(docs: DataFrame, bpe: Bpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, one row per input
    row.  NULL and blank texts have none."""
    texts = keyed_texts(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            ids = [encode(t.decode()) for t in text_bytes(batch["text"])]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "ids"])

    return texts.mapInArrow(run, schema_with_id(texts, "ids array<int>"))


def decoded_digests(tokens: DataFrame, bpe: Bpe, keep_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents:
    digests of the ids as little-endian unsigned 32-bit integers, and of the
    text decoded from them; with ``keep_ids`` the ids as well."""
    kept = ["ids"] * keep_ids
    shared = tokens.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.decode
        for batch in batches:
            rows = []
            for value in batch["ids"]:
                ids = value.values.to_numpy().astype("<u4")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decode(ids).encode()).hexdigest()))
            counts, ids_sha, text_sha = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string()),
                                              *(batch[c] for c in kept)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *kept])

    return tokens.mapInArrow(run, schema_with_id(tokens, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the
    text decoded from them."""
    bpe = load(tokenizer_dir)
    return decoded_digests(encoded(table(spark, data_dir, "documents"), bpe), bpe)
