"""Token ids and counts of texts as the ``tokenizers`` library gives them, faster.

A tokenizer first splits a text into pre-tokens and then merges each of them on its own, so
what stands between two blanks always gives the same ids. Workers therefore remember the ids
of such chunks. Splitting here covers texts in Latin letters, where the rules are certain;
any other text, and any that holds a special token's string, goes to the library whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.words import Memo

# Letters, numbers and white space up to U+017F, without the dotted capital I, whose lower
# case is longer.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-įı-ſ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_OTHER_SCRIPT = re.compile("[^\x00-\x1b -įı-ſ‐-‧‰-⁞€]")
#: How the two kinds of tokenizers split: byte-level ones, and those with word ends.
_BYTE_LEVEL = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_WORD_ENDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_L}]+|[{_N}]|[^{_S}{_L}{_N}]+")
_WORD_ENDS_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class FastTokenizer:
    """A tokenizer file's encoding without added special tokens."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.letters = _byte_letters()
        self.known, self.parts = Memo(self.chunk_ids), Memo(self.merge)
        with open(path, encoding="utf8") as file:
            settings = json.load(file)
        rules = settings["pre_tokenizer"] or {}
        steps = [s["type"] for s in (settings["normalizer"] or {}).get("normalizers", [])]
        self.split, self.word_ends = None, False
        if rules.get("type") == "ByteLevel" and rules["use_regex"] and not rules["add_prefix_space"] and not settings["normalizer"]:
            self.split = _BYTE_LEVEL.findall
        elif _WORD_ENDS_RULE in json.dumps(rules).replace("\\\\", "\\") and steps == ["NFC", "Replace", "Lowercase"]:
            self.split, self.word_ends = _WORD_ENDS.findall, True
        self.special = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")

    def merge(self, pretoken: str) -> bytes:
        """The packed ids of one pre-token."""
        if not pretoken.isalpha() or not pretoken.isascii():
            pretoken = pretoken.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(pretoken)]).tobytes()

    def chunks(self, text: str) -> tuple[str, list[str]] | None:
        """The text cut where no pre-token can span: a first part, and parts that each
        follow a blank. None if the text must go to the library whole."""
        if self.split is None or _OTHER_SCRIPT.search(text) or self.special.search(text):
            return None
        if self.word_ends:
            return "", text.lower().split()
        if any(blanks in text for blanks in ("  ", " \n", " \t", " \r", " \v", " \f", " \x85", " \xa0")):
            return text, []
        first, *rest = text.split(" ")
        return first, rest

    def library_ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if cut := self.chunks(text):
            first = self.pack(cut[0]) if cut[0] else b""
            return np.frombuffer(first + b"".join(map(self.known.__getitem__, cut[1])), "<u4")
        return np.array(self.library_ids(text), "<u4")

    def pack(self, text: str) -> bytes:
        parts = self.split(text)
        return self.merge(parts[0]) if len(parts) == 1 else b"".join(map(self.parts.__getitem__, parts))

    def chunk_ids(self, chunk: str) -> bytes:
        """The packed ids of a chunk that follows a blank."""
        return self.pack(chunk if self.word_ends else " " + chunk)


@cache
def worker_tokenizer(path: str) -> FastTokenizer:
    """The tokenizer that all tasks of a Python worker share, with what it remembers."""
    return FastTokenizer(path)


class TokenCounter:
    """Counts tokens without building them where it can."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.fast, self.whole = FastTokenizer(path), whole
        self.known = Memo(lambda chunk: self.pretokens(chunk if self.fast.word_ends else " " + chunk))

    def pretokens(self, text: str) -> int:
        """Pre-tokens in ``whole`` are one token each; only the others are merged."""
        return sum(1 if p in self.whole else len(self.fast.merge(p)) // 4 for p in self.fast.split(text))

    def count(self, text: str) -> int:
        if cut := self.fast.chunks(text):
            return (self.pretokens(cut[0]) if cut[0] else 0) + sum(map(self.known.__getitem__, cut[1]))
        return len(self.fast.library_ids(text))


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary's strings that are one pre-token and encode, alone, as their one token.

    Being in the vocabulary doesn't suffice: merges may never arrive at a string.
    """
    fast = FastTokenizer(path)
    end = fast.model.end_of_word_suffix or ""
    byte = {letter: b for b, letter in fast.letters.items()}
    found = set()
    for token, i in fast.library.get_vocab(with_added_tokens=False).items():
        text = bytes(byte[c] for c in token.removesuffix(end)).decode("utf8", "replace")
        if token.endswith(end) and fast.split and fast.split(text) == [text] and fast.merge(text) == array("I", [i]).tobytes():
            found.add(text)
    return frozenset(found)


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per row of ``docs``, by the tokenizer file at that path, which
    every worker must find there.

    NULL and empty texts have 0 of both. Rows are counted one by one, so repeated rows
    repeat their result; other columns are ignored.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def run(batches):
        counter = TokenCounter(tokenizer, whole.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    kind = docs.schema[id_column].dataType.simpleString()
    columns = F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
    return docs.select(*columns).mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
