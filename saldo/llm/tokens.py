"""Token ids of whole texts, by the tokenizers library.

Both vocabularies used here cut a text into pieces that are encoded on their
own, and no piece goes on past a blank.  So texts are cut at blanks, and each
distinct word is encoded once per worker and then looked up, which is several
times faster than encoding every text anew and gives the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Words a worker remembers, about 100 MB; a full memory drops all but short ones.
REMEMBERED = 500_000
SHORT = 8
#: Characters that Python and the tokenizer may class differently, and the start of special tokens.
ODD = regex.compile(r"[\x1c-\x1f\x85\u0130\u180e]|<\|")
#: Blanks to Python alone.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: Letters up to here are letters in every version of Unicode.
LAST_LATIN = "\u024f"
#: The pieces that vocabularies with blanks and those without cut texts into.
BLANK_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others in turn for
    those from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


_encoders: dict[str, "WordEncoder"] = {}


def default_tokenizer(name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words.

    ``known`` has the ids of each word.  Most vocabularies take a word with
    the blank before it; the first word of a text has none and is looked up
    with a blank of its own.  Vocabularies with marks for the ends of words
    drop all blanks and capitals.  None stands for a word that can't be encoded on its own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.blank_character = self.characters[ord(" ")]
        self.drops_blanks = bool(self.model.end_of_word_suffix)
        self.blank = "" if self.drops_blanks else " "
        self.pieces = WORD_PIECES if self.drops_blanks else BLANK_PIECES
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes | None] = {}
        self.ends: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece, which the model takes without the steps before it."""
        if not piece.isascii() or not piece.lstrip(" ").isalpha():
            piece = piece.encode().decode("latin-1").translate(self.characters)
        elif piece[0] == " ":
            piece = self.blank_character + piece[1:]
        return b"".join([self.packed[t.id] for t in self.model.tokenize(piece)])

    def _end(self, piece: str) -> bytes:
        """Ids of a piece without letters; short ones are remembered, as they are few."""
        if len(piece) > 4:
            return self._piece(piece)
        if piece not in self.ends:
            self.ends[piece] = self._piece(piece)
        return self.ends[piece]

    def _word(self, word: str) -> bytes | None:
        latin = max(word, default="") <= LAST_LATIN and "\u0130" not in word
        if self.drops_blanks and latin:
            word = word.lower()
        letters = word.rstrip(".,")
        if latin and letters.isalpha():
            ids = self.known.get(letters) or self._piece(self.blank + letters)
            return ids if len(letters) == len(word) else ids + self._end(word[len(letters) :])
        if not self.drops_blanks:
            # The first word of a text has its own blank in front and no blank before that.
            word = word[1:] if word[:1] == " " else " " + word
            if word in ("", " ") or word.lstrip(" ")[:1].isspace():
                return None
        if ODD.search(word):
            return None
        if not latin:
            return self._whole(word)
        return b"".join([self._piece(p) if p[-1].isalpha() else self._end(p) for p in self.pieces.findall(word)])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.drops_blanks:
            if SEPARATORS.search(text):
                return self._whole(text)
            words = text.split()
        else:
            words = text.split(" ")
            words[0] = " " + words[0]
        known = self.known
        new = set(words).difference(known)
        if len(known) + len(new) > REMEMBERED:
            # Common words are short, so keep those.
            short = {w: ids for w, ids in known.items() if len(w) <= SHORT}
            known.clear()
            known.update(short if len(short) < REMEMBERED / 2 else {})
            new = set(words).difference(known)
        for word in new:
            known[word] = self._word(word)
        found = list(map(known.__getitem__, words))
        return self._whole(text) if None in found else b"".join(found)


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it outlives single tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_ids(text: Column, tokenizer: str | None = None, end_id: int = END_ID) -> Column:
    """Ids of a text and then ``end_id``, as little-endian unsigned 32-bit integers.  Null counts as empty."""
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(path)
        for batch in texts:
            yield pd.Series([own.encode(t) + end for t in batch], dtype=object)

    return encode(text)


def with_token_ids(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ids (binary) and n_tokens of every document."""
    return documents.select("doc_id", token_ids(F.col("text"), tokenizer).alias("ids")).withColumn(
        "n_tokens", (F.length("ids") / 4).cast("long")
    )
