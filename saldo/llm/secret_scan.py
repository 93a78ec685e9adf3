"""Find secrets in texts: known forms, and strings that are new to a primed compressor.

The known forms are assignments to names such as `password`, access keys and
long hexadecimal strings.  Besides, a long string close to a sensitive name, before
or after it, is reported when it doesn't compress: the compressor is primed with the words that
the corpus uses in such places and has read the text around the string, so
identifiers and prose cost it little and random keys cost it nearly their size.
Copies of the string are left out of that text, or a repeated key would hide itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_NAMES = ("passw", "secret", "token", "apikey", "api_key")
LEAST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Characters of a string that may be a key, at least.
LEAST_LENGTH = 16
#: Names near which a string is suspect, and what each of them holds in lower case.
SENSITIVE = r"passw|secret|token|credential|bearer|(?:api|auth|private)[ _-]?key"
SENSITIVE_PARTS = ("passw", "secret", "token", "credential", "bearer", "key")
NAME = re.compile(SENSITIVE, re.IGNORECASE)
LONG = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}={{0,2}}")
#: What stands between the first and the last line of a private key in PEM form.
PEM = re.compile(r"PRIVATE KEY(?: BLOCK)?-----\s*+((?:[^-]|-(?!----))++)-----END")
SIGN = re.compile(r"[^\W_]")
#: Characters between a sensitive name and a string that it makes suspect, at most.
REACH = 100
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.DOTALL)
AROUND = 200
#: Compressed bytes that a string adds, per character, from which it counts as random.
NOVELTY = 0.6
#: Words that prime the compressor, at most.
DICTIONARY_WORDS = 4000

SPANS = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def sensitive_words(documents: DataFrame, most: int = DICTIONARY_WORDS) -> bytes:
    """The words in most lines that have a sensitive name, over all documents; the commonest last."""
    names = f"(?i){SENSITIVE}"
    lines = documents.filter(F.col("text").rlike(names)).select(F.explode(F.split("text", "\n")).alias("line"))
    words = lines.filter(F.col("line").rlike(names)).select(
        F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(r"([A-Za-z_]{4,})"), F.lit(1)))).alias("word")
    )
    found = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()
    return " ".join(r.word for r in reversed(found)).encode()


def surroundings(text: str, start: int, end: int) -> str:
    """The text around text[start:end], without any stretch of ``LEAST_LENGTH`` characters that this string has too.

    A key that is repeated, whole or inside a longer string, is thus as new as one that stands alone.
    """
    string, kept = text[start:end], []
    edge = LEAST_LENGTH - 1
    for low, high, first, last in (
        (max(0, start - AROUND), start, max(0, start - AROUND - edge), start),
        (end, end + AROUND, end, end + AROUND + edge),
    ):
        near, done = text[first:last], low - first
        for at in range(len(near) - edge):
            if near[at : at + LEAST_LENGTH] in string:
                kept.append(near[done:at])
                done = max(done, at + LEAST_LENGTH)
        kept.append(near[done : high - first])
    return "".join(kept)


class Scanner:
    """Scans texts with a compressor primed by ``dictionary``."""

    def __init__(self, dictionary: bytes):
        import zstandard

        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) > 7 else None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_checksum=False, write_content_size=False)

    def added_bytes(self, text: str, start: int, end: int) -> int:
        """Compressed bytes that text[start:end] adds to its surroundings, other copies of it taken out."""
        around = surroundings(text, start, end)
        without = len(self.compressor.compress(around.encode(errors="replace")))
        return len(self.compressor.compress((around + text[start:end]).encode(errors="replace"))) - without

    def is_novel(self, text: str, start: int, end: int) -> bool:
        return self.added_bytes(text, start, end) >= NOVELTY * (end - start)

    def novel_spans(self, text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Random strings near a sensitive name, on either side and on any line, that no ``known`` span covers.

        A string with neither letter nor digit between it and a secret is measured too: a list of keys is followed to its end.
        """
        bodies = [(m.start(1), m.start(1) + len(m[1].rstrip())) for m in PEM.finditer(text) if MIXED.match(m[1])]
        found = [("novel", *body) for body in bodies if self.is_novel(text, *body)]
        strings = [m.span() for m in LONG.finditer(text) if MIXED.match(m[0])]
        covers = sorted((start, end) for _, start, end in [*known, *found])
        covered_from, covered_to = [start for start, _ in covers], list(accumulate((end for _, end in covers), max))
        starts, ends = [start for start, _ in strings], [end for _, end in strings]
        suspect = [
            n for m in (NAME.finditer(text) if strings else ())
            for n in range(bisect_left(ends, m.start() - REACH), bisect_right(starts, m.end() + REACH))
        ]
        measured = set()
        while suspect:
            n = suspect.pop()
            if n in measured:
                continue
            measured.add(n)
            before = bisect_right(covered_from, starts[n])
            if not (before and covered_to[before - 1] >= ends[n]):
                if not self.is_novel(text, *strings[n]):
                    continue
                found.append(("novel", *strings[n]))
            if n and not SIGN.search(text, ends[n - 1], starts[n]):
                suspect.append(n - 1)
            if n + 1 < len(strings) and not SIGN.search(text, ends[n], starts[n + 1]):
                suspect.append(n + 1)
        return found

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """All spans as (kind, start, end), in order of start and then of kind."""
        if not text:
            return []
        found = [("hex", *m.span()) for m in HEX.finditer(text)]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        lower = text.lower()
        if any(name in lower for name in ASSIGNED_NAMES):
            found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
        if any(part in lower for part in SENSITIVE_PARTS):
            found += self.novel_spans(text, found)
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end) of every document; positions count characters, the end excluded.

    A null text counts as empty; a document without secrets has an empty list.
    """
    dictionary = sensitive_words(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(dictionary)
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in scanner.spans(text.as_py())] for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, ARROW_SPANS)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with ``mark`` in place of each secret; n_chars follows the text where it was known."""
    dictionary = sensitive_words(documents)

    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(dictionary)
        for batch in texts:
            yield pd.Series([_masked(t, scanner.spans(t), mark) for t in batch], dtype=object)

    changed = documents.withColumn("_text", masked("text"))
    columns = {"text": F.col("_text"), "n_chars": F.when(F.col("n_chars").isNotNull(), F.length("_text")).cast("long")}
    return changed.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in documents.columns])


def _masked(text: str | None, spans: list[tuple[str, int, int]], mark: str) -> str | None:
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return text if not spans else "".join([*out, text[done:]])


def _joined(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many spans of each known form, a digest of those, and all spans as text."""
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(documents).select(
        "doc_id", *[count(k) for k in KINDS if k != "novel"],
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"] != "novel")).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        count("novel"),
    )
