"""Count the tokens of whole texts, however long, exactly as the tokenizer library does.

A huge text is encoded in overlapping chunks. A cut can change tokens near it,
so two neighbouring chunks are joined only where their encodings agree: at a
run of token boundaries that both have inside the overlap. Where no such run
exists, the overlap is doubled until it does or covers the rest of the text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from chronolake.llm.batches import map_rows
from chronolake.llm.tables import read_corpus

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Equal spans in a row that prove two encodings to be in step.
STABLE_SPANS = 8
# Pieces that one task remembers, about 150 bytes each.
MEMORY = 1_000_000
# White space on which every library agrees; what lies between is a word here.
WORD = re.compile(r"[^ \t\n\r\f\v]+")
# Any but the Latin characters that lower-case and normalise one by one, or what may begin a special token.
STRANGE = re.compile("[^\\t-\\r -~\u00a1-\u012f\u0131-\u024f]|<\\|")
# Start, end and number of tokens of a stretch of text.
Spans = list[tuple[int, int, int]]


def is_plain(text: str) -> bool:
    return STRANGE.search(text) is None


def meeting_point(left: Spans, right: Spans, run: int = STABLE_SPANS) -> tuple[int, int] | None:
    """Indexes from which ``left`` and ``right`` go on alike, in the middle of ``run`` equal spans, or None.

    Both are sorted and in the text's coordinates. The last span of ``left`` and
    the first of ``right`` touch a cut and don't count.
    """
    at = {span: i for i, span in enumerate(left[:-1])}
    for j in range(1, len(right) - run + 1):
        i = at.get(right[j])
        if i is not None and i + run < len(left) and left[i : i + run] == right[j : j + run]:
            return i + run // 2, j + run // 2
    return None


def count_long_text(
    text: str, encode: Callable[[str], Spans], chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """Number of tokens of ``text``, encoding about ``chunk`` characters at a time where chunks align."""
    end = min(chunk, len(text))
    spans = encode(text[:end])
    total = 0
    while end < len(text):
        back = overlap
        while True:
            start = max(0, end - back)
            stop = min(len(text), start + max(chunk, 2 * back))
            following = [(a + start, b + start, n) for a, b, n in encode(text[start:stop])]
            if met := meeting_point(spans, following):
                total += sum(n for _, _, n in spans[: met[0]])
                spans = following[met[1] :]
                break
            if start == 0:
                # This encoding covers the text so far and replaces all earlier ones.
                total, spans = 0, following
                break
            back *= 2
        end = stop
    return total + sum(n for _, _, n in spans)


class TokenCounter:
    """Counts tokens as the tokenizer in the file at ``path`` gives them.

    Some tokenizers encode one by one the pieces that their own split pattern
    finds, and drop white space. The counts of such pieces are remembered. With
    other tokenizers, and for words in scripts that normalise by context, the
    library encodes the text.
    """

    def __init__(self, path: str, chunk: int = CHUNK_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = self._piece_pattern()
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.chunk = chunk
        self.known: dict[str, int] = {}

    def _piece_pattern(self) -> regex.Pattern | None:
        """The split pattern of a lower-casing byte-level tokenizer that keeps only what it matches."""
        settings = json.loads(self.tokenizer.to_str())
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        norms = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or norms != ["NFC", "Replace", "Lowercase"]:
            return None
        split, level = steps
        fits = split["behavior"] == "Removed" and split["invert"] and not (level["add_prefix_space"] or level["use_regex"])
        return regex.compile(split["pattern"]["Regex"]) if fits else None

    def _library(self, text: str) -> int:
        return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remember the counts of all ``pieces``, whatever else has to be forgotten for them."""
        if len(self.known) > MEMORY:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            shown = piece if piece.isascii() else self.bytes.pre_tokenize_str(piece)[0][0]
            self.known[piece] = len(self.tokenizer.model.tokenize(shown))

    def spans(self, text: str) -> Spans:
        """Tokens of ``text`` with their places, or whole pieces with their places and token counts."""
        if self.pieces is None or not is_plain(text):
            return [(a, b, 1) for a, b in self.tokenizer.encode(text, add_special_tokens=False).offsets]
        found = list(self.pieces.finditer(text.lower()))
        self._learn(m[0] for m in found)
        return [(*m.span(), self.known[m[0]]) for m in found]

    def count(self, text: str) -> int:
        if len(text) > self.chunk:
            return count_long_text(text, self.spans, self.chunk)
        if self.pieces is None:
            return self._library(text)
        if not is_plain(text):
            words = WORD.findall(text)
            strange = [w for w in words if not is_plain(w)]
            return sum(map(self._library, strange)) + self.count(" ".join(w for w in words if is_plain(w)))
        found = self.pieces.findall(text.lower())
        self._learn(found)
        return sum(map(self.known.__getitem__, found))


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether they exceed ``limit``.

    No begin, end or padding tokens are added and nothing is cut off. Special
    token strings inside a text count as the library takes them by default. A
    null or empty text has 0 tokens. Every executor must be able to read ``path``.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(path)
        for doc_id, text in rows:
            n = counter.count(text or "")
            yield doc_id, len((text or "").encode()), n, n > limit

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the lower-case vocabulary with word ends."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_corpus(spark, root, "documents"), path)
