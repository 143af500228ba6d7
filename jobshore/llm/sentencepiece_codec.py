"""SentencePiece encoding and decoding for models of the merge (BPE) type.

The library merges the best pair of neighbours again and again.  The same
result is found here from left to right: take the longest piece that matches
(from one Aho-Corasick pass), check that merging it together with the piece
before would leave the two apart, else try the next shorter piece, and step
back where none fits.  A bit for each position that failed keeps the search
from trying it twice, so time grows with the text's length only.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from jobshore.llm.words import slices
from jobshore.session import ship_package

SPACE = "▁"
# No piece has a space after another character, so no merge crosses from a
# word to the spaces behind it: words can be encoded one by one.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS, CACHED_LENGTH = 500_000, 40


class Vocabulary:
    """The pieces of a model, in a form that is cheap to send to executors."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        self.end_id = model.eos_id()
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {model.id_to_piece(i): i for i in range(count) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        # Pieces that merging never arrives at can't be part of a result.  For
        # the others, the last merge says which two pieces they were made of.
        self.made_of: dict[str, tuple[str, str]] = {}
        self.reached = [p for p in self.ids if self.merge(p) == [p]]

    def merge(self, text: str) -> list[str]:
        """Plain merging: the best-scored pair first, the leftmost of equals."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            if len(parts) == 2:
                self.made_of[text] = parts[0], parts[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' joined text gives just these two.

        Re-merges backwards: of the two pieces that touch at the border, the
        one made last is taken apart again.  Before its making the border
        pieces stood side by side; had their union a better score than that
        merge (or an equal one further left), it would have come first.
        """
        if left[-1] == SPACE and right[0] == SPACE:  # runs of spaces share one score
            return self.merge(left + right) == [left, right]
        scores, made_of = self.scores, self.made_of
        limit, limit_right = -math.inf, False  # the merge that used up a border piece, and its side
        while True:
            union = scores.get(left + right)
            if union is not None and (union > limit or union == limit and limit_right):
                return False
            a = scores[left] if left in made_of else math.inf
            b = scores[right] if right in made_of else math.inf
            if a == b == math.inf:
                return True
            if a < b:
                limit, limit_right, left = a, False, made_of[left][1]
            else:
                limit, limit_right, right = b, True, made_of[right][0]


class Codec:
    """Encodes words to ids and ids to text; remembers short words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.reached:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        reached = set(vocabulary.reached)
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in reached), None)
                        for p in vocabulary.reached}
        self.pieces = {i: p.replace(SPACE, " ") for p, i in vocabulary.ids.items()}
        self.bytes = {i: b for b, i in enumerate(vocabulary.byte_ids)}
        self.together: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[str, str]] = {}
        self.older_words: dict[str, tuple[str, str]] = {}
        self.decimal = [str(i) for i in range(1 + max([*vocabulary.ids.values(), *vocabulary.byte_ids]))]

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text gives just these two again."""
        if len(self.together) >= 4 * CACHED_WORDS:
            self.together.clear()
        apart = self.together[left, right] = self.vocabulary.stay_apart(left, right)
        return apart

    def split(self, word: str) -> list[str]:
        """The word's pieces; a character without a piece stands alone."""
        longest: list[str | None] = [None] * len(word)
        for end, (back, piece) in self.automaton.iter(word):
            longest[end - back] = piece  # of one start, longer pieces end later
        pieces: list[str] = []
        failed = bytearray(len(word) + 1)
        at, shorter, together, n = 0, self.shorter, self.together, len(word)
        piece = longest[0] or word[0]
        while True:
            before = pieces[-1] if pieces else None
            while piece is not None:
                end = at + len(piece)
                if not failed[end]:
                    apart = before is None or together.get((before, piece))
                    if apart or apart is None and self._apart(before, piece):
                        break
                piece = shorter.get(piece)
            if piece is not None:
                pieces.append(piece)
                at = end
                if at == n:
                    return pieces
                piece = longest[at] or word[at]
            else:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)

    def ids(self, word: str) -> list[int]:
        own = self.vocabulary.ids
        pieces = self.split(word)
        try:
            return [own[piece] for piece in pieces]
        except KeyError:  # characters without a piece become their bytes
            by_byte = self.vocabulary.byte_ids
            return [i for piece in pieces for i in (
                [own[piece]] if piece in own else [by_byte[b] for b in piece.encode()])]

    def text(self, ids: list[int]) -> str:
        """The ids' text, with the space that stands before a first word."""
        try:
            return "".join([self.pieces[i] for i in ids])
        except KeyError:
            parts, raw = [], bytearray()
            for i in ids:
                if i in self.bytes:
                    raw.append(self.bytes[i])
                    continue
                parts += [raw.decode(errors="replace"), self.pieces.get(i, "")]
                raw.clear()
            return "".join(parts) + raw.decode(errors="replace")

    def word(self, word: str) -> tuple[str, str]:
        """(ids joined by spaces, their text) of a word."""
        known = self.older_words.get(word)
        if known is None:
            ids = self.ids(word)
            known = " ".join([self.decimal[i] for i in ids]), self.text(ids)
        if len(word) <= CACHED_LENGTH:
            if len(self.words) >= CACHED_WORDS:  # words not met since the last time are forgotten
                self.older_words, self.words = self.words, {}
            self.words[word] = known
        return known

    def encode(self, text: str) -> tuple[str, str]:
        """(ids with the end id, joined by spaces; the ids decoded again)."""
        end = str(self.vocabulary.end_id)
        if not text:
            return end, ""
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        known = [*map(self.words.get, words)]
        if None in known:
            known = [k or self.word(w) for k, w in zip(known, words)]
        ids, texts = zip(*known)
        return f"{' '.join(ids)} {end}", "".join(texts)[1:]


@lru_cache(maxsize=1)
def _codec(vocabulary: Vocabulary) -> Codec:
    """Kept by a Python worker, whose next tasks meet many of the same words."""
    return Codec(vocabulary)


def _coded(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in slices(batches, "text"):
            coded = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array([i for i, _ in coded], pa.string()),
                pa.array([i.count(" ") + 1 for i, _ in coded], pa.int64()),
                pa.array([t for _, t in coded], pa.string())],
                names=[*batch.schema.names[:-1], "token_ids", "n_tokens", "decoded"])
    return run


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text and decodes it again.

    Returns ``id``, ``token_ids`` (decimal ids joined by spaces, the end id
    last), ``n_tokens`` and ``decoded``.  Null and empty texts have the end id
    only.  Each row is coded on its own, so repeated rows, null ids and other
    columns don't matter.  The model is read where the job is started.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        _coded(vocabulary), f"id {kind}, token_ids string, n_tokens long, decoded string")
