"""Finds test-set passages in training texts with a positional inverted index.

The index is split by documents: each row covers a few megabytes of texts and
lists, for every term in them, the positions where it stands.  A search looks
up a passage's rarest term first and follows the lists of its neighbours from
there, so passages that don't occur are given up after a few look-ups.  The
index is built once and answers any number of searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from jobshore.llm.frames import cut
from jobshore.llm.words import MARKS, Words, slices
from jobshore.session import ship_package

WINDOW = 13
# Test items are searched in blocks of about this many bytes of text.
ITEM_BLOCK_BYTES = 4 << 20

INDEX = ("block string, ids array<long>, bounds binary, terms binary, list_starts binary, positions binary")
SPANS = "array<struct<first:int,last:int,exact:boolean,item_id:string>>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), MARKS)
        order = np.argsort(words.hashes, kind="stable")
        terms, starts = np.unique(words.hashes[order], return_index=True)
        ids = batch.column("id")
        yield pa.RecordBatch.from_arrays([
            pa.array([uuid4().hex]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            *[pa.array([x.tobytes()], pa.binary()) for x in (
                words.bounds.astype(np.int64), terms, starts.astype(np.int64), order.astype(np.uint32))]],
            names=["block", "ids", "bounds", "terms", "list_starts", "positions"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of all texts, stored in the shared checkpoint folder.

    Terms are runs of letters and digits, A-Z taken as a-z.  Null and empty
    texts are in it without terms; a row with a null id is indexed too.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    return cut(texts.mapInArrow(_index, INDEX))


def _passages(items: list[tuple[str, str]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(item numbers, term hashes) of all passages, by passage length: every
    window of ``WINDOW`` terms, or the whole of a shorter item."""
    words = Words(pa.array([text for _, text in items], pa.string()), MARKS)
    found: dict[int, tuple[list, list]] = {}
    for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        size = min(WINDOW, int(b - a))
        for k in range(a, b - size + 1) if size else ():
            numbers, terms = found.setdefault(size, ([], []))
            numbers.append(i)
            terms.append(words.hashes[k:k + size])
    return [(np.array(n), np.array(t)) for n, t in found.values()]


class _Lists:
    """One index row's posting lists, ordered by term, then position."""

    def __init__(self, row: dict):
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.starts = np.append(np.frombuffer(row["list_starts"], np.int64), len(positions))
        self.span = len(positions) + 1
        self.entries = np.repeat(np.arange(len(self.terms)), np.diff(self.starts)) * self.span + positions

    def step(self, term: np.ndarray, at: np.ndarray, way: int) -> np.ndarray:
        """Each term's nearest position after ``at`` (way 1) or before it
        (way -1); far out of reach if there is none."""
        base = term * self.span
        i = np.searchsorted(self.entries, base + at, side="right" if way > 0 else "left") - (way < 0)
        entry = self.entries[np.clip(i, 0, len(self.entries) - 1)] - base
        valid = (i >= 0) & (i < len(self.entries)) & (entry >= 0) & (entry < self.span)
        return np.where(valid, entry, at + way * (1 << 40))

    def follow(self, rank: np.ndarray, which: np.ndarray, start: np.ndarray, at: np.ndarray, gap: int,
               way: int) -> np.ndarray:
        """Where each passage ends (way 1) or begins (way -1) if its term number
        ``start`` stands at ``at``; the nearest place if there are several, -1
        if there is none.  Every position within the gap is followed."""
        ends = np.full(len(at), -1, dtype=np.int64)
        row, steps = np.arange(len(at)), 0
        while len(row):
            steps += way
            column = start[row] + steps
            inside = (column >= 0) & (column < rank.shape[1])
            done, place = row[~inside], at[~inside]
            order = np.argsort(-way * place)  # the nearest is written last
            ends[done[order]] = place[order]
            row, at, column = row[inside], at[inside], column[inside]
            term, to, source = rank[which[row], column], at, np.arange(len(row))
            rows, places = [], []
            for _ in range(gap + 1):
                to = self.step(term[source], to, way)
                near = np.abs(to - at[source]) <= gap + 1
                source, to = source[near], to[near]
                rows.append(row[source])
                places.append(to)
            row, at = np.concatenate(rows), np.concatenate(places)
            if gap:
                row, at = np.divmod(np.unique(row * self.span + at), self.span)
        return ends

    def search(self, terms: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage number, first position, last position) of all matches with
        at most ``gap`` other words between neighbouring terms."""
        none = np.empty(0, dtype=np.int64)
        if not len(self.terms):
            return none, none, none
        rank = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = np.flatnonzero((self.terms[rank] == terms).all(axis=1))
        rank = rank[here]
        if not len(here):
            return none, none, none
        lengths = self.starts[rank + 1] - self.starts[rank]
        rarest = lengths.argmin(axis=1)
        rows = np.arange(len(here))
        count = lengths[rows, rarest]
        which = np.repeat(rows, count)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        anchor = rank[which, rarest[which]]
        first = last = self.entries[self.starts[anchor] + nth] - anchor * self.span
        last = self.follow(rank, which, rarest[which], last, gap, 1)
        keep = last >= 0
        which, first, last = which[keep], first[keep], last[keep]
        first = self.follow(rank, which, rarest[which], first, gap, -1)
        keep = first >= 0
        which, first, last = which[keep], first[keep], last[keep]
        same_text = (np.searchsorted(self.bounds, first, side="right")
                     == np.searchsorted(self.bounds, last, side="right"))
        return here[which[same_text]], first[same_text], last[same_text]


def _search(items, gap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in items.value]
        passages = _passages(items.value)
        for batch in batches:
            for row in batch.to_pylist():
                lists = _Lists(row)
                spans: list[dict] = [{} for _ in row["ids"]]
                for numbers, terms in passages:
                    which, first, last = lists.search(terms, gap)
                    exact = last - first == terms.shape[1] - 1
                    doc = np.searchsorted(lists.bounds, first, side="right") - 1
                    base = lists.bounds[doc]
                    order = np.lexsort((first, numbers[which], doc))
                    for d, i, a, b, e in zip(*[x[order].tolist() for x in (
                            doc, numbers[which], first - base, last - base, exact)]):
                        runs = spans[d].setdefault((i, e), [])  # overlapping matches make one span
                        if runs and a <= runs[-1][1] + 1:
                            runs[-1][1] = max(runs[-1][1], b)
                        else:
                            runs.append([a, b])
                found = [[{"first": a, "last": b, "exact": e, "item_id": names[i]}
                          for (i, e), runs in s.items() for a, b in runs] for s in spans]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(found)), pa.array(range(len(found)), pa.int32()),
                    pa.array(row["ids"], pa.int64()), pa.array(np.diff(lists.bounds)),
                    pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                                        ("exact", pa.bool_()), ("item_id", pa.string())])))],
                    names=["block", "row", "id", "n_words", "spans"])
    return run


def _blocks(items: DataFrame, id_col: str, text: str) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for r in items.select(F.col(id_col).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        block.append((r[0] or "", r[1]))
        size += len(r[1])
        if size >= ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_passages(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                  gap: int = 0) -> DataFrame:
    """Searches every test item's passages in the whole index.

    Returns for every indexed row ``id``, ``n_words`` and ``spans``: first and
    last word, the item's id as a string, and whether the words follow each
    other exactly as in the test item or only near each other, with up to
    ``gap`` other words between two of them.  Items without words match
    nothing; a null item id is the empty string.
    """
    spark = index.sparkSession
    found = None
    for block in _blocks(items, item_id, text):
        part = index.mapInArrow(_search(spark.sparkContext.broadcast(block), gap),
                                f"block string, row int, id long, n_words long, spans {SPANS}")
        found = part if found is None else found.union(part)
    return (found.groupBy("block", "row", "id", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans")).drop("block", "row"))


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the spans."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["last"] + 1 - F.greatest(a["end"], s["first"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["last"] + 1).alias("end")),
        lambda a: a["n"]).cast("long")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text",
                  gap: int = 0, least_percent: int = 5) -> DataFrame:
    """Indexes the documents and judges each one: contaminated if test
    passages cover at least ``least_percent`` percent of its words."""
    found = find_passages(build_index(docs, id_col, text), items, gap=gap)
    exact = F.filter("spans", lambda s: s["exact"])
    judged = found.select("id", "n_words", exact.alias("exact"), covered_words(exact).alias("n_hit"),
                          (F.size("spans") - F.size(exact)).cast("long").alias("n_near"))
    return judged.select(
        "id", "n_words", "n_hit", F.array_sort(F.array_distinct(F.transform("exact", lambda s: s["item_id"]))).alias("items"),
        "n_near", ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))).alias("contaminated"))
