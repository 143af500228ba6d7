"""Scores texts with a probabilistic suffix tree learned from the corpus.

The tree predicts a text's next character from the ones before it, across the
borders of words.  A context becomes a state only if it is frequent and its
next characters are distributed clearly otherwise than those of its own suffix;
contexts so vary in length.  A character is scored by the longest state that
fits, smoothed by the shorter ones.  A plain model of whole words is scored
beside it for comparison.

Texts are worked on in blocks of some megabytes.  A block lists each of its
words and contexts once, so the corpus-wide counts travel once for each block
and word or context.  The tree is split by the characters nearest to the
predicted one: a state and its longer forms lie together, and no task ever
needs the whole tree or vocabulary.  Blocks lie on disk between the steps, so
their larger columns are compressed, and counts within a block take 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from jobshore.llm.frames import cut
from jobshore.llm.words import BLANKS, Words, mix, slices
from jobshore.session import ship_package

BLOCK_BYTES = 16 << 20
BUCKET_COUNTS = 2_000_000  # word counts that one group of the vocabulary holds
BUCKET_BYTES = 16 << 20  # text whose contexts one part of the tree holds
SLICE_CHARS = 2 << 20
DEPTH = 5
STEM = 3  # contexts shorter than this are shared by all parts of the tree
SPACE, TEXT_END = 0x20, 0xFF  # UTF-8 never uses the latter
SYMBOLS = 256
SMOOTHING = 4.0

BLOCK = ("block string, ids array<long>, held_out array<boolean>, bounds binary, tokens binary, "
         "hashes binary, train_counts binary, lengths binary, letters binary, n_terms long, "
         "train_tokens long, train_texts long, n_bytes long")


def _squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type, n: int) -> np.ndarray:
    """The ``n`` values that ``_squeezed`` got."""
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd"), kind)


def _context_codes(codes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's ascending codes, which travel as their differences, and their counts."""
    n = np.frombuffer(counts, np.uint32)
    return np.cumsum(_restored(codes, np.uint64, len(n)), dtype=np.uint64), n


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` one after the other."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return data[shift + np.arange(len(shift))]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[tuple] = []

    def block() -> pa.RecordBatch:
        ids, held, counts, tokens, hashes, lengths, letters = zip(*parts)
        sizes = np.cumsum([0, *map(len, hashes)])
        terms, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        tokens = np.concatenate([place[a + t] for a, t in zip(sizes, tokens)])
        lengths, letters = np.concatenate(lengths), np.concatenate(letters)
        starts = np.cumsum(lengths) - lengths
        counts, held = np.concatenate(counts), np.concatenate(held)
        train = np.bincount(tokens[~np.repeat(held, counts)], minlength=len(terms))
        ids = pa.concat_arrays(ids)
        parts.clear()
        return pa.RecordBatch.from_arrays([
            pa.array([uuid4().hex]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(held)),
            *[pa.array([x], pa.binary()) for x in (
                np.cumsum([0, *counts]).astype(np.int64).tobytes(),
                _squeezed(tokens.astype(np.int32)), terms.tobytes(),
                train.astype(np.uint32).tobytes(), lengths[first].astype(np.int32).tobytes(),
                _squeezed(_gather(letters, starts[first], lengths[first])))],
            pa.array([len(terms)]), pa.array([int(train.sum())]), pa.array([int((~held).sum())]),
            pa.array([int(lengths[first][tokens].sum())])],
            names=[c.split()[0] for c in BLOCK.split(", ")])

    size = 0
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), BLANKS)
        terms, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        lengths = words.ends[first] - words.starts[first]
        parts.append((batch.column("id"), batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool),
                      np.diff(words.bounds), place, terms, lengths, _gather(words.data, words.starts[first], lengths)))
        size += len(words.data)
        if size >= BLOCK_BYTES:
            yield block()
            size = 0
    if parts:
        yield block()


def _by_bucket(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's words and counts, split by ranges of the hash."""
        edges = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
        for batch in batches:
            for block, hashes, counts in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                hashes, counts = np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.uint32)
                cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * buckets), pa.array(range(buckets), pa.int32()),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["block", "bucket", "hashes", "counts"])
    return run


def _totals(group: pa.Table) -> pa.Table:
    """Corpus-wide counts of one range of words, for each block that has them."""
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("hashes")]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group.column("counts")])
    terms, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.zeros(len(terms), dtype=np.int64)
    np.add.at(totals, place, counts.astype(np.int64))
    known = [int((totals > 0).sum())] + [0] * (len(hashes) - 1)
    cuts = np.cumsum([0, *map(len, hashes)])
    return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                     "totals": pa.array([totals[place[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     "known_words": pa.array(known, pa.int64())})


def _contexts(bounds: np.ndarray, tokens: np.ndarray, lengths: np.ndarray,
              letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, code, text number from there) of every symbol, some texts at a time.

    A text is its words, each after a space, and an end.  A code holds the
    symbol in its lowest byte and above it, nearest first, up to ``DEPTH``
    symbols before it; zero bytes fill up at a text's start.
    """
    size = lengths.astype(np.int64)
    starts = np.cumsum(size) - size
    chars = np.diff(np.append(0, np.cumsum(size[tokens] + 1))[bounds]) + 1
    group = np.cumsum(chars) // SLICE_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(chars)]
    for a, b in zip(cuts, cuts[1:]):
        words, n = tokens[bounds[a]:bounds[b]], chars[a:b]
        text_of_word = np.repeat(np.arange(b - a), np.diff(bounds[a:b + 1]))
        ends = np.cumsum(n)
        spaces = np.cumsum(size[words] + 1) - size[words] - 1 + text_of_word
        text = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
        inner = np.ones(len(text), dtype=bool)
        inner[spaces] = inner[ends - 1] = False
        text[inner] = _gather(letters, starts[words], size[words])
        text[spaces], text[ends - 1] = SPACE, TEXT_END
        code = text.copy()
        for k in range(1, DEPTH + 1):
            code[k:] |= text[:-k] << np.uint64(8 * k)
        for k in range(DEPTH):  # nothing of the text before
            at = (ends - n + k)[n > k]
            code[at] &= np.uint64((1 << 8 * (k + 1)) - 1)
        yield a, code, np.repeat(np.arange(b - a), n)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, ordered, with its total."""
    found, place = np.unique(codes, return_inverse=True)
    return found, np.bincount(place, counts, minlength=len(found)).astype(np.int64)


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    bounds, lengths = np.frombuffer(row["bounds"], np.int64), np.frombuffer(row["lengths"], np.int32)
    return (bounds, _restored(row["tokens"], np.int32, int(bounds[-1])), lengths,
            _restored(row["letters"], np.uint8, int(lengths.sum(dtype=np.int64))))


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    """The part of the tree for each code, by the ``STEM`` symbols before the predicted one."""
    return mix(codes >> np.uint64(8) & np.uint64((1 << 8 * STEM) - 1)) % np.uint64(buckets)


def _count_contexts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's codes and how often they occur in learning, by bucket."""
        for batch in batches:
            for row in batch.to_pylist():
                learned = ~np.array(row["held_out"], dtype=bool)
                parts = []
                for first, code, text in _contexts(*_unpack(row)):
                    parts.append(_summed(code, learned[first + text]))
                code, n = _summed(*[np.concatenate(x) for x in zip(*parts)])
                bucket = _bucket(code, buckets)
                order = np.argsort(bucket, kind="stable")
                code, n = code[order], n[order].astype(np.uint32)
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64)).tolist()
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        yield pa.RecordBatch.from_arrays([
                            pa.array([row["block"]]), pa.array([i], pa.int32()),
                            pa.array([_squeezed(np.diff(code[a:b], prepend=np.uint64(0)))], pa.binary()),
                            pa.array([n[a:b].tobytes()], pa.binary())],
                            names=["block", "bucket", "codes", "counts"])
    return run


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the codes cut to less than ``STEM`` symbols of context."""
    for batch in batches:
        for codes, counts in zip(batch.column("codes").to_pylist(), batch.column("counts").to_pylist()):
            code, n = _context_codes(codes, counts)
            code, n = _summed(code & np.uint64((1 << 8 * STEM) - 1), n)
            yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(n)], names=["code", "n"])


@dataclass(frozen=True)
class Chances:
    """For each code the chance of its symbol by the states so far, and its
    plain share after the longest context so far."""
    codes: np.ndarray
    chance: np.ndarray
    share: np.ndarray


def grow(codes: np.ndarray, counts: np.ndarray, depths: range, chance: np.ndarray, share: np.ndarray,
         least_count: int, least_gain: float) -> Chances:
    """Adds the states of the given context lengths, shortest first.

    A context is a state if it occurs ``least_count`` times and its next
    symbols diverge from those of the context one symbol shorter by
    ``least_gain`` nats in all (count times Kullback-Leibler divergence).
    """
    chance, share = chance.copy(), share.copy()
    for k in depths:
        # The context must really have k symbols: its k-th byte isn't filling.
        fits = np.flatnonzero((codes >> np.uint64(8 * k) & np.uint64(0xFF)) > 0) if k else np.arange(len(codes))
        found, first, place = np.unique(codes[fits] & np.uint64((1 << 8 * (k + 1)) - 1),
                                        return_index=True, return_inverse=True)
        n = np.bincount(place, counts[fits], minlength=len(found))
        context = np.unique(found >> np.uint64(8), return_inverse=True)[1]
        total = np.bincount(context, n)[context] if len(found) else n
        seen = n > 0
        now = np.divide(n, total, out=np.zeros(len(n)), where=total > 0)
        terms = np.zeros(len(n))
        terms[seen] = n[seen] * np.log(now[seen] / share[fits][first][seen])
        state = (total >= max(1, least_count)) if len(found) else seen
        if k:
            state &= np.bincount(context, terms)[context] >= least_gain if len(found) else seen
        state = state[place]
        at = fits[state]
        chance[at] = (n[place][state] + SMOOTHING * chance[at]) / (total[place][state] + SMOOTHING)
        share[fits] = now[place]
    return Chances(codes, chance, share)


def _grow_bucket(stems, least_count: int, least_gain: float):
    def run(group: pa.Table) -> pa.Table:
        """One part of the tree, and the chances of each block's codes by it."""
        codes, counts = zip(*[_context_codes(x.as_buffer(), y.as_buffer())
                              for x, y in zip(group.column("codes"), group.column("counts"))])
        cuts = np.cumsum([0, *map(len, codes)])
        code, place = np.unique(np.concatenate(codes), return_inverse=True)
        n = np.bincount(place, np.concatenate(counts))
        stem = stems.value
        i = np.searchsorted(stem.codes, code & np.uint64((1 << 8 * STEM) - 1))
        chance = np.log10(grow(code, n, range(STEM, DEPTH + 1), stem.chance[i], stem.share[i],
                               least_count, least_gain).chance)
        chance = chance.astype(np.float32)
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"), "chances": pa.array(
            [chance[place[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})
    return run


def learn_tree(blocks: DataFrame, buckets: int, least_count: int = 10, least_gain: float = 10.0) -> DataFrame:
    """Learns the tree in ``buckets`` parts and returns, for each block and
    ``bucket``, the log10 ``chances`` of the symbols of its codes there, in their order.

    What makes a state doesn't depend on the corpus' size, so more texts teach
    rarer contexts.
    """
    spark = blocks.sparkSession
    counted = cut(blocks.select("block", "held_out", "bounds", "tokens", "lengths", "letters").mapInArrow(
        _count_contexts(buckets), "block string, bucket int, codes binary, counts binary"))
    rows = (counted.select("codes", "counts").mapInArrow(_stems, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow())
    codes, counts = rows.column("code").to_numpy().astype(np.uint64), rows.column("n").to_numpy()
    even = np.full(len(codes), 1 / SYMBOLS)
    stems = spark.sparkContext.broadcast(grow(codes, counts, range(STEM), even, even, least_count, least_gain))
    return counted.groupBy("bucket").applyInArrow(
        _grow_bucket(stems, least_count, least_gain), "block string, bucket int, chances binary")


def _score(tokens: int, words: int, texts: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = tokens + 0.5 * (words + 1)
        for batch in batches:
            for row in batch.to_pylist():
                totals = np.concatenate([np.frombuffer(t["totals"], np.int64)
                                         for t in sorted(row["parts"], key=lambda t: t["bucket"])])
                base = np.log10((totals + 0.5) / below)
                bounds, found, lengths, letters = _unpack(row)
                # The chances come without their codes, in the order in which these were sent.
                codes = np.unique(np.concatenate([
                    np.unique(code) for _, code, _ in _contexts(bounds, found, lengths, letters)]))
                chances = np.empty(len(codes), dtype=np.float32)
                chances[np.argsort(_bucket(codes, buckets), kind="stable")] = np.concatenate([
                    np.frombuffer(t["chances"], np.float32) for t in sorted(row["tree"], key=lambda t: t["bucket"])])
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                score = np.zeros(len(bounds) - 1)
                for first, code, number in _contexts(bounds, found, lengths, letters):
                    own, place = np.unique(code, return_inverse=True)
                    sums = np.bincount(number, chances[np.searchsorted(codes, own)][place])
                    score[first:first + len(sums)] = sums

                def summed(values: np.ndarray) -> np.ndarray:
                    return np.bincount(text, values[found], minlength=len(bounds) - 1)

                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()),
                    pa.array(np.diff(bounds) + 1),
                    pa.array(summed((totals > 0).astype(float)).astype(np.int64) + int(texts > 0)),
                    pa.array(np.full(len(bounds) - 1, tokens)),
                    pa.array(summed(base) + np.log10((texts + 0.5) / below)), pa.array(score)],
                    names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text with models learned from the rows not ``held_out``.

    ``held_out`` is a boolean column; null counts as false.  Tokens are runs
    of characters other than white space, A-Z taken as a-z, and one end for
    each text.  Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (of
    them seen in learning), ``train_tokens``, ``base_score`` (log10
    probability by single words) and ``score`` (by the suffix tree).  A null
    or empty text is just its end.  Rows are scored one by one, so repeated or
    null ids are fine; other columns aren't read.
    """
    ship_package(docs.sparkSession)
    blocks = cut(docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text).alias("text")).mapInArrow(_blocks, BLOCK))
    size = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_terms", "train_tokens", "train_texts", "n_bytes")]).first()
    buckets = 12 + size[0] // BUCKET_COUNTS
    totals = cut(blocks.select("block", "hashes", "train_counts")
                 .mapInArrow(_by_bucket(buckets), "block string, bucket int, hashes binary, counts binary")
                 .groupBy("bucket").applyInArrow(_totals, "block string, bucket int, totals binary, known_words long"))
    known = totals.agg(F.coalesce(F.sum("known_words"), F.lit(0))).first()[0]
    parts_of_tree = 4 + size[3] // BUCKET_BYTES
    tree = learn_tree(blocks, parts_of_tree).groupBy("block").agg(
        F.collect_list(F.struct("bucket", "chances")).alias("tree"))
    parts = totals.groupBy("block").agg(F.collect_list(F.struct("bucket", "totals")).alias("parts"))
    return (blocks.select("block", "ids", "held_out", "bounds", "tokens", "lengths", "letters")
            .join(parts, "block").join(tree, "block").mapInArrow(
                _score(size[1] + size[2], known + int(size[2] > 0), size[2], parts_of_tree),
                "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double"))
