"""Finds secrets in texts by comparing two character models.

A few formats are sure signs of a secret: a value assigned to a password or
token, an access key, a long hexadecimal number.  Other keys look like nothing
in particular, only random.  Two Markov models, one of random strings and one
of ordinary identifiers, both trained from labelled samples, tell them apart:
a string is a secret if the first explains it better by a clear margin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from jobshore.llm.key_samples import labelled_samples
from jobshore.llm.words import slices
from jobshore.session import ship_package

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Strings long enough to judge; white space and most marks end them.  Bare
# numbers (cards, phones) are not keys.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
START = len(CHARS)
FOUND = "array<struct<start:int,kind:int,end:int>>"


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed formats, ends exclusive, by start."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fixed formats, and the other long strings with their places."""
    for batch in slices(batches, "text"):
        fixed, strings = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans = fixed_formats(text)
            others = []
            for m in CANDIDATE.finditer(text):
                a, b = m.span()
                if not m.group().isdigit() and not any(a < end and start < b for start, _, end in spans):
                    others.append({"start": a, "value": m.group()})
            fixed.append([{"start": a, "kind": k, "end": b, "value": text[a:b]} for a, k, b in spans])
            strings.append(others)
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:-1],
            pa.array(fixed, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                                ("value", pa.string())]))),
            pa.array(strings, pa.list_(pa.struct([("start", pa.int32()), ("value", pa.string())])))],
            names=[*batch.schema.names[:-1], "fixed", "strings"])


@dataclass(frozen=True)
class CharacterModel:
    """log2 P(character | character before) for each of the two kinds."""
    random: np.ndarray
    ordinary: np.ndarray

    def margin(self, value: str) -> float:
        """How many bits for each character the random model explains the string better."""
        codes = [START, *[CHARS.find(c) for c in value if c in CHARS]]
        if len(codes) < 2:
            return 0.0
        ratio = self.random[codes[:-1], codes[1:]] - self.ordinary[codes[:-1], codes[1:]]
        return float(ratio.mean())


def train(samples: DataFrame, smoothing: float = 0.5) -> CharacterModel:
    """Learns both models from ``value`` strings and their label ``random``.

    Pairs of neighbouring characters are counted over all samples, so at most
    2 * 68 * 67 counts come back.  Unseen pairs are smoothed towards even
    chances: without samples both models are alike and nothing is a secret.
    """
    chars = F.split(F.regexp_replace("value", f"[^{CHARS[:62]}+/_=\\-]", ""), "")
    pairs = samples.select("random", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit("")), chars).alias("a"), chars.alias("b"))).alias("p"))
    counts = np.full((2, START + 1, START), smoothing)
    for r in pairs.filter("p.b != '' AND p.a IS NOT NULL").groupBy("random", "p.a", "p.b").count().collect():
        counts[int(r["random"]), CHARS.find(r["a"]) if r["a"] else START, CHARS.find(r["b"])] += r["count"]
    chances = np.log2(counts / counts.sum(axis=2, keepdims=True))
    return CharacterModel(random=chances[1], ordinary=chances[0])


def _judge(model, least_margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": s["start"], "kind": 3, "end": s["start"] + len(s["value"])}
                      for s in strings or [] if model.value.margin(s["value"]) >= least_margin]
                     for strings in batch.column("strings").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array(found, pa.list_(pa.struct(
                    [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))],
                names=[*batch.schema.names[:-1], "random"])
    return run


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", samples: DataFrame | None = None,
                 least_margin: float = 0.5) -> DataFrame:
    """Returns ``id`` and ``secrets`` for every row: start, kind (a position
    in ``KINDS``) and exclusive end in characters, ordered by start.

    ``samples`` are labelled strings (``value``, ``random``); without them those
    of ``key_samples`` serve.  Null and empty texts have no secrets; each row is
    judged on its own, whatever the other rows, its id or other columns.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        _scan, f"id {kind}, fixed array<struct<start:int,kind:int,end:int,value:string>>, "
               "strings array<struct<start:int,value:string>>")
    if samples is None:
        samples = spark.createDataFrame(labelled_samples(), "value string, random boolean")
    model = spark.sparkContext.broadcast(train(samples))
    fixed = F.transform("fixed", lambda s: F.struct(s["start"], s["kind"], s["end"])).cast(FOUND)
    judged = scanned.select("id", fixed.alias("fixed"), "strings").mapInArrow(
        _judge(model, least_margin), f"id {kind}, fixed {FOUND}, random {FOUND}")
    return judged.select("id", F.array_sort(F.concat("fixed", "random")).alias("secrets"))
