"""Removes passages that occurred before, by windows of three lines.

Every three consecutive lines are hashed together, overlapping, and counted
over all texts.  Of a repeated window the first occurrence stays; the lines
that later ones cover are removed, so a long repeated passage, which is a run
of overlapping windows, goes as a whole.

Long lines are cut into pieces of at most ``REACH`` words, each a line of its
own.  The words themselves say where: of every ``REACH`` neighbouring words the
one with the smallest hash begins a piece.  A passage is so cut at the same
places wherever it stands, and any 51 words hold three whole pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from jobshore.llm.frames import bound, cut, packed, stored, unpacked

WINDOW = 3
REACH = 12
# With the white space around it.  Scripts written without spaces count by character.
# ASCII has a class of its own, since ranges beyond it take three times as long to match.
WORD = (r"\s*+(?:(?:[!-~]++|[^\s!-~\u0e00-\u0eff\u3000-\u9fff]++)++|[\u0e00-\u0eff\u3000-\u9fff])\s*+"
        r"|\s++")
WIDE = r"[\u0085\u0e00-\u0eff\u3000-\u9fff]"
PLACES = (1 << 24) - 1


def _pieces(words: Column, trimmed: Callable[[Column], Column], gap: str, line: Column) -> Column:
    """The line's pieces, which joined by ``gap`` give the line again."""

    def starts(codes: Column) -> Column:
        # Minima of each word and its 1, 3, 7 and then 11 forerunners.  Arrays are moved
        # by nulls, which count for nothing; the incomplete minima at both ends go.
        def least(a: Column, b: Column, behind: int) -> Column:
            return F.zip_with(a, F.concat(F.array(*[F.lit(None).cast("long")] * behind), b), lambda x, y: F.least(x, y))

        smallest = bound(bound(least(codes, codes, 1), lambda two: least(two, two, 2)),
                         lambda four: bound(least(four, four, 4), lambda eight: least(eight, four, 8)))
        return F.array_distinct(F.concat(F.array(F.lit(0)), F.transform(
            F.array_distinct(F.slice(smallest, REACH, F.size(codes) - (REACH - 1))),
            lambda c: (PLACES - c.bitwiseAND(PLACES)).cast("int"))))

    # The place in the low bits tells which word is smallest, the last of equal ones.
    codes = F.transform(words, lambda w, i: F.xxhash64(trimmed(w)).bitwiseOR(PLACES).bitwiseXOR(i))
    return F.when(F.size(words) <= REACH, F.array(line)).otherwise(bound(bound(codes, starts), lambda s: F.transform(
        s, lambda a, k: F.array_join(F.slice(words, a + 1, F.coalesce(F.get(s, k + 1), F.size(words)) - a), gap))))


def _lines(text: Column, made: Callable[[Column, str, Column, bool], Column]) -> Column:
    """``made`` of the pieces of each line of the text.

    It gets the pieces, what stands between them, what follows the last one
    and whether the pieces may have white space around them.
    """

    def line(body: Column, end: Column) -> Column:
        # Where single spaces alone part the words, splitting there gives the same words for less.
        uneven = (body.startswith(" ") | body.endswith(" ") | body.contains("  ") | body.contains("\t")
                  | body.contains("\r") | body.contains("\x0b") | body.contains("\f")
                  | ((F.length(body) < F.octet_length(body)) & body.rlike(WIDE)))
        whole = F.concat(body, end)
        return F.when(uneven, bound(bound(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lambda words: _pieces(
            words, lambda w: F.btrim(w, F.lit(" \t\r\n")), "", whole)), lambda p: made(p, "", F.lit(""), True))).otherwise(
            bound(bound(F.split(body, " "), lambda words: _pieces(words, lambda w: w, " ", body)),
                  lambda p: made(p, " ", end, False)))

    # What follows the last line end is a line only if it isn't empty.
    return bound(F.split(F.coalesce(text, F.lit("")), "\n"), lambda bodies: F.transform(
        F.when(F.element_at(bodies, -1) == "", F.slice(bodies, 1, F.size(bodies) - 1)).otherwise(bodies),
        lambda body, i: line(body, F.when(i + 1 < F.size(bodies), "\n").otherwise(""))))


def _texts(text: Column) -> Column:
    """The lines, which joined give the text again."""
    return F.flatten(_lines(text, lambda pieces, gap, end, loose: F.transform(
        pieces, lambda x, k: F.concat(x, F.when(k + 1 < F.size(pieces), gap).otherwise(end)))))


def _measured(text: Column) -> Column:
    """The lines' numbers of characters, and hashes of what stands between spaces and line ends around them."""
    return _lines(text, lambda pieces, gap, end, loose: F.struct(
        F.transform(pieces, lambda x, k: F.length(x) + F.when(k + 1 < F.size(pieces), len(gap)).otherwise(
            F.length(end))).alias("chars"),
        F.transform(pieces, lambda x: F.xxhash64(F.btrim(x, F.lit(" \r\n")) if loose else x)).alias("hashes")))


def _window_size(chars: Column, start: Column, min_chars: int) -> Column:
    """How many lines the window has: three, or twice as many and so on until
    they have ``min_chars`` characters.

    The text's last window grows backwards, its size is negative; null is no
    window.
    """
    forward = backward = F.lit(None).cast("int")
    for n in (16 * WINDOW, 8 * WINDOW, 4 * WINDOW, 2 * WINDOW):
        after, before = [F.aggregate(F.slice(chars, F.greatest(at, F.lit(0)) + 1, n), F.lit(0), lambda a, c: a + c)
                         for at in (start, F.size(chars) - n)]
        forward, backward = F.when(after >= min_chars, n).otherwise(forward), F.when(before >= min_chars, -n).otherwise(backward)
    three = sum((F.coalesce(F.get(chars, start + k), F.lit(0)) for k in range(WINDOW)), F.lit(0))
    return (F.when(three >= min_chars, WINDOW).when(start + WINDOW < F.size(chars), forward).otherwise(backward))


def _windows(chars: Column, hashes: Column, min_chars: int) -> Column:
    """Each window's hash by its first line, null for none; a text of one or
    two lines is one window."""

    def grown(i: Column) -> Column:
        # Windows that grew backwards equal only others that end a text.
        return bound(_window_size(chars, i, min_chars), lambda n: F.when(
            n > 0, F.xxhash64(F.slice(hashes, i + 1, n))).when(
            n < 0, F.xxhash64(F.slice(hashes, F.greatest(F.size(chars) + n, F.lit(0)) + 1, -n), F.lit("end"))))

    # Most windows are three lines; their hashes one by one give what the slice of them gives, for less.
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(chars) - WINDOW, F.lit(0))), lambda i: F.when(
        sum((F.get(chars, i + k) for k in range(1, WINDOW)), F.get(chars, i)) >= min_chars,
        F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])).otherwise(grown(i)))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          min_chars: int = 60) -> DataFrame:
    """Returns the rows with later occurrences of repeated passages cut out of
    ``text``, and ``n_lines`` and ``n_removed_lines``.

    The first occurrence is the one in the row with the smallest id (a null id
    comes first), and in it the earliest.  Windows of less than ``min_chars``
    characters (headings, list marks) take in more lines.  A text all of whose
    lines are repeats becomes empty.  Null texts stay null.  Rows that agree
    in id and text count as one row, and all keep the same lines.  Input
    columns named like a result are replaced.
    """
    key = {"id": F.col(id_col), "text_hash": F.xxhash64(F.col(text))}
    names = list(key)
    hashed = stored(docs.select(*[c.alias(name) for name, c in key.items()], bound(
        _measured(F.col(text)), lambda m: bound(F.flatten(m.getField("chars")), lambda chars: bound(
            F.flatten(m.getField("hashes")), lambda hashes: F.struct(
                F.size(chars).alias("n_lines"), _windows(chars, hashes, min_chars).alias("windows"))))
    ).alias("w")).select(*names, "w.*"))
    windows = hashed.select(*names, F.posexplode("windows").alias("pos", "window")).filter("window IS NOT NULL")
    repeated = cut(windows.groupBy("window").count().filter("count > 1").select("window"))
    found = stored(windows.join(repeated, "window", "left_semi"))
    place = F.struct(*names, "pos")
    first = cut(found.groupBy("window").agg(F.min(place).alias("first")))
    later = (found.join(first, "window").filter(place != F.col("first"))
             .groupBy(F.struct(*names).alias("key")).agg(F.collect_set("pos").alias("starts")))
    sizes = hashed.groupBy(F.struct(*names).alias("key")).agg(F.first("n_lines").alias("n_lines"))

    def without(lines: Column) -> Column:
        """The text without the windows at ``starts``, and how many lines went."""
        def window(i: Column, n: Column, size: Column) -> Column:
            return F.when(n > 0, F.sequence(i, F.least(i + n, size) - 1)).otherwise(
                F.sequence(F.greatest(size + n, F.lit(0)), size - 1))

        covered = bound(F.transform(lines, F.length), lambda chars: F.array_distinct(F.flatten(F.transform(
            "starts", lambda i: bound(_window_size(chars, i, min_chars), lambda n: window(i, n, F.size(chars)))))))
        return bound(covered, lambda c: F.struct(
            F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), c),
                                     lambda i: F.get(lines, i)), "").alias("text"),
            F.size(c).alias("n_removed")))

    frame = packed(docs, key=F.struct(*[c.alias(name) for name, c in key.items()])).join(sizes, "key", "left").join(later, "key", "left")
    body = F.col("source_row").getField(text)
    frame = frame.select("*", F.when(F.col("starts").isNotNull(), bound(_texts(body), without)).alias("left"))
    return unpacked(frame, **{
        text: F.when(F.col("starts").isNull(), body).otherwise(F.col("left.text")),
        "n_lines": F.coalesce("n_lines", F.lit(0)).cast("long"),
        "n_removed_lines": F.coalesce("left.n_removed", F.lit(0)).cast("long")})
