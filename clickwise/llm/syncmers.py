"""Document fingerprints from closed syncmers, in DataFrame functions only.

White space is left out.  From every character on, eight characters make a gram.
Of all runs of five neighbouring grams, those are anchors whose smallest gram
(by hash) is the first or the last one and among the smaller quarter of all
hashes.  Whether a run is an anchor depends on the run alone, so an edit changes
only the anchors it touches, and all others move with the text.

The fingerprint keeps the anchors of the smallest hashes with their places: all
of a short text, and a fixed share of a long one's.  Two fingerprints are
compared by the anchors that both have at a consistent offset, so the same
passages in another order are no match as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT = 64
"""Anchors kept at least, if a text has so many."""
ONE_IN = 16
"""Of more anchors, one in so many is kept."""
GRAM_CHARS = 8
_RUN = 5
DRIFT = 100
"""Characters by which the offsets of one match may differ."""
_SMALL = -(1 << 62)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _flat(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", "")


def _found(df: DataFrame, flat: str, name: str) -> DataFrame:
    """``df`` with the anchors of the column ``flat``, none for a short text."""
    grams = F.transform(F.regexp_extract_all(flat, F.lit(rf"(?s)(?=(.{{{GRAM_CHARS}}}))."), F.lit(1)), lambda gram: F.xxhash64(gram))

    def anchors(g: Column) -> Column:
        small = F.filter(F.sequence(F.lit(0), F.greatest(F.size(g) - 1, F.lit(0))), lambda i: F.get(g, i) < _SMALL)

        def smallest(i: Column, step: int) -> Column:
            """Whether no other gram of the run from ``i`` on (back, if ``step`` is -1) is
            smaller.  The end of a run that the text cuts off is NULL, and so is this."""
            *inner, end = [F.get(g, i + step * k) for k in range(1, _RUN)]
            return (F.get(g, i) <= end) & (F.get(g, i) <= F.least(*inner))

        starts = lambda at: F.concat(F.filter(at, lambda i: smallest(i, 1)), F.transform(F.filter(at, lambda i: smallest(i, -1)), lambda i: i - (_RUN - 1)))
        return F.transform(_with(small, starts), lambda i: F.struct(i.alias("place"), F.xxhash64(F.get(g, i), F.get(g, i + _RUN - 1)).alias("hash")))

    return df.withColumn(name, _with(grams, anchors))


def _or_whole(anchors: str, flat: Column) -> Column:
    """The anchors, or if there are none, one for the whole text."""
    whole = F.when(flat == "", F.expr("array()")).otherwise(F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(flat).alias("hash"))))
    return F.when(F.size(anchors) > 0, F.col(anchors)).otherwise(whole)


def with_anchors(df: DataFrame, *, text_col: str = "text", name: str = "anchors") -> DataFrame:
    """``df`` with the array ``name``: a struct of ``place`` (number of the
    first character, without white space) and ``hash`` for each anchor.

    A text too short for an anchor is one as a whole.  NULL, empty and blank
    texts have none.
    """
    flat = f"{name}_flat"
    found = _found(df.withColumn(flat, _flat(F.col(text_col))), flat, name)
    return found.withColumn(name, _or_whole(name, F.col(flat))).drop(flat)


def with_edited_anchors(df: DataFrame, kept: Column, added: Column, *, text_col: str = "text", name: str = "anchors", edited: str = "edited_anchors") -> DataFrame:
    """``df`` with the anchors ``name`` of a text and those, ``edited``, of its
    first ``kept`` characters followed by the text ``added``.

    The anchors inside the kept part are those of the text itself; only the
    seam and the added text are searched anew.
    """
    flat, before, after, seam = (f"{name}_{part}" for part in ("flat", "before", "after", "seam"))
    reach = GRAM_CHARS + _RUN - 1
    found = _found(df.withColumn(flat, _flat(F.col(text_col))), flat, name)
    found = found.withColumn(before, _flat(F.substring(text_col, F.lit(1), kept))).withColumn(after, _flat(added))
    found = _found(found.withColumn(seam, F.concat(F.right(before, F.lit(reach - 1)), F.col(after))), seam, edited)
    # The length is bound once: inside the functions below it would be counted for every anchor.
    joined = lambda length: F.concat(
        F.filter(name, lambda a: a["place"] + reach <= length),
        F.transform(edited, lambda a: F.struct((a["place"] + length - F.least(length, F.lit(reach - 1))).alias("place"), a["hash"].alias("hash"))))
    found = found.withColumn(edited, _with(F.char_length(before), joined))
    return found.withColumn(edited, _or_whole(edited, F.concat(before, after))).withColumn(name, _or_whole(name, F.col(flat))).drop(flat, before, after, seam)


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, 32)


def sketch(anchors: Column) -> Column:
    """The anchors of the smallest hashes, in order: 32 bits of the hash, then
    32 bits of the first place that has it."""
    # sort_array compares values directly, array_sort by an expression for each pair.
    packed = F.sort_array(F.transform(anchors, lambda a: a["hash"].bitwiseAND(F.lit(-1 << 32)).bitwiseOR(a["place"].cast("long"))))
    once = _with(packed, lambda all_: F.filter(all_, lambda a, i: ~_hash(a).eqNullSafe(_hash(F.get(all_, i - 1)))))
    return _with(once, lambda all_: F.slice(all_, 1, F.greatest(F.lit(KEPT), F.ceil(F.size(all_) / ONE_IN).cast("int"))))


def as_text(kept: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each anchor."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of two texts' anchors that are in both at a
    consistent offset: twice the common ones over the sum; exact while both have
    fewer than ``KEPT``.  Two texts without anchors are alike, one without is
    unlike any other."""
    # Up to the smaller of the largest hashes, both sketches are complete.
    end = lambda kept: F.when(F.size(kept) >= KEPT, _hash(F.element_at(kept, -1))).otherwise(F.lit(1 << 31))

    def common(both: Column) -> Column:
        offset = lambda x, i: F.when((i > 0) & (F.get(both, i - 1)["hash"] == x["hash"]), x["place"] - F.get(both, i - 1)["place"])
        offsets = F.sort_array(F.filter(F.transform(both, offset), lambda o: o.isNotNull()))
        # The most offsets within DRIFT: the stretch grows whenever it can.
        longest = lambda all_: F.aggregate(F.transform(all_, lambda o, i: F.struct(o.alias("o"), i.alias("i"))), F.lit(0),
                                           lambda n, x: n + F.when(x["o"] - F.get(all_, x["i"] - n) <= DRIFT, 1).otherwise(0))
        return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(2 * _with(offsets, longest) / F.size(both))

    side = lambda kept, number, upto: F.transform(F.filter(kept, lambda x: _hash(x) <= upto), lambda x: F.struct(
        _hash(x).alias("hash"), F.lit(number).alias("side"), x.bitwiseAND(F.lit((1 << 32) - 1)).alias("place")))
    both = lambda x: _with(F.least(end(x["a"]), end(x["b"])), lambda upto: F.sort_array(F.concat(side(x["a"], 0, upto), side(x["b"], 1, upto))))
    return _with(F.struct(a.alias("a"), b.alias("b")), lambda x: _with(both(x), common))
