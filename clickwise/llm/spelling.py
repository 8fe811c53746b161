"""Spelling variants: words one letter apart, grouped under their common form.

The distinct words span two tries, one read forwards and one backwards, and
every node of both has a number.  A word is then the pair (node of its first i
letters, node of the rest) for every i, and with letter i skipped the pair
(node before the letter, node after it).  Two words that differ in one letter
share a pair with that letter skipped in both; if one has a letter more, its
skipped pair is a plain pair of the other.  So equal pairs of integers find all
neighbours and nothing else.  Whatever the size of the vocabulary, a pair
belongs to at most one word for each letter of the alphabet.

To number a trie, the words are sorted into ranges and each range is walked once,
holding only the path to the last word.  A node that lies in several ranges is
named after the first of them, which follows from the ranges' first and last words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.batches import in_batches, matches, rows_of
from clickwise.operators.graph import stored
from clickwise.session import remove_own, scratch_dir

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5
"""A word's form is at least so many times as frequent."""
_WORDS_HELD = 200_000
_RANGE_BITS = 40
_ROOT = -1


def count_words(docs: DataFrame, *, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """Occurrences ``n`` of each ``word``: a run of ``letters`` as long as
    possible, with only A-Z lower-cased.  NULL and empty texts have none."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, seen = re.compile(f"[{letters}]+"), Counter()
        for (text,) in rows_of(batches):
            seen.update(matches(run, (text or "").encode().lower().decode()))
            if len(seen) > _WORDS_HELD:
                yield from in_batches(seen.items(), schema)
                seen = Counter()
        yield from in_batches(seen.items(), schema)

    return docs.select(F.col(text_col).alias("text")).mapInArrow(tally, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def _borders(ends: list[tuple[int, str, str]]) -> dict[int, tuple[str, list[int], str, list[int]]]:
    """For each range (number, first and last word) the nodes it shares with
    the range before it, along its first word, and with the one after it, along
    its last word."""
    found, before = {}, []
    for at, (number, first, last) in enumerate(ends):
        shared = _common(last, ends[at + 1][1]) if at + 1 < len(ends) else 0
        through = before[: min(_common(first, last), shared)]
        after = through + [number << _RANGE_BITS | depth for depth in range(len(through), shared)]
        found[number] = first, before, last, after
        before = after
    return found


def trie_nodes(words: DataFrame, folder: str, *, backwards: bool = False) -> DataFrame:
    """Number the nodes of the trie of the distinct, non-empty ``word``s.

    Returns ``word``, ``place`` (numbers in the order of the words), ``nodes``
    (of the first 0, 1, 2... letters) and ``fresh`` (whether each letter differs
    from the one before it).  ``backwards`` reads the words from their ends.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = F.reverse("word") if backwards else F.col("word")
    ranged = stored(words.select(path.alias("path")).repartitionByRange(parts, "path").withColumn("range", F.spark_partition_id().cast("long")), folder)
    ends = ranged.groupBy("range").agg(F.min("path"), F.max("path")).orderBy("range").collect()
    borders = words.sparkSession.sparkContext.broadcast(_borders([tuple(r) for r in ends]))
    schema = pa.schema([("path", pa.string()), ("place", pa.int64()), ("nodes", pa.list_(pa.int64())), ("fresh", pa.list_(pa.bool_()))])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            current = None
            for word, number in rows_of(batches):
                if number != current:
                    current = number
                    first, before, last, after = borders.value[number]
                    previous, nodes = first[: len(before)], [_ROOT, *before]
                    numbers, places = count((number << _RANGE_BITS) + len(after)), count(number << _RANGE_BITS)
                known, ahead = _common(previous, word), min(_common(word, last), len(after))
                del nodes[known + 1 :]
                nodes += [after[depth] if depth < ahead else next(numbers) for depth in range(known, len(word))]
                yield word, next(places), list(nodes), [i == 0 or word[i - 1] != x for i, x in enumerate(word)]
                previous = word

        return in_batches(rows(), schema, 1 << 18)

    walked = ranged.repartition(parts, "range").sortWithinPartitions("range", "path").mapInArrow(
        walk, "path string, place bigint, nodes array<bigint>, fresh array<boolean>")
    return walked.select((F.reverse("path") if backwards else F.col("path")).alias("word"), "place", "nodes", "fresh")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Neighbours of each distinct ``word`` with its count ``n``.

    Returns ``word``, ``n``, ``place`` (in code-point order), ``n_near`` (words
    with one letter inserted, deleted or replaced) and ``near``, a struct of the
    neighbour with the largest count, ``less`` (minus the count) and ``place``;
    of equals the first word.  ``folder`` is a new shared folder for the steps.
    """
    ahead = trie_nodes(words, f"{folder}/forwards")
    behind = trie_nodes(words, f"{folder}/backwards", backwards=True).select("word", F.col("nodes").alias("rest"))
    tries = stored(words.join(ahead, "word").join(behind, "word"), f"{folder}/tries")

    # rest[k] is the node of the last k letters.
    skipped = "transform(fresh, (x, i) -> struct(nodes[i] AS head, rest[size(fresh) - 1 - i] AS tail, true AS skipped, x AS fresh))"
    plain = "transform(nodes, (x, i) -> struct(x AS head, rest[size(fresh) - i] AS tail, false AS skipped, false AS fresh))"
    pairs = tries.select("place", (-F.col("n")).alias("less"), F.explode(F.expr(f"concat({skipped}, {plain})")).alias("pair")).select("pair.*", "less", "place")
    word = F.struct("less", "place")
    alike = (
        pairs.groupBy("head", "tail")
        .agg(F.array_sort(F.collect_list(F.when(F.col("skipped"), F.struct("less", "place", "fresh")))).alias("others"), F.min(F.when(~F.col("skipped"), word)).alias("whole"))
        .where("size(others) + int(whole IS NOT NULL) > 1")
    )
    # A letter may be skipped anywhere in a run of equal ones with the same
    # result, so only the first of the run counts for the shorter word.
    replaced = """transform(others, (x, i) -> struct(x.place AS place, size(others) - 1 + int(x.fresh AND whole IS NOT NULL) AS n_near,
                  least(struct(get(others, int(i = 0)).less AS less, get(others, int(i = 0)).place AS place), if(x.fresh, whole, NULL)) AS near))"""
    alone = "transform(others, x -> struct(x.place AS place, int(x.fresh) AS n_near, if(x.fresh, whole, NULL) AS near))"
    longer = "filter(others, x -> x.fresh)"
    of_whole = f"""if(whole IS NULL OR size({longer}) = 0, array(), array(struct(whole.place AS place, size({longer}) AS n_near,
                   struct({longer}[0].less AS less, {longer}[0].place AS place) AS near)))"""
    found = alike.select(F.explode(F.expr(f"concat(if(size(others) > 1, {replaced}, {alone}), {of_whole})")).alias("x")).select("x.*")
    best = found.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    return tries.select("word", "n", "place").join(best, "place", "left").select("word", "n", "place", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "near")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``place`` with the ``root`` at the end of its chain of ``form``s.  Each
    turn doubles the steps taken; chains are short, since counts grow along them."""
    found, turn = stored(forms.select("place", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        turn += 1
        further = found.select(F.col("place").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{turn}")
        if found.where("moved").isEmpty():
            return found.select("place", "root")
        found = found.select("place", "root")


def spelling_variants(docs: DataFrame, *, text_col: str = "text", letters: str = LETTERS, least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Group the words of all texts by spelling.

    Words of at least ``least_letters`` letters and ``least_count`` occurrences
    count.  A word's ``form`` is its most frequent neighbour (one letter
    inserted, deleted or replaced) if that is at least ``ratio`` times as
    frequent, else NULL; ``root`` is the end of the chain of forms.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (neighbours) and ``form_n``.
    Repeated rows count each time; NULL, empty and letterless texts add nothing.
    """
    folder = scratch_dir(docs.sparkSession, "spelling")
    words = stored(count_words(docs, text_col=text_col, letters=letters).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), f"{folder}/words")
    near = stored(near_words(words, folder), f"{folder}/near")
    is_form = -F.col("near.less") >= ratio * F.col("n")
    near = near.select("word", "n", "place", "n_near", F.when(is_form, F.col("near.place")).alias("form"), F.when(is_form, -F.col("near.less")).alias("form_n"))
    formed = near.where("form IS NOT NULL").select("place", "form")
    names = lambda key, name: near.select(F.col("place").alias(key), F.col("word").alias(name))
    named = (
        formed.withColumnRenamed("form", "form_place").join(_roots(formed, folder).withColumnRenamed("root", "root_place"), "place")
        .join(names("form_place", "form"), "form_place").join(names("root_place", "root"), "root_place").select("place", "form", "root")
    )
    found = near.drop("form").join(named, "place", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    result = stored(found, scratch_dir(docs.sparkSession, "spelling-variants"))
    remove_own(docs.sparkSession, folder)
    return result
