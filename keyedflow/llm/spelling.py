"""Groups spelling variants: every frequent word with the more frequent one that it is an edit away from.

Words are points whose coordinates are their letter counts. Replacing a letter moves a point by two at most, inserting or deleting one moves
it by one, so all near words of a word lie in a small box around it. K-d trees over the points find them. The upper
levels of a tree, learned from a sample, deal the words of one length to cells; a word is compared in the cells
that its box reaches, by a tree of the cell's own. Letter order then decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.columns import read_documents
from keyedflow.session import checkpoint_root, ship_to_executors

MIN_LENGTH = 5
MIN_COUNT = 3
#: One in so many words of a text loses a letter when typing errors are made.
TYPO_SHARE = 97
#: Words, in expectation, that the upper levels of the trees are learned from. They decide how words are dealt, not which pairs are found.
SAMPLE_WORDS = 50_000
#: Words in a cell, and in a leaf of its tree.
CELL_WORDS, LEAF_WORDS = 40_000, 128
#: Array elements compared at once.
CHUNK = 1 << 22

_ALL = 0xFFFFFFFF
#: The checksum step for each byte, from a state of 0.
_STEP = np.array([crc32(bytes([i]), _ALL) ^ _ALL for i in range(256)], dtype=np.uint32)
#: Words up to this many bytes have their checksums combined for many documents at once.
_SHORT = 64
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: In UTF-8, the letters from U+00C0 to U+00FF are this byte and another one.
_ACCENT = 0xC3


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All runs of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower case, and the row of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    accent = data == _ACCENT
    inside = _LETTER[data] | accent
    inside[1:] |= accent[:-1]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(np.flatnonzero(first), bounds)))
    letters = _LOWER[data[inside]]
    starts = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(row), [None, pa.py_buffer(starts), pa.py_buffer(letters)])
    return words.dictionary_encode(), row


def row_checksums(keys: list[str], words: pa.Array, row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """CRC-32 of ``key:word`` for every place of a word in a row.

    A checksum is linear: that of a joined text is the word's own, combined with the key's moved on by as many zero bytes.
    """
    texts = words.cast(pa.large_binary()).to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    own = np.fromiter((crc32(t, _ALL) ^ _ALL for t in texts), np.uint32, len(texts))
    heads = np.fromiter((crc32(f"{k}:".encode()) for k in keys), np.uint32, len(keys))
    moved = np.empty((min(_SHORT, sizes.max(initial=0)) + 1, len(keys)), dtype=np.uint32)
    moved[0] = ~heads
    for i in range(1, len(moved)):
        moved[i] = _STEP[moved[i - 1] & 255] ^ (moved[i - 1] >> 8)
    size = sizes[word]
    sums = ~(own[word] ^ moved[np.minimum(size, len(moved) - 1), row])
    for i in np.flatnonzero(size > _SHORT):
        sums[i] = crc32(texts[word[i]], int(heads[row[i]]))
    return sums


def _count_words(batches: Iterable[pa.RecordBatch], typo_share: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, row = split_words(batch.column("text"))
        word, words = words.indices.to_numpy(), words.dictionary
        counts, changed = np.bincount(word, minlength=len(words)), {}
        if typo_share and len(words):
            sums = row_checksums(batch.column("key").to_pylist(), words, row, word)
            hit = np.flatnonzero(sums % typo_share == 0)
            counts -= np.bincount(word[hit], minlength=len(words))
            length = pc.utf8_length(words).to_numpy()
            places, n = np.unique(np.stack([word[hit], sums[hit] % length[word[hit]]]), axis=1, return_counts=True)
            for text, at, k in zip(words.take(pa.array(places[0])).to_pylist(), places[1], n):
                text = text[:at] + text[at + 1:]
                changed[text] = changed.get(text, 0) + int(k)
        all_words = pa.concat_arrays([words, pa.array(list(changed), pa.large_string())])
        n = np.concatenate([counts, np.fromiter(changed.values(), np.int64, len(changed))])
        keep = pa.array((pc.utf8_length(all_words).to_numpy(zero_copy_only=False) >= MIN_LENGTH) & (n > 0))
        yield pa.RecordBatch.from_arrays([all_words.filter(keep).cast(pa.string()), pa.array(n).filter(keep)], names=["word", "n"])


def frequent_words(docs: DataFrame, typo_share: int | None = None) -> DataFrame:
    """Words of at least MIN_LENGTH letters and MIN_COUNT places in the texts, with their number of places ``n``.

    With ``typo_share``, a word of a document loses a letter first if that number divides the checksum of ``doc_id:word``; the
    checksum also picks the letter. This gives texts with known typing errors.
    """
    ship_to_executors(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "text")
    return (
        rows.mapInArrow(lambda batches: _count_words(batches, typo_share), "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Counts of a to z, then of the other letters in sixteen groups, for words of one length given as rows of bytes."""
    group = np.where((letters >= 97) & (letters <= 122), letters - 97, 26 + (letters & 15))
    counts = np.zeros((len(letters), 42), dtype=np.int32)
    for column in group.T:
        counts[np.arange(len(letters)), column] += 1
    return counts


def as_letters(words: Iterable[str]) -> np.ndarray:
    """Words of one length as a matrix with one byte per letter."""
    words = list(words)
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


class Split(NamedTuple):
    """A node of a tree: points with fewer than ``least`` of a letter group lie below, the others above."""

    letter: int
    least: int
    below: Split | np.ndarray
    above: Split | np.ndarray


def build_tree(counts: np.ndarray, leaf_size: float, rows: np.ndarray | None = None) -> Split | np.ndarray:
    """A k-d tree over letter counts, split where the halves are most even; leaves hold row numbers.

    Equal points can't be split, so a leaf may be larger.
    """
    rows = np.arange(len(counts)) if rows is None else rows
    if len(rows) <= leaf_size:
        return rows
    some = counts[rows[::max(1, len(rows) // 1024)]]
    middle = np.maximum(1, np.ceil(np.median(some, axis=0))).astype(np.int64)
    for least in sorted((middle, middle + 1), key=lambda m: np.abs((some >= m).mean(axis=0) - 0.5).min()):
        letter = np.abs((some >= least).mean(axis=0) - 0.5).argmin()
        above = counts[rows, letter] >= least[letter]
        if above.any() and not above.all():
            return Split(int(letter), int(least[letter]), build_tree(counts, leaf_size, rows[~above]), build_tree(counts, leaf_size, rows[above]))
    return rows


def reached_leaves(tree: Split | np.ndarray, points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every leaf with the points whose distance from the leaf's box is within the radius."""
    stack = [(tree, np.arange(len(points)), np.zeros(len(points), dtype=np.int64), {})]
    while stack:
        node, rows, far, box = stack.pop()
        if not isinstance(node, Split):
            yield node, rows
            continue
        low, high = box.get(node.letter, (0, np.iinfo(np.int32).max))
        at = points[rows, node.letter]
        before = np.maximum(0, low - at) + np.maximum(0, at - high)
        for child, limits in ((node.below, (low, node.least - 1)), (node.above, (node.least, high))):
            distance = far - before + np.maximum(0, limits[0] - at) + np.maximum(0, at - limits[1])
            near = distance <= radius
            if near.any():
                stack.append((child, rows[near], distance[near], {**box, node.letter: limits}))


def _marks(counts: np.ndarray) -> np.ndarray:
    """64 bits per word: one for each letter it has, one for each it has twice. Two words differ in no more bits than counts."""
    bits = np.concatenate([counts[:, :26] >= 1, counts[:, :26] >= 2, counts[:, 26:38] >= 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words of equal length differ in one letter, or the longer one has one letter more; row by row."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(held: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``held`` and ``asking`` that are one edit apart; the words asking are as long or one letter longer."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    counts, points = letter_counts(held), letter_counts(asking)
    marks, wanted = _marks(counts), _marks(points)
    radius = 2 if held.shape[1] == asking.shape[1] else 1
    step = max(1, CHUNK // asking.shape[1])
    for leaf, rows in reached_leaves(build_tree(counts, LEAF_WORDS), points, radius):
        for start in range(0, len(rows), max(1, CHUNK // len(leaf))):
            part = rows[start:start + max(1, CHUNK // len(leaf))]
            b, a = np.nonzero(np.bitwise_count(wanted[part][:, None] ^ marks[leaf][None, :]) <= radius)
            for k in range(0, len(a), step):
                left, right = leaf[a[k:k + step]], part[b[k:k + step]]
                near = one_edit_apart(held[left], asking[right])
                found.append((left[near], right[near]))
    return tuple(np.concatenate(side) for side in zip(*found))


class Cells:
    """The upper levels of the trees: which cell a word of a length belongs to, and which cells its near words may lie in."""

    def __init__(self, sample: list[str], all_words: int):
        self.trees: dict[int, Split | np.ndarray] = {}
        lengths = np.array([len(w) for w in sample])
        leaf_size = CELL_WORDS * len(sample) / max(1, all_words)
        for length in np.unique(lengths):
            words = as_letters(w for w, size in zip(sample, lengths) if size == length)
            if len(words) > leaf_size:
                self.trees[int(length)] = self._numbered(build_tree(letter_counts(words), leaf_size), iter(range(len(words))))

    def _numbered(self, node: Split | np.ndarray, numbers: Iterator[int]) -> Split | np.ndarray:
        if isinstance(node, Split):
            return node._replace(below=self._numbered(node.below, numbers), above=self._numbered(node.above, numbers))
        return np.array([next(numbers)])

    def reached(self, length: int, counts: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        for cell, rows in reached_leaves(self.trees.get(length, np.zeros(1, np.int64)), counts, radius):
            yield int(cell[0]), rows


def _deal(batches: Iterable[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """Every word in its own cell, as held, and in all cells where near words of its length or one letter less may be, as asking."""
    for batch in batches:
        lengths = pc.utf8_length(batch.column("word")).to_numpy().astype(np.int64)
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            counts = letter_counts(as_letters(rows.column("word").to_pylist()))
            for size, radius, asks in ((length, 0, False), (length, 2, True), (length - 1, 1, True)):
                for cell, reached in cells.reached(int(size), counts, radius):
                    part = rows.take(pa.array(reached))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, *(pa.array(np.full(len(part), v)) for v in (size, cell, asks))], names=["word", "n", "length", "cell", "asks"])


def _near_in_cell(table: pa.Table) -> pa.Table:
    """For every word with near words in the cell: how many, and the most frequent of them."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    rows = table.to_pandas()
    held, length, found = rows[~rows["asks"]], rows["length"].iloc[0], []
    sizes = rows["word"].str.len()
    for size in (length, length + 1):
        asking = rows[rows["asks"] & (sizes == size)]
        if len(held) and len(asking):
            left, right = near_pairs(as_letters(held["word"]), as_letters(asking["word"]))
            a, b = held.index[left], asking.index[right]
            # Words of one length ask each other; a longer word asks for both.
            found += [(b, a)] if size == length else [(a, b), (b, a)]
    if not found:
        return schema.empty_table()
    # Places in the cell's table, the best near word of each word first.
    word, near = (np.concatenate(side) for side in zip(*found))
    n = rows["n"].to_numpy()
    rank = np.empty(len(rows), dtype=np.int64)
    rank[np.lexsort([rows["word"].rank(method="dense"), -n])] = np.arange(len(rows))
    names = pd.factorize(rows["word"])[0]
    order = np.lexsort([rank[near], names[word]])
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(names[word], prepend=-1))
    return pa.Table.from_arrays([
        table["word"].take(pa.array(word[first])), pa.array(np.diff(first, append=len(word))),
        table["word"].take(pa.array(near[first])), pa.array(n[near[first]])], schema=schema)


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: ``n_near``, and ``form`` and ``form_n``, the most frequent of them (ties: the smallest).

    ``words`` has word (distinct, without nulls, letters up to U+00FF) and n.
    """
    total = words.count()
    one_in = -(-total // SAMPLE_WORDS) or 1
    sample = [r[0] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word").collect()]
    cells = Cells(sample, total)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (
        words.select("word", "n").mapInArrow(lambda batches: _deal(batches, cells), "word string, n long, length long, cell long, asks boolean")
        .groupBy("length", "cell").applyInArrow(_near_in_cell, "word string, n_near long, form string, form_n long")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def find_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for a table of (word, form) without cycles: the last word that forms lead to.

    Every round doubles the steps that a word has followed.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("__at"), F.col("root").alias("__to"))
        after = steps.join(onward, F.col("root") == F.col("__at"), "left").select(
            "word", F.coalesce("__to", "root").alias("root"), F.col("__to").isNotNull().alias("moved")).checkpoint()
        steps = after.select("word", "root")
        if after.where("moved").isEmpty():
            return steps


def group_variants(words: DataFrame) -> DataFrame:
    """Per word: form, root, n, n_near and form_n.

    ``form`` is the most frequent near word if it is at least twice as frequent as the word, else null; ``root`` is where forms end. ``words`` is as
    for :func:`near_words`; an empty table gives no rows.
    """
    ship_to_executors(words.sparkSession)
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = near_words(words).withColumnRenamed("word", "__word")
    is_variant = F.col("form_n") >= 2 * F.col("n")
    rows = words.join(near, F.col("word") == F.col("__word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_variant, F.col("form")).alias("form"), F.when(is_variant, F.col("form_n")).alias("form_n")).checkpoint()
    roots = find_roots(rows.where("form is not null")).select(F.col("word").alias("__word"), "root")
    return rows.join(roots, F.col("word") == F.col("__word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the frequent words of all documents, into which typing errors are put first."""
    return group_variants(frequent_words(read_documents(spark, data_dir), TYPO_SHARE))
