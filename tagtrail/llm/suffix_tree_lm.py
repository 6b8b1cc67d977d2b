"""Scoring texts with a probabilistic suffix tree, next to a plain word-frequency score.

The tree spells a text byte by byte, each byte predicted from up to ``DEPTH`` bytes before it, also across
words: how a word starts depends on how the words before it end.  A longer context is kept only when what
follows it differs from what follows its suffix by more than chance would give (likelihood-ratio test);
elsewhere the longest kept suffix speaks for it.  A kept context's distribution is smoothed with that of its
suffix, so every byte has a probability everywhere.

The tree is a table, one row per context and next byte, and grows with the corpus: no context is left out
because its language is rare.

The tree knows how words are spelled, not how common long ones are.  A text's next token is therefore its
end or a word, and a word's probability is the mean of the tree's, given the bytes before the word, and its
frequency in the corpus; a word that the corpus lacks has the tree's half alone.  The probabilities of all
texts add up to one.

Tables of words and contexts grow without bound.  Each task therefore knows only the most frequent rows,
which are most of any text, and the rest are looked up in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.texts import read_documents, saved, training_fold, whole_text

#: Bytes of context; with the next byte they fit into a 64-bit key.
DEPTH = 6
#: Times that a context must be seen.
MIN_COUNT = 10
#: What a context must gain in log-likelihood over its suffix, per byte value that may follow.
MIN_GAIN = 2.0
#: Observations that the suffix's distribution counts as.
PRIOR = 8.0
#: Words and contexts that every task knows.
COMMON_WORDS = 300_000
COMMON_GRAMS = 2_000_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Bytes of text whose grams a task counts at once.
COUNTED_BYTES = 8_000_000
#: Different grams that a task counts before it passes them on.
COUNTED_GRAMS = 4_000_000
#: Bytes at the end of a context that decide which task has it.
ENDING = 3
#: Different grams for which a task computes probabilities, on average.
TASK_GRAMS = 250_000
#: Two to this power is the number of bits that tell which contexts the tree may keep.
CONTEXT_BITS = 26
#: Bytes of text that a task scores at once.
SCORED_BYTES = 500_000
#: Two to this power is the number of grams whose probabilities a task remembers.
RECENT_BITS = 20


def count_words(documents: DataFrame) -> DataFrame:
    """The words of all texts, A-Z in lower case: (word, n), with n the count in those that are ``learned``."""

    def rows(counts: Counter[bytes], others: set[bytes]) -> pa.RecordBatch:
        unlearned = others - counts.keys()
        words = pa.array([*counts, *unlearned], pa.binary()).cast(pa.string())
        n = pa.array([*counts.values(), *[0] * len(unlearned)], pa.int64())
        return pa.RecordBatch.from_arrays([words, n], names=["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()
        for batch in batches:
            for body, learned in zip(batch.column("body"), batch.column("learned").to_pylist()):
                (counts if learned else others).update(body.as_py().lower().split())
                if len(counts) + len(others) > COUNTED_WORDS:
                    yield rows(counts, others)
                    counts.clear()
                    others.clear()
        yield rows(counts, others)

    source = documents.select(whole_text().cast("binary").alias("body"), "learned")
    # A task's words are all different, so they are added up only after the shuffle.
    counted = source.mapInArrow(count, "word string, n bigint").repartition("word").groupBy("word")
    return saved(counted.agg(F.sum("n").alias("n")), "word_counts")


def spaced(words: list[bytes]) -> bytes:
    """The words with a space after each, and ``DEPTH`` spaces before the first."""
    return b" ".join([b" " * (DEPTH - 1), *words, b""])


def byte_grams(text: bytes) -> np.ndarray:
    """Each byte from the ``DEPTH``-th on, with the ``DEPTH`` bytes before it, as one number."""
    unused = 7 - DEPTH
    eight_bytes = np.ndarray(max(0, len(text) - DEPTH), ">u8", text + bytes(unused), strides=(1,))
    return (eight_bytes >> np.uint64(8 * unused)).view(np.int64)


def text_grams(grams: np.ndarray) -> np.ndarray:
    """The grams without those that end before a text, in the second of two spaces."""
    return grams[grams & 0xFFFF != 0x2020]


def first_places(grams: np.ndarray) -> np.ndarray:
    """Where each gram first stands in a sorted array."""
    return np.flatnonzero(np.concatenate([[True] * min(1, len(grams)), grams[1:] != grams[:-1]]))


def count_grams(documents: DataFrame) -> DataFrame:
    """The grams of all texts: (gram, n), with n the count in those that are ``learned``."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, bool]]:
        texts, sizes = {True: [], False: []}, {True: 0, False: 0}
        for batch in batches:
            for body, learned in zip(batch.column("body"), batch.column("learned").to_pylist()):
                text = spaced(body.as_py().lower().split())
                texts[learned].append(text)
                sizes[learned] += len(text)
                if sizes[learned] >= COUNTED_BYTES:
                    text = b"".join(texts[learned])
                    yield from ((text[at : at + COUNTED_BYTES + DEPTH], learned) for at in range(0, len(text), COUNTED_BYTES))
                    texts[learned], sizes[learned] = [], 0
        yield from ((b"".join(texts[learned]), learned) for learned in texts)

    def rows(marked: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        grams = marked >> 1
        first = first_places(grams)
        learned = np.add.reduceat(n * (marked & 1), first) if len(n) else n
        return pa.RecordBatch.from_arrays([pa.array(grams[first]), pa.array(learned)], names=["gram", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last bit of a marked gram tells whether its text is learned from.
        marked = n = np.zeros(0, np.int64)
        for text, learned in pieces(batches):
            grams = text_grams(byte_grams(text))
            grams.sort()
            first = first_places(grams)
            both = np.concatenate([marked, grams[first] << 1 | learned])
            n = np.concatenate([n, np.diff(first, append=len(grams))])
            order = np.argsort(both, kind="stable")
            both, n = both[order], n[order]
            first = first_places(both)
            marked, n = both[first], np.add.reduceat(n, first) if len(n) else n
            if len(marked) > COUNTED_GRAMS:
                yield rows(marked, n)
                marked = n = np.zeros(0, np.int64)
        yield rows(marked, n)

    source = documents.select(whole_text().cast("binary").alias("body"), "learned")
    counted = source.mapInArrow(count, "gram bigint, n bigint")
    # A task's grams are all different, so they are added up only after the shuffle.
    counted = counted.repartition("gram").groupBy("gram")
    return saved(counted.agg(F.sum("n").alias("n")), "suffix_tree_grams")


def node(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each gram, marked with how many are left out."""
    return grams & 256**size - 1 | DEPTH + 1 - size << 56


def next_byte(
    grams: np.ndarray, n: np.ndarray, size: int, endings: tuple[np.ndarray, ...] | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """One level of the tree after the other, from short contexts to long ones, up to grams of ``size`` bytes.

    A level has its grams, how often each follows, the share and the probability of the last byte after the ones
    before it, and whether the tree keeps that context.  The grams are sorted and include all that begin like
    one of them; their suffixes must be complete, too, down to the level ``endings``.
    """
    if size == 1:
        total = n.sum()
        yield grams, n, n / max(total, 1), (n + PRIOR / 256) / (total + PRIOR), np.ones(len(grams), bool)
        return
    suffixes = grams & 256 ** (size - 1) - 1
    if endings and size - 1 == ENDING:
        suffix, level = np.searchsorted(endings[0], suffixes), endings
    else:
        suffixes, suffix = np.unique(suffixes, return_inverse=True)
        for level in next_byte(suffixes, np.bincount(suffix, n), size - 1, endings):
            yield level
    suffix_share, p = level[2][suffix], level[3][suffix]
    first = first_places(grams >> 8)

    def by_context(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(values, first), np.diff(first, append=len(grams)))

    seen, total = n > 0, by_context(n)
    share, gain = n / np.maximum(total, 1), np.zeros(len(grams))
    gain[seen] = n[seen] * np.log(share[seen] / suffix_share[seen])
    kept = (total >= MIN_COUNT) & (by_context(gain) >= MIN_GAIN * by_context(seen.astype(np.int64)))
    yield grams, n, share, np.where(kept, (n + PRIOR * p) / (total + PRIOR), p), kept


def suffix_tree(grams: DataFrame) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    """The log10 probability of every gram's last byte after the ones before it: (gram, chance, n, kept).

    Where the tree keeps no context of full length, a shorter gram has the same probability.  Those of kept
    contexts have rows of their own, as ``node`` marks them; the shortest are few and returned apart.

    Contexts that end in the same bytes are in one task, so it has all their suffixes but the shortest.
    """
    ending = F.col("gram").bitwiseAND(F.lit(256**ENDING - 1))
    counts = grams.groupBy(ending.alias("gram")).agg(F.sum("n").alias("n")).toArrow().sort_by("gram")
    endings = None
    if len(counts):
        *_, endings = next_byte(counts["gram"].to_numpy(), counts["n"].to_numpy(), ENDING)
    shared = grams.sparkSession.sparkContext.broadcast(endings)

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [batch for batch in batches if batch.num_rows]
        if received:
            table = pa.Table.from_batches(received).sort_by("gram")
            levels = next_byte(table["gram"].to_numpy(), table["n"].to_numpy(), DEPTH + 1, shared.value)
            for size, (grams, n, _, chance, kept) in enumerate(levels, ENDING + 1):
                used = kept | (size > DEPTH)
                columns = [node(grams, size)[used], np.log10(chance[used]), n[used].astype(np.int64), kept[used]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["gram", "chance", "n", "kept"])

    tasks = math.ceil(grams.count() / TASK_GRAMS) or 1
    context_end = F.shiftright("gram", 8).bitwiseAND(F.lit(256**ENDING - 1))
    grown = grams.repartition(tasks, context_end).mapInArrow(grow, "gram bigint, chance double, n bigint, kept boolean")
    shortest = (node(endings[0], ENDING), np.log10(endings[3])) if endings else (np.zeros(0, np.int64), np.zeros(0))
    return saved(grown, "suffix_tree"), shortest


class ContextFilter:
    """Tells which contexts the tree may keep: all that it does, and very few others.

    Two bits stand for each context.  The table has the same size for any number of them.
    """

    def __init__(self, tree: DataFrame):
        def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = np.unique(np.concatenate(self.places(np.unique(batch.column("gram").to_numpy() >> 8))))
                first = first_places(places >> 6)
                masks = np.bitwise_or.reduceat(1 << (places & 63), first) if len(places) else places
                yield pa.RecordBatch.from_arrays([pa.array(places[first] >> 6), pa.array(masks)], names=["word", "mask"])

        marked = tree.where("kept").select("gram").mapInArrow(mark, "word bigint, mask bigint")
        words = marked.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
        self.words = np.zeros(2 ** (CONTEXT_BITS - 6), np.int64)
        self.words[words["word"].to_numpy()] = words["mask"].to_numpy()

    @staticmethod
    def places(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = ContextFilter.mixed(contexts)
        return ContextFilter.first_place(mixed), ContextFilter.second_place(mixed)

    @staticmethod
    def mixed(contexts: np.ndarray) -> np.ndarray:
        mixed = contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed

    @staticmethod
    def first_place(mixed: np.ndarray) -> np.ndarray:
        return (mixed >> np.uint64(64 - CONTEXT_BITS)).view(np.int64)

    @staticmethod
    def second_place(mixed: np.ndarray) -> np.ndarray:
        return (mixed >> np.uint64(8) & np.uint64(2**CONTEXT_BITS - 1)).view(np.int64)

    def marked(self, places: np.ndarray) -> np.ndarray:
        """Which of the places have their bit set, by number."""
        return np.flatnonzero(self.words.take(places >> 6) >> (places & 63) & 1)

    def nodes(self, grams: np.ndarray) -> np.ndarray:
        """For each gram, the node of the longest context that the tree may keep."""
        found = node(grams, ENDING)
        left = np.arange(len(grams))
        for size in range(DEPTH + 1, ENDING, -1):
            nodes = node(grams, size)
            mixed = self.mixed(nodes >> 8)
            # Most contexts that the tree lacks fail at their first bit.
            kept = self.marked(self.first_place(mixed))
            kept = kept[self.marked(self.second_place(mixed.take(kept)))]
            found[left.take(kept)] = nodes.take(kept)
            others = np.ones(len(left), bool)
            others[kept] = False
            left, grams = left[others], grams[others]
        return found


def most_frequent(rows: DataFrame, limit: int) -> pa.Table:
    """About ``limit`` rows with the largest counts ``n``, in ascending order."""
    total = rows.count()
    least = -1
    if total > limit:
        least = rows.select(F.percentile_approx("n", 1 - limit / total, 100_000)).first()[0]
    return rows.where(F.col("n") > least).toArrow().sort_by("n")


class GramTable:
    """A hash table from grams to their log10 probabilities, for many lookups at once.

    A gram stands at its own place or, where others were there first, at the next free one.
    """

    def __init__(self, grams: np.ndarray, chances: np.ndarray):
        bits = max(1, (2 * len(grams)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), 2**bits - 1
        # A gram and its probability stand side by side, so that both are read at once.
        self.entries = np.full((2**bits, 2), -1, np.int64)
        taken, values = self.entries[:, 0], self.entries[:, 1].view(float)
        place = self.own_place(grams)
        while len(grams):
            free = taken[place] < 0
            taken[place[free]] = grams[free]
            placed = taken[place] == grams
            values[place[placed]] = chances[placed]
            grams, chances, place = grams[~placed], chances[~placed], place[~placed] + 1 & self.last

    def own_place(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The grams' log10 probabilities, and the places of those that the table lacks; these have 0."""
        place = self.own_place(grams)
        entries = self.entries.take(place, axis=0)
        found = entries[:, 1].view(float)
        left = np.flatnonzero(entries[:, 0] != grams)
        found[left] = 0.0
        free = entries[left, 0] < 0
        lacking = [left[free]]
        left = left[~free]
        place = place[left]
        while len(left):
            place = place + 1 & self.last
            entries = self.entries.take(place, axis=0)
            here, free = entries[:, 0] == grams[left], entries[:, 0] < 0
            found[left[here]] = entries[here, 1].view(float)
            lacking.append(left[free])
            left, place = left[~(here | free)], place[~(here | free)]
        return found, np.sort(np.concatenate(lacking))


class RecentGrams:
    """Finds the log10 probabilities of grams in a table and remembers them, as texts repeat most of theirs.

    A gram has one place, from which it drives out the one before.
    """

    def __init__(self, table: GramTable, contexts: ContextFilter):
        self.table, self.contexts = table, contexts
        self.entries = np.full((2**RECENT_BITS, 2), -1, np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The grams' log10 probabilities, and the places of those that the table lacks; these have 0."""
        place = (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - RECENT_BITS)).view(np.int64)
        entries = self.entries.take(place, axis=0)
        found = entries[:, 1].view(float)
        new = np.flatnonzero(entries[:, 0] != grams)
        new_grams = grams.take(new)
        found[new], lacking = self.table.find(self.contexts.nodes(new_grams))
        entries = np.stack([new_grams, found[new].view(np.int64)], axis=1)
        entries[lacking, 0] = -1
        self.entries[place.take(new)] = entries
        return found, new[lacking]


def score_documents(documents: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score every document by models learned from ``training``.

    Where these are a part of the documents, ``training`` is the condition for them, so that no text is counted twice.

    One row per document, repeated rows included: doc_id, n_tokens (words and one end), n_known (those that
    training has), train_tokens, and three log10 probabilities: base_score (word frequencies, add-half
    smoothing), score (the mean of suffix tree and frequency for each word) and tree_score (the tree alone).
    A null text is empty: its end alone.
    """
    if isinstance(training, Column):
        marked = documents.select("text", F.coalesce(training, F.lit(False)).alias("learned"))
    else:
        marked = training.select("text", F.lit(True).alias("learned")).union(documents.select("text", F.lit(False)))
    words = count_words(marked)
    ends = marked.where("learned").count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n_words, total, distinct = total, total + ends, distinct + (ends > 0)
    scale = math.log10(total + 0.5 * (distinct + 1))
    end_base = math.log10(ends + 0.5) - scale
    # The chance that a token is a text's end, and that it is not.
    end, no_end = math.log10((ends + 0.5) / (total + 1)), math.log10((n_words + 0.5) / (total + 1))

    tree, (endings, ending_chances) = suffix_tree(count_grams(marked))
    known = most_frequent(tree.where("kept").select("gram", "chance", "n"), COMMON_GRAMS)
    table = GramTable(
        np.concatenate([known["gram"].to_numpy(), endings]), np.concatenate([known["chance"].to_numpy(), ending_chances])
    )
    known_words = most_frequent(words, COMMON_WORDS)
    places = {word.encode(): place for place, word in enumerate(known_words["word"].to_pylist())}
    shared = documents.sparkSession.sparkContext.broadcast((places, known_words["n"].to_numpy(), table, ContextFilter(tree)))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([body.as_buffer().size for body in batch.column("body")]) // SCORED_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), batch.num_rows]
            yield from (batch.slice(start, stop - start) for start, stop in zip(cuts, cuts[1:]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts, table, contexts = shared.value
        bases = np.log10(counts + 0.5) - scale
        recent = RecentGrams(table, contexts)
        with np.errstate(divide="ignore"):
            shares = np.log(counts / max(1, n_words))
        for piece in pieces(batches):
            texts = [body.as_py().lower().split() for body in piece.column("body")]
            words = list(chain.from_iterable(texts))
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            text_of = np.repeat(np.arange(len(texts)), sizes)
            place = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
            ends_at = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            grams = text_grams(byte_grams(b"".join(map(spaced, texts))))
            chance, missing = recent.find(grams)
            spelled = np.add.reduceat(chance, np.concatenate([[0], ends_at[:-1]])) if words else chance
            missing_in = np.searchsorted(ends_at, missing, "right")
            rare = place < 0
            rare[missing_in] = True
            place, sure, sure_of = place[~rare], spelled[~rare], text_of[~rare]
            mixed = np.logaddexp(sure * math.log(10), shares[place]) / math.log(10) - math.log10(2)

            def by_text(values: np.ndarray) -> np.ndarray:
                return np.bincount(sure_of, values, len(texts))

            def lists(owners: np.ndarray, values) -> pa.ListArray:
                ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
                return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))

            rare_of = text_of[rare]
            # Rare words are numbered within their text.
            number = np.cumsum(rare)[missing_in] - 1 - np.searchsorted(rare_of, text_of[missing_in])
            columns = {
                "doc_id": piece.column("doc_id"),
                "n_tokens": pa.array(sizes + 1),
                "known": pa.array(by_text(counts[place] > 0).astype(np.int64) + (ends > 0)),
                "base": pa.array(by_text(bases[place]) + end_base),
                "mixed": pa.array(by_text(mixed + no_end) + end),
                "tree": pa.array(by_text(sure + no_end) + end),
                "word": lists(rare_of, pa.array(list(compress(words, rare)), pa.binary()).cast(pa.string())),
                "spelled": lists(rare_of, spelled[rare]),
                "at": lists(text_of[missing_in], number.astype(np.int32)),
                "gram": lists(text_of[missing_in], grams[missing]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    source = documents.select("doc_id", whole_text().cast("binary").alias("body"))
    scored = source.mapInArrow(
        score,
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, known bigint, base double, mixed double, "
        "tree double, word array<string>, spelled array<double>, at array<int>, gram array<bigint>",
    )
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "suffix_tree_scores")
    rare_words = (
        scored.select("row", F.posexplode(F.arrays_zip("word", "spelled")).alias("at", "rare"))
        .select("row", "at", "rare.word", "rare.spelled")
        .join(words, "word")
        .select("row", "at", "spelled", "n")
    )
    rare_grams = (
        scored.select("row", F.explode(F.arrays_zip("at", "gram")).alias("rare"))
        .select("row", "rare.at", "rare.gram")
        .join(tree.where(F.col("gram") < 256 ** (DEPTH + 1)).select("gram", "chance"), "gram")
        .select("row", "at", F.col("chance").alias("spelled"), F.lit(None).cast("bigint").alias("n"))
    )
    mean = (F.pow(F.lit(10.0), "spelled") + F.col("n") / max(1, n_words)) / 2
    # A very long word may be too improbable for a number that is no logarithm.
    mixed = F.when(F.col("n") > 0, F.log10(mean)).otherwise(F.col("spelled") - math.log10(2))
    rare = (
        rare_words.union(rare_grams)
        .repartition("row")
        .groupBy("row", "at")
        .agg(F.sum("spelled").alias("spelled"), F.max("n").alias("n"))
        .groupBy("row")
        .agg(
            F.count_if(F.col("n") > 0).alias("rare_known"),
            F.sum(F.log10(F.col("n") + 0.5) - scale).alias("rare_base"),
            F.sum(mixed + no_end).alias("rare_mixed"),
            F.sum(F.col("spelled") + no_end).alias("rare_tree"),
        )
    )
    both = {name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in ("known", "base", "mixed", "tree")}
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        both["known"].alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        both["base"].alias("base_score"),
        both["mixed"].alias("score"),
        both["tree"].alias("tree_score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of every document; a fifth of them, ``held_out``, is not learned from."""
    documents = read_documents(spark, data_dir)
    learned = training_fold(5, 1)
    scores = score_documents(documents, learned)
    return scores.select("doc_id", (~learned).alias("held_out"), *scores.columns[1:])
