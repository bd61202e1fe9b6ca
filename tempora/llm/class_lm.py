"""Scoring text with a class-based bigram language model.

Words are clustered by the exchange algorithm: each word moves to the class
that raises the likelihood of the class bigrams most.  A text's probability
is then the product of class transitions and of words given their class, both
smoothed, plus one end token per text.

Every word of the training text is clustered, by the classes beside it:

* The ``SEEDS`` most frequent words are first exchanged one by one, by the
  bigrams among them.  This only gives the rounds a start.
* The frequent words then move in rounds, all at once, judged by the table of
  class bigrams.  The first round knows the classes of the seeds alone.  A
  round that does not raise the likelihood is taken back and is the last.
* The rare words join the class that suits them best.

The words are numbered once, in a table of the training texts.  A round reads
it and counts (word, class beside it) within each task, so that neither texts
nor word bigrams are shuffled.  Only tables of fixed size reach the driver and
the tasks: the bigrams of the seeds and of the classes, and count and class of
the frequent words.  Rare words stay in a table and are joined where needed.

Words are told apart by 63-bit hashes.  Odd input: a NULL or blank text is
its end token alone; repeated rows are scored alike (and all count where
they are learned from); words not in the training text share one class with
the most words seen once; without training text every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.session import ScratchTable, cut_lineage

SEEDS = 512
END = -1
FREQUENT_WORDS = 1 << 17
CHUNK = 1 << 20
TEXT_BYTES = 1 << 24


def tokens(text: str | None) -> list[bytes]:
    """The words of one text, as ``word_code`` takes them."""
    return (text or "").encode().lower().split()


def word_code(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut anew where their texts are long."""
    for batch in batches:
        chunk = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // TEXT_BYTES
        cuts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def split_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of each distinct word, the place there of every word, and where each text starts among them.

    The last start is the number of words.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    filled = pc.greater(pc.binary_length(parts.flatten()), 0)
    starts = np.r_[0, np.cumsum(filled.to_numpy(zero_copy_only=False))][parts.offsets.to_numpy()]
    found = parts.flatten().filter(filled).dictionary_encode()
    distinct = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(word_code, distinct), np.int64, len(distinct)), found.indices.to_numpy(), starts


def find_numbers(texts: pa.Array, frequent: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``frequent`` of every word, or ``~code`` of a rare one, and where each text starts."""
    codes, places, starts = split_texts(texts)
    numbers = frequent.get_indexer(codes)
    return np.where(numbers < 0, ~codes, numbers)[places], starts


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``values``, a cell from each start to the next."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange_classes(bigrams: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Class of each unit, maximising the likelihood of the class bigrams.

    The last unit (the end token) stays alone in the last class.
    """
    units = len(bigrams)
    left, right = bigrams.sum(axis=1), bigrams.sum(axis=0)
    order = np.argsort(-right[:-1], kind="stable")
    member = np.empty(units, np.int64)
    member[order] = np.arange(units - 1) % (classes - 1)
    member[-1] = classes - 1
    one = np.eye(classes)
    z = one[member]
    between = z.T @ bigrams @ z
    for _ in range(rounds):
        moved = 0
        for u in order:
            if not right[u] and not left[u]:
                continue
            old = member[u]
            z[u] = 0
            after, before, own = bigrams[u] @ z, bigrams[:, u] @ z, bigrams[u, u]
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            out, into = between.sum(axis=1), between.sum(axis=0)
            rows = _gain(between + after) - _gain(between)
            columns = _gain(between.T + before) - _gain(between.T)
            diagonal = np.diag(between)
            value = (
                rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=1) - np.diag(columns)
                + _gain(diagonal + after + before + own) - _gain(diagonal)
                - (_gain(out + left[u]) - _gain(out)) - (_gain(into + right[u]) - _gain(into))
            )
            new = int(np.argmax(value[:-1]))
            if value[new] <= value[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            z[u], member[u] = one[new], new
            moved += new != old
        if not moved:
            break
    return member


def count_words(texts: DataFrame) -> DataFrame:
    """How often (``n``) each word (``code``) occurs; ``END`` once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_chunks(batches):
            codes, places, _ = split_texts(batch["text"])
            n = np.bincount(places, minlength=len(codes))
            yield pa.record_batch({"code": np.r_[END, codes], "n": np.r_[batch.num_rows, n]})

    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` words with their counts, the most frequent first.

    The cut lies between two steps of a histogram, so no task sends or sorts
    more than what is kept.
    """
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    kept = steps["step"][steps["count"].cumsum() <= most]
    least = int(kept.min()) if len(kept) else np.iinfo(np.int32).max
    frequent = counts.filter(step >= least).toPandas()
    return frequent.sort_values(["n", "code"], ascending=[False, True], ignore_index=True)


def number_words(texts: DataFrame, codes: np.ndarray) -> DataFrame:
    """Each text as the numbers of its words (int32) and the codes of the rare ones (int64).

    A rare word has the number -1; the end token, last in every text, has ``len(codes)``.
    """
    shared, end = texts.sparkSession.sparkContext.broadcast(codes), len(codes)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = pd.Index(shared.value)
        for batch in _text_chunks(batches):
            found, starts = find_numbers(batch["text"], frequent)
            ends = starts[1:] + np.arange(batch.num_rows)
            numbers = np.full(len(found) + len(ends), end, np.int32)
            numbers[np.delete(np.arange(len(numbers)), ends)] = np.maximum(found, -1)
            rare = found < 0
            yield pa.record_batch({
                "numbers": _binary(numbers, np.r_[0, ends + 1]),
                "rare": _binary(~found[rare], np.r_[0, np.cumsum(rare)][starts]),
            })

    return texts.mapInArrow(number, "numbers binary, rare binary")


def _sequences(batches: Iterator[pd.DataFrame], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts in a row, with an end token before, between and after them, and their rare words."""
    for batch in batches:
        chunk = batch["numbers"].map(len).cumsum() // (4 * CHUNK)
        for _, part in batch.groupby(chunk.to_numpy()):
            numbers = np.frombuffer(b"".join(part["numbers"]), np.int32)
            yield np.r_[np.int32(end), numbers], np.frombuffer(b"".join(part["rare"]), np.int64)


def _dense(cells: pd.DataFrame, size: int) -> np.ndarray:
    table = np.zeros((size, size))
    table[cells["first"].to_numpy(int), cells["second"].to_numpy(int)] = cells["n"].to_numpy(float)
    return table


def group_bigrams(numbered: DataFrame, group: np.ndarray, size: int) -> np.ndarray:
    """How often each group of words follows each other one.

    ``group`` holds the group of every number: of the frequent words, the end
    token and (last) the rare words; ``size`` stands for none.
    """
    end = len(group) - 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((size + 1) ** 2, np.int64)
        for numbers, _ in _sequences(batches, end):
            groups = group[numbers].astype(np.int64)
            table += np.bincount(groups[:-1] * (size + 1) + groups[1:], minlength=len(table))
        first, second = np.nonzero(table.reshape(size + 1, -1)[:size, :size])
        yield pd.DataFrame({"first": first, "second": second, "n": table[first * (size + 1) + second]})

    cells = numbered.mapInPandas(count, "first int, second int, n long")
    return _dense(cells.groupBy("first", "second").agg(F.sum("n").alias("n")).toPandas(), size)


def count_contexts(numbered: DataFrame, member: np.ndarray, classes: int, rare: bool) -> DataFrame:
    """How often each class stands ``after`` and ``before`` each word.

    ``word`` is a frequent word's number or, if ``rare``, a rare word's code.
    ``classes`` stands for neighbours without a class.  Counted per chunk of
    text; a word may have several rows for a class.
    """
    end = len(member) - 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for numbers, codes in _sequences(batches, end):
            beside = member[numbers]
            if rare:
                names, places = np.unique(codes, return_inverse=True)
                word = np.full(len(numbers), -1)
                word[numbers < 0] = places
            else:
                names, word = np.arange(end), np.where(numbers < end, numbers, -1).astype(np.int64)
            left, right = np.flatnonzero(word[:-1] >= 0), np.flatnonzero(word[1:] >= 0) + 1
            cells = np.r_[
                (word[left] * (classes + 1) + beside[left + 1]) * 2, (word[right] * (classes + 1) + beside[right - 1]) * 2 + 1
            ]
            cells, n = np.unique(cells, return_counts=True)
            if len(cells):
                pair, behind = cells // 2, cells % 2
                starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
                yield pd.DataFrame({
                    "word": names[pair[starts] // (classes + 1)],
                    "class": pair[starts] % (classes + 1),
                    "after": np.add.reduceat(n * (1 - behind), starts),
                    "before": np.add.reduceat(n * behind, starts),
                })

    return numbered.mapInPandas(count, "word long, class int, after long, before long")


def _likelihood(between: np.ndarray) -> float:
    return float(_gain(between).sum() - _gain(between.sum(axis=1)).sum() - _gain(between.sum(axis=0)).sum())


def best_classes(
    between: np.ndarray, own: np.ndarray, word: np.ndarray, seen: np.ndarray, after: np.ndarray, before: np.ndarray
) -> np.ndarray:
    """The class that suits each word best, if only this word moved.

    ``word`` (ascending, an index into ``own``), ``seen``, ``after`` and
    ``before`` hold one entry for each word and class beside it.  ``own`` is
    -1 for a word without a class.  The last class is the end token's.
    """
    value = np.zeros((len(own), len(between)))
    placed = own >= 0
    rows = np.flatnonzero(placed)
    home = own[word]
    for table, n in ((between, after), (between.T, before)):
        total = np.bincount(word, n, len(own))
        sums = table.sum(axis=1)
        some = np.flatnonzero(n)
        if len(some):
            units, beside, times, old = word[some], seen[some], n[some], home[some]
            parts = _gain(table.T[beside] + times[:, None]) - _gain(table.T)[beside]
            stays = old >= 0
            inside = table[old[stays], beside[stays]]
            parts[stays, old[stays]] = _gain(inside) - _gain(np.maximum(inside - times[stays], 0))
            starts = np.flatnonzero(np.r_[True, units[1:] != units[:-1]])
            value[units[starts]] += np.add.reduceat(parts, starts, axis=0)
        whole = _gain(sums + total[:, None]) - _gain(sums)
        inside = sums[own[rows]]
        whole[rows, own[rows]] = _gain(inside) - _gain(np.maximum(inside - total[rows], 0))
        value -= whole
    best = value[:, :-1].argmax(axis=1)
    at = np.arange(len(own))
    return np.where(placed & (value[at, best] <= value[at, own] + 1e-9), own, best)


def _whole_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``word``, cut anew so that no word is split."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        if len(batch):
            words = batch["word"].to_numpy()
            cut = int(np.searchsorted(words, words[-1]))
            if cut:
                yield batch.iloc[:cut]
            held = batch.iloc[cut:]
    if held is not None:
        yield held


def place_words(contexts: DataFrame, between: np.ndarray, member: np.ndarray | None = None) -> DataFrame:
    """Every word's count ``n`` and the ``class`` that suits it best.

    ``member`` holds the classes so far, for words that are numbers.  Rows
    without a ``word`` add to the class bigrams: ``n`` times ``second`` follows
    ``class``, one of them being the class of a word placed here.
    """
    classes = len(between)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bigrams = np.zeros((classes, classes), np.int64)
        for rows in _whole_words(batches):
            name, seen, after, before = (rows[c].to_numpy() for c in ("word", "class", "after", "before"))
            starts = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (seen[1:] != seen[:-1])])
            name, seen = name[starts], seen[starts]
            after, before = np.add.reduceat(after, starts), np.add.reduceat(before, starts)
            names, word = np.unique(name, return_inverse=True)
            n = np.bincount(word, before).astype(np.int64)
            own = np.full(len(names), -1) if member is None else member[names].astype(np.int64)
            own[own == classes] = -1
            known = seen < classes
            word, seen, after, before = word[known], seen[known], after[known], before[known]
            new = best_classes(between, own, word, seen, after.astype(float), before.astype(float))
            alone = np.bincount(word, minlength=len(names)) == 0
            new = np.where(alone & (own < 0), names % (classes - 1), new)
            np.add.at(bigrams, (new[word], seen), after)
            np.add.at(bigrams, (seen, new[word]), before)
            yield pd.DataFrame({"word": pd.array(names, "Int64"), "n": n, "class": new, "second": -1})
        first, second = np.nonzero(bigrams)
        none = pd.array([None] * len(first), "Int64")
        yield pd.DataFrame({"word": none, "n": bigrams[first, second], "class": first, "second": second})

    dealt = contexts.repartition("word").sortWithinPartitions("word", "class")
    return dealt.mapInPandas(place, "word long, n long, class int, second int")


def cluster_frequent(numbered: DataFrame, frequent: int, classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every number (``classes`` for the rare words, which are last) and the class bigrams."""
    seeds = min(SEEDS, frequent)
    group = np.full(frequent + 2, seeds + 1, np.int32)
    group[:seeds], group[frequent] = np.arange(seeds), seeds
    member = np.full(frequent + 2, classes, np.int32)
    found = exchange_classes(group_bigrams(numbered, group, seeds + 1), classes)
    member[:seeds], member[frequent] = found[:-1], classes - 1
    between = group_bigrams(numbered, member, classes)
    for i in range(rounds):
        moved = place_words(count_contexts(numbered, member, classes, rare=False), between, member)
        moved = moved.filter("word IS NOT NULL").select("word", "class").toPandas()
        new = member.copy()
        new[moved["word"].to_numpy(int)] = moved["class"].to_numpy(int)
        bigrams = group_bigrams(numbered, new, classes)
        # The first round places words that had no class; its likelihood has nothing to compare with.
        if i and _likelihood(bigrams) <= _likelihood(between):
            break
        member, between = new, bigrams
    return member, between


def count_rare_bigrams(numbered: DataFrame, rare: DataFrame, end: int, classes: int) -> np.ndarray:
    """Class bigrams of the places where two rare words meet."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for numbers, codes in _sequences(batches, end):
            at = np.cumsum(numbers < 0) - 1
            meet = at[np.flatnonzero((numbers[:-1] < 0) & (numbers[1:] < 0))]
            yield pd.DataFrame({"left": codes[meet], "right": codes[meet + 1]})

    pairs = numbered.mapInPandas(count, "left long, right long")
    side = lambda word, name: rare.select(F.col("code").alias(word), F.col("class").alias(name))
    cells = pairs.join(side("left", "first"), "left").join(side("right", "second"), "right")
    return _dense(cells.groupBy("first", "second").agg(F.count("*").alias("n")).toPandas(), classes)


@dataclass
class ClassModel:
    """Everything a task needs to score texts but the rare words."""

    frequent: np.ndarray  # codes of the frequent words, with their counts and classes
    counts: np.ndarray
    classes: np.ndarray
    ends: int  # training texts
    tokens: int
    distinct: int
    unseen: int  # class of words that are not in the training text
    transition: np.ndarray  # log10 P(class | class before)
    below: np.ndarray  # log10 of what word counts are divided by, per class

    @property
    def base_total(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))


def learn(
    train: DataFrame, text_col: str = "text", classes: int = 48, rounds: int = 2, frequent_words: int = FREQUENT_WORDS
) -> tuple[ClassModel, DataFrame]:
    """The model and the table of the rare words (``code``, ``n``, ``class``), which it does not hold itself."""
    texts = train.select(F.col(text_col).alias("text"))
    counts = ScratchTable(count_words(texts))
    frequent = most_frequent(counts.frame.filter(F.col("code") != END), frequent_words)
    counts.remove()
    codes = frequent["code"].to_numpy(np.int64)
    numbered = ScratchTable(number_words(texts, codes))
    member, between = cluster_frequent(numbered.frame, len(codes), classes, rounds)

    placed = cut_lineage(place_words(count_contexts(numbered.frame, member, classes, rare=True), between))
    rare = placed.filter("word IS NOT NULL").select(F.col("word").alias("code"), "n", "class")
    cells = placed.filter("word IS NULL").groupBy(F.col("class").alias("first"), "second").agg(F.sum("n").alias("n"))
    between = between + _dense(cells.toPandas(), classes) + count_rare_bigrams(numbered.frame, rare, len(codes), classes)
    numbered.remove()

    per_class = rare.groupBy("class").agg(F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once")).toPandas()
    own, n = member[: len(codes)], frequent["n"].to_numpy(np.int64)
    size, once = (np.bincount(own[some], minlength=classes).astype(float) for some in (n > 0, n == 1))
    for array, column in ((size, "words"), (once, "once")):
        array[per_class["class"].to_numpy(int)] += per_class[column].to_numpy(float)
    mass = between.sum(axis=0)
    ends = int(mass[-1])
    tokens, distinct, unseen = int(mass.sum()), int(size.sum()) + (ends > 0), int(once[:-1].argmax())
    size[-1] = 1
    size[unseen] += 1
    prior = (mass + 0.5) / (mass + 0.5).sum()
    weight = 10.0
    transition = (between + weight * prior) / (between.sum(axis=1, keepdims=True) + weight)
    model = ClassModel(
        frequent=codes,
        counts=n,
        classes=own,
        ends=ends,
        tokens=tokens,
        distinct=distinct,
        unseen=unseen,
        transition=np.log10(transition),
        below=np.log10(np.maximum(mass + 0.5 * size, 0.5)),
    )
    return model, rare


def _look_up(model: ClassModel, numbers: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Length, known words, sum of log counts and classes of each text; -1 stands for the words in ``rare``."""
    known = numbers >= 0
    texts, places = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[known], numbers[known]
    classes = np.full(len(numbers), -1, np.int16)
    classes[known] = model.classes[places]
    rare = np.r_[0, np.cumsum(~known)][starts].astype(np.int32)
    return {
        "n_tokens": np.diff(starts) + 1,
        "n_known": np.bincount(texts, minlength=len(starts) - 1) + (model.ends > 0),
        "own": np.bincount(texts, np.log10(model.counts[places] + 0.5), len(starts) - 1),
        "classes": _binary(classes, starts),
        "rare": pa.ListArray.from_arrays(rare, ~numbers[~known]),
    }


def _score(model: ClassModel, classes: bytes, rare: np.ndarray | None) -> float:
    """Log-probability of a text's classes, less what its word counts are divided by."""
    inner = np.frombuffer(classes, np.int16).copy()
    if rare is not None:
        inner[inner < 0] = rare
    end = len(model.transition) - 1
    path = np.concatenate([[end], inner, [end]])
    return float(model.transition[path[:-1], path[1:]].sum() - model.below[inner].sum())


def score_texts(
    docs: DataFrame, model: ClassModel, words: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per text: its id, ``n_tokens``, ``n_known``, ``base_score``
    (unigram), ``score`` (class model), both log10, and ``perplexity``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        frequent = pd.Index(shared.value.frequent)
        for batch in _text_chunks(batches):
            rows = np.arange(row, row + batch.num_rows)
            yield pa.record_batch({"row": rows, "id": batch["id"]} | _look_up(shared.value, *find_numbers(batch["text"], frequent)))
            row += batch.num_rows

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = cut_lineage(
        texts.mapInArrow(
            look_up, f"row long, id {id_type}, n_tokens long, n_known long, own double, classes binary, rare array<long>"
        )
    )
    rare = found.select("row", F.posexplode("rare").alias("at", "code")).join(words, "code", "left")
    added = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
        F.count("n").alias("known"),
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("class", F.lit(model.unseen)).alias("class")))).alias("rare"),
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            path = [_score(shared.value, c, r) for c, r in zip(batch.pop("classes"), batch.pop("rare"))]
            yield batch.assign(path=np.array(path, float))

    whole = found.drop("rare").join(added, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("own") + F.coalesce("more", F.lit(0.0))).alias("own"),
        "classes",
        F.col("rare.class").alias("rare"),
    )
    scored = whole.mapInPandas(score, f"id {id_type}, n_tokens long, n_known long, own double, path double")
    end = float(np.log10(model.ends + 0.5))
    total = F.col("own") + F.col("path")
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        (F.col("own") + end - F.col("n_tokens") * model.base_total).alias("base_score"),
        total.alias("score"),
        F.pow(F.lit(10.0), -total / F.col("n_tokens")).alias("perplexity"),
    )
