"""Scoring texts with a class-based bigram model (Brown classes).

The probability of a word is that of its class after the previous word's class
times that of the word within its class. Words are put into classes by exchange:
each moves to the class that raises the likelihood of the training text most.

The most frequent words take turns, and every move counts for the next. They give
the classes their character. Then all words that are frequent enough move at
once, in rounds: Spark counts for every word which classes stand before and after
it, and tasks choose the best class for their words. The number of such words
grows with the text. Only rare and unseen words are classed by their last byte,
which tells endings and punctuation apart.

All counts cover the whole training text. Words that make up at least one in a
million tokens, of which there can be at most a million, are broadcast with
their counts. Rarer words meet their counts in a join, where no word is hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import LOWER, pieces
from jobsight.sources.store import durable

#: A frequent word makes up at least one in so many tokens.
_FREQUENT = 1_000_000
#: What every count gets on top, and what an unseen word counts as.
_ADDED = 0.1
#: Training texts' average class distribution counts as so many successors of each class.
_BACKOFF = 5.0


def words_of(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space, A-Z lower-cased."""
    return (text or b"").translate(LOWER).split()


@dataclass(frozen=True)
class ClassModel:
    """Classes are numbered from 1; after those of exchanged words come 256 for last bytes and one for a text's end."""

    tokens: int
    base_total: float
    end_count: int
    counts: DataFrame  # word, n: all words of the training text
    frequent: dict[bytes, tuple[int, float]]  # class and log10(count + 0.1)
    log_next: np.ndarray  # log10 probability of a class after a class
    log_total: np.ndarray  # by class: log10 of its count, that a word's count is divided by
    exchanged: int  # how many words have a class by exchange


def count_words(texts: DataFrame, flush: int = 300_000) -> DataFrame:
    """(word, n) over the column text; each task adds up its own words before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def taken() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in pieces(batches, "text"):
            for text in batch.column("text").to_pylist():
                seen.update(words_of(text))
            if len(seen) > flush:
                yield taken()
                seen = Counter()
        yield taken()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_bigrams(texts: DataFrame, codes: dict[bytes, int], n_codes: int | None = None) -> np.ndarray:
    """How often each code follows each code in the texts; a text begins and ends with the end code.

    After the ``n_codes`` codes of ``codes`` (as many as words by default) come
    those of other words by their last byte, and then the end code.
    """
    size = (n_codes or len(codes)) + 257
    shared = texts.sparkSession.sparkContext.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, first_ending = shared.value.get, size - 257
        total = np.zeros(size * size, np.int64)
        for batch in pieces(batches, "text"):
            line = [size - 1]
            for text in batch.column("text").to_pylist():
                line += [get(w) or first_ending + w[-1] for w in words_of(text)]
                line.append(size - 1)
            line = np.array(line)
            pairs, times = np.unique(line[:-1] * size + line[1:], return_counts=True)
            total[pairs] += times
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    counted = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size, np.int64)
    out[counted["pair"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return out.reshape(size, size)


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, words: int, classes: int, rounds: int = 6) -> np.ndarray:
    """The class of each code. The first ``words`` codes are exchanged among ``classes``; others stay alone.

    The likelihood of a class bigram model is, up to a constant, the sum of
    n log n over class pairs less twice that over classes.
    """
    size = len(bigrams)
    classes = min(classes, max(words, 1))
    class_of = np.concatenate([np.arange(words) % classes, classes + np.arange(size - words)])
    total = int(class_of.max()) + 1
    member = np.zeros((size, total))
    member[np.arange(size), class_of] = 1
    counts = bigrams.astype(float)
    pairs = member.T @ counts @ member
    weights = counts.sum(axis=1)
    weight = member.T @ weights
    free = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            old, self_pair = class_of[w], counts[w, w]
            after = np.bincount(class_of, counts[w], total)
            before = np.bincount(class_of, counts[:, w], total)
            after[old] -= self_pair
            before[old] -= self_pair
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= self_pair
            weight[old] -= weights[w]
            rows, columns = pairs[:classes], pairs[:, :classes].T
            gain = (_information(rows + after) - _information(rows)).sum(axis=1)
            gain += (_information(columns + before) - _information(columns)).sum(axis=1)
            own = pairs[free, free]
            gain += _information(own + after[free] + before[free] + self_pair) + _information(own)
            gain -= _information(own + after[free]) + _information(own + before[free])
            gain -= 2 * (_information(weight[:classes] + weights[w]) - _information(weight[:classes]))
            new = int(gain.argmax())
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += self_pair
            weight[new] += weights[w]
            class_of[w] = new
            moved += new != old
        if not moved:
            break
    return class_of


def best_classes(words: np.ndarray, kind: np.ndarray, n: np.ndarray, old: np.ndarray, pairs: np.ndarray, classes: int) -> np.ndarray:
    """The best class of each word, if no other word moves.

    ``words`` numbers the words in order, ``kind`` is the class after a word or,
    from the number of classes on, before it, and ``n`` how often it stands
    there. ``old`` has each word's class, ``pairs`` the counts of pairs of classes. Classes 1 to ``classes`` can be chosen.
    """
    size, free = len(pairs), np.arange(1, classes + 1)
    own = old[:, None] == free
    first, after = np.flatnonzero(np.diff(words, prepend=-1)), kind < size
    inside = (kind % size)[:, None] == free
    follows, precedes = (np.add.reduceat(inside * (n * side)[:, None], first) for side in (after, ~after))

    # The counts that the word meets in each class, without those it is part of itself.
    met = np.concatenate([pairs[free].T, pairs[:, free]])[kind] - own[words] * n[:, None]
    home = (kind % size) == old[words]
    met[home & after] -= precedes[words[home & after]]
    met[home & ~after] -= follows[words[home & ~after]]
    gain = _information(met + n[:, None]) - _information(np.maximum(met, 0))
    # Before and after a word of the same class, it is one pair of classes that changes.
    gain[inside] = 0
    both = follows + precedes
    within = pairs[free, free] - own * both
    weight = np.bincount(words[after], n[after], len(old))[:, None]
    total = pairs.sum(axis=1)[free] - own * weight
    gain = np.add.reduceat(gain, first) + _information(within + both) - _information(np.maximum(within, 0))
    gain -= 2 * (_information(total + weight) - _information(np.maximum(total, 0)))
    return free[gain.argmax(axis=1)]


def exchange_all(texts: DataFrame, class_of: dict[bytes, int], candidates: list[bytes], classes: int) -> dict[bytes, int]:
    """One round: all ``candidates`` move to their best class at once.

    Words without a class in ``class_of`` count under their last byte. One pass
    over the texts counts the classes around every candidate and all pairs of
    classes. A word meets at most twice as many kinds of neighbours as there are
    classes, so the counts of one word are few.
    """
    size = classes + 258
    vocabulary = [*candidates, *(class_of.keys() - set(candidates))]
    codes = {word: i for i, word in enumerate(vocabulary, 1)}
    first_ending = len(codes) + 1
    groups = [0, *(class_of.get(word, classes + 1 + word[-1]) for word in vocabulary), *range(classes + 1, size)]
    group_of = np.array(groups)
    shared = texts.sparkSession.sparkContext.broadcast((codes, group_of))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, times = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(keys, kind="stable")  # fast, since it consists of sorted runs
            keys, times = keys[order], times[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            return keys[first], np.add.reduceat(times, first) if len(first) else times

        (codes, group_of), found, held = shared.value, [], 0
        get, end, pairs = codes.get, len(group_of) - 1, np.zeros(size * size, np.int64)
        for batch in pieces(batches, "text"):
            line = [end]
            for text in batch.column("text").to_pylist():
                line += [get(w) or first_ending + w[-1] for w in words_of(text)]
                line.append(end)
            word = np.array(line)
            kind = group_of[word]
            pairs += np.bincount(kind[:-1] * size + kind[1:], minlength=size * size)
            chosen = word <= len(candidates)
            keys = [(word[:-1] * 2 * size + kind[1:])[chosen[:-1]], (word[1:] * 2 * size + size + kind[:-1])[chosen[1:]]]
            found.append(np.unique(np.concatenate(keys), return_counts=True))
            held += len(found[-1][0])
            if held > 4_000_000:
                found = [merged(found)]
                held = len(found[0][0])
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found[0]], names=["key", "n"])
                    found, held = [], 0
        seen = np.flatnonzero(pairs)
        # Pairs of classes have keys below 0.
        for keys, times in ([merged(found)] if found else []) + [(-1 - seen, pairs[seen])]:
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], names=["key", "n"])

    counted = durable(texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    pairs = np.zeros(size * size)
    between = counted.where("key < 0").toPandas()
    pairs[-1 - between["key"].to_numpy(np.int64)] = between["n"].to_numpy(float)
    pairs = pairs.reshape(size, size)
    old = group_of[: len(candidates) + 1]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                met = part.column("met")
                sizes = np.array(met.value_lengths(), np.int64)
                kind, n = (met.flatten().field(c).to_numpy() for c in ("kind", "n"))
                rows = np.repeat(np.arange(len(sizes)), sizes)
                best = best_classes(rows, kind, n.astype(float), old[part.column("word").to_numpy()], pairs, classes)
                yield pa.RecordBatch.from_arrays([part.column("word"), pa.array(best, pa.int64())], names=["word", "class"])

    by_word = counted.where("key >= 0").select(F.floor(F.col("key") / (2 * size)).alias("word"), (F.col("key") % (2 * size)).alias("kind"), "n")
    moved = by_word.groupBy("word").agg(F.collect_list(F.struct("kind", "n")).alias("met")).mapInArrow(choose, "word long, class long").toPandas()
    return class_of | {vocabulary[word - 1]: int(best) for word, best in zip(moved["word"], moved["class"])}


def fit_class_model(texts: DataFrame, words: int = 1000, classes: int = 50, least_count: int = 10, rounds: int = 2) -> ClassModel:
    """Learn from all rows of ``texts`` (text); null texts are empty.

    ``words`` is how many of the most frequent words take turns in choosing
    among ``classes`` classes. In ``rounds`` more, all words choose that occur
    at least ``least_count`` times and make up one in a million tokens.
    """
    texts = texts.select(F.col("text").cast("binary"))
    counts = durable(count_words(texts))
    documents = texts.count()
    endings = counts.groupBy(F.conv(F.hex(F.expr("substring(word, -1, 1)")), 16, 10).cast("int").alias("byte"))
    endings = endings.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens = documents + sum(r["n"] for r in endings)
    distinct = (documents > 0) + sum(r["words"] for r in endings)

    often = counts.where(F.col("n") * _FREQUENT >= tokens).toPandas().sort_values(["n", "word"], ascending=[False, True])
    often = dict(zip(map(bytes, often["word"]), often["n"].tolist()))
    # Code 0 is never a word's, so that a missing word and code 0 can't be confused.
    codes = {word: i for i, word in enumerate(list(often)[:words], 1)}
    first = exchange(count_bigrams(texts, {b"": 0, **codes}), len(codes) + 1, classes)
    class_of = {word: 1 + int(first[code]) for word, code in codes.items()}
    candidates = [word for word, n in often.items() if n >= least_count]
    for _ in range(rounds if candidates else 0):
        class_of = exchange_all(texts, class_of, candidates, classes)

    # count_bigrams numbers last bytes from one past its codes on, of which 0 is one.
    pairs = count_bigrams(texts, {b"": 0, **class_of}, classes + 1)
    overall = (pairs.sum(axis=0) + _ADDED) / (pairs.sum() + _ADDED * len(pairs))
    log_next = np.log10((pairs + _BACKOFF * overall) / (pairs.sum(axis=1, keepdims=True) + _BACKOFF))

    # Within an exchanged class a word has its plain share; within an ending's class, unseen words have one too.
    totals = np.full(len(pairs), 1e-300)
    ending = {r["byte"]: [r["n"], r["words"]] for r in endings}
    for word, group in class_of.items():
        totals[group] += often[word] + _ADDED
        ending[word[-1]][0] -= often[word]
        ending[word[-1]][1] -= 1
    for byte in range(256):
        n, n_words = ending.get(byte, (0, 0))
        totals[classes + 1 + byte] = n + _ADDED * (n_words + 1)
    log_total = np.log10(totals)
    log_total[-1] = 0.0  # the end is alone in its class
    frequent = {word: (class_of.get(word, classes + 1 + word[-1]), float(np.log10(n + _ADDED))) for word, n in often.items()}
    base_total = tokens + _ADDED * (distinct + 1)
    return ClassModel(tokens, base_total, documents, counts, frequent, log_next, log_total, len(class_of))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """log10 probabilities of every row of ``docs`` (doc_id, text), by the class model and by word counts alone.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the
    training text has), base_score and score. A null or empty text is its end
    alone. Repeated rows and null ids are scored like others; an empty table
    gives no rows. Other columns are not read.
    """
    counts = model.counts.where(F.col("n") * _FREQUENT < model.tokens)
    tables = (model.frequent, model.log_next, model.log_total, model.base_total, model.end_count)
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, log_next, log_total, base_total, end_count = shared.value
        end, log_base = len(log_total) - 1, np.log10(base_total)
        first_ending = end - 256
        log_end = np.log10(end_count + _ADDED)
        row = TaskContext.get().partitionId() << 33
        for batch in pieces(batches, "text"):
            rows, words, times, heads = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                row += 1
                split = words_of(text)
                found = [frequent.get(w) for w in split]
                rare = Counter(w for w, f in zip(split, found) if f is None)
                classes = np.array([end, *(f[0] if f else first_ending + w[-1] for w, f in zip(split, found)), end])
                log_counts = sum(f[1] for f in found if f)
                model_part = log_next[classes[:-1], classes[1:]].sum() - log_total[classes[1:]].sum() + log_counts
                base_part = log_counts + log_end - (len(split) + 1) * log_base
                known = len(split) - rare.total() + (end_count > 0)
                # No word holds a space, so a document's own row joins with no count and meets no hot key.
                rows += [row] * (len(rare) + 1)
                words += [b" %d" % row, *rare]
                times += [0, *rare.values()]
                heads += [
                    {"doc_id": doc_id, "n_tokens": len(split) + 1, "n_known": known, "base": float(base_part), "score": float(model_part)},
                    *[None] * len(rare),
                ]
            head = pa.struct(
                [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int32()), pa.array(heads, head)],
                names=["row", "word", "times", "head"],
            )

    schema = "row long, word binary, times int, head struct<doc_id: long, n_tokens: long, n_known: long, base: double, score: double>"
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, schema)
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(_ADDED))
    return (
        scored.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.max("head.doc_id").alias("doc_id"),
            F.sum("head.n_tokens").alias("n_tokens"),
            (F.sum("head.n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
            (F.sum("head.base") + F.sum(rare)).alias("base_score"),
            (F.sum("head.score") + F.sum(rare)).alias("score"),
        )
        .drop("row")
    )
