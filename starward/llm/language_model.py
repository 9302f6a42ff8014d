"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context (the word before) is a restaurant of the Chinese-restaurant process. A word seen in a
context is a customer there, and the tables that serve a word are its customers in the restaurant
all contexts share as parent, whose own parent gives every word the same probability. How many
tables serve each word is sampled by Gibbs: its customers leave and are seated again, given how all
others sit. Predictive probabilities are averaged over the samples.

Every word is a restaurant of its own. It has as many customers as the training texts have copies
of the word, since each copy is followed by one token.

How it runs:

* Tasks cut their texts into chunks. A chunk lists its distinct words and its distinct pairs of
  context and word, with their counts in the training texts.
* The words are dealt by hash. A bucket counts its words and numbers them, so chunks learn the
  number and the count of each of theirs.
* The pairs are dealt by word, those of frequent words by context too, so no bucket grows with the
  corpus. A bucket seats its pairs, answers every chunk with their weights, and
  passes on what each word and each context got there, which is summed per word and told to the
  chunks that have it.
* Chunks look up their own tokens in the answers and add up each text's log probability.

Words unknown to the training texts share one probability, and all probabilities of a context sum
to one. Null and empty texts consist of the end token alone. Repeated rows each count and are each
scored. With nothing to train on, every token has probability one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starward.llm.common import stored, text_bytes

#: The end token; no word contains a space.
END = b" "

CHUNKS = "chunk long, bucket int, hashes binary, counts binary, lists binary, texts binary, tokens binary, sizes binary, before binary, pair_counts binary"
COUNTED = "chunk long, bucket int, ids binary, seen binary, spread binary, totals array<double>"
ASKED = "chunk long, bucket int, ids binary, spread binary, sizes binary, before binary, customers binary, pair_counts binary"
SEATED = "chunk long, bucket int, source int, weights binary, ids binary, roots binary, given binary, guests double"
SUMMED = "chunk long, bucket int, roots binary, given binary, root_sum double"


def table(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[part.split()[0] for part in schema.split(", ")], dtype=object)


def joined(column: pd.Series) -> np.ndarray:
    """The packed arrays of a column, one after another."""
    return np.concatenate([unpack(x) for x in column]) if len(column) else np.empty(0, dtype=np.int64)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes: first all lowest bytes, then all second ones, and so on."""
    head = f"{values.dtype.str},{len(values)};".encode()
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T) if len(values) else np.empty(0, np.uint8)
    return head + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes) -> np.ndarray:
    head, _, body = data.partition(b";")
    kind, _, n = head.decode().partition(",")
    dtype, n = np.dtype(kind), int(n)
    if not n:
        return np.empty(0, dtype)
    planes = np.frombuffer(pa.decompress(body, decompressed_size=n * dtype.itemsize, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(dtype.itemsize, n).T).view(dtype).ravel()


def rounded_down(values: np.ndarray) -> np.ndarray:
    """Values of zero or more as floats of twelve binary digits, which take little room once packed."""
    return (values.astype(np.float32).view(np.uint32) & np.uint32(0xFFFFF000)).view(np.float32)


def chunk_rows(chunk: int, texts: list[bytes], ids: list[int | None], train: np.ndarray, buckets: int) -> pd.DataFrame:
    """One chunk as rows: bucket -1 has its texts and pairs, the others the words they count."""
    tokens: list[bytes] = []
    lengths = np.empty(len(texts), dtype=np.int32)
    for i, text in enumerate(texts):
        words = text.lower().split()
        words.append(END)
        lengths[i] = len(words)
        tokens += words
    index = dict.fromkeys(tokens)
    # 56 bits tell the words of one bucket apart, and buckets hold about as many words at any size.
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, index, repeat(0)), dtype=np.uint64, count=len(index)) >> np.uint64(8)
    home = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((hashes, home))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    index.update(zip(index, place.tolist()))
    codes = np.fromiter(map(index.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    del tokens
    hashes, home = hashes[order], home[order]
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[0] = index[END]  # a text's first word follows the end of another
    n = len(hashes)
    pairs, at = np.unique(codes * n + before, return_inverse=True)
    learns = np.repeat(train, lengths)
    pair_counts = np.bincount(at, weights=learns, minlength=len(pairs)).astype(np.int32)
    # A text's score is a sum, so its tokens can be listed in the order that packs best.
    at = np.sort(np.repeat(np.arange(len(texts)) << 32, lengths) + at) & 0xFFFFFFFF
    sizes = np.bincount(pairs // n, minlength=n).astype(np.int32)
    known = np.array([i is not None for i in ids])
    meta = np.stack([np.array([i or 0 for i in ids], dtype=np.int64), known.astype(np.int64), lengths.astype(np.int64), train.astype(np.int64)])
    out = [(chunk, -1, None, None, None, pack(meta.ravel()), pack(np.diff(at, prepend=0).astype(np.int32)), pack(sizes), pack((pairs % n).astype(np.uint32)), pack(pair_counts))]
    counts = np.bincount(codes[learns], minlength=n).astype(np.int32)
    ends = np.searchsorted(home, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(ends)).tolist():
        w = slice(ends[b], ends[b + 1])
        out.append((chunk, b, pack(np.diff(hashes[w], prepend=np.uint64(0))), pack(counts[w]), pack(sizes[w]), None, None, None, None, None))
    return table(out, CHUNKS)


def size_class(customers: np.ndarray) -> np.ndarray:
    return np.log2(customers + 1).astype(np.int64)


def count_words(asked: pd.DataFrame, buckets: int, most_pairs: int) -> pd.DataFrame:
    """Number and count the words of one bucket, and tell every chunk about its own.

    ``spread`` is how many buckets share a word: one for each ``most_pairs`` pairs that chunks list.
    ``totals`` has the bucket's tokens and known words, then its tokens by size class of their word.
    """
    asked, bucket = asked.sort_values("chunk", kind="stable"), int(asked["bucket"].iloc[0])
    hashes = [np.cumsum(unpack(x), dtype=np.uint64) for x in asked["hashes"]]
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    seen = np.bincount(at, weights=joined(asked["counts"])).astype(np.int64)
    spread = np.minimum(buckets, 1 + np.bincount(at, weights=joined(asked["lists"])).astype(np.int64) // most_pairs).astype(np.int32)
    ids = np.empty(len(seen), dtype=np.int64)
    ids[np.argsort(-seen, kind="stable")] = np.arange(len(seen)) * buckets + bucket  # small numbers for frequent words pack best
    totals = np.concatenate([[seen.sum(), (seen > 0).sum()], np.bincount(size_class(seen), weights=seen, minlength=64)])
    out, start = [], 0
    for i, chunk in enumerate(asked["chunk"]):
        own = at[start : start + len(hashes[i])]
        start += len(own)
        out.append((chunk, bucket, pack(ids[own]), pack(seen[own]), pack(spread[own]), None if i else totals))
    return table(out, COUNTED)


def dealt_pairs(own: pd.Series, counted: pd.DataFrame, buckets: int) -> tuple[np.ndarray, ...]:
    """A chunk's words (numbers, counts), its pairs (word, context), and which pairs go to which bucket.

    Pairs with a word that the training texts lack weigh nothing and go nowhere.
    """
    ids, seen = joined(counted["ids"]), joined(counted["seen"])
    word, before = np.repeat(np.arange(len(ids)), unpack(own["sizes"])), unpack(own["before"]).astype(np.int64)
    dealt = np.flatnonzero((seen[word] > 0) & (seen[before] > 0))
    mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
    bucket = (ids[word[dealt]] + mixed[before[dealt]] % joined(counted["spread"])[word[dealt]]) % buckets
    order = np.argsort(bucket, kind="stable")
    return ids, seen, word, before, dealt[order], bucket[order]


def ask_pairs(rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Ask the buckets for the pairs of one chunk."""
    rows = rows.sort_values("bucket", kind="stable")
    own = rows.iloc[0]
    ids, seen, word, before, dealt, bucket = dealt_pairs(own, rows.iloc[1:], buckets)
    spread = joined(rows.iloc[1:]["spread"])
    counts, ends, out = unpack(own["pair_counts"]), np.searchsorted(bucket, np.arange(buckets + 1)), []
    for b in np.flatnonzero(np.diff(ends)).tolist():
        p = dealt[ends[b] : ends[b + 1]]
        starts = np.flatnonzero(np.diff(word[p], prepend=-1))
        out.append((own["chunk"], b, pack(ids[word[p[starts]]]), pack(spread[word[p[starts]]]), pack(np.diff(starts, append=len(p)).astype(np.int32)), pack(ids[before[p]]), pack(seen[before[p]]), pack(counts[p])))
    return table(out, ASKED)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat each dish's customers one by one: its tables, and the log weight of the seating.

    ``pull`` is the weight of opening a table. Beyond the first hundred or so, customers come in
    groups of about one percent of those who sit already, so any count takes few steps.
    ``customers`` must be sorted, largest first.
    """
    tables, weight, seated = np.ones(len(customers)), np.zeros(len(customers)), 1
    live = int(np.searchsorted(-customers, -seated))
    while live:
        group = max(1, seated // 100)
        coming = np.minimum(customers[:live] - seated, group)
        total = pull[:live] + seated - discount * tables[:live]
        chance = pull[:live] / total
        weight[:live] += coming * np.log(total)
        tables[:live] += rng.random(live) < chance if group == 1 else rng.binomial(coming, chance)
        seated += group
        live = int(np.searchsorted(-customers, -seated))
    return tables, weight


def discount_of(counts: np.ndarray) -> float:
    """The share of a customer that each table gives up, from how many counts are one and two."""
    one, two = int((counts == 1).sum()), int((counts == 2).sum())
    return min(0.95, max(0.1, one / (one + 2 * two))) if one else 0.5


def sample_seating(owner: np.ndarray, classes: np.ndarray, counts: np.ndarray, spread: np.ndarray, customers: np.ndarray, by_size: np.ndarray, burn_in: int, samples: int, strength: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, float]:
    """Average tables of each pair, average customers and tables of each word in the parent, and both discounts.

    ``customers`` has the customers of this bucket's restaurants, ``by_size`` those of all by size class.
    How many tables a restaurant has in other buckets follows from this bucket's restaurants of about its size.
    Of a word that ``spread`` buckets share, each has a random part of the contexts and takes the others' guests to be as many.
    """
    rng, words = np.random.default_rng(seed), len(spread)
    discount = discount_of(counts)
    size = size_class(customers)
    many = np.flatnonzero(counts > 1)
    many = many[np.argsort(-counts[many], kind="stable")]
    tables, weight = np.minimum(counts, 1).astype(float), None
    root_tables, root_discount = np.ones(words), 0.5
    mean = [np.zeros(len(counts)), np.zeros(words), np.zeros(words)]
    for sweep in range(burn_in + samples):
        # The parent: its customers are the tables of its children.
        guests = np.bincount(owner, weights=tables, minlength=words) * spread
        if sweep == 0:
            root_discount = discount_of(guests)
        share = np.bincount(size[classes], weights=tables, minlength=64) / np.maximum(1, np.bincount(size[classes], weights=counts, minlength=64))
        house = customers * share[size]  # tables of each restaurant
        flat = (strength + root_discount * root_tables.sum()) / max(words, 1)
        order = np.argsort(-guests, kind="stable")
        # Guests have changed since the last seating, which has nothing left to compare: take the new one.
        root_tables[order] = seat(guests[order].astype(np.int64), np.full(words, flat), root_discount, rng)[0]
        base = (guests - root_discount * root_tables + flat) / (strength + max((by_size * share).sum(), guests.sum()))
        # The children: a new seating replaces the old one by its weight.
        pull = (strength + discount * house[classes[many]]) * np.maximum(base[owner[many]], 1e-12)
        new, score = seat(counts[many], pull, discount, rng)
        take = np.ones(len(many), dtype=bool) if weight is None else np.log(rng.random(len(many))) < score - weight
        tables[many[take]] = new[take]
        weight = score if weight is None else np.where(take, score, weight)
        if sweep >= burn_in:
            for total, value in zip(mean, (tables, np.bincount(owner, weights=tables, minlength=words), root_tables)):
                total += value / samples
    return mean[0], mean[1], mean[2], discount, root_discount


def seat_pairs(asked: pd.DataFrame, buckets: int, by_size: np.ndarray, burn_in: int, samples: int, strength: float) -> pd.DataFrame:
    """Seat all pairs of one bucket, answer every chunk that asked, and pass on the sums per word."""
    asked, source = asked.sort_values("chunk", kind="stable"), int(asked["bucket"].iloc[0])
    words, first_word, word_at = np.unique(joined(asked["ids"]), return_index=True, return_inverse=True)
    spread = joined(asked["spread"])[first_word]
    before = [unpack(x) for x in asked["before"]]
    contexts, first, context_at = np.unique(np.concatenate(before), return_index=True, return_inverse=True)
    customers = joined(asked["customers"])[first]
    pairs, at = np.unique(np.repeat(word_at, joined(asked["sizes"])) * len(contexts) + context_at, return_inverse=True)
    total = np.bincount(at, weights=joined(asked["pair_counts"]), minlength=len(pairs)).astype(np.int64)
    # Only what the training texts hold is seated.
    held = np.flatnonzero(total)
    weights, roots, given, all_guests = np.zeros(len(pairs), dtype=np.float32), np.zeros(len(words)), np.zeros(len(contexts)), 0.0
    if len(held):
        seated, of = np.unique(pairs[held] // len(contexts), return_inverse=True)
        kind = pairs[held] % len(contexts)
        tables, guests, root_tables, discount, root_discount = sample_seating(of, kind, total[held], spread[seated], customers, by_size, burn_in, samples, strength, source)
        weights[held] = rounded_down(total[held] - discount * tables)
        roots[seated] = guests - root_discount * root_tables / spread[seated]
        # What the rounded weights leave over goes to the parent, so that all sums to one.
        given = np.bincount(kind, weights=total[held] - weights[held].astype(float), minlength=len(contexts))
        all_guests = guests.sum()
    out, start = [], 0
    for chunk, own in zip(asked["chunk"], before):
        out.append((chunk, source, None, pack(weights[at[start : start + len(own)]]), None, None, None, None))
        start += len(own)
    ids = np.union1d(words, contexts)
    sums = np.zeros((2, len(ids)), dtype=np.float32)
    sums[0, np.searchsorted(ids, words)], sums[1, np.searchsorted(ids, contexts)] = roots, given
    order = np.argsort(ids % buckets, kind="stable")
    ends = np.searchsorted((ids % buckets)[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(ends)).tolist():
        own = order[ends[b] : ends[b + 1]]
        out.append((None, b, source, None, pack(np.diff(ids[own] // buckets, prepend=0)), pack(sums[0, own]), pack(sums[1, own]), all_guests))
        all_guests = 0.0
    return table(out, SEATED)


def sum_words(counted: pd.DataFrame, parts: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Add up what the words of one bucket got as words and as contexts, and tell every chunk about its own."""
    counted = counted.sort_values("chunk", kind="stable")
    places = [unpack(x) // buckets for x in counted["ids"]]
    sums = np.zeros((2, 1 + max(int(x.max()) for x in places)))
    parts = parts.sort_values("source", kind="stable")
    for ids, roots, given in zip(parts["ids"], parts["roots"], parts["given"]):
        sums[:, np.cumsum(unpack(ids))] += [unpack(roots), unpack(given)]
    roots, given = rounded_down(sums[0]), sums[1].astype(np.float32)
    return table([(chunk, bucket, pack(roots[own]), pack(given[own]), None if i else roots.sum(dtype=float)) for i, (chunk, bucket, own) in enumerate(zip(counted["chunk"], counted["bucket"], places))], SUMMED)


def replay_chunk(rows: pd.DataFrame, buckets: int, totals: np.ndarray, strength: float) -> pd.DataFrame:
    """Scores of one chunk's texts, from its own rows and the answers to them.

    ``totals`` has the training texts' tokens and words, the parent's customers, and what of them its own parent got.
    """
    rows = rows.sort_values("bucket", kind="stable")
    own = rows.iloc[0]
    _, seen, word, before, dealt, _ = dealt_pairs(own, rows[rows["ids"].notna()], buckets)
    ids, known_id, lengths, train = unpack(own["texts"]).reshape(4, -1)
    at = np.cumsum(unpack(own["tokens"]), dtype=np.int64)
    tokens, words, guests, root_given = totals
    if tokens:
        summed, weights = rows[rows["roots"].notna()], np.zeros(len(word))
        roots, given = joined(summed["roots"]).astype(float), joined(summed["given"]).astype(float)
        weights[dealt] = joined(rows.loc[rows["weights"].notna(), "weights"])
        parent = (roots + (strength + root_given) / (words + 1)) / (strength + guests)
        chance = (weights + (strength + given[before]) * parent[word]) / (strength + seen[before])
        pair_score, word_base = np.log10(chance), np.log10((seen + 1) / (tokens + words + 1))
    else:
        pair_score, word_base = np.zeros(len(word)), np.zeros(len(seen))
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return pd.DataFrame({
        "doc_id": pd.arrays.IntegerArray(ids.copy(), known_id == 0),
        "held_out": train == 0,
        "n_tokens": lengths,
        "n_known": np.add.reduceat((seen > 0)[word][at].astype(np.int64), starts),
        "train_tokens": np.full(len(ids), int(tokens)),
        "base_score": np.add.reduceat(word_base[word][at], starts),
        "score": np.add.reduceat(pair_score[at], starts),
    })


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    burn_in: int = 2,
    samples: int = 3,
    strength: float = 1.0,
    chunk_tokens: int = 1_500_000,
    bucket_bytes: int = 16_000_000,
    most_pairs: int = 200_000,
) -> DataFrame:
    """Log10 probability of every text under a model of those that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens the training texts hold),
    ``train_tokens``, ``base_score`` (add-one unigrams, for comparison), ``score`` and
    ``perplexity``. A null ``held_out`` counts as true.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), (~F.coalesce(held_out, F.lit(True))).alias("train"), text_bytes(text_col).alias("text"))
    volume = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0
    buckets = max(64, -(-volume // bucket_bytes))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        size = 0

        def close() -> pd.DataFrame:
            nonlocal chunk, size
            ids, train, texts = zip(*waiting)
            rows = chunk_rows(chunk, list(texts), list(ids), np.array(train, dtype=bool), buckets)
            waiting.clear()
            chunk, size = chunk + 1, 0
            return rows

        for batch in batches:
            for i, train, text in zip(batch["id"], batch["train"], batch["text"]):
                waiting.append((None if pd.isna(i) else int(i), train, text))
                size += 1 + len(text) // 6
                if size >= chunk_tokens:
                    yield close()
        if waiting:
            yield close()

    chunks = stored(texts.mapInPandas(cut, CHUNKS), "text-chunks")
    own = chunks.filter("bucket = -1")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        return count_words(rows, buckets, most_pairs)

    counted = stored(chunks.filter("bucket >= 0").select("chunk", "bucket", "hashes", "counts", "lists").groupBy("bucket").applyInPandas(count, COUNTED), "word-counts")
    tokens, words, *by_size = (x or 0.0 for x in counted.select(*[F.sum(F.col("totals")[i]) for i in range(66)]).first())
    by_size = np.array(by_size)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        return ask_pairs(rows, buckets)

    def seat_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        return seat_pairs(rows, buckets, by_size, burn_in, samples, strength)

    def sum_bucket(key: tuple, rows: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        return sum_words(rows, parts, buckets)

    told = counted.select("chunk", "bucket", "ids", "seen", "spread")
    asked = own.select("chunk", "bucket", "sizes", "before", "pair_counts").unionByName(told, allowMissingColumns=True).groupBy("chunk").applyInPandas(ask, ASKED)
    seated = stored(asked.groupBy("bucket").applyInPandas(seat_bucket, SEATED), "seating-answers")
    parts = seated.filter("chunk is null").select("bucket", "source", "ids", "roots", "given")
    summed = stored(told.select("chunk", "bucket", "ids").groupBy("bucket").cogroup(parts.groupBy("bucket")).applyInPandas(sum_bucket, SUMMED), "word-sums")
    guests, roots = seated.agg(F.sum("guests")).first()[0] or 0.0, summed.agg(F.sum("root_sum")).first()[0] or 0.0
    totals = np.array([tokens, words, guests, guests - roots])

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        return replay_chunk(rows, buckets, totals, strength)

    every = own.select("chunk", "bucket", "texts", "tokens", "sizes", "before")
    for answers in (told, seated.filter("chunk is not null").select("chunk", "bucket", "weights"), summed.select("chunk", "bucket", "roots", "given")):
        every = every.unionByName(answers, allowMissingColumns=True)
    scored = every.groupBy("chunk").applyInPandas(replay, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
