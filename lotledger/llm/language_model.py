"""Score texts with an n-gram model learned from a part of the same documents.

The model is a trie of three levels: words, word pairs, and triples. The words,
numbered in the order of their hashes, are copied to every executor, since they
grow far more slowly than the text. The deeper levels are never gathered. They
are cut into shards by a triple's middle word: such a shard holds everything
that follows the word, and everything that follows a pair ending in it. Texts are
read once for the words and once to send their triples to the shards. Each shard
builds its part of the trie from the triples to learn from, looks up all of them,
and sends back one sum per document. Frequent words have shards of their own.
Only a word that doesn't fit into one is split, by the word before it. Its pairs
are added up over all splits, and each split gets the counts of the pairs that it
holds, and no others.

A level is an ascending list of integers in Elias-Fano form, mapped from files,
with one byte for the smoothed probability of each entry. A triple is stored as
its pair's entry and the last word's rank among the successors of the middle
word, which is a small number.

Probabilities use absolute discounting: an entry seen c times after a context
seen t times gets (c - d) / t, and what is left over is spread by the next
shorter context. Each middle word has its own d, estimated from how many of its
entries were seen once and twice. Words alone get (c + 1) / (tokens + words + 1).
"""

from __future__ import annotations

import fcntl
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.group import GroupedData

from lotledger.llm import elias_fano
from lotledger.llm.text import saved
from lotledger.session import run_folder

#: Hashes keep 62 bits, so that they fit a signed integer with room to spare.
HASHES = 1 << 62
END = 1
CHUNK_BYTES = 5_000_000
CACHED_WORDS = 400_000
LOOKUPS = 1 << 16


def _hashes(words: list[bytes]) -> np.ndarray:
    """Each word's hash; the empty word stands for the end mark."""
    from xxhash import xxh64_intdigest

    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(2) | np.uint64(2)
    return np.where(np.fromiter(map(len, words), np.int64, len(words)) > 0, hashes.astype(np.int64), END)


def _code(p: np.ndarray) -> np.ndarray:
    """Probabilities as bytes, in steps of a thirtieth of a power of ten."""
    return np.clip(np.round(-30 * np.log10(np.maximum(p, 1e-9))), 0, 255).astype(np.uint8)


_VALUES = 10.0 ** (-np.arange(256) / 30)


@dataclass
class Words:
    """The first level's files, the totals of the texts to learn from, and the number of shards that each frequent word has to itself."""

    run: str
    files: list[str]
    count: int
    tokens: int
    parts: int
    frequent: dict[int, int]


class Vocabulary:
    """A worker's view of the words: their numbers and counts, mapped from files that the executor's first task lays out."""

    def __init__(self, words: Words) -> None:
        folder = os.path.join(SparkFiles.getRootDirectory(), words.run)
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/lock", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            if not os.path.exists(f"{folder}/ready"):
                self._lay_out(folder, words)
                open(f"{folder}/ready", "w").close()
        self.entries = elias_fano.SortedInts(folder)
        self.counts = np.load(f"{folder}/counts.npy", mmap_mode="r")
        self.words, self.known = words, {}
        self.end = int(self.numbers([b""])[0])
        numbers = self.entries.find(np.array(list(words.frequent), np.int64))
        order = np.argsort(numbers)
        self.frequent, self.splits = numbers[order], np.array(list(words.frequent.values()), np.int64)[order]
        self.first = words.parts + np.cumsum(self.splits) - self.splits

    @staticmethod
    def _lay_out(folder: str, words: Words) -> None:
        places = []
        for name in words.files:
            table = pq.ParquetFile(SparkFiles.get(name))
            for group in range(table.num_row_groups):
                places += [(p, table, group, i) for i, p in enumerate(table.read_row_group(group, ["part"])["part"].to_pylist())]
        places.sort(key=lambda x: x[0])

        def parts(column: str) -> Iterator[np.ndarray]:
            for _, table, group, i in places:
                yield np.frombuffer(table.read_row_group(group, [column])[column][i].as_py(), np.int64)

        elias_fano.write(folder, parts("hashes"), words.count, HASHES)
        kind = np.uint32 if words.tokens < 1 << 32 else np.uint64
        counts, done = np.lib.format.open_memmap(f"{folder}/counts.npy", "w+", kind, (max(words.count, 1),)), 0
        for part in parts("counts"):
            counts[done : done + len(part)] = part
            done += len(part)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each of the different words' number; words that were never learned share the number after the last."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = words
        found = _find(self.entries, _hashes(new))
        self.known.update(zip(new, np.where(found < 0, self.words.count, found).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts in a row, each text closed by the end mark, and each text's number of tokens."""
        words, sizes = split(texts)
        words = words.dictionary_encode()
        tokens = np.full(len(words) + len(texts), self.end, np.int64)
        places = np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes)
        tokens[places] = self.numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        return tokens, sizes + 1

    def alone(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of each word by its count."""
        if not self.words.count:
            return np.ones(len(numbers))
        counts = np.where(numbers < self.words.count, self.counts[np.minimum(numbers, self.words.count - 1)], 0)
        return (counts + 1.0) / (self.words.tokens + self.words.count + 1)

    def home(self, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first shard of each middle word, and over how many shards it is split."""
        first, splits = middle * self.words.parts // self.words.count, np.ones(len(middle), np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, middle), len(self.frequent) - 1)
            own = self.frequent[at] == middle
            first, splits = np.where(own, self.first[at], first), np.where(own, self.splits[at], 1)
        return first, splits


_open: dict[str, Vocabulary] = {}


def _vocabulary(words: Words) -> Vocabulary:
    if words.run not in _open:
        # Workers outlive a model, and its known words would stay in their memory.
        _open.clear()
        _open[words.run] = Vocabulary(words)
    return _open[words.run]


def _find(level: elias_fano.SortedInts, keys: np.ndarray) -> np.ndarray:
    """Look keys up in blocks that stay in the processor's cache."""
    return np.concatenate([level.find(keys[i : i + LOOKUPS]) for i in range(0, max(len(keys), 1), LOOKUPS)])


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, with A-Z in lower case, and each text's number of words."""
    runs = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # White space at either end of a text leaves an empty run.
    words, starts = runs.flatten(), runs.offsets.to_numpy() - runs.offsets[0].as_py()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full).cast(pa.binary()), np.diff(before[starts])


def _chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of a bounded size, or one text, each with its first row."""
    ends, row = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64), 0
    while row < len(texts):
        most = CHUNK_BYTES + (ends[row - 1] if row else 0)
        after = max(row + 1, int(np.searchsorted(ends, most, "right")))
        yield row, texts.slice(row, after - row)
        row = after


def _pack(x: np.ndarray) -> bytes:
    """Integers byte by byte, so that compression shrinks them to the bytes in use."""
    return pa.compress(np.ascontiguousarray(x.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _columns(shard: pa.Table, *names: str) -> list[np.ndarray]:
    """Packed columns of all the shard's rows in a row."""
    sizes = shard["n"].to_pylist()
    return [np.concatenate([np.zeros(0, np.int64), *(_unpack(x.as_py(), n) for x, n in zip(shard[c], sizes))]) for c in names]


def _order(part: np.ndarray, middle: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
    """The order by part and middle word, and by the word before as far as one integer holds all three, so that packed columns get small."""
    key = part * width + middle
    spare = 63 - int(key.max(initial=0)).bit_length()
    dropped = max(0, width.bit_length() - spare)
    return np.argsort(key << min(spare, width.bit_length()) | before >> dropped)


def _publish(spark: SparkSession, rows: DataFrame, path: str) -> list[str]:
    """Write the words to the shared folder and offer the files to all executors."""
    rows.write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(path)
    files = spark.read.parquet(path).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [os.path.basename(f) for f in files]


def count_words(texts: DataFrame, part_tokens: int) -> Words:
    """Count the words of a one-column table of texts and number them."""
    spark = texts.sparkSession
    folder = run_folder(spark, "language-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in _chunks(batch.column(0)):
                seen = split(chunk)[0].value_counts()
                hashes = np.append(_hashes(seen.field("values").to_pylist()), END)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.append(seen.field("counts").to_numpy(), len(chunk)))], names=["hash", "n"])

    counted = saved(texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")))
    words, tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = max(1, -(-tokens // part_tokens))
    # At most two words for each shard can be this frequent.
    frequent = {r["hash"]: -(-r["n"] // part_tokens) for r in counted.where(F.col("n") > part_tokens // 2).collect()} if parts > 1 else {}

    def number(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hash")
        return pa.table({"part": [rows["part"][0].as_py()], "hashes": [rows["hash"].to_numpy().tobytes()], "counts": [rows["n"].to_numpy().tobytes()]})

    placed = counted.withColumn("part", F.floor(F.col("hash") / (HASHES / parts)).cast("long"))
    files = _publish(spark, placed.groupBy("part").applyInArrow(number, "part long, hashes binary, counts binary"), f"{folder}/words")
    return Words(os.path.basename(folder), files, words, tokens, parts, frequent)


def _frequent_pairs(shards: GroupedData, words: Words) -> DataFrame:
    """(part, middle, last, n, discount, rest): what the shards need to know of the words that are split among them.

    Each shard gets the number of times that its pairs occur in all shards, and one
    row per word, without ``last``, that sums up all pairs of the word.
    """

    def ask(shard: pa.Table) -> pa.Table:
        vocabulary, part = _vocabulary(words), shard["part"][0].as_py()
        rank = int(np.searchsorted(vocabulary.first, part, "right")) - 1
        if rank < 0 or vocabulary.splits[rank] == 1:
            shard = shard.slice(0, 0)
        last, text = _columns(shard, "last", "text")
        last, pair = np.unique(last, return_inverse=True)
        n = np.bincount(pair, text & 1, len(last)).astype(np.int64)
        return pa.table({"part": np.full(len(last), part), "middle": np.full(len(last), vocabulary.frequent[rank]), "last": last, "n": n})

    def sum_up(counts: pa.Table) -> pa.Table:
        middle, n, pairs = (counts[c].to_numpy() for c in ("middle", "n", "pairs"))
        discount, total = _discounts(np.zeros(len(n), np.int64), n, 1, pairs), n @ pairs
        rest = _smoothed(np.zeros(len(n), np.int64), n, discount, np.array([total]), pairs)[1]
        first, splits = _vocabulary(words).home(middle[:1])
        parts = first + np.arange(splits[0])
        return pa.table({"part": parts, **{k: np.full(len(parts), v) for k, v in (("middle", middle[0]), ("n", total), ("discount", discount[0]), ("rest", rest[0]))}})

    pair = Window.partitionBy("middle", "last")
    asked = shards.applyInArrow(ask, "part long, middle long, last long, n long")
    known = asked.select("part", "middle", "last", F.sum("n").over(pair).alias("n"), F.min("part").over(pair).alias("first")).where("n > 0")
    counts = known.where("part = first").groupBy("middle", "n").agg(F.count("*").alias("pairs"))
    sums = counts.groupBy("middle").applyInArrow(sum_up, "part long, middle long, n long, discount double, rest double")
    return known.drop("first").unionByName(sums, allowMissingColumns=True)


def _discounts(group: np.ndarray, n: np.ndarray, groups: int, times: np.ndarray | None = None) -> np.ndarray:
    """Each group's discount from its entries seen once and twice; groups with few entries stay near 0.8. An entry may stand for several."""
    once, twice = (np.bincount(group, (n == k) * (1 if times is None else times), groups) for k in (1, 2))
    return (once + 8) / (once + 2 * twice + 10)


def _smoothed(context: np.ndarray, n: np.ndarray, discount: np.ndarray, total: np.ndarray, times: np.ndarray | int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Each entry's probability as a byte, and what is left over in each context (all of it where nothing was learned)."""
    codes = _code((n - discount) / np.maximum(total, 1)[context])
    return codes, _VALUES[_code(np.maximum(1 - np.bincount(context, _VALUES[codes] * times, len(total)), 1e-4))]


def _level(folder: str, name: str, keys: np.ndarray, universe: int) -> elias_fano.SortedInts:
    os.mkdir(f"{folder}/{name}")
    elias_fano.write(f"{folder}/{name}", [keys], len(keys), universe)
    return elias_fano.SortedInts(f"{folder}/{name}")


def _log_probabilities(
    vocabulary: Vocabulary, middle: np.ndarray, before: np.ndarray, last: np.ndarray, learned: np.ndarray, frequent: pa.Table | None
) -> np.ndarray:
    """log10 probability of each triple's last word, by the shard's trie, which the learned triples build."""
    width = vocabulary.words.count + 2
    middles, middle = np.unique(middle, return_inverse=True)
    pairs, pair = np.unique(middle * width + last, return_inverse=True)
    contexts, context = np.unique(middle * width + before, return_inverse=True)
    triples, triple = np.unique(context * len(pairs) + pair, return_inverse=True)
    n = np.bincount(triple, learned, len(triples))
    context, pair = triples // len(pairs), triples % len(pairs)

    # What follows each middle word: counted here, or over all shards if the word is split.
    seen = np.bincount(pair, n, len(pairs))
    total, discount = np.bincount(pairs // width, seen, len(middles)), _discounts(pairs // width, seen, len(middles))
    split_words = np.zeros(0, np.int64)
    if frequent is not None and frequent.num_rows:
        frequent = frequent.filter(pc.is_in(frequent["middle"], pa.array(middles)))
        given, sums = frequent.filter(pc.is_valid(frequent["last"])), frequent.filter(pc.is_null(frequent["last"]))
        seen[np.searchsorted(pairs, np.searchsorted(middles, given["middle"].to_numpy()) * width + given["last"].to_numpy())] = given["n"].to_numpy()
        split_words = np.searchsorted(middles, sums["middle"].to_numpy())
        total[split_words], discount[split_words] = sums["n"].to_numpy(), sums["discount"].to_numpy()
    followers, seen = pairs[seen > 0], seen[seen > 0]
    group = followers // width
    pair_codes, pair_rest = _smoothed(group, seen, discount[group], total)
    if len(split_words):
        pair_rest[split_words] = sums["rest"].to_numpy()

    known = n > 0
    group = contexts[context[known]] // width
    codes, rest = _smoothed(context[known], n[known], _discounts(group, n[known], len(middles))[group], np.bincount(context, n, len(contexts)))

    with tempfile.TemporaryDirectory(dir=SparkFiles.getRootDirectory()) as folder:
        second = _level(folder, "pairs", followers, len(middles) * width)
        entry = _find(second, pairs)
        first = second.lower_bound(np.arange(len(middles)) * width)
        rank = np.where(entry >= 0, entry - first[pairs // width], -1)
        successors = int(np.diff(first, append=len(followers)).max(initial=0)) + 1
        keys = np.where(rank[pair] >= 0, context * successors + rank[pair], -1)
        third = _find(_level(folder, "triples", keys[known], len(contexts) * successors), keys)

    p = np.where(entry >= 0, _VALUES[np.append(pair_codes, 0)[entry]], 0) + pair_rest[pairs // width] * vocabulary.alone(pairs % width)
    p = np.where(third >= 0, _VALUES[np.append(codes, 0)[third]], 0) + rest[context] * p[pair]
    return np.log10(np.minimum(p, 1.0))[triple]


def score(
    docs: DataFrame, learn: Column | None = None, part_tokens: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row, over its whole text and an end mark.

    The model learns from the rows where ``learn`` is true (default: all). To score other texts by it, add them as rows where it doesn't. ``score`` is the
    text's log10 probability, ``base_score`` the one by word counts alone.
    ``train_tokens`` is the number of tokens learned from. Null texts count as
    empty, an end mark alone; repeated rows and ids each keep their own result.
    With nothing to learn from, every score is 0. ``part_tokens`` is the number
    of triples that one task looks up.
    """
    chosen = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"), chosen.alias("learned"))
    texts = rows.where("learned").select("text")
    words = count_words(texts, part_tokens)
    start, id_type = words.count + 1, docs.schema[id_col].dataType

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, source = _vocabulary(words), TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, chunk in _chunks(batch.column(0)):
                tokens, sizes = vocabulary.read(chunk)
                learned = batch.column(2).slice(row, len(chunk)).to_numpy(zero_copy_only=False).astype(np.int64)
                firsts = np.cumsum(sizes) - sizes
                middle, before = np.roll(tokens, 1), np.roll(tokens, 2)
                before[np.minimum(firsts + 1, len(tokens) - 1)] = start
                middle[firsts] = words.count
                sent = middle < words.count
                alone = np.log10(vocabulary.alone(tokens))
                own = [sizes, np.add.reduceat((tokens < words.count).astype(np.int64), firsts)]
                own += [np.add.reduceat(x, firsts).view(np.int64) for x in (alone, np.where(sent, 0.0, alone))]

                text = np.repeat(np.arange(len(chunk)) * 2 + learned, sizes)[sent]
                middle, before, tokens = middle[sent], before[sent], tokens[sent]
                part = np.zeros(0, np.int64)
                if len(middle):
                    home, splits = vocabulary.home(middle)
                    part = home + before % splits
                order = _order(part, middle, before, start + 1)
                part = part[order]
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
                ids = [batch.column(1).slice(row, len(chunk)).to_pylist()] + [None] * (len(spans) - 1)
                columns = {
                    "part": pa.array([int(part[a]) if b > a else 0 for a, b in spans], pa.int64()),
                    "source": pa.array([source] * len(spans), pa.int64()),
                    "n": pa.array([b - a for a, b in spans], pa.int64()),
                    "ids": pa.array(ids, pa.list_(batch.schema.field(1).type)),
                    "own": pa.array([np.concatenate(own).tobytes()] + [None] * (len(spans) - 1), pa.binary()),
                }
                for name, x in (("middle", middle), ("before", before), ("last", tokens), ("text", text)):
                    x = x[order]
                    columns[name] = pa.array([_pack(x[a:b]) for a, b in spans], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
                source += 1

    def look_up(shard: pa.Table, frequent: pa.Table | None = None) -> pa.Table:
        sizes = shard["n"].to_pylist()
        middle, before, last, text = _columns(shard, "middle", "before", "last", "text")
        found = _log_probabilities(_vocabulary(words), middle, before, last, text & 1, frequent) if len(text) else np.zeros(0)
        at, texts, sums = 0, [], []
        for n in sizes:
            total = np.bincount(text[at : at + n] >> 1, found[at : at + n])
            hit = np.flatnonzero(total)
            texts.append(_pack(np.diff(hit, prepend=0)))
            sums.append(total[hit].astype(np.float32).tobytes())
            at += n
        return pa.table({
            "source": shard["source"], "part": shard["part"], "ids": shard["ids"], "own": shard["own"],
            "texts": pa.array(texts, pa.binary()), "sums": pa.array(sums, pa.binary()),
        })

    def add_up(chunk: pa.Table) -> pa.Table:
        chunk = chunk.take(pa.array(np.argsort(chunk["part"].to_numpy(), kind="stable")))
        head = next(i for i, own in enumerate(chunk["own"]) if own.is_valid)
        sizes, known, alone, total = np.frombuffer(chunk["own"][head].as_py(), np.int64).reshape(4, -1)
        total = total.view(np.float64).copy()
        for texts, sums in zip(chunk["texts"], chunk["sums"]):
            found = np.frombuffer(sums.as_py(), np.float32)
            total[np.cumsum(_unpack(texts.as_py(), len(found)))] += found
        tokens = np.full(len(total), words.tokens)
        return pa.table({"id": chunk["ids"][head].values, "n_tokens": sizes, "n_known": known, "train_tokens": tokens, "base_score": alone.view(np.float64), "score": total})

    binary, long = T.BinaryType(), T.LongType()
    carried = [("part", long), ("source", long), ("ids", T.ArrayType(id_type)), ("own", binary)]
    dealt = T.StructType([T.StructField(n, t) for n, t in [*carried[:2], ("n", long), *carried[2:], *((c, binary) for c in ("middle", "before", "last", "text"))]])
    summed = T.StructType([T.StructField(n, t) for n, t in [carried[1], carried[0], *carried[2:], ("texts", binary), ("sums", binary)]])
    result = T.StructType([T.StructField("id", id_type), *(T.StructField(n, long) for n in ("n_tokens", "n_known", "train_tokens")), *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))])

    shards = rows.mapInArrow(deal, dealt).groupBy("part")
    if max(words.frequent.values(), default=1) > 1:
        sums = shards.cogroup(_frequent_pairs(shards, words).groupBy("part")).applyInArrow(lambda shard, frequent: look_up(shard, frequent), summed)
    else:
        sums = shards.applyInArrow(lambda shard: look_up(shard), summed)
    return sums.groupBy("source").applyInArrow(add_up, result).withColumnRenamed("id", id_col)
