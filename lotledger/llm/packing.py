"""Pack tokenised documents into training sequences of several context sizes.

Documents are cut into full windows and a rest. Rests are routed by length to
tiers of context sizes: the window, half of it, and so on. Each tier is packed
into sequences of its size, the longest tier first, and shorter rests fill the
gaps of longer sequences. A sequence of a shorter context needs no padding,
because only exactly full ones stay; the others are joined to whole windows.
Sequences are dealt to step groups so that every group carries nearly the same
number of tokens.

Only lengths travel: texts are tokenised where they are read, and the packing
itself works on groups of a fixed number of pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from string import punctuation
from struct import pack

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm.text import saved

#: Words whose token ids a worker remembers before it starts afresh.
CACHED_WORDS = 1_500_000
#: Marks that the tokenizer cuts from a letter before them. Two are left out: the
#: apostrophe may begin a suffix, and ">" may end a special token such as <|endoftext|>.
ENDS = punctuation.replace("'", "").replace(">", "")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers, one word at a time.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are its words' ids in a row, and frequent words are encoded once.
    Most new words are letters alone. Nothing in those needs normalising or
    cutting, so the tokenizer's model encodes them directly, which is several
    times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: Latin-1 letters as the model spells them, byte by byte.
        self.letters = {i: spell(chr(i))[0][0] for i in range(128, 256) if chr(i).isalpha()}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            pass
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in words:
            if word not in self.known:
                core, tail = _core(word)
                self.known[word] = self._part(core) + self._part(tail) if tail else self._part(core)
        return b"".join(map(self.known.__getitem__, words))

    def _part(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is not None:
            return found
        if part.isalpha() and _is_latin(part):
            ids = [token.id for token in self.model.tokenize(part.lower().translate(self.letters))]
            return pack(f"<{len(ids)}I", *ids)
        ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = self.known[part] = pack(f"<{len(ids)}I", *ids)
        return found


def _is_latin(word: str) -> bool:
    return word.isascii() or max(word) <= "\u00ff"


def _core(word: str) -> tuple[str, str]:
    """The word in lower case without the punctuation at its end, and that punctuation.

    The tokenizer ignores case and always cuts between a letter and such a mark,
    so both parts can be encoded alone. Words beyond Latin-1, whose lower case
    may depend on the library, stay whole.
    """
    if not _is_latin(word):
        return word, ""
    core = word.rstrip(ENDS)
    return (core.lower(), word[len(core) :]) if core[-1:].isalpha() else (word, "")


_encoders: dict[int, WordEncoder] = {}


def cut_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut it into pieces of at most ``window`` ids.

    Returns ``doc``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and,
    with ``keep_ids``, the ids themselves as ``ids`` (little-endian 32-bit).
    Null texts count as empty: one piece with the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    key, end, width = zlib.crc32(tokenizer_json.encode()), end_id.to_bytes(4, "little"), 4 * window

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(tokenizer_json))
        for batch in batches:
            rows, starts, lengths, sums, totals, pieces = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
                    if keep_ids:
                        pieces.append(piece)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(pieces, pa.binary())] * keep_ids, names=names)

    names = ["doc", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    kind = docs.schema[id_col].dataType
    types = [kind, *[T.LongType()] * 4] + [T.BinaryType()] * keep_ids
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, schema)


def fill_windows(lengths: list[int], window: int = 4096, tiers: int = 4) -> list[list[int]]:
    """Place pieces (given by length) into sequences; returns the piece numbers of each.

    A piece belongs to the smallest context that holds it, of ``window``, half of
    it, and so on for ``tiers`` sizes. Tiers are packed from the longest on, each
    into sequences of its own size, whose gaps take the longest shorter piece that
    fits. Sequences of a shorter context stay only if they are exactly full. The
    others are joined to sequences of ``window``, so padding arises at that size alone.
    """
    waiting: dict[int, list[int]] = {}
    for piece, length in enumerate(lengths):
        waiting.setdefault(length, []).append(piece)
    sizes, done, partly = sorted(waiting), [], []

    def take(at: int) -> int:
        length = sizes[at]
        piece = waiting[length].pop()
        if not waiting[length]:
            del sizes[at]
        return piece

    for tier in range(tiers):
        context = window >> tier
        least = context // 2 if tier < tiers - 1 else 0
        while sizes and sizes[-1] > least:
            gap, sequence = context - sizes[-1], [take(len(sizes) - 1)]
            while gap and (at := bisect_right(sizes, gap)):
                gap -= sizes[at - 1]
                sequence.append(take(at - 1))
            (partly if tier and gap else done).append(sequence)
    joined = fill_windows([sum(lengths[i] for i in part) for part in partly], window, 1) if partly else []
    return done + [[i for part in sequence for i in partly[part]] for sequence in joined]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    end_id: int = 2,
    group_pieces: int = 20_000,
    windows_per_step: int = 64,
    tiers: int = 4,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece with its place: ``sequence_id``, ``offset`` and ``step_group``.

    Every id of every document lies in exactly one piece; equal rows are packed
    as separate documents. Pieces are packed in groups of about
    ``group_pieces``, so at most one window in each group stays poorly filled.
    An empty table gives no rows.
    """
    pieces = saved(cut_documents(docs, tokenizer_path, window, end_id, keep_ids, id_col, text_col))
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = T.StructType(dealt.schema.fields + [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset", "step_group")])

    def place(group: pd.DataFrame) -> pd.DataFrame:
        first = int(group["group"].iloc[0]) << 32
        lengths = group["length"].tolist()
        windows = fill_windows(lengths, window, tiers)
        steps = -(-len(windows) // windows_per_step)
        fullest = sorted(windows, key=lambda w: -sum(lengths[i] for i in w))
        rows, places = [], []
        for at, pieces_in in enumerate(fullest):
            lap, turn = divmod(at, steps)
            step, offset = first + (turn if lap % 2 == 0 else steps - 1 - turn), 0
            for piece in pieces_in:
                rows.append(piece)
                places.append((first + at, offset, step))
                offset += lengths[piece]
        placed = pd.DataFrame(places, columns=["sequence_id", "offset", "step_group"])
        return pd.concat([group.iloc[rows].reset_index(drop=True), placed], axis=1)

    packed = dealt.groupBy("group").applyInPandas(place, schema).drop("group")
    return packed.withColumnRenamed("doc", id_col)
