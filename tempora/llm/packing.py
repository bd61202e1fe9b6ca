"""Packing token sequences into fixed windows.

Each task keeps a fixed number of open windows.  A document's tokens go to
the window they fill best; when none has room, the fullest one is closed,
topped up with the first tokens of the document if the gap is worth a cut.
What the tasks leave open is merged in further, much smaller rounds until at
most one window stays partly filled.

A task holds its open windows and one batch of documents, never a whole
partition.  Every round is written to ``spark.checkpoint.dir`` once, so a
lost executor never makes two readers see different packings.

Odd input: a NULL text counts as empty and packs as the end token alone;
rows that share an id are packed as separate documents; an empty table gives
no pieces.  Only the id and text columns are read, so other columns cannot
clash.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import cut_lineage

TOKEN = np.dtype("<u4")
CACHED_WORDS = 600_000
MERGED_TOGETHER = 64
# Byte-level tokenizers write bytes that are no visible Latin-1 character as the
# letters from U+0100 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


class WordEncoder(dict):
    """Token ids of ASCII-lower-cased words, remembered as packed bytes.

    For tokenizers that ignore case and drop white space a text's ids are
    those of its words in turn, and most words repeat: looking them up is
    several times faster than encoding whole texts.  Runs of letters go straight
    to the model; anything else takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def _letters(self, word: bytes) -> str | None:
        """A word of letters only as the model reads it, in letters for its bytes."""
        if not word.isascii():
            text = normalize("NFC", word.decode())
            # Lower-casing a capital sigma depends on its place in the word.
            if not text.lower().isalpha() or "\u03a3" in text:
                return None
            return text.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
        return word.decode() if word.isalpha() else None

    def __missing__(self, word: bytes) -> bytes:
        letters = self._letters(word)
        if letters is not None:
            packed = np.array([t.id for t in self.model.tokenize(letters)], TOKEN).tobytes()
        elif word[-1:] in b".," and self._letters(word[:-1]) is not None:
            packed = self[word[:-1]] + self[word[-1:]]
        else:
            packed = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, TOKEN).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        data = text.encode()
        if b"<|" in data:  # may spell a special token, whose case counts
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN).tobytes()
        return b"".join(map(self.__getitem__, data.lower().split()))


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> Callable[[str], bytes]:
    """The encoder for a tokenizer file, loaded once in each Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path].encode


class OpenWindows:
    """Best-fit packing with at most ``most_open`` unfinished windows."""

    def __init__(self, size: int, most_open: int, least_cut: int):
        self.size, self.most_open, self.least_cut = size, most_open, least_cut
        self.open: list[tuple[int, list]] = []

    def add(self, key: tuple, ids: np.ndarray, start: int = 0) -> Iterator[list]:
        """Place one document's ids; yields the windows this closes."""
        while len(ids) >= self.size:
            yield [(key, start, ids[: self.size])]
            ids, start = ids[self.size :], start + self.size
        while len(ids):
            fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
            if fits:
                used, i = max(fits)
                self.open[i][1].append((key, start, ids))
                if used + len(ids) == self.size:
                    yield self.open.pop(i)[1]
                else:
                    self.open[i] = (used + len(ids), self.open[i][1])
                return
            if len(self.open) < self.most_open:
                self.open.append((len(ids), [(key, start, ids)]))
                return
            used, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            gap = self.size - used
            if gap >= self.least_cut:
                pieces.append((key, start, ids[:gap]))
                ids, start = ids[gap:], start + gap
            yield pieces

    def drain(self) -> Iterator[tuple[list, bool]]:
        """Join what is open into full windows; the last one may be partial."""
        window, used = [], 0
        for key, start, ids in (piece for _, pieces in self.open for piece in pieces):
            while len(ids):
                room = self.size - used
                window.append((key, start, ids[:room]))
                used += len(ids[:room])
                ids, start = ids[room:], start + room
                if used == self.size:
                    yield window, True
                    window, used = [], 0
        if window:
            yield window, False
        self.open = []


def _rows(windows: Iterable[tuple[list, bool]], level: int) -> Iterator[pd.DataFrame]:
    """Pieces with window numbers no other task or round uses."""
    base = (level << 56) | (TaskContext.get().partitionId() << 32)
    columns = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset", "done"]
    out: list[tuple] = []
    for number, (pieces, done) in enumerate(windows):
        offset = 0
        for (key, tokens), start, ids in pieces:
            out.append((key, start, ids.tobytes(), tokens, base | number, offset, done))
            offset += len(ids)
        if len(out) >= 2000:
            yield pd.DataFrame(out, columns=columns)
            out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    end_id: int = 1,
    most_open: int = 32,
    least_cut: int = 8,
) -> DataFrame:
    """Pieces of documents laid out in windows of ``size`` tokens.

    Returns ``id_col``, ``start`` (the document's tokens before the piece),
    ``ids`` (unsigned 32-bit little-endian token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the window.  A window is full but
    for gaps under ``least_cut`` tokens and one window of the whole result.
    """
    schema = (
        f"id {docs.schema[id_col].dataType.simpleString()}, start long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, done boolean"
    )

    def packed(items: Iterator[tuple[tuple, np.ndarray, int]]) -> Iterator[tuple[list, bool]]:
        windows = OpenWindows(size, most_open, least_cut)
        for key, ids, start in items:
            for closed in windows.add(key, ids, start):
                yield closed, True
        yield from windows.drain()

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer)
        end = np.array([end_id], TOKEN).tobytes()

        def items():
            for batch in batches:
                for key, text in zip(batch["id"], batch["text"]):
                    ids = np.frombuffer(encode(text or "") + end, TOKEN)
                    yield (key, len(ids)), ids, 0

        return _rows(packed(items()), 0)

    def again(level: int):
        def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def items():
                for batch in batches:
                    for row in batch.itertuples(index=False):
                        yield (row.id, row.doc_tokens), np.frombuffer(row.ids, TOKEN), row.start

            return _rows(packed(items()), level)

        return merge

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rounds = [cut_lineage(texts.mapInPandas(first, schema))]
    while True:
        left = rounds[-1].filter(~F.col("done"))
        windows = left.select("sequence_id").distinct()
        open_ = windows.count()
        if open_ <= 1:
            break
        # Windows are numbered and merged in groups of neighbouring numbers, so every
        # round leaves a small part of them, however many partitions there are.
        number = F.row_number().over(Window.orderBy("sequence_id")) - 1
        groups = windows.select("sequence_id", F.floor(number / MERGED_TOGETHER).alias("group"))
        spread = left.join(groups, "sequence_id").repartition(-(-open_ // MERGED_TOGETHER), "group").drop("group")
        rounds.append(cut_lineage(spread.mapInPandas(again(len(rounds)), schema)))
    result = rounds[-1]
    for earlier in rounds[:-1]:
        result = result.unionByName(earlier.filter("done"))
    return result.drop("done").withColumnRenamed("id", id_col)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
