"""Byte-pair encoding of whole texts with a segment tree over the ranks of adjacent pairs.

The vocabulary file (JSON, byte-level alphabet, word-end suffix) is read once by the driver and
shipped to the tasks. A word's symbols are the leaves of a segment tree; the leaf of a symbol holds
the merge rank of the pair it starts, together with its position. The root is then the leftmost pair
of the lowest rank. Merging it changes three leaves, each with a logarithmic update, until the root
says that no pair can be merged. A word of a million letters therefore costs n log n, not n squared.

Short words of similar length are merged together: their trees are rows of one array, and every step
merges one pair in each word that still has one. A task remembers words it has encoded.

Words are split by the file's pattern. Characters whose class differs between Unicode versions are
left to the tokenizer library's own splitter, so that the ids agree with it for every text.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftcast.llm.words import slices

CACHED_WORDS = 200_000
TREE_CELLS = 1 << 18
SHORT_WORD = 64
NO_PAIR = np.iinfo(np.int64).max
# Blocks whose letters, digits and spaces are the same in all current Unicode versions: Latin, Greek,
# Cyrillic, punctuation, kana, unified ideographs, Hangul syllables.
STABLE = [(0x0, 0x52F), (0x1E00, 0x1EFF), (0x2000, 0x2064), (0x2190, 0x23FF), (0x3000, 0x303F), (0x3041, 0x3096),
          (0x30A1, 0x30FE), (0x4E00, 0x9FEF), (0xAC00, 0xD7A3)]


def character_class(kind: str) -> str:
    """The characters of the stable blocks whose general category starts with ``kind``, as ranges."""
    codes = [c for a, b in STABLE for c in range(a, b + 1) if unicodedata.category(chr(c))[0] == kind]
    starts = [c for i, c in enumerate(codes) if not i or codes[i - 1] != c - 1]
    ends = [c for i, c in enumerate(codes) if i + 1 == len(codes) or codes[i + 1] != c + 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class BpeTokenizer:
    """Encoder and decoder for one vocabulary file given as text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | special).items()}
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        parts = spec["pre_tokenizer"]["pretokenizers"]
        pattern = next(p["pattern"]["Regex"] for p in parts if p["type"] == "Split")
        spaces = "\\t-\\r\\x85" + character_class("Z")
        for name, chars in ((r"\p{L}", character_class("L")), (r"\p{N}", character_class("N")), (r"\s", spaces)):
            pattern = pattern.replace(name, chars)
        self.pattern = re.compile(pattern)
        self.unstable = re.compile("[^" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in STABLE) + "]")
        self.definition, self.library = definition, None
        self.byte_of = {c: b for b, c in enumerate(byte_letters())}
        suffix = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([self.ids[c] for c in letters], np.int64)
        self.last = np.array([self.ids[c + suffix] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        key = np.array([self._key(self.ids[a], self.ids[b]) for a, b in pairs], np.int64)
        order = np.argsort(key, kind="stable")
        self.pair_keys, self.pair_ranks = key[order], order.astype(np.int64)
        self.rank_of = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int64)

    @staticmethod
    def _key(left, right):
        return (left << 32) | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; -1 where the pair is in no rule or a side is missing."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (right >= 0) & (left >= 0), self.pair_ranks[at], -1)

    def library_split(self, text: str) -> list[str]:
        """Words as the tokenizer library splits them."""
        if self.library is None:
            self.library = Tokenizer.from_str(self.definition)
        library = self.library
        found = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, word)).decode("utf-8") for word, _ in found]

    def split(self, text: str) -> list[str | int]:
        """The words of a text, normalised; special tokens in it appear as their ids."""
        found: list[str | int] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                plain = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                stable = plain.isascii() or not (self.unstable.search(part) or self.unstable.search(plain))
                found.extend(self.pattern.findall(plain) if stable else self.library_split(part))
        return found

    def encode_words(self, vocabulary: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode("utf-8", "replace") for w in vocabulary]
        out = [b""] * len(raw)
        by_width: dict[int, list[int]] = {}
        for i, b in enumerate(raw):
            if len(b) > SHORT_WORD:
                out[i] = self._merge_long(b)
            else:
                by_width.setdefault(max(2, 1 << (len(b) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = TREE_CELLS // width
            for k in range(0, len(members), step):
                part = members[k:k + step]
                for i, ids in zip(part, self._merge_short([raw[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge_long(self, raw: bytes) -> bytes:
        """One word with one tree, in plain lists: the steps of a single word cannot be batched."""
        n = len(raw)
        width = 1 << (n - 1).bit_length()
        symbol = self.inner[np.frombuffer(raw, np.uint8)]
        symbol[-1] = self.last[raw[-1]]
        rank = self.ranks(symbol[:-1], symbol[1:])
        level = np.full(width, NO_PAIR, np.int64)
        level[:n - 1] = np.where(rank >= 0, rank * width + np.arange(n - 1), NO_PAIR)
        levels = [level]
        while len(level) > 1:
            level = np.minimum(level[::2], level[1::2])
            levels.append(level)
        tree = [NO_PAIR, *np.concatenate(levels[::-1]).tolist()]
        ids, after, before = symbol.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))

        def put(position: int, value: int) -> None:
            node = position + width
            tree[node] = value
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                low = a if a < b else b
                if tree[node] == low:
                    break
                tree[node] = low

        def leaf(position: int) -> int:
            right = after[position]
            rank = self.rank_of.get((ids[position] << 32) | ids[right], -1) if right < n else -1
            return rank * width + position if rank >= 0 else NO_PAIR

        while tree[1] != NO_PAIR:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            ids[at], ids[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            put(gone, NO_PAIR)
            put(at, leaf(at))
            if before[at] >= 0:
                put(before[at], leaf(before[at]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _merge_short(self, raw: list[bytes], width: int) -> list[bytes]:
        """Words of at most ``width`` bytes, one row of trees each, merged step by step together."""
        n = len(raw)
        size = np.fromiter(map(len, raw), np.int64, n)
        filled = np.arange(width) < size[:, None]
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol = np.full((n, width), -1, np.int64)
        symbol[filled] = self.inner[data]
        symbol[np.arange(n), size - 1] = self.last[data[np.cumsum(size) - 1]]
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        after[np.arange(n), size - 1] = width

        def leaf(left, right, position):
            rank = self.ranks(left, right)
            return np.where(rank >= 0, rank * width + position, NO_PAIR)

        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:2 * width - 1] = leaf(symbol[:, :-1], symbol[:, 1:], np.arange(width - 1))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(row, position, value):
            node = position + width
            tree[row, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            following = after[row, gone]
            symbol[row, at] = self.merged[rank]
            symbol[row, gone] = -1
            after[row, at] = following
            inside = following < width
            before[row[inside], following[inside]] = at[inside]
            put(row, gone, NO_PAIR)
            next_symbol = np.where(inside, symbol[row, np.minimum(following, width - 1)], -1)
            put(row, at, leaf(symbol[row, at], next_symbol, at))
            previous = before[row, at]
            has = previous >= 0
            if has.any():
                r, p = row[has], previous[has]
                put(r, p, leaf(symbol[r, p], symbol[r, at[has]], p))
            row = row[tree[row, 1] != NO_PAIR]
        kept = symbol >= 0
        ids = symbol[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None], known: dict) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; none for NULL or ''.
        ``known`` keeps the ids of words already met."""
        docs = [self.split(t) if t else [] for t in texts]
        new = list({w for d in docs for w in d if w not in known})
        known.update((w, w.to_bytes(4, "little")) for w in new if isinstance(w, int))
        plain = [w for w in new if not isinstance(w, int)]
        known.update(zip(plain, self.encode_words(plain)))
        out = [b"".join(map(known.__getitem__, d)) for d in docs]
        if len(known) > CACHED_WORDS:
            known.clear()
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file at any path that Spark or the driver can read."""
    if "://" not in path:
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def token_texts(definition: str) -> dict[int, bytes]:
    """What each token id stands for in UTF-8; a token that ends a word is followed by a space."""
    spec = json.loads(definition)
    suffix, byte_of = spec["model"]["end_of_word_suffix"] or "", {c: b for b, c in enumerate(byte_letters())}
    texts = {}
    for token, i in spec["model"]["vocab"].items():
        ends = bool(suffix) and token.endswith(suffix)
        letters = token[:-len(suffix)] if ends else token
        texts[i] = bytes(map(byte_of.__getitem__, letters)) + b" " * ends
    return texts | {t["id"]: t["content"].encode("utf-8") + b" " for t in spec["added_tokens"]}


def readable(ids: bytes, text_of: dict[int, bytes]) -> str:
    """The text of token ids, words separated by one space; ``text_of`` comes from ``token_texts``."""
    tokens = map(text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())
    return b"".join(tokens).removesuffix(b" ").decode("utf-8", "replace")


def encode_documents(docs: DataFrame, definition: str, text_col: str = "text", digests: bool = False,
                     decoded_col: str | None = None) -> DataFrame:
    """Add what the tokenizer makes of every whole text.

    Plain: ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``; with ``decoded_col`` also
    the text decoded from the ids under that name, as :func:`decode_documents` gives it but in the same pass,
    so that a task needs one Python process and not two. With ``digests``: ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256`` of the text decoded again, so that neither ids nor texts leave the task. A NULL or
    empty text has no tokens and decodes to an empty text. All rows and columns stay; an input column with
    the name of a new one is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    if digests:
        schema = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    else:
        schema = {"n_tokens": "long", "token_ids": "binary"} | ({decoded_col: "string"} if decoded_col else {})
    names = list(schema)

    @F.pandas_udf(", ".join(f"`{name}` {kind}" for name, kind in schema.items()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer, known = BpeTokenizer(shipped.value), {}
        text_of = token_texts(shipped.value) if decoded_col else {}

        def described(ids: bytes) -> tuple:
            if digests:
                text = tokenizer.decode(ids).encode("utf-8")
                return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()
            return (len(ids) // 4, ids, readable(ids, text_of)) if decoded_col else (len(ids) // 4, ids)

        for batch in batches:
            for part in slices(batch):
                yield pd.DataFrame([described(ids) for ids in tokenizer.encode(part, known)], columns=names)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    row = docs.select(F.struct(*kept).alias("row"), encode(F.col(text_col)).alias("new"))
    return row.select("row.*", "new.*")


def decode_documents(docs: DataFrame, definition: str, ids_col: str = "token_ids",
                     text_col: str = "decoded_text") -> DataFrame:
    """Add the text that the token ids of every row stand for; NULL for NULL, '' for no tokens.

    Words are separated by one space: upper case and the spacing of the original are not in the ids. Encoding
    the decoded text gives the same ids again.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(token_texts(definition))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text_of = shipped.value
        for batch in batches:
            yield pd.Series([None if ids is None else readable(ids, text_of) for ids in batch], dtype=object)

    return docs.withColumn(text_col, decode(F.col(ids_col)))
