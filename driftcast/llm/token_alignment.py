"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut the same bytes. Tokens of the two sides whose bytes overlap are linked, and linked
tokens form groups that end where tokens of both sides end together. Groups are found by pointer jumping:
every token points to the overlapping token that reaches farthest right, and all pointers are doubled
(``p = p[p]``) until each names the last token of its group. This runs on whole slices of texts at once.

How often two ids are linked is counted over all texts. Each text's links are written once, in a table in
the shared folder; one pass over it counts them, another looks the counts up. Neither text nor ids are
read twice. The counts are sent to all tasks while there are at most ``MOST_PAIRS`` different pairs of ids;
beyond that the links are joined with the counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from driftcast.llm.bpe import byte_letters
from driftcast.llm.words import slices
from driftcast.session import new_work_dir

MOST_PAIRS = 4_000_000  # 16 bytes each
LINKS_AT_ONCE = 4_000_000
LONGEST_FAST_TEXT = 1 << 20
# How this family of byte-level vocabularies splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelSide:
    """Byte-level BPE from a vocabulary file given as text; ids and the bytes of every id."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        vocab = {i: t for t, i in spec["model"]["vocab"].items() if i not in special}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, t)) for i, t in vocab.items()}
        self.size = max(*vocab, *special, 0) + 1
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in spec["model"]["merges"]]
        # Ids in the order of the merges are ranks, which the faster of two libraries can use.
        plain = merged == sorted(merged) and spec["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        ranks = {b: i for i, b in self.bytes_of.items()}
        self.fast = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if plain else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.fast is None:
            return [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]
        return [self.fast.encode_ordinary(t) if len(t) <= LONGEST_FAST_TEXT
                else self.library.encode(t, add_special_tokens=False).ids for t in texts]


class PieceSide:
    """Pieces of a model given as bytes; it puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        self.size = self.library.vocab_size()
        self.bytes_of = {i: self._bytes(i) for i in range(self.size)}

    def _bytes(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode("utf-8")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


def group_ends(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the token of B that ends its group.

    The arguments are the byte offsets at which the tokens of each side end; both sides cover the same
    bytes. A token points to the other side's token over its last byte. That one ends where it does or
    farther right, and the last token of B in a group points to itself.
    """
    n = len(end_a)
    over_a = np.searchsorted(end_b, end_a)
    over_b = np.searchsorted(end_a, end_b)
    last = end_a[over_b] == end_b if n else np.zeros(0, bool)
    point = np.concatenate([n + over_a, np.where(last, n + np.arange(len(end_b)), over_b)])
    while True:
        farther = point[point]
        if np.array_equal(farther, point):
            return point[:n] - n, point[n:] - n
        point = farther


def overlaps(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) of a token of A and a token of B that share a byte, in order of i, then j."""
    start = np.concatenate([[0], end_a[:-1]]) if len(end_a) else end_a
    first, last = np.searchsorted(end_b, start, "right"), np.searchsorted(end_b, end_a)
    count = last - first + 1
    i = np.repeat(np.arange(len(end_a)), count)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count) + first[i]


class Aligner:
    """Aligns slices of texts for one pair of tokenizers."""

    def __init__(self, a: ByteLevelSide, b: PieceSide) -> None:
        self.a, self.b = a, b
        self.lengths = [np.array([len(side.bytes_of.get(i, b"")) for i in range(side.size)], np.int64) for side in (a, b)]
        # Each id with what may follow it: within a side ",", between the sides "|", between groups ";".
        self.written = np.array([f"{i}{mark}" for side, end in ((a, "|"), (b, ";")) for mark in (",", end)
                                 for i in range(side.size)], object)

    def _covers(self, side, ids: list[int], raw: bytes) -> bool:
        return b"".join([side.bytes_of.get(i, b"") for i in ids]) == raw

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """(tokens of A, tokens of B, groups, written groups, links) of each text; links are pairs of ids
        ``a * size of B + b`` as unsigned 64-bit integers. Texts that a side does not keep have none."""
        full = [" " + t for t in texts if t]
        found = []
        for text, ids_a, ids_b in zip(full, self.a.encode(full), self.b.encode([t[1:] for t in full])):
            raw = text.encode("utf-8", "replace")
            keeps = self._covers(self.a, ids_a, raw) and self._covers(self.b, ids_b, raw)
            found.append((ids_a, ids_b) if keeps else ([], []))
        sizes = np.array([(len(a), len(b)) for a, b in found], np.int64).reshape(-1, 2)
        ids = [np.array([i for pair in found for i in pair[k]], np.int64) for k in (0, 1)]
        rows = iter(self._described(ids[0], ids[1], sizes))
        return [next(rows) if t else (0, 0, 0, "", b"") for t in texts]

    def _described(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int, str, bytes]]:
        ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        group_a, group_b = group_ends(*ends)
        i, j = overlaps(*ends)
        links = (a[i] * self.b.size + b[j]).astype("<u8")
        next_a, next_b = np.append(group_a[1:], -1) != group_a, np.arange(len(b)) == group_b
        pieces = np.concatenate([a + next_a * self.a.size, b + next_b * self.b.size + 2 * self.a.size])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        pieces = self.written[pieces[order]]
        at = np.concatenate([[[0, 0]], np.cumsum(sizes, 0)])
        link_at = np.searchsorted(i, at[:, 0])
        groups = np.concatenate([[0], np.cumsum(next_b)])
        for k, (n_a, n_b) in enumerate(sizes.tolist()):
            text = "".join(pieces[at[k].sum():at[k + 1].sum()].tolist())[:-1]
            yield (n_a, n_b, int(groups[at[k + 1, 1]] - groups[at[k, 1]]), text,
                   links[link_at[k]:link_at[k + 1]].tobytes())


def aligned_texts(docs: DataFrame, definition: str, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links) per document, from one pass over the texts."""
    shipped = docs.sparkSession.sparkContext.broadcast((definition, model))

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(ByteLevelSide(shipped.value[0]), PieceSide(shipped.value[1]))
        for batch in batches:
            for part in slices(batch):
                yield pd.DataFrame(
                    [(n_a, n_b, groups, len(links) // 8, hashlib.sha256(text.encode()).hexdigest() if n_a else "", links)
                     for n_a, n_b, groups, text, links in aligner.align(part)],
                    columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       align(F.col(text_col)).alias("s")).select("row", "doc_id", "s.*")


def link_counts(texts: DataFrame, size_b: int) -> DataFrame:
    """(pair, n, best): how often each pair of ids is linked, and whether no other pair with its id of B is
    linked more often. Tasks add up their own links before anything is shuffled."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for links in batch["links"]:
                held.append(np.frombuffer(links, "<u8"))
                size += len(held[-1])
                if size >= LINKS_AT_ONCE:
                    yield totals(held)
                    held, size = [], 0
        if size:
            yield totals(held)

    def totals(held: list[np.ndarray]) -> pd.DataFrame:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"pair": pair.astype(np.int64), "n": n})

    pairs = texts.select("links").mapInPandas(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair") % size_b
    most = pairs.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return pairs.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _looked_up(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Sums over each text's links, with all counts sent to the tasks; those of a best pair are positive."""
    table = counts.select("pair", F.when(F.col("best"), F.col("n")).otherwise(-F.col("n")).alias("n")).toArrow()
    pair, signed = table["pair"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(pair)
    shipped = texts.sparkSession.sparkContext.broadcast((pair[order], signed[order]))

    @F.pandas_udf("n_best long, count_sum long")
    def look_up(links: pd.Series) -> pd.DataFrame:
        pairs, n = shipped.value
        found = [n[np.searchsorted(pairs, np.frombuffer(x, "<i8"))] for x in links]
        return pd.DataFrame({"n_best": [int((f > 0).sum()) for f in found],
                             "count_sum": [int(np.abs(f).sum()) for f in found]})

    return texts.withColumn("s", look_up("links")).select("*", "s.*").drop("s")


def _joined(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """The same sums by a join, for any number of pairs."""
    def pairs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, links in zip(batch["row"], batch["links"]):
                pair, k = np.unique(np.frombuffer(links, "<i8"), return_counts=True)
                yield pd.DataFrame({"row": np.full(len(pair), row), "pair": pair, "k": k})

    each = texts.select("row", "links").mapInPandas(pairs_of, "row long, pair long, k long")
    sums = each.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("k")).otherwise(0)).alias("n_best"), F.sum(F.col("k") * F.col("n")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return texts.join(sums, "row", "left").select(*texts.columns, zero("n_best"), zero("count_sum"))


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     most_pairs: int = MOST_PAIRS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every document.

    ``definition`` is a byte-level vocabulary file (side A), ``model`` a piece model (side B). Both encode
    a space and the text, without special tokens; the strings of these are plain text. ``n_best`` counts
    the links whose pair of ids is the most frequent one of its id of B, ties included; ``count_sum`` adds
    up the counts of all links. ``groups_sha256`` is the digest of the groups, written as the decimal ids of
    A, ``|`` and those of B, groups separated by ``;``. NULL and empty texts, and texts that a tokenizer
    changes, have no tokens: zeros and ''. Repeated rows are returned each; NULL ids stay.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-alignment")
    save = lambda df, name: df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    save(aligned_texts(docs, definition, model, id_col, text_col), "texts")
    texts = spark.read.parquet(f"{folder}/texts")
    save(link_counts(texts, PieceSide(model).size), "counts")
    counts = spark.read.parquet(f"{folder}/counts")
    summed = (_looked_up if counts.count() <= most_pairs else _joined)(texts, counts)
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
