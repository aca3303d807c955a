"""Near-duplicate texts: exact Jaccard join on word shingles with several token orders.

A text's set holds its distinct runs of a few words. If two sets are similar
enough, they share a token among the first few of each set, whatever order all
tokens are put in. The join uses several orders at once: documents become
candidates when they share such a prefix token under the first order, and are
compared only if they share one under every other order too.

The stages:

1. Every set gets a size and a fingerprint, so that equal sets are compared once.
   A count sketch of fixed size over all documents tells common tokens from rare
   ones; every order puts common tokens last, which keeps shared passages out of
   the prefixes.
2. Prefix tokens are matched. A token of few documents gives their pairs. A token
   of many documents sends them to the cell of one of them, the one with the most
   copies; only those that aren't linked with it are compared with the others of
   the cell, block by block.
3. Candidates are compared exactly. Their texts travel compressed and become sets
   where they are compared, as a set takes several times the room of its text.

Texts without a word have an empty set and no links; texts with fewer words than
a shingle have one token, their whole word sequence. Rows that repeat an id each
keep their own set; links reach all rows of an id. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneljet.llm.components import connected_components
from paneljet.llm.tables import stored, text_bytes

SKETCH_BITS = 22
CHUNK_BITS = 16
ID_BITS = 24
BUCKET_BYTES = 4096
_ORDERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words link two texts when ``of * shared >= least * all``."""

    words: int = 5
    least: int = 80
    of: int = 100

    def prefix(self, size):
        """How many first tokens of a set of ``size`` must hold a shared one."""
        return size - -(-self.least * size // self.of) + 1


def _mixed(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text, with A-Z in lower case."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    run = min(words, len(found))
    tokens = np.full(len(found) - run + 1, run, np.uint64)
    for i in range(run):
        tokens = _mixed(tokens + hashes[i : i + len(tokens)], _ORDERS[2])
    return np.unique(tokens)


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _describe(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row ``id``, ``size`` and ``print``; per task also the chunks of its token counts."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            sizes, prints, buckets = [], [], []
            for text in batch["text"]:
                tokens = shingles(text, similarity.words)
                sizes.append(len(tokens))
                prints.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                buckets.append(_bucket(tokens))
            np.add.at(counts, np.concatenate(buckets), np.uint32(1))
            yield pd.DataFrame({"id": batch["id"], "size": sizes, "print": prints, "chunk": None, "counts": None})
        if counts.any():
            chunks = counts.reshape(-1, 1 << CHUNK_BITS)
            packed = [zstandard.compress(c.tobytes(), 1) for c in chunks]
            yield pd.DataFrame({"id": None, "size": None, "print": None, "chunk": range(len(chunks)), "counts": packed})

    schema = "id long, size long, print binary, chunk int, counts binary"
    return stored(text_bytes(docs, "id").mapInPandas(describe, schema))


def _commonness(described: DataFrame, fan_in: int = 256) -> np.ndarray:
    """For each bucket of tokens 0 if it is as full as most, else the logarithm of what it has more."""

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << CHUNK_BITS, np.uint64)
        for packed in rows["counts"]:
            part = zstandard.decompress(packed)
            total += np.frombuffer(part, np.uint32 if len(part) == total.size * 4 else np.uint64)
        return pd.DataFrame({"chunk": [key[0]], "counts": [zstandard.compress(total.tobytes(), 1)]})

    schema = "chunk int, counts binary"
    chunks = described.where("chunk is not null").select("chunk", "counts")
    some = chunks.groupBy("chunk", F.pmod(F.xxhash64("counts"), F.lit(fan_in))).applyInPandas(add, schema)
    counts = np.zeros((1 << SKETCH_BITS - CHUNK_BITS, 1 << CHUNK_BITS))
    for row in some.groupBy("chunk").applyInPandas(add, schema).collect():
        counts[row["chunk"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.uint64)
    usual = np.median(counts)
    more = counts.ravel() - usual
    return np.where(more > 8 + 4 * np.sqrt(usual), 1 + np.log2(np.maximum(more, 1)), 0).astype(np.uint8)


def _bitmap(rows: DataFrame, place: Column) -> np.ndarray:
    """A bitmap of fixed size with the bits at ``place``, a number below ``1 << ID_BITS``."""
    found = (
        rows.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(((1 << ID_BITS) // 8 // BUCKET_BYTES + 2) * BUCKET_BYTES, np.uint8)
    for row in found:
        bitmap[row["bucket"] * BUCKET_BYTES : (row["bucket"] + 1) * BUCKET_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _marked(bitmap: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """Whether the bitmap has the bits at the rows' ``bucket`` and ``bit``."""
    bit = rows["bit"].to_numpy()
    return (bitmap[rows["bucket"].to_numpy() * BUCKET_BYTES + bit // 8] >> (bit % 8)) & 1 == 1


def _with_place(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Ids and texts with their place in a bitmap of ids, and the place of a column ``id``."""
    place = F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS))
    texts = text_bytes(docs.where("id is not null"), "id").select(
        "id", "text", F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")
    )
    return texts, place


def _signatures(docs: DataFrame, classes: DataFrame, common: np.ndarray, similarity: Similarity) -> DataFrame:
    """Per class of equal sets the prefix of its set under each order; those after the first as short hashes.

    A bitmap of the classes' ids tells tasks which texts to skip, so that prefixes needn't
    be shuffled to find the classes. It may let a few copies through.
    """
    texts, place = _with_place(docs)
    shared = docs.sparkSession.sparkContext.broadcast((common, _bitmap(classes.select(F.col("class").alias("id")), place)))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank, bits = shared.value
        for batch in batches:
            batch = batch[_marked(bits, batch)]
            rows = []
            for id_, text in zip(batch["id"], batch["text"], strict=True):
                tokens = shingles(text, similarity.words)
                if not len(tokens):
                    continue
                length = similarity.prefix(len(tokens))
                last = rank[_bucket(tokens)].astype(np.uint64) << np.uint64(58)
                keys = [last | (_mixed(tokens, factor) >> np.uint64(6)) for factor in _ORDERS]
                firsts = [np.argpartition(k, length - 1)[:length] if length < len(k) else np.arange(len(k)) for k in keys]
                first = firsts[0][np.argsort(keys[0][firsts[0]])]
                others = [tokens[f].astype(np.uint32).view(np.int32) for f in firsts[1:]]
                rows.append((id_, tokens[first].view(np.int64), *others))
            yield pd.DataFrame(rows, columns=["id", "prefix", "second", "third"])

    return texts.mapInPandas(sign, "id long, prefix array<long>, second array<int>, third array<int>")


def compared_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and compressed ``text`` of the documents in ``ids``.

    A bitmap tells tasks which texts they can skip; the join drops what it lets through.
    """
    texts, place = _with_place(docs)
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(ids, place))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[_marked(shared.value, batch)]
            yield pd.DataFrame({"id": batch["id"], "text": [zstandard.compress(text or b"", 3) for text in batch["text"]]})

    found = texts.mapInPandas(pack, "id long, text binary")
    return stored(found.join(ids, "id", "left_semi").dropDuplicates(["id"]))


def _linked(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """``pairs`` (``a``, ``b`` and others) with ``linked``, by comparing their sets."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        # Pairs of one document follow each other.
        tokens = lru_cache(maxsize=16)(lambda text: shingles(zstandard.decompress(text), similarity.words))
        linked = []
        for x, y in zip(left, right, strict=True):
            x, y = tokens(x), tokens(y)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(similarity.of * shared >= similarity.least * (len(x) + len(y) - shared))
        return pd.Series(linked, dtype=bool)

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select(*pairs.columns, similar("text_a", "text_b").alias("linked"))


def _compare_blocks(similarity: Similarity):
    """Links between the two sides of a block, as a forest: no more than one per document."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "side"])
        tokens_of = {i: shingles(zstandard.decompress(t), similarity.words) for i, t in zip(rows["id"], rows["text"], strict=True)}
        rows = rows.assign(tokens=rows["id"].map(tokens_of))
        ours, theirs = rows[rows["side"] == 0], rows[rows["side"] == 1]
        root = {i: i for i in rows["id"]}

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        links = []
        if len(ours) and len(theirs):
            sizes = theirs["tokens"].map(len).to_numpy()
            tokens = np.concatenate(theirs["tokens"].to_numpy())
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], np.repeat(np.arange(len(theirs)), sizes)[order]
            ids = theirs["id"].to_numpy()
            for id_, own in zip(ours["id"], ours["tokens"], strict=True):
                begin, end = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
                spans = end - begin
                at = np.repeat(begin - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
                shared = np.bincount(owner[at], minlength=len(theirs))
                hits = similarity.of * shared >= similarity.least * (sizes + len(own) - shared)
                for other in ids[hits]:
                    x, y = find(id_), find(other)
                    if x != y:
                        root[x] = y
                        links.append((id_, other))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _cell_links(members: DataFrame, texts: DataFrame, similarity: Similarity, block: int) -> DataFrame:
    """Links that connect what belongs together among the documents of each cell.

    ``members`` has ``centre``, ``id`` and whether the two are ``linked``.
    """
    sizes = members.groupBy("centre").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = members.join(sizes, "centre").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    across = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Whoever is linked with the centre is connected already; the others meet everyone.
    ours = placed.where("not linked").select("centre", "id", F.lit(0).alias("side"), F.col("block").alias("i"), F.explode(across).alias("j"))
    theirs = placed.select("centre", "id", F.lit(1).alias("side"), F.explode(across).alias("i"), F.col("block").alias("j"))
    open_blocks = ours.select("centre", "i", "j").distinct()
    rows = ours.unionByName(theirs.join(open_blocks, ["centre", "i", "j"], "left_semi").select(ours.columns)).join(texts, "id")
    return rows.groupBy("centre", "i", "j").applyInPandas(_compare_blocks(similarity), "a long, b long")


def link_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), id_column: str = "doc_id", few: int = 32, block: int = 1_000
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links, the row's own
    included. Ids are whole numbers. Prefix tokens of more than ``few`` documents
    go to cells, which are compared in blocks of ``block`` documents.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    described = _describe(docs, similarity)
    rows = described.where("chunk is null").select("id", "size", "print")
    classes = stored(
        rows.where("size > 0").groupBy("print").agg(F.min("id").alias("class"), F.max("size").alias("size"), F.count("*").alias("copies"))
    )

    unique = stored(_signatures(docs, classes, _commonness(described), similarity))
    postings = unique.select("id", F.posexplode("prefix").alias("at", "token"))
    # Most prefix tokens occur once. Only what is left gets the classes' sizes and copies, which drops other copies.
    matched = postings.withColumn("documents", F.count("*").over(Window.partitionBy("token"))).where("documents > 1")
    matched = stored(matched.join(classes.select(F.col("class").alias("id"), "size", "copies"), "id"))

    # Pairs of tokens with few documents: sizes and positions must leave room for enough shared tokens.
    group = matched.where(F.col("documents") <= few).groupBy("token").agg(F.collect_list(F.struct("id", "size", "at")).alias("group"))
    x, y = F.col("x"), F.col("y")
    room = F.least(x["size"] - x["at"], y["size"] - y["at"])
    pairs = (
        group.select("group", F.explode("group").alias("x"))
        .select("x", F.explode(F.filter("group", lambda g: (g["id"] > F.col("x.id")))).alias("y"))
        .where((similarity.least + similarity.of) * room >= similarity.least * (x["size"] + y["size"]))
        .where(similarity.of * F.least(x["size"], y["size"]) >= similarity.least * F.greatest(x["size"], y["size"]))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    others = unique.select("id", "second", "third")
    candidates = stored(
        pairs.join(others.toDF("a", "second_a", "third_a"), "a")
        .join(others.toDF("b", "second_b", "third_b"), "b")
        .where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b"))
        .select("a", "b")
    )
    common_tokens = matched.where(F.col("documents") > few)
    centres = common_tokens.groupBy("token").agg(F.max(F.struct("copies", -F.col("id"))).alias("top"))
    cells = stored(
        common_tokens.join(centres.select("token", (-F.col("top.col2")).alias("centre")), "token").select("centre", "id").distinct()
    )

    # Candidates and the members of cells with their centres are compared at once, each pair a single time.
    centred = cells.where("centre <> id").select(F.greatest("centre", "id").alias("a"), F.least("centre", "id").alias("b"), "centre")
    pairs = candidates.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.lit(None).cast("long").alias("centre"))
    pairs = pairs.union(centred).groupBy("a", "b").agg(F.collect_set("centre").alias("centres"))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = compared_texts(docs, ids)
    compared = stored(_linked(pairs, texts, similarity))
    members = compared.select(F.explode("centres").alias("centre"), "a", "b", "linked")
    members = members.select("centre", F.when(F.col("centre") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("id"), "linked")
    links = compared.where("linked").select("a", "b")
    components = connected_components(links.union(_cell_links(members, texts, similarity, block)))

    return (
        rows.join(classes.select("print", "class"), "print", "left")
        .join(components.withColumnRenamed("id", "class"), "class", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "class", "id").alias("component_id"),
        )
    )


def keep_one_of_each(docs: DataFrame, linked: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component.

    ``linked`` has a row for every row of ``docs``. A bitmap of the ids that may have to go
    lets all other documents stay where they are; only the rest are joined.
    """
    linked = stored(linked.select(F.col(id_column).cast("long").alias("id"), "component_id"))
    id_ = F.col(id_column).cast("long")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS))
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(linked.where("id <> component_id"), place))

    @F.pandas_udf("boolean")
    def may_go(bucket: pd.Series, bit: pd.Series) -> pd.Series:
        return pd.Series(_marked(shared.value, pd.DataFrame({"bucket": bucket, "bit": bit})))

    place = F.pmod(F.xxhash64(id_), F.lit(1 << ID_BITS))
    doubtful = may_go(F.bitmap_bucket_number(place), F.bitmap_bit_position(place))
    kept = linked.where("id = component_id").select(F.col("id").alias(id_column)).distinct()
    docs = docs.where(id_.isNotNull())
    return docs.where(~doubtful).union(docs.where(doubtful).join(kept, id_column, "left_semi").select(*docs.columns))
