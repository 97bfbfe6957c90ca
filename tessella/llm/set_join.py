"""Exact Jaccard self-join of documents by partition-and-enumerate signatures.

Two sets of similar size whose Jaccard similarity reaches the threshold differ
in at most k elements. The element domain is cut by hashing into k/2 + 1
partitions, so one partition holds at most one difference, and each partition
into three parts, so that leaving out one part leaves two that are equal. A hash
of every such pair of parts is a signature: sets that are similar enough share
one. Sizes are grouped into bands that share a k; a set close to the upper edge
of its band takes part in the next band too.

Groups that share a signature are never expanded into all their pairs. Each
member is compared with the smallest document of the group. Where that leaves
members in other components, mostly because the group only has a passage in
common, similar ones among them must also share one of their rarest elements: so
many that a similar set can't lack them all. A passage that many have isn't among these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.components import connected_components
from tessella.llm.textscan import Block, Hasher, as_bytes, blocks, mixed, shingle_sets
from tessella.operators.joins import join_bounded
from tessella.session import fresh_folder

PARTS = 3
_ROWS = "key long, doc long, size int, check long, flips array<long>"
_ARROW_ROWS = pa.schema({"key": pa.int64(), "doc": pa.int64(), "size": pa.int32(), "check": pa.int64(), "flips": pa.list_(pa.int64())})

#: One in so many documents is searched for frequent elements. They only set the order in which elements count as rare.
SAMPLED = 16
#: Frequent elements that every task is given, 16 bytes each.
MOST_FREQUENT = 250_000


def band_edges(largest: int) -> np.ndarray:
    """Upper sizes of the bands, each half as large again as the one before."""
    edges = [6]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges + [edges[-1] * 3 // 2], np.int64)


def _per_set(ufunc: np.ufunc, values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``ufunc`` over the values of every set; 0 for an empty set."""
    out = np.zeros(len(sizes), np.uint64)
    if len(values):
        out[sizes > 0] = ufunc.reduceat(values, first[sizes > 0])
    return out


def signatures(owners: np.ndarray, elements: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, signature)`` of every set of at least six elements; smaller ones only match equal sets.

    A signature over parts without elements would be shared by unrelated sets.
    Large sets therefore get one spare partition, so that two partitions match,
    and give such signatures only if more partitions are thinly filled than are spare.
    """
    edges = band_edges(int(sizes.max(initial=0)))
    band = np.searchsorted(edges, sizes)
    reaches = (sizes * 100 // percent > edges[band]) & (sizes > 0)
    sets = np.concatenate((np.flatnonzero(sizes > 0), np.flatnonzero(reaches)))
    bands = np.concatenate((band[sizes > 0], band[reaches] + 1))
    differ = 2 * edges[bands] * (100 - percent) // (100 + percent)
    sets, bands, differ = sets[differ > 0], bands[differ > 0], differ[differ > 0]
    if not len(sets):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    spare = (differ >= 16).astype(np.int64)
    partitions = differ // 2 + 1 + spare
    first_partition = np.cumsum(partitions) - partitions

    first = np.cumsum(sizes) - sizes
    take = np.repeat(first[sets] - (np.cumsum(sizes[sets]) - sizes[sets]), sizes[sets]) + np.arange(sizes[sets].sum())
    chosen = elements[take]
    entry = np.repeat(np.arange(len(sets)), sizes[sets])
    partition = first_partition[entry] + ((chosen >> np.uint64(32)).astype(np.int64) % partitions[entry])
    cell = partition * PARTS + (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64) % PARTS
    total = int(partitions.sum())
    filled = np.bincount(cell, minlength=total * PARTS).reshape(total, PARTS)
    sums = np.zeros(total * PARTS, np.uint64)
    np.add.at(sums, cell, mixed(chosen))
    sums = sums.reshape(total, PARTS)

    entry = np.repeat(np.arange(len(sets)), partitions)
    number = np.arange(total) - first_partition[entry]
    place = (bands[entry] << 40 | number << 2).astype(np.uint64)
    keys = sums.sum(axis=1, keepdims=True) - sums
    keys = mixed(keys + mixed(place[:, None] + np.arange(PARTS, dtype=np.uint64)))
    empty = filled.sum(axis=1, keepdims=True) == filled
    thin = np.bincount(entry[empty.any(axis=1)], minlength=len(sets))
    given = ~empty | (thin > spare)[entry][:, None]
    return np.repeat(sets[entry], PARTS)[given.ravel()], keys.ravel()[given.ravel()]


def parities(owners: np.ndarray, elements: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """For every set, bits that each element flips one of; a set has about as many bits as elements.

    Two sets differ in at least as many elements as bits. Lengths are powers of two, so the halves of
    the longer one, combined by exclusive or, match the shorter one.
    """
    longs = 1 << np.maximum(1, np.ceil(np.log2(np.maximum(sizes, 1) / 64)).astype(np.int64))
    first = np.cumsum(longs) - longs
    flips = np.zeros(int(longs.sum()), np.uint64)
    place = first[owners] + ((elements >> np.uint64(6)).astype(np.int64) & (longs[owners] - 1))
    np.bitwise_xor.at(flips, place, np.uint64(1) << (elements & np.uint64(63)))
    return np.split(flips.view(np.int64), first[1:])


def _scanned(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches, each with its texts' shingles (owners and elements) and their numbers; only a part's texts are copied."""
    hasher = Hasher()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
        for part in blocks(lengths):
            rows = batch.slice(part.start, part.stop - part.start)
            block = Block([t or b"" for t in rows["text"].cast(pa.binary()).to_pylist()])
            owners, elements = shingle_sets(block, hasher, words)
            yield rows, owners, elements, np.bincount(owners, minlength=block.count)


def _describe(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, owners, elements, sizes in _scanned(batches, words):
            ids, first = rows["doc"].to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_pydict({
                "key": np.where(sizes > 0, _per_set(np.add, mixed(elements), first, sizes), mixed(ids)).view(np.int64),
                "doc": ids,
                "size": sizes.astype(np.int32),
                "check": _per_set(np.add, mixed(elements + np.uint64(1)), first, sizes).view(np.int64),
                "flips": parities(owners, elements, sizes),
            }, _ARROW_ROWS)
            sets, keys = signatures(owners, elements, sizes, percent)
            yield pa.RecordBatch.from_pydict({
                "key": keys.view(np.int64), "doc": ids[sets], "size": np.full(len(sets), -1, np.int32), "check": np.zeros(len(sets), np.int64), "flips": pa.nulls(len(sets), pa.list_(pa.int64())),
            }, _ARROW_ROWS)

    return run


def _elements(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, elements, _ in _scanned(batches, words):
            yield pa.RecordBatch.from_pydict({"element": elements.view(np.int64)})

    return run


def rarest(owners: np.ndarray, elements: np.ndarray, sizes: np.ndarray, percent: int, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of so many of each set's rarest elements that every set that reaches ``percent`` has one of them among its own.

    ``frequent`` elements, ascending, come last, by their ``counts``. Any order that is the same for all sets loses no pair.
    """
    weights = np.zeros(len(elements), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, elements), len(frequent) - 1)
        weights = np.where(frequent[at] == elements, counts[at], 0)
    order = np.lexsort((elements, weights, owners))
    rank = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[owners]
    return order[rank <= (sizes - -(-percent * sizes // 100))[owners]]


def _rare_elements(words: int, percent: int, frequent: np.ndarray, counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, owners, elements, sizes in _scanned(batches, words):
            kept = rarest(owners, elements, sizes, percent, frequent, counts)
            doc, component = (rows[c].to_numpy(zero_copy_only=False)[owners[kept]] for c in ("doc", "component"))
            yield pa.RecordBatch.from_pydict({"element": elements[kept].view(np.int64), "doc": doc, "component": component})

    return run


def _frequent_elements(texts: DataFrame, words: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent elements of sampled ``texts``, ascending, and how many of these have each."""
    sampled = texts.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0).select("text")
    sampled.mapInArrow(_elements(words), "element long").groupBy("element").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/frequent")
    found = texts.sparkSession.read.parquet(f"{folder}/frequent")
    least, total = 2, 0
    for n, elements in sorted(found.groupBy("n").count().collect(), reverse=True):
        total += elements
        if total > MOST_FREQUENT:
            least = n + 1
            break
    rows = found.where(F.col("n") >= least).toPandas()
    elements = rows["element"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(elements)
    return elements[order], rows["n"].to_numpy(np.int64)[order]


def _similar(words: int, percent: int):
    """Keep the pairs whose shingle sets reach the threshold."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            one, other = as_bytes(batch["text_a"]), as_bytes(batch["text_b"])
            for part in blocks([len(x) + len(y) for x, y in zip(one, other)]):
                count = part.stop - part.start
                owners, elements = shingle_sets(Block(one[part] + other[part]), hasher, words)
                sizes = np.bincount(owners, minlength=2 * count)
                owners = owners % count
                order = np.lexsort((elements, owners))
                owners, elements = owners[order], elements[order]
                common = (owners[1:] == owners[:-1]) & (elements[1:] == elements[:-1])
                shared = np.bincount(owners[1:][common], minlength=count)
                linked = 100 * shared >= percent * (sizes[:count] + sizes[count:] - shared)
                yield batch.iloc[part].loc[linked, ["a", "b"]]

    return run


def _differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two :func:`parities` differ, whose lengths differ by a factor of two at most."""
    shorter = F.least(F.size(a), F.size(b))

    def folded(x: Column) -> Column:
        halves = F.zip_with(F.slice(x, F.lit(1), shorter), F.slice(x, shorter + 1, shorter), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > shorter, halves).otherwise(x)

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)


def _folded(flips: Column) -> Column:
    """:func:`parities` of four numbers at most, short enough to go with every element of a set."""

    def part(i: int) -> Column:
        return F.aggregate(F.filter(flips, lambda _, at: at % 4 == i), F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))

    return F.when(F.size(flips) > 4, F.array(*(part(i) for i in range(4)))).otherwise(flips)


def link_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles reach ``percent`` % Jaccard similarity.

    Returns ``[<id_col>, n_shingles, component_id]``, one row per input row;
    ``component_id`` is the smallest id reachable by links. Words are runs of
    anything but ASCII white space, with A-Z lower-cased; fewer than ``words``
    words form one shingle. Null, empty and blank texts have no shingle and no
    links. Ids are long and name one text each. Shingles are compared by 64-bit
    hashes. Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    folder = fresh_folder(spark, "set-join")

    # One shuffle by signature; what only one document has is dropped before anything is stored.
    group = Window.partitionBy("key", "check")
    rows = texts.mapInArrow(_describe(words, percent), _ROWS)
    rows = rows.withColumns({"lead": F.min("doc").over(group), "last": F.max("doc").over(group)})
    rows.where("size >= 0 or lead < last").drop("last").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    sets = shared.where("size >= 0").withColumn("lead", F.when(F.col("size") > 0, F.col("lead")).otherwise(F.col("doc")))

    copies = sets.where("doc != lead").select("doc").distinct()
    group = Window.partitionBy("key")
    members = (
        shared.where("size < 0").select("key", "doc").join(copies, "doc", "left_anti")
        .withColumns({"lead": F.min("doc").over(group), "last": F.max("doc").over(group)})
        .where("lead < last").drop("last")
    )
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    join_bounded(texts, members.select("doc").distinct(), ["doc"]).dropDuplicates(["doc"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    traits = sets.where("doc = lead").dropDuplicates(["doc"]).select("doc", "size", "flips")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``[a, b]`` that are similar enough; most others already differ in too many bits to need their texts."""
        a, b = (traits.select(F.col("doc").alias(x), F.col("size").alias(f"size_{x}"), F.col("flips").alias(f"flips_{x}")) for x in "ab")
        pairs = pairs.join(a, "a").join(b, "b").where(near_size).where(near_bits).select("a", "b")
        a, b = (texts.select(F.col("doc").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        pairs.join(a, "a").join(b, "b").mapInPandas(_similar(words, percent), "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    near_bits = (100 + percent) * _differing_bits(F.col("flips_a"), F.col("flips_b")) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    near_size = f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
    links = verified(members.where("doc != lead").select(F.col("lead").alias("a"), F.col("doc").alias("b")).distinct(), "links")
    found = connected_components(links).withColumnsRenamed({"node": "doc"})

    # All of a group were compared with its lead. Others of it that are in different components may still be similar.
    placed = members.where("doc != lead").join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    placed = placed.withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group)}).where("low < high")
    placed.select("doc", "component").distinct().write.parquet(f"{folder}/open")
    placed = spark.read.parquet(f"{folder}/open").join(texts, "doc")
    rare = placed.mapInArrow(_rare_elements(words, percent, *_frequent_elements(placed, words, folder)), "element long, doc long, component long")
    group = Window.partitionBy("element")
    rare = rare.withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group)})
    rare.where("low < high").drop("low", "high").write.parquet(f"{folder}/apart")
    rare = spark.read.parquet(f"{folder}/apart").join(traits.withColumn("flips", _folded(F.col("flips"))), "doc")

    # Most holders of an element may be in one component already; these aren't compared with each other.
    main = rare.groupBy("element", "component").agg(F.count("*").alias("n")).groupBy("element").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    a, b = (rare.select("element", *(F.col(c).alias(n) for c, n in (("doc", x), *((c, f"{c}_{x}") for c in ("component", "size", "flips"))))) for x in "ab")
    apart = a.join(main, "element").where("component_a != main").join(b, "element").where("component_a != component_b and (component_b = main or a < b)")
    apart = apart.where(near_size).where(near_bits)
    more = verified(apart.select("a", "b").distinct(), "more")
    found = connected_components(links.union(more)).withColumnsRenamed({"node": "lead"})
    return sets.join(found, "lead", "left").select(
        F.col("doc").alias(id_col), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "lead").alias("component_id")
    )
