"""Near-duplicate texts: a similarity join on word shingles by parity sketches.

Every text becomes its set of shingles (runs of so many words). Sets of like size share a band. In a band, two sets that are
similar enough differ in at most D shingles. Each shingle flips one bit of a wide sketch, which is cut into more than D
blocks by the shingles' hashes. A differing shingle changes one block at most, so similar sets have equal blocks: texts
with an equal block are tied together, and inside such a cluster the sketches' Hamming distance, which never exceeds the
number of differing shingles, rules out most pairs before the sets themselves are compared.

Nothing lists the pairs of a group. Ties go to the first member, and compared texts that are linked count as one from then on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pagewise.llm.arrow_text import SLICE_BYTES, map_batches, map_texts, slices, utf8
from pagewise.llm.components import connected_components, stored
from pagewise.llm.numeric_text import RunHashes, TextBlock, grams, scramble

#: Shingles that one comparison task holds. Clusters with more are compared in several tasks.
GROUP_SHINGLES = 400_000
#: Block keys that are looked through for equal texts at once.
TIED_KEYS = 200_000
#: Nodes of one block whose sketches are compared in one task. Blocks with more are compared in several tasks.
BLOCK_NODES = 4_000
#: 64-bit words of the smallest sketch by which two texts are compared before their sets are.
SKETCH_WORDS = 32
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted by text and hash, and where each text's hashes begin.

    A text with fewer words than a shingle has its whole sequence as the only one; without words it has none.
    """
    words = TextBlock([t.translate(LOWER) for t in texts]).words()
    runs = RunHashes(words.hashes)
    first, hashes = grams(words, width, runs)
    counts = np.bincount(words.text, minlength=len(texts))
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    owner = np.concatenate([words.text[first], short])
    hashes = np.concatenate([hashes, runs.of(ends[short] - counts[short], ends[short])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def each_set(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The shingle hashes of each text, worked out for about SLICE_BYTES of text at a time."""
    sets, lot, size = [], [], 0
    for number, text in enumerate(texts, 1):
        lot.append(text)
        size += len(text)
        if size >= SLICE_BYTES or number == len(texts):
            hashes, starts = shingle_sets(lot, width)
            sets += np.split(hashes, starts[1:-1])
            lot, size = [], 0
    return sets


@dataclass(frozen=True)
class Bands:
    """Size bands, and how many blocks a sketch has in each."""

    percent: int

    def largest(self) -> np.ndarray:
        """The largest set size of each band; sizes grow by a quarter from band to band."""
        sizes, top = [], 1
        while top < 1 << 40:
            sizes.append(top)
            top += 1 + top // 4
        return np.array(sizes)

    def blocks(self, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks of a sketch, and how many of them stand for a set: one more than similar sets can differ in."""
        named = 2 * largest * (100 - self.percent) // (100 + self.percent) + 1
        return np.where(named > 1, named + 1 + named // 4, 1), named


def block_keys(hashes: np.ndarray, starts: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of the sketch blocks that stand for each text.

    If at most D of all blocks differ between two texts, then the first D + 1 blocks of both, in any order that depends on the
    blocks' contents alone, have one in common. Blocks with most shingles come first here, as they say most of a text.
    """
    sizes = np.diff(starts)
    largest = bands.largest()
    own = np.searchsorted(largest, sizes)
    top = np.searchsorted(largest, sizes * 100 // bands.percent)
    owners, keys = [], []
    for step in range(int((top - own).max(initial=0)) + 1):
        texts = np.flatnonzero((sizes > 0) & (own + step <= top))
        band = own[texts] + step
        count, named = bands.blocks(largest[band])
        offset = np.cumsum(count) - count
        pick = np.repeat(starts[texts], sizes[texts]) + np.arange(sizes[texts].sum()) - np.repeat(
            np.cumsum(sizes[texts]) - sizes[texts], sizes[texts])
        mixed = scramble(hashes[pick] + np.uint64(1))
        block = np.repeat(offset, sizes[texts]) + (mixed % np.repeat(count, sizes[texts]).astype(np.uint64)).astype(np.int64)
        # the exclusive or of the flipped bits' codes stands for the bits of a block
        state = np.zeros(count.sum(), np.uint64)
        np.bitwise_xor.at(state, block, scramble(mixed))
        owner = np.repeat(np.arange(len(texts)), count)
        number = np.arange(len(state)) - np.repeat(offset, count)
        place = scramble((np.repeat(band, count) * (1 << 40) + number).astype(np.uint64) + np.uint64(1))
        key = scramble(state + place)
        order = np.lexsort((key, -np.bincount(block, minlength=len(state)), owner))
        keep = order[number < np.repeat(named, count)]
        owners.append(texts[owner[keep]])
        keys.append(key[keep])
    return np.concatenate(owners), np.concatenate(keys)


def sketch_words(sizes: np.ndarray) -> np.ndarray:
    """64-bit words of a sketch for sets of these sizes: a power of two, with a bit for each shingle at least.

    In a sketch with far fewer bits than shingles, the distance of unlike sets is no larger than that of similar ones may be.
    """
    return np.maximum(SKETCH_WORDS, 1 << np.ceil(np.log2(np.maximum(sizes, 1) / 64)).clip(0).astype(np.int64))


def sketches(hashes: np.ndarray, owner: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sketches of ``words`` 64-bit words for each text, one after another: every shingle flips one bit."""
    mixed = scramble(hashes)
    out = np.zeros(words.sum(), np.uint64)
    place = (mixed >> np.uint64(6)) % words[owner].astype(np.uint64)
    np.bitwise_xor.at(out, (np.cumsum(words) - words)[owner] + place.astype(np.int64), np.uint64(1) << (mixed & np.uint64(63)))
    return out


def aligned(parts: list[bytes]) -> np.ndarray:
    """Sketches as rows of one width, that of the smallest: the halves of a wider one, laid over each other, are a narrower one."""
    width = min(map(len, parts)) // 8
    out = np.empty((len(parts), width), np.uint64)
    for i, part in enumerate(parts):
        out[i] = np.bitwise_xor.reduce(np.frombuffer(part, np.uint64).reshape(-1, width), axis=0)
    return out


def plausible(sketch: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each text of a block the first text that it may be linked with by sketch, directly or through others."""
    root, left = np.full(len(sizes), -1), np.arange(len(sizes))
    while len(left):
        first, left = left[0], left[1:]
        root[first], open_ = first, [first]
        while open_ and len(left):
            at = open_.pop()
            apart = np.bitwise_count(sketch[left] ^ sketch[at]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (sizes[at] + sizes[left]) * (100 - percent)
            root[left[near]] = first
            open_ += left[near].tolist()
            left = left[~near]
    return root


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    joined, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    begin = np.cumsum(sizes) - sizes
    words = int(sketch_words(sizes.mean()))
    sketch = sketches(joined, owner, np.full(n, words)).reshape(n, words)
    root, left = np.full(n, -1), np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        root[first] = first
        open_ = [first]
        while open_ and len(left):
            at = open_.pop()
            both = sizes[at] + sizes[left]
            apart = np.bitwise_count(sketch[left] ^ sketch[at]).sum(axis=1, dtype=np.int64)
            near = left[apart * (100 + percent) <= both * (100 - percent)]
            if not len(near):
                continue
            pick = np.repeat(begin[near], sizes[near]) + np.arange(sizes[near].sum()) - np.repeat(
                np.cumsum(sizes[near]) - sizes[near], sizes[near])
            values = joined[pick]
            place = np.minimum(np.searchsorted(sets[at], values), sizes[at] - 1)
            shared = np.add.reduceat(sets[at][place] == values, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            found = near[100 * shared >= percent * (sizes[at] + sizes[near] - shared)]
            root[found] = first
            open_ += found.tolist()
            left = left[root[left] < 0]
    return root


def compare_groups(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of each group of ``rows`` (group, node, text): b is the smallest node linked with a.

    A group is held in one task, so it must be of bounded size. Many small groups are worked on together.
    """
    def flush(groups: list[int], nodes: list[int], texts: list[bytes]) -> pa.RecordBatch:
        sets = each_set(texts, width)
        a, b = [], []
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for low, high in zip(cuts, cuts[1:]):
            order = sorted({nodes[i]: i for i in range(low, high)}.items())
            root = linked([sets[i] for _, i in order], percent)
            a += [node for (node, _), r in zip(order, root) if order[r][0] != node]
            b += [order[r][0] for (node, _), r in zip(order, root) if order[r][0] != node]
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, nodes, texts, size = [], [], [], 0
        for batch in batches:
            for group, node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                if groups and group != groups[-1] and size > 1 << 20:
                    yield flush(groups, nodes, texts)
                    groups, nodes, texts, size = [], [], [], 0
                groups.append(group)
                nodes.append(node)
                texts.append(text)
                size += len(text)
        if groups:
            yield flush(groups, nodes, texts)

    rows = rows.select("group", "node", "text").repartition("group").sortWithinPartitions("group")
    return map_batches(rows, run, "a bigint, b bigint")


def row_key() -> Column:
    """Names a row by id and text, alike in every pass over the documents."""
    return F.xxhash64("doc_id", "text")


def nodes_of(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One number for each text's shingle set, alike for equal sets; null if it is empty."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(hashes))])
    sizes = np.diff(starts)
    return pa.array(scramble(sums[starts[1:]] - sums[starts[:-1]] + sizes.astype(np.uint64)).view(np.int64), mask=sizes == 0)


def summarise(docs: DataFrame, width: int) -> DataFrame:
    """row_key, doc_id, n_shingles, node and sketch of each document."""
    def describe(part: pa.RecordBatch) -> dict:
        hashes, starts = shingle_sets(utf8(part.column("text")), width)
        sizes = np.diff(starts)
        words = sketch_words(sizes)
        bits = sketches(hashes, np.repeat(np.arange(len(sizes)), sizes), words)
        return {"n_shingles": pa.array(sizes), "node": nodes_of(hashes, starts),
                "sketch": pa.array([row.tobytes() for row in np.split(bits, np.cumsum(words)[:-1])], pa.binary())}

    return map_texts(docs.select("doc_id", "text", row_key().alias("row_key")), describe,
                     "n_shingles bigint, node bigint, sketch binary", keep=("row_key", "doc_id"))


def tie_blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Ties (key, a, b) between nodes with a common block, each to the smallest node of that block.

    Equal texts within TIED_KEYS keys are folded first, so a large group of copies passes on few rows.
    """
    bands = Bands(percent)

    def folded(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, nodes = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        return pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(nodes[new])], ["key", "node"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = shingle_sets(utf8(part.column("text")), width)
                owner, keys = block_keys(hashes, starts, bands)
                found.append((keys.view(np.int64), nodes_of(hashes, starts).fill_null(0).to_numpy()[owner]))
                size += len(keys)
                if size >= TIED_KEYS:
                    yield folded(found)
                    found, size = [], 0
        if found:
            yield folded(found)

    rows = map_batches(docs.select("text"), fold, "key bigint, node bigint")
    head = F.expr("min(node) over (partition by key order by node)")
    return rows.select("key", F.col("node").alias("a"), head.alias("b")).where("a <> b")


def compare_sketches(rows: DataFrame, percent: int) -> DataFrame:
    """Ties (a, b) between the nodes of each group of ``rows`` (group, node, n, sketch) whose sketches do not rule out a link.

    b is the smallest node that a may be linked with in its group, directly or through others.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            group = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for low, high in zip(cuts, cuts[1:]):
                if held and held[-1]["group"][0] != batch["group"][low]:
                    yield ties(held)
                    held = []
                held.append(batch.slice(low, high - low))
        if held:
            yield ties(held)

    def ties(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        node, at = np.unique(rows["node"].to_numpy(), return_index=True)
        root = node[plausible(aligned(rows["sketch"].take(pa.array(at)).to_pylist()), rows["n"].to_numpy()[at], percent)]
        return pa.RecordBatch.from_arrays([pa.array(node[node != root]), pa.array(root[node != root])], ["a", "b"])

    rows = rows.select("group", "node", "n", "sketch").repartition("group").sortWithinPartitions("group")
    return map_batches(rows, check, "a bigint, b bigint").distinct()


def plausible_ties(ties: DataFrame, sets: DataFrame, percent: int, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Ties (a, b) that connect, within each block, all nodes whose sketches do not rule out a link.

    A widespread shingle can fill a block of many unlike texts; without this step it would tie them into one cluster. A block
    with more than ``block_nodes`` nodes is compared in lots, each with the block's smallest node. Nodes that are not tied to
    that one in their own lot are compared with all other lots too.
    """
    # blocks with the same members say the same, so one of them is enough
    blocks = ties.groupBy("key", "b").agg(F.count(F.lit(1)).alias("more"), F.sum(F.xxhash64("a").cast("decimal(38,0)")).alias("all"))
    blocks = stored(blocks.groupBy("b", "more", "all").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("more") / block_nodes).alias("lots")), "blocks")
    rows = ties.join(blocks, "key").select("key", "b", F.col("a").alias("node"), "lots", F.pmod(F.xxhash64("a"), "lots").alias("lot"))
    heads = rows.select("key", "b", F.col("b").alias("node"), "lots", "lot").distinct()
    nodes = sets.where("node is not null").groupBy("node").agg(F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))
    rows = rows.union(heads).join(nodes, "node")
    found = compare_sketches(rows.withColumn("group", F.xxhash64("key", "lot")), percent)
    if not blocks.where("lots > 1").limit(1).count():
        return found
    found, wide = stored(found, "plausible"), stored(rows.where("lots > 1"), "wide-blocks")
    rest = wide.where("node <> b").join(found.withColumnRenamed("a", "node"), ["node", "b"], "left_anti")
    turns = rest.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block_nodes).alias("turns"))
    every = wide.join(turns, "key").withColumn("turn", F.explode(F.expr("sequence(0, turns - 1)")))
    again = (rest.join(turns, "key").withColumn("turn", F.pmod(F.xxhash64("node", F.lit(1)), F.col("turns")))
             .withColumn("lot", F.explode(F.expr("sequence(0, lots - 1)"))))
    return found.union(compare_sketches(
        every.unionByName(again).withColumn("group", F.xxhash64("key", "lot", "turn")), percent))


def find_links(docs: DataFrame, sets: DataFrame, width: int, percent: int, group_shingles: int) -> DataFrame:
    """Links (a, b) that tie every node to all it is linked with, directly or through others."""
    clusters = connected_components(plausible_ties(stored(tie_blocks(docs, width, percent), "ties"), sets, percent))
    nodes = (sets.where("node is not null").groupBy("node").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n"))
             .join(clusters, "node"))
    parts = nodes.groupBy("component").agg(F.ceil(F.sum("n") / group_shingles).alias("parts"))
    members = (docs.select("text", row_key().alias("row_key")).join(nodes.join(parts, "component"), "row_key")
               .dropDuplicates(["node"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))))
    members = stored(members.select("component", "node", "n", "parts", "part", "text"), "members")
    # each part of a large cluster also gets the cluster's smallest node, which links most parts of a family of copies
    hubs = members.where("parts > 1 and node = component").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    found = stored(compare_groups(members.unionByName(hubs).withColumn("group", F.xxhash64("component", "part")), width, percent), "near")
    large = members.where("parts > 1")
    if large.limit(1).count():
        joined = connected_components(found).select("node", F.col("component").alias("root"))
        # what the hub has not reached is compared with every part of its cluster
        rest = large.join(joined, "node", "left").where("coalesce(root, node) <> component").drop("root")
        turns = rest.groupBy("component").agg(F.ceil(F.sum("n") / group_shingles).alias("turns"))
        turn = F.explode(F.expr("sequence(0, turns - 1)"))
        every = large.join(turns, "component").withColumn("turn", turn)
        again = (rest.join(turns, "component").withColumn("turn", F.pmod(F.xxhash64("node", F.lit(1)), F.col("turns")))
                 .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))))
        found = found.union(compare_groups(
            every.unionByName(again).withColumn("group", F.xxhash64("component", "part", "turn")), width, percent))
    return found


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Groups of documents that are linked directly or through others.

    Two documents are linked if their sets of ``width``-word shingles share at least ``percent`` % of their union. Words are
    what ASCII white space parts, A-Z in lower case. Columns: row_key (``row_key()`` of the document), doc_id, n_shingles,
    component_id (the smallest doc_id of the group; null ids do not count).

    Null and empty texts have no shingles and stand alone. Repeated rows are linked like any equal texts.
    """
    sets = stored(summarise(docs, width), "shingles")
    groups = connected_components(find_links(docs, sets, width, percent, group_shingles))
    ids = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id")).join(groups, "node", "left")
    smallest = ids.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    ids = ids.join(smallest, "component", "left").select("node", F.coalesce("least", "id").alias("component_id"))
    return sets.join(ids, "node", "left").select(
        "row_key", "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id, null being the largest.

    All columns stay. Documents without words are kept; rows repeated in id and text count as one document.
    """
    sets = stored(summarise(docs, width), "shingles")
    groups = connected_components(find_links(docs, sets, width, percent, GROUP_SHINGLES))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("least")
    firsts = sets.where("node is not null").groupBy("node").agg(least).join(groups, "node", "left")
    firsts = firsts.groupBy(F.coalesce("component", "node")).agg(F.min("least").alias("least")).select("least.row_key")
    kept = firsts.union(sets.where("node is null").select("row_key")).withColumnRenamed("row_key", "_row_key")
    return (docs.withColumn("_row_key", row_key()).join(kept, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).drop("_row_key"))
