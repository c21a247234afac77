"""Groups of documents whose sets of word shingles overlap by a given Jaccard similarity.

Sets are joined by size.  Two similar sets agree in most of their rarest
shingles.  A small set is listed under every pair of its rarest shingles,
which few other sets share.  A large set has too many pairs; it is listed
under single rare shingles, and the lists are scanned.  The boundary lies
where pairs become dearer than scanning.  Both ways find every similar pair:
a set of n shingles can miss at most n / 4 of them, so the lists of its
n / 4 + k rarest hold k shingles that any partner lists too.

Equal sets count once.  Within a list, sets that are already connected are not
compared again, so a large group of copies costs about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.storage import saved
from tillstar.llm.words import TextSlice, map_texts, mix, span_hashes, text_slices, window_hashes

SHINGLE = 5  # words
PERCENT = 75  # least intersection as a share of the union
SCAN_COST = 4  # cost of scanning one list, in keys of a subset join
MAX_FREQUENT = 1 << 20  # shingles whose frequency is kept for the order (16 MB), by the threshold below
COUNTED = 4_000_000  # shingles that a task counts together
OUTLINE_BITS = 1024  # fewest parity bits that stand for a set when pairs are first compared
COMPARE_ALL = 8  # comparisons in each round for each list entry; no more open pairs than that are compared at once

LONG_LIST = 64  # entries from which on a list's pairs are formed and ruled out within tasks
LIST_PART = 2_000  # entries of a long list that one task compares with as many others


def _slack(n: int) -> int:
    """Most shingles of a set of ``n`` that a similar set can lack."""
    return n - -(-n * PERCENT // 100)


def _largest_small_set() -> int:
    """Size up to which pairs of the rarest shingles cost less than scanning the lists of single ones."""
    n = 3
    while (_slack(n + 1) + 2) * (_slack(n + 1) + 1) // 2 <= SCAN_COST * (_slack(n + 1) + 1):
        n += 1
    return n


def shingle_sets(part: TextSlice) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, a text without words none."""
    starts, ends, first_word = part.words()
    words = span_hashes(part.data, starts, ends, lower=True)
    runs = window_hashes(words, SHINGLE)
    sets = []
    for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
        sets.append(np.unique(runs[a : b - SHINGLE + 1] if b - a >= SHINGLE else window_hashes(words[a:b], b - a) if b > a else runs[:0]))
    return sets


def _digest(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def outline(shingles: np.ndarray) -> np.ndarray:
    """Bits, as 64-bit integers, that tell whether an odd number of a set's shingles fall on each.

    Every bit in which two outlines differ stands for at least one shingle
    that only one of the sets has.  Larger sets have more bits, doubled until
    there is one for each shingle; the halves of an outline, combined by XOR,
    are the outline with half as many bits.
    """
    bits = OUTLINE_BITS
    while bits < len(shingles):
        bits *= 2
    places = (mix(shingles) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def set_summaries(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n, node, outline): size, digest and outline of every document's set; equal sets have one node."""

    def summarise(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        sets = shingle_sets(part)
        return {
            "row": rows.column("row"),
            "doc_id": rows.column("doc_id"),
            "n": [len(s) for s in sets],
            "node": [_digest(s) for s in sets],
            "outline": [outline(s) for s in sets],
        }

    return map_texts(docs, summarise, "row bigint, doc_id bigint, n bigint, node bigint, outline array<bigint>")


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent shingles, at most ``MAX_FREQUENT``.

    They only order each set from rare to frequent; any order finds the same
    pairs.  Every ``COUNTED`` shingles, a task reports those it met three times
    or more, so a list of rare shingles does not grow with the corpus.
    """

    schema = pa.schema([("hash", pa.int64()), ("n", pa.int64())])

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes[n > 2].view(np.int64)), pa.array(n[n > 2])], schema=schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sets = shingle_sets(part)
                waiting += sets
                size += sum(map(len, sets))
                if size > COUNTED:
                    yield repeated(waiting)
                    waiting, size = [], 0
        if size:
            yield repeated(waiting)

    found = docs.select("text").mapInArrow(count, "hash bigint, n bigint")
    counts = saved(found.groupBy("hash").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") > total // MAX_FREQUENT).toPandas().sort_values("n")
    hashes = found["hash"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["n"].to_numpy(dtype=np.int64)[order]


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys under which a set is listed.  ``common`` holds each shingle's frequency, 0 for all but frequent ones."""
    n, small = len(shingles), _largest_small_set()
    rare = shingles[common == 0]
    if len(rare) < _slack(n) + 2:
        often = np.flatnonzero(common)
        rare = np.concatenate([rare, shingles[often[np.lexsort((shingles[often], common[often]))]]])
    keys = []
    if n <= small:
        first, second = np.triu_indices(min(n, _slack(n) + 2), 1)
        keys.append(mix(mix(rare[first]) + rare[second]))
    if n * 100 > small * PERCENT:  # large, or small with large partners
        keys.append(rare[: _slack(n) + 1])
    return np.concatenate(keys)


def shared_lists(docs: DataFrame, hashes: np.ndarray, counts: np.ndarray) -> DataFrame:
    """(key, node, n): the lists that hold two or more different sets."""

    def enlist(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        sets = {_digest(s): s for s in shingle_sets(part) if len(s) > 2}  # smaller sets only link to equal ones
        keys = []
        for s in sets.values():
            at = np.minimum(np.searchsorted(hashes, s), max(len(hashes) - 1, 0))
            keys.append(signatures(s, np.where(hashes[at] == s, counts[at], 0) if len(hashes) else np.zeros(len(s), int)))
        lengths = [len(k) for k in keys]
        return {
            "key": np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64),
            "node": np.repeat(np.array(list(sets), np.int64), lengths),
            "n": np.repeat(np.array([len(s) for s in sets.values()], np.int64), lengths),
        }

    listed = map_texts(docs.select("text"), enlist, "key bigint, node bigint, n int")
    inside = Window.partitionBy("key")
    return listed.withColumn("low", F.min("node").over(inside)).withColumn("high", F.max("node").over(inside)).where("low != high").select("key", "node", "n").distinct()


def _may_be_similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Drop the pairs (a, b) whose outlines differ in more bits than similar sets of their sizes can.

    The sizes of a pair allow the similarity, so one outline is at most twice as long as the other.
    """
    of = lambda side: texts.select(F.col("node").alias(side), F.struct("size", "outline").alias(f"of_{side}"))
    xor = lambda x, y: x.bitwiseXOR(y)
    length = F.least(F.size("of_a.outline"), F.size("of_b.outline"))
    first, second = (
        F.when(F.size(o) == length, F.col(o)).otherwise(F.zip_with(F.slice(o, F.lit(1), length), F.slice(o, length + 1, length), xor))
        for o in ("of_a.outline", "of_b.outline")
    )
    differing = F.aggregate(F.zip_with(first, second, xor), F.lit(0), lambda total, word: total + F.bit_count(word))
    possible = (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col("of_a.size") + F.col("of_b.size"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(possible).select("a", "b")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough: by outline first, then by exact comparison."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                first, second = ([s for part in text_slices(some.column(c)) for s in shingle_sets(part)] for c in ("text_a", "text_b"))
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(first, second, strict=True)])
                union = np.array([len(x) + len(y) for x, y in zip(first, second, strict=True)]) - both
                keep = pa.array(100 * both >= PERCENT * union)
                yield pa.RecordBatch.from_arrays([some.column("a").filter(keep), some.column("b").filter(keep)], schema=schema)

    joined = _may_be_similar(pairs, texts).join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Unconnected pairs of entries of the same list whose sizes allow the similarity."""
    right = right.select("key", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("component_b"))
    near = F.greatest("n", "n_b") * PERCENT <= F.least("n", "n_b") * 100
    return left.join(right, "key").where((F.col("component") != F.col("component_b")) & near).select(
        F.col("key"), F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"), F.col("node").alias("of")
    )


def near_outlines(node: np.ndarray, size: np.ndarray, component: np.ndarray, outlines: list[np.ndarray], part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unconnected pairs of sets, from different parts if there are two, that may be similar by size and outline."""
    length = np.array([len(o) for o in outlines])
    across = part.min() != part.max()
    found = []
    for bits in np.unique(length):
        rows, others = np.flatnonzero(length == bits), np.flatnonzero((length == bits) | (length == 2 * bits))
        shown = np.array([o if len(o) == bits else o[:bits] ^ o[bits:] for o in (outlines[i] for i in others)]).view(np.uint64)
        own = shown[np.searchsorted(others, rows)]
        for at in range(0, len(rows), 32):
            some = rows[at : at + 32]
            differing = np.bitwise_count(own[at : at + 32, None] ^ shown).sum(axis=2, dtype=np.int64)
            near = (100 + PERCENT) * differing <= (100 - PERCENT) * (size[some][:, None] + size[others])
            near &= component[some][:, None] != component[others]
            near &= (length[others] > bits) | (some[:, None] < others)
            if across:
                near &= part[some][:, None] != part[others]
            a, b = np.nonzero(near)
            found.append((some[a], others[b]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    return np.minimum(node[a], node[b]), np.maximum(node[a], node[b])


def joining_links(node: np.ndarray, component: np.ndarray, part: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all components with similar sets: each joins two of them, so there are fewer links than sets."""
    size = np.array([len(s) for s in sets])
    first, second = near_outlines(np.arange(len(sets)), size, component, [outline(s) for s in sets], part)
    order = np.argsort(first, kind="stable")
    first, second = first[order], second[order]
    shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(size)[:-1])
    component, inside, links = component.copy(), np.zeros(len(shingles), bool), []
    for one, others in zip(np.unique(first), np.split(second, np.flatnonzero(np.diff(first)) + 1)):
        others = others[component[others] != component[one]]
        if not len(others):
            continue
        inside[places[one]] = True
        both = np.add.reduceat(inside[np.concatenate([places[o] for o in others])], np.cumsum(size[others]) - size[others], dtype=np.int64)
        inside[places[one]] = False
        for other in others[100 * both >= PERCENT * (size[one] + size[others] - both)]:
            if component[other] != component[one]:
                component[component == component[other]] = component[one]
                links.append((one, other))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return node[a], node[b]


def _long_list_links(lists: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets of long lists.

    Where the parts of a list meet, most sets are ruled out by size and
    outline.  The texts of the others meet again and are compared exactly.
    """

    def possible(table: pa.Table) -> pa.Table:
        columns = (table[c].to_numpy() for c in ("n", "component"))
        outlines = [np.array(o) for o in table["outline"].to_numpy()]
        found = near_outlines(np.arange(len(table)), *columns, outlines, table["part"].to_numpy())
        return table.select(["key", "i", "j", "node", "component", "part"]).take(np.unique(np.concatenate(found)))

    def compare(table: pa.Table) -> pa.Table:
        sets = [s for part in text_slices(table["text"]) for s in shingle_sets(part)]
        a, b = joining_links(*(table[c].to_numpy() for c in ("node", "component", "part")), sets)
        return pa.table({"a": a, "b": b})

    parts = F.ceil(F.col("all") / LIST_PART)
    own = lists.withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), parts))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    met = met.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    shown = met.join(texts.select("node", "outline"), "node").select("key", "i", "j", "node", "n", "component", "part", "outline")
    near = shown.groupBy("key", "i", "j").applyInArrow(possible, "key bigint, i bigint, j bigint, node bigint, component bigint, part bigint")
    return near.join(texts.select("node", "text"), "node").groupBy("key", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _links(lists: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Links between nodes that connect everything similar (not every link within a component)."""
    size = lists.count()
    if not size:
        return None
    # First each set meets only the leader that it shares most lists with; that joins most copies.
    open_lists = lists.withColumn("component", F.col("node"))
    def leaders(entries: DataFrame, most: int) -> DataFrame:
        """Up to ``most`` entries of every list, the same of lists that hold the same sets."""
        least = F.min_by(F.struct("node", "n", "component"), "node").alias("x")
        return entries.groupBy("key", F.pmod(F.xxhash64("node"), F.lit(most))).agg(least).select("key", "x.*")

    best = _pairs(open_lists, leaders(open_lists, 1)).groupBy("of", "a", "b").count().groupBy("of").agg(
        F.max_by(F.struct("a", "b"), F.struct("count", "a", "b")).alias("x")
    )
    links = saved(_similar(best.select("x.*").distinct(), texts))
    before = None
    while True:
        components = connected_components(links)
        named = open_lists.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        per_component = named.groupBy("key", "component").count()
        mixed = per_component.groupBy("key").agg(F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("own")).where("all * all > own")
        open_lists = saved(named.join(mixed.select("key", "all"), "key"))
        to_compare = mixed.agg(F.sum(F.expr("(all * all - own) / 2"))).first()[0] or 0
        if not to_compare:
            return links
        # Leaders go on meeting their lists as long as that connects many sets; what is left is mostly different.
        last = to_compare <= COMPARE_ALL * size or before is not None and 2 * to_compare > before
        before = to_compare
        if last:
            short, long = open_lists.where(F.col("all") <= LONG_LIST), open_lists.where(F.col("all") > LONG_LIST)
            pairs = _pairs(short, short).where("of = a").select("a", "b")
            links = links.union(_long_list_links(long, texts))
        else:
            heads = leaders(open_lists, COMPARE_ALL)
            pairs = _pairs(open_lists, heads).select("a", "b")
            open_lists = open_lists.join(heads.select("key", "node"), ["key", "node"], "left_anti")
        open_lists = open_lists.drop("all")
        links = saved(links.union(_similar(pairs.distinct(), texts)))
        if last:
            return links


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that chains of similar pairs connect.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group, for every row.  A NULL text or one without words
    has no shingles and stands alone; a text under five words is one shingle.
    Repeated rows are copies of each other.  A NULL ``doc_id`` is grouped but
    never names a group that has another id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    summaries = saved(set_summaries(docs))
    lists = saved(shared_lists(docs, *frequent_shingles(docs)))
    wanted = summaries.join(lists.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min_by(F.struct("row", F.col("n").alias("size"), "outline"), "row").alias("x")
    )
    # A node has one wanted row; repeated rows are dropped where the join put them, so texts are shuffled once.
    texts = saved(docs.join(wanted.select("node", "x.*"), "row").dropDuplicates(["row", "node"]).select("node", "size", "outline", "text"))
    links = _links(lists, texts)

    alone = F.col("n") == 0
    named = summaries.withColumn("component", F.col("node"))
    if links is not None:
        named = summaries.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.where(~alone).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = named.where(~alone).join(first, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return grouped.union(named.where(alone).select("doc_id", "n", "doc_id"))
