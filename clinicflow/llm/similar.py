"""Groups of similar documents by an exact Jaccard join with adaptive prefixes.

A document is the set of its word n-grams.  In one order of all n-grams, rarest
first, two sets that are similar enough share one of the first few, and share
``l`` of them if both prefixes are ``l - 1`` longer.  A document whose prefix
would meet many others gets a longer one, and so has to share more before it is
compared in full.

Equal sets are one node from the start.  Most links are found early: nodes whose
signatures agree in a whole band are compared with one of them each, so a
large group of near copies costs about as many comparisons as it has members.
Groups that are nearly similar form a region, inside which all sets meet in blocks.
The prefixes then only have to settle what lies in different regions, which makes
the result exact: a set is held against a whole region at once, if it shares enough
of the prefixes of all its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm import textblocks as tb
from clinicflow.session import checkpoint_dir

CELLS = 1 << 20  # counters of the frequency sketch: 8 MB, however large the corpus
LEAST = 8  # n-grams of their prefixes that similar sets share, unless they are smaller
BITS = 1 << 26
CHUNKS = 32
SHORT = np.uint64((1 << 48) - 1)  # sets travel as 48-bit numbers
BANDS = 64  # of the signatures, for each round
NEAR = 20  # percent by which sets of one region may fall short of being linked


def shingles(buf: np.ndarray, off: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams of words, sorted, A-Z in lower case, and their bounds by text.

    A text of fewer than ``n`` words has its whole sequence as the only one; one without words has none.
    """
    words, bounds = tb.word_hashes(tb.LOWER[buf], off)
    length = np.diff(bounds)
    grams, _ = tb.ngrams(words, bounds, n)
    few = np.flatnonzero((length > 0) & (length < n))
    whole = [tb.ngrams(words[bounds[i]: bounds[i + 1]], np.array([0, length[i]]), length[i])[0][0] ^ np.uint64(length[i]) for i in few]
    grams = np.insert(grams, np.cumsum((length - n + 1).clip(0))[few], np.array(whole, np.uint64))
    ends = np.concatenate([[0], np.cumsum((length - n + 1).clip(1) * (length > 0))])
    for a, b in pairwise(ends.tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[ends[ends < len(grams)]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[ends]


def _nodes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each text's set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tb.mix(grams), dtype=np.uint64)])
    return tb.mix((total[bounds[1:]] - total[bounds[:-1]]) ^ tb.mix(np.diff(bounds))).view(np.int64)


def _facts(texts: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``size`` and ``node`` of each text; besides, rows with ``chunk`` and ``counts`` of a task's sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            sizes, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, buf, off in tb.slices(batch.column(1)):
                grams, bounds = shingles(buf, off, n)
                cells += np.bincount((grams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
                sizes.append(np.diff(bounds))
                nodes.append(_nodes(grams, bounds))
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(nodes)),
                                              pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.binary())], names=["doc_id", "size", "node", "chunk", "counts"])
        none = pa.nulls(CHUNKS, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(CHUNKS), pa.int64()),
                                          pa.array([pa.compress(c.astype(np.uint32).tobytes(), "zstd", asbytes=True) for c in np.split(cells, CHUNKS)], pa.binary())],
                                         names=["doc_id", "size", "node", "chunk", "counts"])

    return texts.mapInArrow(run, "doc_id long, size long, node long, chunk long, counts binary")


def _sketch(facts: DataFrame) -> np.ndarray:
    """How often the n-grams of each cell occur in all texts together."""
    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(pa.decompress(c, CELLS // CHUNKS * 4, "zstd"), np.uint32).astype(np.int64) for c in pdf["counts"])
        return pd.DataFrame({"chunk": pdf["chunk"].iloc[:1], "total": [total.tobytes()]})

    parts = facts.filter("chunk is not null").groupBy("chunk").applyInPandas(add, "chunk long, total binary").collect()
    out = np.zeros((CHUNKS, CELLS // CHUNKS), np.int64)
    for r in parts:
        out[r["chunk"]] = np.frombuffer(r["total"], np.int64)
    return out.ravel()


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The n-grams as numbers that sort by how many sets have them: 16 bits of the count (as a float), 48 of the n-gram."""
    often = counts.astype(np.float32).view(np.uint32) >> np.uint32(16)
    return (often.astype(np.uint64) << np.uint64(48)) | (grams & SHORT)


def prefix(own: np.ndarray, percent: int, cost: int = 20_000) -> tuple[np.ndarray, int]:
    """A set's prefix, rarest n-grams first, and how many of them a similar set has to share.

    ``own`` holds the set as sorted ``ranked`` numbers.  At least ``LEAST`` have to be shared, and
    while the prefix would meet over ``cost`` others, 4 more are required, up to 5 times ``LEAST``;
    each step up allows for four times that cost.
    """
    needed = -(-percent * len(own) // 100)
    base = len(own) - needed
    counts = (own[:base + 1] >> np.uint64(48) << np.uint64(16)).astype(np.uint32).view(np.float32)
    expected, share = float((counts - 1).sum()), LEAST
    while share < 5 * LEAST and expected > cost:
        share, cost = share + 4, 4 * cost
    share = min(share, needed)
    return own[:base + share], share


def _shared_prefixes(texts: DataFrame, sketch: np.ndarray, n: int, percent: int, buckets: int) -> DataFrame:
    """``gram``, ``node``, ``size`` and ``share`` of every prefix n-gram that at least two nodes have.

    N-grams go to one of ``buckets`` tasks each, but very frequent ones, which others share anyway,
    are dealt by node over as many tasks again.
    """
    mean = int(sketch.sum()) // CELLS  # what other n-grams add to a cell
    hot = max(1 << 14, 8 * mean)
    table = texts.sparkSession.sparkContext.broadcast((sketch - mean).clip(1).astype(np.float32))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = table.value, set()
        for batch in batches:
            out = []
            for _, buf, off in tb.slices(batch.column(1)):
                grams, bounds = shingles(buf, off, n)
                nodes = _nodes(grams, bounds).tolist()
                grams = ranked(grams, counts[(grams % np.uint64(CELLS)).astype(np.int64)])
                for node, (a, b) in zip(nodes, pairwise(bounds.tolist()), strict=True):
                    if a < b and node not in seen:
                        seen.add(node)
                        grams[a:b].sort()
                        own, share = prefix(grams[a:b], percent)
                        out.append((own, node, b - a, share))
            if not out:
                continue
            gram = np.concatenate([o[0] for o in out])
            node, size, share = (np.repeat(np.array([o[k] for o in out], t), [len(o[0]) for o in out]) for k, t in ((1, np.int64), (2, np.int32), (3, np.int8)))
            often = (gram >> np.uint64(48) << np.uint64(16)).astype(np.uint32).view(np.float32) > hot
            bucket = ((gram & SHORT) % np.uint64(buckets)).astype(np.int64)
            bucket[often] = buckets + (bucket[often] + node[often]) % buckets
            order = np.argsort(bucket, kind="stable")
            found, start = np.unique(bucket[order], return_index=True)
            parts = np.split(order, start[1:])
            yield pa.RecordBatch.from_arrays([pa.array(found), *[pa.array([x[r].tobytes() for r in parts], pa.binary()) for x in (gram, node, size, share)]],
                                             names=["bucket", "gram", "node", "size", "share"])

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pd.DataFrame({c: np.frombuffer(b"".join(pdf[c]), t) for c, t in (("gram", np.int64), ("node", np.int64), ("size", np.int32), ("share", np.int8))})
        if pdf["bucket"].iloc[0] < buckets:
            rows = rows[rows["gram"].duplicated(keep=False)]
        rows = rows.drop_duplicates(["gram", "node"])
        if pdf["bucket"].iloc[0] < buckets:
            rows = rows[rows["gram"].duplicated(keep=False)]
        return rows.astype({"size": "int64", "share": "int64"})

    dealt = texts.mapInArrow(deal, "bucket long, gram binary, node binary, size binary, share binary")
    return dealt.groupBy("bucket").applyInPandas(meet, "gram long, node long, size long, share long")


def _marks(ids: DataFrame) -> np.ndarray:
    """8 MB of bits, however many ids there are, with one set for each ``doc_id``: most others can then be told by theirs."""
    def mark(pdf: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BITS // CHUNKS, bool)
        bits[pdf["place"].to_numpy() // CHUNKS] = True
        return pd.DataFrame({"chunk": pdf["chunk"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    places = ids.select(F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(BITS)).alias("place")).distinct().withColumn("chunk", F.col("place") % CHUNKS)
    out = np.zeros((CHUNKS, BITS // CHUNKS // 8), np.uint8)
    for r in places.groupBy("chunk").applyInPandas(mark, "chunk long, bits binary").collect():
        out[r["chunk"]] = np.frombuffer(r["bits"], np.uint8)
    return out


def _sets(texts: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``node`` and ``grams`` (sorted 48-bit numbers in 6 bytes each) of the wanted nodes, each with one ``doc_id`` that has it."""
    marks = texts.sparkSession.sparkContext.broadcast(_marks(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).fill_null(0).to_numpy() % BITS
            marked = (marks.value[place % CHUNKS, place // CHUNKS // 8] >> (7 - place // CHUNKS % 8)) & 1 == 1
            out: dict[int, bytes] = {}
            for _, buf, off in tb.slices(batch.column(1).filter(pa.array(marked))):
                grams, bounds = shingles(buf, off, n)
                packed = (grams & SHORT).view(np.uint8).reshape(-1, 8)[:, :6]
                for node, (a, b) in zip(_nodes(grams, bounds).tolist(), pairwise(bounds.tolist()), strict=True):
                    out[node] = packed[a:b].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(out.keys(), pa.int64()), pa.array(out.values(), pa.binary())], names=["node", "grams"])

    return texts.mapInArrow(run, "node long, grams binary").join(wanted.select("node"), "node").dropDuplicates(["node"])


def _unpack(grams: bytes) -> np.ndarray:
    out = np.zeros((len(grams) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(grams, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, and with ``linked`` false those that fall short by up to ``NEAR`` percent."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, linked = [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = x.as_py(), y.as_py()
                both = np.sort(np.concatenate([_unpack(x), _unpack(y)]))
                same = int((both[1:] == both[:-1]).sum())
                near.append(100 * same >= (percent - NEAR) * (len(both) - same))
                linked.append(100 * same >= percent * (len(both) - same))
            yield batch.select([0, 1]).append_column("linked", pa.array(linked, pa.bool_())).filter(pa.array(near, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
    return with_a.join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(
        compare, "a long, b long, linked boolean")


def group_links(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (its group's smallest node) of every end of a link (``a``, ``b``).

    Links with different values in other columns form separate groups; these columns are returned too.
    Each node first joins its smallest neighbour.  That leaves few links of a large group, however
    many its members have among each other, and only those are followed further.
    """
    by = [c for c in links.columns if c not in ("a", "b")]
    ends = F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")]))
    near = links.select(*by, ends).groupBy(*by, "node").agg(F.least("node", F.min("other")).alias("near")).checkpoint()
    for end in ("a", "b"):
        links = links.join(near.select(*by, F.col("node").alias(end), F.col("near").alias(f"near_{end}")), [*by, end])
    labels = _spread_labels(links.filter("near_a != near_b").select(
        *by, F.greatest("near_a", "near_b").alias("a"), F.least("near_a", "near_b").alias("b")))
    return near.join(labels.withColumnRenamed("node", "near"), [*by, "near"], "left").select(*by, "node", F.coalesce("label", "near").alias("label"))


def _spread_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (its group's smallest node) of every node but that smallest one, from links of ``a`` to a smaller ``b``.

    In each round a node keeps the link to its smallest neighbour and ties the other neighbours to that one.
    Then each link skips to what its lower end is linked to, so a chain of ``k`` links takes about ``log k`` rounds.
    """
    by = [c for c in links.columns if c not in ("a", "b")]
    while True:
        lower = links.groupBy(*by, "a").agg(F.collect_set("b").alias("_all")).withColumn("_least", F.array_min("_all"))
        tied = lower.select(*by, "a", "_least", F.explode("_all").alias("_other")).select(
            *by, F.when(F.col("_other") == F.col("_least"), F.col("a")).otherwise(F.col("_other")).alias("a"),
            F.col("_least").alias("b"), (F.col("_other") != F.col("_least")).alias("_tied"))
        skip = lower.select(*by, F.col("a").alias("b"), F.col("_least").alias("_next"))
        step = tied.join(skip, [*by, "b"], "left").select(
            *by, "a", F.coalesce("_next", "b").alias("b"), (F.col("_tied") | F.col("_next").isNotNull()).alias("_moved")).checkpoint()
        links = step.drop("_moved")
        if step.filter("_moved").isEmpty():
            return links.withColumnsRenamed({"a": "node", "b": "label"})


def _places(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Each node's ``group`` by links and its region (``label``), which also joins groups that are nearly similar.

    Besides, how many ``members`` the region has, and whether they are of several groups (``mixed``).
    """
    # Groups and regions are settled in the same rounds.
    kinds = F.when(F.col("linked"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    joined = group_links(found.select("a", "b", F.explode(kinds).alias("region"))).groupBy("node").agg(
        F.min(F.when(~F.col("region"), F.col("label"))).alias("_group"), F.min(F.when(F.col("region"), F.col("label"))).alias("_label"))
    places = nodes.select("node").join(joined, "node", "left").select(
        "node", F.coalesce("_group", "node").alias("group"), F.coalesce("_label", "node").alias("label"))
    regions = places.groupBy("label").agg(F.count("*").alias("members"), (F.min("group") != F.max("group")).alias("mixed"))
    return places.join(regions, "label")


def _signatures(sets: DataFrame, rounds: int) -> DataFrame:
    """``node``, ``bits`` (four numbers, a bit for the least hash in each of 256 cells) and ``keys`` (``BANDS`` for each round).

    A key names the least hashes in some of 64 cells: 12 in the first round, 16 more in each later one, since
    those who are still apart then have many neighbours that are almost similar enough.
    """
    rng = np.random.default_rng(7)
    cells = rng.integers(0, 64, (rounds * BANDS, 12 + 16 * (rounds - 1)))
    factors = rng.integers(1, 1 << 62, cells.shape).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    factors[np.arange(cells.shape[1]) >= 12 + 16 * (np.arange(len(cells)) // BANDS)[:, None]] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, keys = [], []
            for grams in batch.column(1).to_pylist():
                hashes = np.sort(tb.mix(_unpack(grams)))
                least = np.full(256, ~np.uint64(0))
                cell, at = np.unique(hashes >> np.uint64(56), return_index=True)
                least[cell] = hashes[at]
                bits.append(np.packbits((least & np.uint64(1)).astype(bool)).view(np.int64))
                keys.append(tb.mix((least.reshape(64, 4).min(axis=1)[cells] * factors).sum(axis=1, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["node", "bits", "keys"])

    return sets.select("node", "grams").mapInArrow(run, "node long, bits array<long>, keys array<long>")


def _likely_pairs(signatures: DataFrame, groups: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different groups (if there are any yet) that agree in a band and look similar enough: at most one a node and band.

    All who agree in a band meet the smallest of them.  A large group has the same few smallest nodes in
    most bands, so its members are compared with those few, not with another one for each band.
    """
    rows = signatures.select("node", F.explode(F.slice("keys", turn * BANDS + 1, BANDS)).alias("key"))
    hubs = rows.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    pairs = rows.join(hubs, "key").filter("node != hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    known = signatures.withColumn("group", F.col("node")) if groups is None else signatures.join(groups, "node")
    for end in ("a", "b"):
        pairs = pairs.join(known.select(F.col("node").alias(end), F.col("bits").alias(f"bits_{end}"), F.col("group").alias(f"group_{end}")), end)
    differ = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(4)), F.lit(0))
    # Half of the cells with different hashes have different bits; a few more are let through.
    return pairs.filter((F.col("group_a") != F.col("group_b")) & (differ <= (100 - percent) * 256 // 200 + 4)).select("a", "b")


def _open_ends(shared: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """``node``, and ``label`` and ``members`` of every region, other than the node's own, that may have a set similar to the node's.

    A set that is similar to one in a region shares as many prefix n-grams with the region as a whole
    as it does with that one.  So each n-gram brings nodes together with regions, not with every
    member; of two regions, the smaller one's nodes look at the larger one.
    """
    now = shared.join(places.select("node", "label", "members"), "node")
    groups = now.groupBy("gram", "label", "members").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.min("share").alias("least"))
    mixed = now.groupBy("gram").agg((F.min("label") != F.max("label")).alias("_mixed")).filter("_mixed").select("gram")
    groups = groups.join(mixed, "gram").select("gram", *[F.col(c).alias(f"{c}_b") for c in ("label", "members", "low", "high", "least")])
    may = F.expr(f"struct(members, label) < struct(members_b, label_b) and 100 * size >= {percent} * low_b and 100 * high_b >= {percent} * size")
    return now.join(groups, "gram").filter(may).groupBy("node", F.col("label_b").alias("label"), F.col("members_b").alias("members")).agg(
        F.count("*").alias("_n"), F.min(F.least("share", "least_b")).alias("_share")).filter("_n >= _share").select("node", "label", "members")


def _linked_to_regions(ends: DataFrame, places: DataFrame, sets: DataFrame, percent: int, block: int = 512) -> DataFrame:
    """Links (``a``, ``b``) from the group of each ``node`` to the other groups in the region ``label`` that have a set similar to the node's.

    Members and visitors of a group meet in blocks: each set is sent once for each block of the
    other side, not once for each pair.
    """
    def parts(n: Column) -> Column:
        return F.ceil(n / block).cast("int")

    visited = ends.groupBy("label").agg(parts(F.max("members")).alias("rows"), parts(F.count("*")).alias("columns"))

    def placed(nodes: DataFrame, own: str, other: str, member: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own[:-1])
        return nodes.join(visited, "label").select("node", "label", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]), F.lit(member).alias("member"))

    def meet(both: pa.Table) -> pa.Table:
        members, visitors = (both.filter(pa.array(x)) for x in (lambda m: (m, ~m))(both["member"].to_numpy()))
        own = [_unpack(g) for g in members["grams"].to_pylist()]
        links: tuple[list[int], list[int]] = ([], [])
        group = members["group"].to_numpy()
        if own and len(visitors):
            size = np.array([len(g) for g in own])
            grams, owner = np.concatenate(own), np.repeat(np.arange(len(own)), size)
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order], owner[order]
            for own_group, packed in zip(*(visitors[c].to_pylist() for c in ("group", "grams")), strict=True):
                wanted = _unpack(packed)
                first, end = np.searchsorted(grams, wanted), np.searchsorted(grams, wanted, "right")
                times = end - first
                at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                same = np.bincount(owner[at], minlength=len(own))
                for other in np.unique(group[(100 * same >= percent * (size + len(wanted) - same)) & (group != own_group)]):
                    links[0].append(own_group)
                    links[1].append(other)
        return pa.table({"a": pa.array(links[0], pa.int64()), "b": pa.array(links[1], pa.int64())})

    everyone = placed(places, "rows", "columns", True).unionByName(placed(ends, "columns", "rows", False))
    return everyone.join(sets, "node").join(places.select("node", "group"), "node").groupBy("label", "row", "column").applyInArrow(meet, "a long, b long")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text", rounds: int = 1) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every document.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` for their sets of
    n-grams of ``words`` words.  Null and empty texts have no n-grams and no links.  Ids are
    integers, not null; rows that share an id count as copies of one document each.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    facts = _facts(texts, words).checkpoint()
    sketch = _sketch(facts)
    facts = facts.filter("chunk is null").select("doc_id", "size", "node")
    buckets = int(max(64, sketch.sum() >> 24))
    # The smallest set that may be similar to one of this size requires so many shared n-grams.
    required = F.expr(f"least({LEAST}, ceil({percent} * ceil({percent} * size / 100) / 100))")
    shared = _shared_prefixes(texts, sketch, words, percent, buckets).withColumn(
        "_n", F.count("*").over(Window.partitionBy("node"))).filter(F.col("_n") >= required).drop("_n").checkpoint()
    wanted = facts.join(shared.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    sets = _sets(texts, wanted, words).checkpoint()

    signatures = _signatures(sets, rounds).checkpoint()
    # Inside a region, all sets of different groups are compared in blocks; the prefixes only have to
    # bring together what lies in different regions.
    places, found = None, None
    for turn in range(rounds):
        groups = None if places is None else places.select("node", "group")
        more = _linked(_likely_pairs(signatures, groups, turn, percent).checkpoint(), sets, percent).checkpoint()
        found = more if found is None else found.union(more)
        places = _places(wanted, found).checkpoint()
    ends = _open_ends(shared, places, percent).union(places.filter("mixed").select("node", "label", "members")).checkpoint()
    merged = group_links(_linked_to_regions(ends, places, sets, percent).checkpoint()).withColumnRenamed("node", "group")

    first = facts.filter("size > 0").groupBy("node").agg(F.min("doc_id").alias("_first")).join(places.select("node", "group"), "node", "left").join(
        merged, "group", "left").select("node", "_first", F.coalesce("label", "group", "node").alias("label")).checkpoint()
    least = first.groupBy("label").agg(F.min("_first").alias("component_id"))
    ids = first.join(least, "label").select("node", "component_id")
    return facts.withColumn("node", F.when(F.col("size") > 0, F.col("node"))).join(ids, "node", "left").select(
        F.col("doc_id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
