"""Exact set-similarity join of texts on word shingles, by partitioning the universe of shingles.

Two sets with Jaccard similarity t differ in at most H = (1-t)/(1+t) * (|x|+|y|) shingles. The hash
range is cut into more segments than that, so some segment holds the same shingles in both. Each
set therefore indexes the contents of H+1 of its segments: those that cost least to look up, which
are the ones not made of shingles that many texts share. All sets rank segments alike, so two linked
sets always have an indexed content in common. Where too few segments hold anything for that to be
certain, a set indexes all of them and also each content with one shingle taken out.

Sets that meet in the index are compared exactly. Sets already known to be connected are not
compared again, so a group of thousands of near copies costs about one comparison a member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.llm.components import components
from pipwise.llm.shingles import mixed, shingle_sets
from pipwise.llm.storage import few, stored

#: Shingles are counted in so many equal parts of the hash range, and common if found in this share of all texts. They only steer costs.
CELL_BITS = 20
COMMON_SHARE = 0.002
#: Sets compared with each other in one go: by sketch, and in full.
SKETCH_BLOCK, BLOCK = 4000, 1500
SKETCH_BITS, FINE_BITS = 1024, 16384


def fingerprint(s: np.ndarray) -> int:
    """A 64-bit value equal for equal sets; 0 for the empty one."""
    return int(mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0


def _most_apart(x: int, y: int, percent: int) -> int:
    return (100 - percent) * (x + y) // (100 + percent)


def signatures(s: np.ndarray, common: np.ndarray, percent: int = 75, load: int = 2) -> np.ndarray:
    """Index entries of one set (sorted hashes): see the module's text.

    ``common`` tells for each part of the hash range whether its shingles are common; empty if none are.
    ``load``: most shingles per segment on average.
    """
    out = []
    n = len(s)
    band = 3
    while 4 ** (band + 1) <= n:
        band += 1
    largest = 100 * n // percent
    for b in (band, band + 1) if largest >= 4 ** (band + 1) else (band,):
        apart = _most_apart(n, largest if b > band else min(largest, 4 ** (band + 1) - 1), percent)
        # Short texts: every shingle is a segment of its own.
        segment = s >> np.uint64(64 - (2 * (b + 1) - load // 2)) if b > 3 else s
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        value = mixed(s)
        held = np.add.reduceat(value, first)
        salt = segment * np.uint64(0xD6E8FEB86659FD93) + np.uint64(b)
        entry = mixed(held + salt[first])
        if len(entry) > apart:
            costly = np.minimum.reduceat(common[_cell(s)], first) if len(common) else np.zeros(len(entry), bool)
            rank = (entry >> np.uint64(1)) | (costly.astype(np.uint64) << np.uint64(63))
            out.append(entry[np.argpartition(rank, apart)[: apart + 1]] if len(entry) > apart + 1 else entry)
        else:
            size = np.diff(np.append(first, n))
            rest = np.repeat(held, size) - value
            out += [entry, mixed(rest + salt)[np.repeat(size, size) > 1]]
    return np.concatenate(out)


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def sketch(s: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """For each of ``bits`` parts of the hash range, whether the set has an odd number of shingles there.

    Two sketches differ in no more bits than the sets differ in shingles.
    """
    odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _may_link(i: int, sketches: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    apart = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1, dtype=np.int64)
    return apart * (100 + percent) <= (100 - percent) * (size + size[i])


def coarse_sketch(s: np.ndarray) -> bytes:
    """A sketch with more bits for larger sets, in which as many differences would drown."""
    return sketch(s, SKETCH_BITS if len(s) < 1000 else 4 * SKETCH_BITS if len(s) < 4000 else FINE_BITS)


def partner_groups(sketches: list[bytes], size: np.ndarray, root: np.ndarray, percent: int = 75, connect: bool = False) -> np.ndarray:
    """For each set that may be linked with one of another ``root``, as far as sketches tell, a row of its group; else -1.

    With ``connect``, all that may be linked, directly or over others, is in one group.
    """
    width = np.array([len(s) for s in sketches])
    group = np.full(len(width), -1)
    for w in np.unique(width):
        # Wider sketches are folded to this width: the parity of a part is that of its pieces together.
        use = np.flatnonzero(width >= w)
        rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, w // 8), axis=0) for i in use])
        wider = np.flatnonzero(width[use] > w)
        for i in np.flatnonzero(width[use] == w):
            if connect or group[use[i]] < 0:
                near = use[_may_link(i, rows, size[use], percent) & (root[use] != root[use[i]])]
            else:
                # Sets of this width look for partners themselves, wider ones do not look at narrower ones.
                wider = wider[group[use[wider]] < 0]
                fit = np.append(i, wider[percent * size[use[wider]] <= 100 * size[use[i]]])
                near = use[fit[_may_link(0, rows[fit], size[use[fit]], percent) & (root[use[fit]] != root[use[i]])]] if len(fit) > 1 else fit[:0]
            if len(near):
                near = np.append(near, use[i])
                before = np.setdiff1d(group[near], [-1])
                group[near] = near.min()
                group[np.isin(group, before)] = near.min()
    return group


def link_sets(sets: list[np.ndarray], root: np.ndarray | None = None, percent: int = 75) -> list[tuple[int, int]]:
    """Links that connect whatever the links between these sets connect; sets of one ``root`` are connected already."""
    size = np.array([len(s) for s in sets])
    coarse, fine = (np.frombuffer(b"".join(sketch(s, bits) for s in sets), np.uint64).reshape(len(sets), -1) for bits in (SKETCH_BITS, FINE_BITS))
    group = np.arange(len(sets)) if root is None else np.unique(root, return_inverse=True)[1]
    out = []
    for i in range(len(sets) - 1):
        near = i + 1 + np.flatnonzero(_may_link(0, coarse[i:], size[i:], percent)[1:] & (group[i + 1 :] != group[i]))
        for j in near[_may_link(0, fine[[i, *near]], size[[i, *near]], percent)[1:]]:
            if group[i] != group[j] and _linked(sets[i], sets[j], percent):
                out.append((i, int(j)))
                group[group == group[j]] = group[i]
    return out


def _cell(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def common_shingles(docs: DataFrame, share: float = COMMON_SHARE, line: int = 1024) -> np.ndarray:
    """For each part of the hash range, whether a shingle found in more than ``share`` of all texts lies there.

    Every text is counted, copies as well. Tasks add up their counts and give them
    in lines of ``line`` parts, so what is moved depends on the number of tasks, not of shingles.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in (b[a : a + 2000] for b in batches for a in range(0, len(b), 2000)):
            found = shingle_sets(list(batch["text"]))
            total += np.bincount(_cell(np.concatenate([*found, np.zeros(0, np.uint64)])), minlength=len(total))
        lines = total.reshape(-1, line)
        used = np.flatnonzero(lines.any(axis=1))
        yield pd.DataFrame({"line": used, "counts": [lines[i].tobytes() for i in used]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(b"".join(rows["counts"]), np.int64).reshape(-1, line).sum(axis=0)
        return pd.DataFrame({"line": rows["line"][:1], "counts": [total.tobytes()]})

    schema = "line int, counts binary"
    counts = np.zeros((1 << CELL_BITS) // line * line, np.int64).reshape(-1, line)
    for row in docs.select("text").mapInPandas(count, schema).groupBy("line").applyInPandas(add, schema).collect():
        counts[row.line] = np.frombuffer(row.counts, np.int64)
    # Rare shingles fill all parts alike; what is common stands out above them.
    return counts.reshape(-1) > counts.mean() + max(3, share * docs.count())


def _index(docs: DataFrame, common: np.ndarray, percent: int, buckets: int) -> DataFrame:
    """``bucket, entries, owners, sets``: per batch of texts and bucket, 32-bit entries and who owns them."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in (list(b["text"][a : a + 2000]) for b in batches for a in range(0, len(b), 2000)):
            sets = {fingerprint(s): s for s in shingle_sets(texts) if len(s)}
            if not sets:
                continue
            found = [signatures(s, shared.value, percent) for s in sets.values()]
            owner = np.repeat(np.arange(len(found), dtype=np.uint32), [len(f) for f in found])
            entry = np.concatenate(found)
            bucket = (entry >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            names = np.array(list(sets), np.int64)
            rows = []
            for b in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[b] : cuts[b + 1]]
                own, place = np.unique(owner[part], return_inverse=True)
                rows.append((int(b), entry[part].astype(np.uint32).tobytes(), place.astype(np.uint16 if len(own) < 65536 else np.uint32).tobytes(),
                             names[own].tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "entries", "owners", "sets"])

    return docs.select("text").mapInPandas(entries, "bucket int, entries binary, owners binary, sets binary")


def _meetings(index: DataFrame, buckets: int) -> DataFrame:
    """``meeting, node``: the sets that share an index entry, once for each different company, in however many buckets it meets."""
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                entry, names = np.frombuffer(row.entries, np.uint32), np.frombuffer(row.sets, np.int64)
                owner = np.frombuffer(row.owners, np.uint16 if len(names) < 65536 else np.uint32)
                held.setdefault(row.bucket, []).append((entry, names[owner]))
        while held:
            parts = held.popitem()[1]
            entry, node = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            order = np.argsort(entry, kind="stable")
            entry, node = entry[order], node[order]
            same = entry[1:] == entry[:-1]
            shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            entry, node = entry[shared], node[shared]
            order = np.lexsort((node, entry))
            entry, node = entry[order], node[order]
            if not len(entry):
                continue
            new = np.concatenate([[True], (entry[1:] != entry[:-1]) | (node[1:] != node[:-1])])
            entry, node = entry[new], node[new]
            first = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
            size = np.diff(np.append(first, len(entry)))
            company = np.add.reduceat(mixed(node.view(np.uint64)), first)
            _, once = np.unique(company, return_index=True)
            use = np.zeros(len(first), bool)
            use[once] = True
            use &= size > 1
            rows = np.repeat(use, size)
            yield pd.DataFrame({"meeting": np.repeat(company.view(np.int64), size)[rows], "node": node[rows]})

    return index.repartition(buckets, "bucket").mapInPandas(meet, "meeting long, node long").distinct()


def _by_block(rows: DataFrame, work: Callable[[pd.DataFrame, list[tuple[int, int]]], pd.DataFrame], schema: str) -> DataFrame:
    """``work(rows, cuts)`` over whole blocks: ``cuts`` are the first and last row of each value of ``block``."""
    def flush(part: pd.DataFrame) -> pd.DataFrame:
        cuts = np.flatnonzero(np.append(True, np.diff(part["block"].to_numpy()) != 0))
        return work(part, list(zip(cuts, np.append(cuts[1:], len(part)))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = int(np.flatnonzero(batch["block"].to_numpy() == batch["block"].iloc[-1])[0])
            if last or (rest and rest[0]["block"].iloc[0] != batch["block"].iloc[0]):
                yield flush(pd.concat([*rest, batch.iloc[:last]], ignore_index=True))
                rest = []
            rest.append(batch.iloc[last:])
        if rest:
            yield flush(pd.concat(rest, ignore_index=True))

    # A set number of tasks: few bytes can be much work here.
    tasks = max(8, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, "block").sortWithinPartitions("block").mapInPandas(run, schema)


def _blocks(members: DataFrame, size: int) -> DataFrame:
    """``members`` with a ``block`` of at most about ``size`` rows: every two rows of a ``meeting`` share one."""
    counts = members.groupBy("meeting").agg(F.count("*").alias("n")).filter("n > 1").select(
        "meeting", F.when(F.col("n") <= size, 1).otherwise(F.ceil(F.col("n") * 2 / size)).cast("int").alias("n"))
    part = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    rows = members.join(counts, "meeting").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    # A meeting that fits into one block gives it its own number, which packs well beside it.
    block = F.when(F.col("n") == 1, F.col("meeting")).otherwise(F.xxhash64("meeting", F.least("part", "other"), F.greatest("part", "other")))
    return rows.withColumn("block", block).drop("part", "other", "n")


def _partners(members: DataFrame, sketches: DataFrame, percent: int, connect: bool = False) -> DataFrame:
    """The rows of ``members`` (``meeting, node, root``) that may be linked with one of another root in their meeting.

    ``first`` is a node of the group that ``partner_groups`` puts them in.
    """
    def work(rows: pd.DataFrame, cuts: list[tuple[int, int]]) -> pd.DataFrame:
        size, root, node = rows["n_shingles"].to_numpy(), rows["root"].to_numpy(), rows["node"].to_numpy()
        found = [(a, partner_groups(list(rows["sketch"][a:b]), size[a:b], root[a:b], percent, connect)) for a, b in cuts]
        group = np.concatenate([np.where(g < 0, -1, g + a) for a, g in found])
        return rows.loc[group >= 0, ["meeting", "node", "root"]].assign(first=node[group[group >= 0]])

    rows = _blocks(members, SKETCH_BLOCK).join(sketches, "node")
    return _by_block(rows, work, "meeting long, node long, root long, first long")


def _fine_sketches(texts: DataFrame) -> DataFrame:
    """``node, n_shingles, sketch`` with sketches of ``FINE_BITS`` from ``node, text``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(list(batch["text"]))
            yield pd.DataFrame({"node": batch["node"], "n_shingles": [len(s) for s in sets], "sketch": [sketch(s, FINE_BITS) for s in sets]})

    return texts.mapInPandas(run, "node long, n_shingles long, sketch binary")


def _compare(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` within each ``block`` of ``members`` (``block, node, root``), enough to connect what is linked there."""
    def work(rows: pd.DataFrame, cuts: list[tuple[int, int]]) -> pd.DataFrame:
        sets, node, root = shingle_sets(list(rows["text"])), rows["node"].to_numpy(), rows["root"].to_numpy()
        found = [(node[a + i], node[a + j]) for a, b in cuts for i, j in link_sets(sets[a:b], root[a:b], percent)]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return _by_block(members.select("block", "node", "root").join(texts, "node"), work, "a long, b long")


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_hash`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, where two texts are linked
    if the Jaccard similarity of their 5-word shingles is at least ``percent``/100. Null texts and
    texts without words have 0 shingles and are linked with nothing. Repeated rows come back
    repeated; a null id stays null, and a component of null ids only has a null id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[a : a + 2000] for b in batches for a in range(0, len(b), 2000)):
            sets = shingle_sets(list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hash": batch["hash"], "n_shingles": [len(s) for s in sets],
                                "node": [fingerprint(s) for s in sets], "sketch": [coarse_sketch(s) for s in sets]})

    keyed = docs.withColumn("hash", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    nodes = stored(keyed.mapInPandas(measure, f"doc_id {kind}, hash long, n_shingles long, node long, sketch binary"), "shingle-counts")
    index = _index(docs, common_shingles(docs), percent, buckets)
    meetings = stored(_meetings(index, buckets), "meetings")

    # Most that share an index entry are not alike: their sketches show it, before any text is moved.
    sketches = nodes.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    partners = stored(_partners(meetings.withColumn("root", F.col("node")), sketches, percent).drop("first").distinct(), "partners")
    chosen = nodes.join(partners.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "hash")).alias("k"))
    chosen = few(stored(chosen.select("node", F.col("k.doc_id").alias("_id"), F.col("k.hash").alias("_hash")), "chosen"))
    texts = stored(keyed.join(chosen, keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed["hash"] == F.col("_hash")))
                   .select("node", "text"), "texts")
    # Only rows that repeat an id with its text bring a text twice; without them no text is moved for it.
    if texts.count() > chosen.count():
        texts = stored(texts.dropDuplicates(["node"]), "texts")

    # Each set against the least one that it ever meets, in blocks that all hold that one.
    hubs = partners.groupBy("meeting").agg(F.min("node").alias("hub"))
    stars = partners.join(hubs, "meeting").groupBy("node").agg(F.min("hub").alias("hub")).filter("node != hub")
    parts = stars.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    stars = stored(stars.join(parts, "hub").select(
        "node", "hub", F.xxhash64("hub", F.pmod(F.xxhash64("node"), F.col("n"))).alias("block")), "stars")
    members = stars.select("block", "node").union(stars.select("block", F.col("hub").alias("node")).distinct())
    links = stored(_compare(members.withColumn("root", F.col("node")), texts, percent), "links")
    roots = stored(components(links), "roots")

    # What met and is not connected yet is compared in full.
    labelled = partners.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    unlike = labelled.groupBy("meeting").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x != y").select("meeting")
    sketches = nodes.join(chosen.select("node"), "node", "left_semi").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    rest = stored(_partners(labelled.join(unlike, "meeting", "left_semi"), sketches, percent, connect=True), "partners")
    # Sketches of more bits leave few of those, still without moving a text.
    fine = stored(_fine_sketches(texts.join(rest.select("node").distinct(), "node", "left_semi")), "fine-sketches")
    groups = rest.select(F.xxhash64("meeting", "first").alias("meeting"), "node", "root")
    rest = stored(_partners(groups, fine, percent, connect=True).drop("meeting").distinct(), "partners")
    # The same sets meet many times: one gathering of all that may be connected compares each pair once.
    gathered = components(rest, "node", "first").withColumnRenamed("root", "meeting")
    rest = stored(gathered.join(rest.select("node", "root").distinct(), "node"), "gathered")
    more = stored(_compare(_blocks(rest, BLOCK), texts, percent), "links")
    roots = stored(components(links.union(more)), "roots")

    named = nodes.join(roots, "node", "left").select("doc_id", "hash", "n_shingles", "node", F.coalesce("root", "node").alias("root"))
    named = stored(named, "named")
    least = stored(named.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")), "least")
    return named.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.col("hash").alias("text_hash"))
