"""Near-duplicate documents by consistent weighted sampling of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.llm.columns import apart
from liftlake.llm.components import components
from liftlake.llm.textarrays import chunks, mix, shingles
from liftlake.plans.workspace import pin

WORDS = 5
#: Bands of samples that must all agree: two texts with similarity 0.8 share a band with probability 0.99.
BANDS, ROWS = 9, 4
SAMPLES = BANDS * ROWS
#: Document frequencies are counted in a table of fixed size, whatever the number of shingles.
BUCKET_BITS = 20
PARTS = 16
#: Texts of one band bucket compared with each other at a time.
BLOCK = 256
#: Most texts of a block that meets another, and about the most bytes of their features.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 1 << 22
#: Shingles in a matrix when texts are compared exactly.
COLUMNS = 2048

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_UNIFORM = (np.arange(1 << 16) + 0.5) / (1 << 16)


def _gamma_table() -> np.ndarray:
    """65,536 quantiles of the Gamma(2, 1) distribution, whose tail is (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 1 << 20)
    return np.interp(_UNIFORM, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_table().astype(np.float32)
_LOG_GAMMA = np.log(_gamma_table()).astype(np.float32)


def bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def weighted_shingles(chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text with their number: values, texts, counts, ordered by text."""
    values, texts = shingles(chunk.word_hashes(), chunk.word_offsets, WORDS)
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])][: len(values)])
    return values[first], texts[first], np.diff(np.r_[first, len(values)])


def document_frequencies(documents: DataFrame) -> np.ndarray:
    """How many texts have a shingle in each of the 2**20 buckets, over all documents; the last entry is the number of texts.

    A shingle's own frequency is at most its bucket's.  Very common shingles stand out from the
    even level of the rest, which is what the weights need.  Tasks send tables of fixed size, which are
    added up part by part as they stream in.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(1 << BUCKET_BITS, np.int64), 0
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                values, _, _ = weighted_shingles(chunk)
                seen += np.bincount(bucket(values), minlength=len(seen))
                texts += int((chunk.counts > 0).sum())
        if texts:
            parts = [x.tobytes() for x in np.split(seen, PARTS)]
            salt = int(seen[:1024].sum() % 64)
            yield pa.RecordBatch.from_pydict({"part": list(range(PARTS)), "salt": [salt] * PARTS, "seen": parts, "texts": [texts] * PARTS})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        texts: dict[int, int] = {}
        for batch in batches:
            for part, seen, n in zip(batch["part"].to_pylist(), batch["seen"], batch["texts"].to_pylist()):
                held = np.frombuffer(seen.as_buffer(), np.int64)
                total[part] = total[part] + held if part in total else held.copy()
                texts[part] = texts.get(part, 0) + n
        if total:
            yield pa.RecordBatch.from_pydict(
                {"part": list(total), "salt": [0] * len(total), "seen": [x.tobytes() for x in total.values()], "texts": list(texts.values())}
            )

    schema = "part long, salt long, seen binary, texts long"
    parts = documents.select("text").mapInArrow(count, schema)
    parts = parts.repartition("part", "salt").mapInArrow(add, schema).repartition("part").mapInArrow(add, schema)
    rows = sorted(parts.collect(), key=lambda r: r["part"])
    if not rows:
        return np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    return np.concatenate([np.frombuffer(r["seen"], np.int64) for r in rows] + [[rows[0]["texts"]]])


def shingle_weights(frequencies: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each bucket, scaled to lie between 0.8 and 1.

    Shingles in up to 1% of all texts weigh 1; the weight falls with the logarithm of the share to 0.8 for a
    shingle in all texts.  The scale is narrow because copies raise the frequency of what they share: with plain
    idf, the members of a very large group would weigh down their own likeness and fall apart.
    """
    share = np.maximum(1, frequencies[:-1]) / max(1, frequencies[-1])
    return (1 - 0.2 * np.clip(np.log(100 * share) / np.log(100), 0, 1)).astype(np.float32)


def sample(values: np.ndarray, weights: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Improved consistent weighted sampling: SAMPLES 32-bit samples of each weighted set.

    A set is a slice of ``values`` from one head to the next.  Two sets draw the same sample with the probability of their
    weighted Jaccard similarity.  The draws of a value come from its hash, through tables of quantiles.
    """
    logs, found = np.log(weights), np.empty((len(heads), SAMPLES), np.uint32)
    for k in range(SAMPLES):
        bits = values * _SEEDS[k]
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xD6E8FEB86659FD93)
        r = _GAMMA[bits >> np.uint64(48)]
        c = _LOG_GAMMA[(bits >> np.uint64(32)) & np.uint64(0xFFFF)]
        low = bits.astype(np.uint32)
        beta = low.astype(np.float32) * np.float32(2**-32)
        t = np.floor(logs / r + beta)
        order = c - r * (t - beta) - r
        # As unsigned integers these bits sort like the floats; the sample's name rides in the lower half.
        key = order.view(np.int32)
        key = (key ^ ((key >> 31) | np.int32(-(2**31)))).view(np.uint32).astype(np.uint64) << np.uint64(32)
        key |= low ^ (t.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1))
        found[:, k] = np.minimum.reduceat(key, heads).astype(np.uint32)
    return found


def sketch_texts(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Sketch and band keys of every document's text: the columns given, with bands and sketch (null without words)."""

    @F.arrow_udf("struct<bands: array<bigint>, sketch: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        bands, sketches = [None] * len(texts), [None] * len(texts)
        for chunk in chunks(texts):
            values, owners, counts = weighted_shingles(chunk)
            if not len(values):
                continue
            heads = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            drawn = sample(values, weights[bucket(values)] * counts.astype(np.float32), heads)
            keys = np.zeros((len(heads), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + drawn[:, row::ROWS])
            for i, text in enumerate((owners[heads] + chunk.first).tolist()):
                bands[text] = keys[i].view(np.int64)
                sketches[text] = drawn[i].astype(np.uint16).tobytes()
        return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["bands", "sketch"])

    return documents.withColumn("_drawn", sketch("text")).drop("text").select("*", "_drawn.*").drop("_drawn")


class Bucket:
    """The texts of one band bucket, met one block after the other."""

    def __init__(self):
        self.nodes, self.sketches = np.zeros(0, np.int64), np.zeros((0, SAMPLES), np.uint16)

    def link(self, nodes: np.ndarray, sketches: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pair each new text with the one before it that it resembles most.

        Texts that resemble none before them are kept to meet later blocks, so a bucket costs as many
        comparisons as it has texts times the different groups in it.
        """
        before = np.concatenate([self.sketches, sketches])
        known, n = len(self.nodes), len(nodes)
        same = np.zeros((n, known + n), np.int16)
        for k in range(SAMPLES):
            same += sketches[:, k, None] == before[None, :, k]
        same[:, known:][np.triu_indices(n)] = -1
        best = np.argmax(same, 1)
        alike = same[np.arange(n), best] >= least * SAMPLES
        others = np.concatenate([self.nodes, nodes])
        self.nodes, self.sketches = np.concatenate([self.nodes, nodes[~alike]]), np.concatenate([self.sketches, sketches[~alike]])
        return nodes[alike], others[best[alike]]


def candidate_links(sketches: DataFrame, least: float) -> DataFrame:
    """Pairs of texts that share a band and resemble each other by their sketches: a, b.

    Each text has one link to a text before it, which is enough where that link holds; ``links_between_groups``
    finds what is missing where it doesn't.
    Rows are sorted by band key over the whole cluster.  A bucket too large for a task continues in
    the next ones; what each task keeps of buckets that touch its borders then meets in a second pass.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, first = None, Bucket(), True

        def border() -> pa.RecordBatch:
            size = len(held.nodes)
            return pa.RecordBatch.from_pydict(
                {"a": held.nodes, "b": np.full(size, key), "sketch": pa.array([x.tobytes() for x in held.sketches], pa.binary())}
            )

        for batch in batches:
            keys, nodes = (np.asarray(batch[c]) for c in ("band", "node"))
            drawn = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint16).reshape(-1, SAMPLES)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            many = (ends - starts > 1) | (starts == 0) | (ends == len(keys))
            pairs = []
            for start, end in zip(starts[many].tolist(), ends[many].tolist()):
                if keys[start] != key:
                    if key is not None and first:
                        yield border()
                    first, key, held = key is None, keys[start], Bucket()
                for at in range(start, end, BLOCK):
                    pairs.append(held.link(nodes[at : min(at + BLOCK, end)], drawn[at : min(at + BLOCK, end)], least))
            a, b = (np.concatenate(x) for x in zip(*pairs))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "sketch": pa.nulls(len(a), pa.binary())})
        if key is not None:
            yield border()

    schema = "a long, b long, sketch binary"
    rows = sketches.select("node", "sketch", F.explode("bands").alias("band"))
    order = F.xxhash64("node", "band")
    dealt = rows.repartitionByRange("band", order).sortWithinPartitions("band", order).select("band", "node", "sketch")
    met = pin(dealt.mapInArrow(link, schema), "candidate-links")
    borders = met.filter("sketch IS NOT NULL").select(F.col("b").alias("band"), F.col("a").alias("node"), "sketch")
    again = borders.repartition("band").sortWithinPartitions("band", "node").mapInArrow(link, schema)
    links = met.filter("sketch IS NULL").select("a", "b").unionByName(again.filter("sketch IS NULL").select("a", "b"))
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct()


def mostly_linked(texts: DataFrame, linked: DataFrame) -> DataFrame:
    """Drop most texts whose node isn't in ``linked``, without moving any text.

    A bitmap of 2**24 bits, 2 MB whatever the number of nodes, is broadcast.  It lets some other texts through, so an exact
    join must follow.
    """
    slot = F.pmod(F.xxhash64("node"), F.lit(1 << 24))
    bits = linked.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit"))
    bitmap = F.broadcast(bits.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    placed = texts.withColumn("_bucket", F.bitmap_bucket_number(slot)).withColumn("_bit", F.bitmap_bit_position(slot))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    is_set = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return placed.join(bitmap, "_bucket").filter(is_set).select(*texts.columns)


def text_features(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Node and features of the texts that ``nodes`` names: the upper halves of all shingle values in order, repeated as often as they occur."""

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        found: list[bytes] = []
        for chunk in chunks(column):
            values, owners = shingles(chunk.word_hashes(), chunk.word_offsets, WORDS)
            ends = np.searchsorted(owners, np.arange(chunk.texts + 1))
            upper = (values >> np.uint64(32)).astype(np.uint32)
            found += [np.sort(upper[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(found, pa.binary())

    near = mostly_linked(texts, nodes)
    # An inner join, as Spark would move a semi join ahead of the bitmap.
    held = near.join(nodes, "node").dropDuplicates(["node"]).select("node", features("text").alias("features"))
    return pin(held, "features")


def verified_links(texts: DataFrame, links: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The links (a, b) whose texts have at least the given weighted Jaccard similarity."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        def one(a: bytes, b: bytes) -> bool:
            (x, m), (y, n) = (np.unique(np.frombuffer(s, np.uint32), return_counts=True) for s in (a, b))
            _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            weigh = lambda values, counts: float((weights[values >> np.uint32(32 - BUCKET_BITS)] * counts).sum())
            shared = weigh(x[i], np.minimum(m[i], n[j]))
            return shared >= similarity * (weigh(x, m) + weigh(y, n) - shared)

        return pa.array([one(a, b) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.bool_())

    held = text_features(texts, links.select(F.col("a").alias("node")).union(links.select("b")).distinct())
    left = links.join(held.select(F.col("node").alias("a"), F.col("features").alias("left")), "a")
    both = left.join(held.select(F.col("node").alias("b"), F.col("features").alias("right")), "b")
    return both.filter(alike("left", "right")).select("a", "b")


def connected(features: list[bytes], near: np.ndarray, weights: np.ndarray, similarity: float) -> np.ndarray:
    """The place of the first text that each text is connected with through alike texts; its own if none comes before it.

    Texts marked in ``near`` are compared with all, exactly: what two texts share is a product of matrices whose columns are the
    shingles found in several texts.
    """
    sizes = np.array([len(x) // 4 for x in features])
    values, owners = np.frombuffer(b"".join(features), np.uint32), np.repeat(np.arange(len(sizes)), sizes)
    weight = weights[values >> np.uint32(32 - BUCKET_BITS)]
    total = np.bincount(owners, weight, len(sizes)).astype(np.float32)
    # Two texts share a repeated shingle as often as both have it, so its occurrences are numbered.
    runs = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])])
    occurrence = np.arange(len(values)) - np.repeat(runs, np.diff(np.r_[runs, len(values)]))
    names = values.astype(np.uint64) << np.uint64(32) | occurrence.astype(np.uint64)
    order = np.argsort(names, kind="stable")
    names, owners, weight = names[order], owners[order], weight[order]
    new = np.r_[True, names[1:] != names[:-1]]
    several = ~(new & np.r_[new[1:], True])
    owners, weight, column = owners[several], weight[several], np.cumsum(new[several]) - 1
    shared = np.zeros((int(near.sum()), len(sizes)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[owners[part], column[part] - start] = 1
        weighs = np.zeros(COLUMNS, np.float32)
        weighs[column[part] - start] = weight[part]
        shared += (has[near] * weighs) @ has.T
    one, other = np.nonzero(shared >= similarity * (total[near][:, None] + total - shared))
    one, first = np.flatnonzero(near)[one], np.arange(len(sizes))
    while True:
        least = first.copy()
        np.minimum.at(least, one, first[other])
        np.minimum.at(least, other, first[one])
        if (least == first).all():
            return first
        first = least[least]


def links_between_groups(sketches: DataFrame, texts: DataFrame, groups: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Links (a, b) that connect all alike texts of different groups that share a band.

    ``groups`` (node, component) come from verified links.  In each band the largest group isn't compared with itself again, only
    the other texts are, with each other and with it.  Both are dealt into blocks of bounded size, and a task compares two
    blocks at a time.  It returns at most one link for each text, however many texts are alike or nearly so.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cell: pa.Table) -> pa.RecordBatch:
            nodes = cell["node"].to_numpy()
            first = connected(cell["features"].to_pylist(), cell["near"].to_numpy(), weights, similarity)
            later = first != np.arange(len(first))
            return pa.RecordBatch.from_pydict({"a": nodes[first[later]], "b": nodes[later]})

        open_cell: list[pa.RecordBatch] = []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])[: len(cells)]
            for start, end in zip(starts, np.r_[starts[1:], len(cells)]):
                if open_cell and open_cell[0]["cell"][0].as_py() != cells[start]:
                    yield links(pa.Table.from_batches(open_cell))
                    open_cell = []
                open_cell.append(batch.slice(start, end - start))
        if open_cell:
            yield links(pa.Table.from_batches(open_cell))

    placed = sketches.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("part"), F.explode("bands").alias("band"))
    placed = pin(placed, "placed")
    parts = placed.groupBy("band", "part").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts")).filter("parts > 1")
    members = pin(placed.join(mixed.select("band", "largest"), "band").select("band", "node", (F.col("part") != F.col("largest")).alias("other")), "members")
    held = text_features(texts, members.select("node").distinct())
    sized = members.join(held.select("node", F.length("features").alias("bytes")), "node")

    def blocks(of: Column) -> Column:
        size = F.greatest(F.count_if(of) / BLOCK_TEXTS, F.sum(F.when(of, F.col("bytes"))) / BLOCK_BYTES)
        return F.ceil(size).cast("int")

    dealt = sized.groupBy("band").agg(blocks(F.col("other")).alias("others"), blocks(~F.col("other")).alias("rest"))
    # Blocks of other texts are numbered first, then those of the largest group.
    block = "if(other, pmod(hash(node), others), others + pmod(hash(node), rest))"
    met = members.join(dealt, "band").withColumn("block", F.expr(block))
    met = met.withColumn("with", F.explode(F.expr("sequence(0, if(other, others + rest, others) - 1)")))
    cells = met.select(
        F.xxhash64("band", F.least("block", "with"), F.greatest("block", "with")).alias("cell"), "node", (F.col("other") & (F.col("block") <= F.col("with"))).alias("near")
    )
    rows = cells.join(held, "node").select("cell", "node", "near", "features")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def grouped_texts(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The group of near copies of every document: doc_id, text_hash and the group's key; see ``duplicate_groups``."""
    weights = shingle_weights(document_frequencies(documents))
    hashed = documents.select("doc_id", F.xxhash64("text").alias("node"), "text")
    sketches = pin(sketch_texts(hashed, weights), "sketches")
    distinct = sketches.filter("bands IS NOT NULL").dropDuplicates(["node"])
    # A sketch estimates similarity to about 0.07; a margin of three such errors keeps nearly all true links.
    texts, least = hashed.select("node", "text"), similarity - 0.2
    links = pin(candidate_links(distinct, least), "links")
    verified = pin(verified_links(texts, links, weights, similarity), "verified")
    others = links_between_groups(distinct, texts, components(verified), weights, similarity)
    groups = components(verified.unionByName(others))
    rows = sketches.select("doc_id", F.col("node"), F.col("bands").isNotNull().alias("worded"))
    placed = rows.join(groups, "node", "left").withColumn(
        "_group", F.when(F.col("worded"), F.struct(F.coalesce("component", "node").alias("node"), F.lit(None).cast("long").alias("id")))
        .otherwise(F.struct(F.col("node"), F.coalesce("doc_id", F.lit(-1)).alias("id")))
    )
    return placed.select("doc_id", F.col("node").alias("text_hash"), F.xxhash64("_group").alias("group_key"))


def duplicate_groups(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Put every document in a group of near copies: doc_id, text_hash, group_id and group_size.

    Texts are alike if the weighted Jaccard similarity of their five-word shingles, each weighing its count
    times its inverse document frequency, is at least ``similarity``.  Groups are the connected components of
    alike texts; equal texts are always together.  group_id is the least doc_id of the group.  A text of one to four
    words is one shingle.  Null texts and those without words are copies of nothing and form
    groups of their own; repeated rows share a group.
    """
    placed = grouped_texts(documents, similarity)
    heads = placed.groupBy("group_key").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return placed.join(heads, "group_key").select("doc_id", "text_hash", "group_id", "group_size")


@apart("doc_id", "text")
def without_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with one left of each group of near copies, the one with the least doc_id.

    Different texts that share a doc_id are documents of their own.  A document without a doc_id stays only if all its copies have none.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("_first")
    heads = grouped_texts(documents, similarity).groupBy("group_key").agg(first)
    keys = heads.select(F.struct("_first.doc_id", "_first.text_hash").alias("_key")).distinct()
    once = Window.partitionBy("_key").orderBy(F.lit(0))
    keyed = documents.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return keyed.join(keys, "_key").withColumn("_row", F.row_number().over(once)).filter("_row = 1").select(*documents.columns)
