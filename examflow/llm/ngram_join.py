"""Documents with nearly the same text, found by a join of parity sketches over word n-grams.

A document's set holds the 64-bit hashes of its distinct word n-grams. Two sets with a Jaccard similarity of
3/4 or more differ in at most a seventh of their summed sizes. The hash range is cut into lanes, as many for
each band of sizes that such a pair agrees in whole lanes; a lane's sketch is the exclusive or of its hashes,
so sets that agree there share it. Sets that share a sketch are candidates. A second sketch of single bits,
each flipped by the hashes that fall on it, differs in no more bits than the sets in members and rules most
candidates out, a wider one those of long texts. The n-grams of the rest are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from examflow.llm.arrow_text import in_parts, utf8
from examflow.llm.components import connected_components
from examflow.session import new_work_dir

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Sets below this size are sketched by single n-grams: of two that are similar, each has a shared one among its
#: smallest quarter.
SMALL = 64
#: Lanes in which a pair at the threshold agrees on average; the chance that it agrees in none is below exp(-24).
AGREEING = 24
BITS = 1024
#: Bits of the sketch that is compared before n-grams are sent: it still tells sets of several thousand n-grams apart.
WIDE_BITS = 4096
#: Sets that share a sketch are put in order in parts of about this many; each sketch parts them differently.
PART = 50_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _band(size: int) -> int:
    return 0 if size < SMALL else (size // SMALL).bit_length()


def _lanes(band: int) -> int:
    """Lanes for pairs whose smaller set is in ``band``: two sets may differ in a third of its size."""
    most, lanes = (SMALL << band) / 3, AGREEING
    while lanes * math.exp(-most / lanes) < AGREEING:
        lanes += 1
    return lanes


class Shingler:
    """Hashes of a text's distinct word n-grams, in order; the same in every task."""

    def __init__(self, n: int, entries: int = 200_000):
        self.n, self.entries, self.known = n, entries, {}
        self.factors = [np.uint64(pow(0xD6E8FEB86659FD93, at + 1, 1 << 64)) for at in range(n)]

    def __call__(self, text: bytes) -> np.ndarray:
        words, known = text.translate(_LOWER).split(), self.known
        if not words:
            return np.empty(0, np.uint64)
        try:
            hashes = [known[word] for word in words]
        except KeyError:
            if len(known) > self.entries:
                known.clear()
            for word in set(words).difference(known):
                known[word] = xxhash.xxh3_64_intdigest(word)
            hashes = [known[word] for word in words]
        each = np.array(hashes, np.uint64)
        size = min(self.n, len(each))
        total = np.full(len(each) - size + 1, size, np.uint64)
        for at in range(size):
            total += each[at:at + len(total)] * self.factors[at]
        return np.unique(_mixed(total))


def sketches(hashes: np.ndarray, lanes: dict[int, int]) -> np.ndarray:
    """Sketches of a set's lanes, for its own band of sizes and for that of the smallest set similar to it."""
    size, found = len(hashes), []
    for band in {_band(size), _band(-(-3 * size // 4))}:
        salt = np.uint64(band + 1)
        if band == 0:
            found.append(_mixed(hashes[:size // 4 + 1] + salt))
            continue
        count = lanes.setdefault(band, 0) or lanes.setdefault(band, _lanes(band)) or _lanes(band)
        lane = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(lane, prepend=np.uint64(count)))
        found.append(_mixed(np.bitwise_xor.reduceat(_mixed(hashes), starts) + salt * (lane[starts] + np.uint64(1))))
    return np.concatenate(found)


def parity(hashes: np.ndarray, count: int) -> np.ndarray:
    """``count`` bits, each flipped by the hashes that fall on it, in 64-bit words."""
    odd = np.bincount((hashes & np.uint64(count - 1)).astype(np.int64), minlength=count) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sketched(docs: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """Per document: its set's identifier and size; sketches and bits where the task has not had the set yet."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, lanes, seen = Shingler(n), {}, set()
        for batch in in_parts(batches):
            sets, sizes, lane_sketches, bits = [], [], [], []
            for data in utf8(batch.column(1)):
                hashes = shingles(data)
                size = len(hashes)
                own = int(_mixed(np.bitwise_xor.reduce(_mixed(hashes + np.uint64(7)), keepdims=True) + np.uint64(size))
                          .view(np.int64)[0]) if size else None
                sets.append(own)
                sizes.append(size)
                if own is None or own in seen:
                    lane_sketches.append(None)
                    bits.append(None)
                    continue
                seen.add(own)
                lane_sketches.append(sketches(hashes, lanes).view(np.int64))
                bits.append(parity(hashes, BITS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(lane_sketches, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc", "set", "size", "sketches", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        sketch, f"doc {kind}, set long, size long, sketches array<long>, bits array<long>")


def _alike(a: str, b: str) -> Column:
    """False only for pairs that cannot be similar: by their sizes, or by the bits in which they differ."""
    differing = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITS // 64)), F.lit(0))
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    return (4 * x >= 3 * y) & (4 * y >= 3 * x) & (7 * differing <= x + y)


def _candidates(near: DataFrame, bits: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) among the sets ``x`` and ``y`` that can be similar.

    A set is in many sketches, so its bits are joined here, once for each pair, and not carried along with every sketch.
    """
    pairs = near.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    this = F.struct("size", "bits")
    return (pairs.join(bits.select(F.col("set").alias("a"), this.alias("x")), "a")
            .join(bits.select(F.col("set").alias("b"), this.alias("y")), "b").where(_alike("x", "y")).select("a", "b"))


def _grams(wanted: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str, n: int, path: str) -> DataFrame:
    """Of each ``set`` in ``wanted``: its n-gram hashes (``grams``), read again from one document that has it, their
    number (``size``) and a sketch of ``WIDE_BITS`` (``bits``)."""
    needed = _saved(sets.join(wanted, "set").select(F.col("doc").alias(key), "set"), f"{path}-needed")
    if needed.count() <= 1_000_000:
        needed = F.broadcast(needed)

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(n)
        for batch in in_parts(batches):
            found = [shingles(data).view(np.int64) for data in utf8(batch.column(1))]
            bits = [parity(each.view(np.uint64), WIDE_BITS) for each in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(each) for each in found], pa.int64()), pa.array(bits, pa.list_(pa.int64())),
                 pa.array(found, pa.list_(pa.int64()))], ["set", "size", "bits", "grams"])

    found = docs.select(key, text).join(needed, key).select("set", text).mapInArrow(
        hashes, "set long, size long, bits array<long>, grams array<long>")
    return _saved(found, f"{path}-grams")


def within_reach(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches of ``WIDE_BITS`` differ in no more bits than similar sets can."""
    this = F.struct("size", "bits")
    differing = F.aggregate(F.zip_with("x.bits", "y.bits", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, more: n + more)
    return (pairs.join(grams.select(F.col("set").alias("a"), this.alias("x")), "a")
            .join(grams.select(F.col("set").alias("b"), this.alias("y")), "b")
            .where(7 * differing <= F.col("x.size") + F.col("y.size")).select("a", "b").distinct())


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str, n: int, work: str) -> DataFrame:
    """The pairs (a, b) of sets whose n-grams have a Jaccard similarity of 3/4 or more."""
    pairs = _saved(pairs.distinct(), f"{work}-pairs")
    needed = pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()
    grams = _grams(needed, sets, docs, key, text, n, work)
    both = (within_reach(pairs, grams).join(grams.select(F.col("set").alias("a"), F.col("grams").alias("x")), "a")
            .join(grams.select(F.col("set").alias("b"), F.col("grams").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return _saved(both.where(100 * shared >= 75 * (F.size("x") + F.size("y") - shared)).select("a", "b"), f"{work}-links")


def _grouped(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The same rows with each set's ``component``."""
    return sets.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))


def _ungrouped(grouped: DataFrame) -> DataFrame:
    """The rows of sketches whose sets are in more than one group."""
    apart = (grouped.groupBy("sketch").agg(F.min("component").alias("_least"), F.max("component").alias("_most"))
             .where("_least != _most").select("sketch"))
    return grouped.join(apart, "sketch")


def rarest_grams(grams: DataFrame, common: int) -> DataFrame:
    """Of each set, the n-grams by which every similar set can be found, as rows (``sketch``, ``set``, ``holders``, ``light``).

    With all n-grams in one order, two sets with a Jaccard similarity of 3/4 or more have one in common among the
    first quarter of each. The order is by ``holders``, the number of sets that have the n-gram, so passages that many
    sets quote come last. A set is light if at most a seventh of its n-grams have ``common`` holders or fewer.
    N-grams of one set alone take their places in the order but are not returned.
    """
    each = grams.select("set", F.size("grams").alias("size"), F.explode("grams").alias("sketch"))
    own = Window.partitionBy("set")
    return (each.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("sketch"))).where("holders > 1")
            .withColumn("_at", F.row_number().over(own.orderBy("holders", "sketch")))
            .withColumn("_alone", F.col("size") - F.count(F.lit(1)).over(own))
            .withColumn("_rare", F.col("_alone") + F.count(F.when(F.col("holders") <= common, 1)).over(own))
            .where(F.col("_alone") + F.col("_at") <= F.floor(F.col("size") / 4) + 1)
            .select("sketch", "set", "holders", (7 * F.col("_rare") <= F.col("size")).alias("light")))


def sharing_rare_grams(held: DataFrame, common: int) -> DataFrame:
    """Pairs (``x``, ``y``) of sets from different components that share one of their rarest n-grams.

    Similar sets that share no n-gram of ``common`` holders or fewer differ in all of those, so one of the two is
    light. Other pairs behind a common passage are not formed.
    """
    row = F.struct(*(c for c in held.columns if c not in ("sketch", "holders")))
    one, two = held.select("sketch", "holders", row.alias("x")), held.select("sketch", row.alias("y"))
    few = one.where(F.col("holders") <= common).join(two, "sketch").where("x.component < y.component")
    many = one.where((F.col("holders") > common) & F.col("x.light")).join(two, "sketch").where(
        "x.component < y.component or (x.component > y.component and not y.light)")
    return few.select("x", "y").unionByName(many.select("x", "y"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, partners: int = 8,
                      common: int = 64) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 3/4 or more between their word ``n``-grams.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; a text of fewer than ``n``
    words is one n-gram. Returns the key (unique), ``n_shingles`` (distinct n-grams) and ``component_id``, the
    smallest key that links reach. Null and empty texts have no n-grams and no links. Other columns are ignored.

    Equal sets count as one from the start. Sets that share a sketch are first compared with up to ``partners``
    others each, which joins large groups of copies, and then with a neighbour from another group in every sketch,
    which joins most stragglers. Last, all those that share a sketch but are not yet in one group are compared.
    Sketches that over ``common`` sets of several groups still share come from passages that many documents quote;
    their sets are compared where they share one of their rarest n-grams, which misses no similar pair.
    """
    work = new_work_dir(docs.sparkSession, "ngram-join")
    rows = _saved(_sketched(docs, key, text, n), f"{work}/sketched")
    sets = _saved(rows.where("set is not null").groupBy("set")
                  .agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size")), f"{work}/sets")
    by_sketch, row = Window.partitionBy("sketch"), F.struct("sketch", F.ceil(F.col("_sets") / PART).alias("parts"))
    # one row per set, so that what is looked up by set moves a list and not a row per sketch
    shared = _saved(rows.select("set", F.explode("sketches").alias("sketch"))
                    .withColumns({"_least": F.min("set").over(by_sketch), "_most": F.max("set").over(by_sketch),
                                  "_sets": F.count(F.lit(1)).over(by_sketch)})
                    .where("_least != _most").select("sketch", "set", "_sets").distinct().repartition("set").groupBy("set")
                    .agg(F.collect_list("sketch").alias("sketches"), F.collect_list(F.when(F.col("_sets") > PART, row)).alias("large")),
                    f"{work}/shared")
    bits = _saved(rows.where("bits is not null").groupBy("set").agg(F.first("bits").alias("bits"), F.first("size").alias("size")), f"{work}/bits")
    # few: each has over PART rows of its own
    large = F.broadcast(shared.select(F.inline("large")).distinct())

    def dealt(held: DataFrame) -> tuple[DataFrame, WindowSpec]:
        part = F.pmod(F.xxhash64("sketch", "set"), F.coalesce("parts", F.lit(1)))
        return (held.join(large, "sketch", "left").withColumn("part", part),
                Window.partitionBy("sketch", "part").orderBy(F.xxhash64("set", "sketch")))

    # partners: the next set by hash in the smallest sketches, which similar sets choose alike
    held, order = dealt(shared.select("set", F.explode(F.slice(F.array_sort("sketches"), 1, partners)).alias("sketch")))
    near = held.select(F.col("set").alias("x"), F.lag("set").over(order).alias("y")).where("y is not null")
    links = _verified(_candidates(near, bits), sets, docs, key, text, n, f"{work}/near")
    groups = connected_components(links, "a", "b")

    # every set next to one of another group in each of its sketches
    left = _saved(_ungrouped(_grouped(shared.select("set", "sketches"), groups)
                             .select("set", "component", F.explode("sketches").alias("sketch"))), f"{work}/open")
    this, (held, order) = F.struct("set", "component"), dealt(left)
    near = (held.select(this.alias("x"), F.lag(this).over(order).alias("y")).where("x.component != y.component")
            .select(F.col("x.set").alias("x"), F.col("y.set").alias("y")))
    links = links.unionByName(_verified(_candidates(near, bits), sets, docs, key, text, n, f"{work}/next"))
    groups = connected_components(links, "a", "b")

    that = F.struct("set", "size", "bits", "component")
    ordered = (F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))
    left = _saved(_ungrouped(_grouped(left.drop("component"), groups)).join(bits, "set"), f"{work}/apart")
    quoted = left.groupBy("sketch").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > common).select("sketch")
    quoting = _saved(left.join(quoted, "sketch").select("set").distinct(), f"{work}/quoting")
    left = left.join(quoted, "sketch", "left_anti")
    one, two = left.select("sketch", that.alias("x")), left.select("sketch", that.alias("y"))
    rest = one.join(two, "sketch").where((F.col("x.component") < F.col("y.component")) & _alike("x", "y"))
    rarest = rarest_grams(_grams(quoting, sets, docs, key, text, n, f"{work}/quoting"), common)
    rarest = _saved(_ungrouped(_grouped(rarest, groups)).join(bits, "set"), f"{work}/rarest")
    behind = sharing_rare_grams(rarest, common).where(_alike("x", "y"))
    more = _verified(rest.select(*ordered).unionByName(behind.select(*ordered)), sets, docs, key, text, n, f"{work}/rest")
    groups = connected_components(links.unionByName(more), "a", "b")

    named = sets.join(groups.withColumnRenamed("node", "set"), "set", "left")
    first = named.where("component is not null").groupBy("component").agg(F.min("doc").alias("first"))
    named = (named.join(first, "component", "left").where("copies > 1 or component is not null")
             .select("set", F.coalesce("first", "doc").alias("component_id")))
    return (rows.select("doc", "set", "size").join(named, "set", "left")
            .select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal texts among all documents."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
