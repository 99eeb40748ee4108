"""Near duplicates: documents whose sets of word shingles overlap by at least a
given share, found with b-bit MinHash and confirmed on the full sets.

1. Every text becomes its set of distinct 5-word shingles, a fingerprint of the
   set and MinHash minima. Documents with equal sets are one text from here on.
2. Minima are grouped in bands; texts that agree in a whole band are candidates.
   Within a band's bucket, similarity is estimated by counting equal bits of the
   packed low bits of the minima, corrected for chance agreement.
3. Candidates that may be similar enough form clusters. Only their texts are
   read again, and links are confirmed on the full sets.
4. Links are joined into groups.

No pairs leave a task: each step returns rows in proportion to the members. A
bucket that many different texts share is cut into blocks of bounded size, in
another way for every band, so that near copies of one text soon form one group
although no block holds them all. Afterwards only the texts of such a bucket that
are outside its largest group are compared with the other blocks. So no link is
lost, and a large family of copies costs time in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.groups import linked_groups, sorted_groups
from fareline.llm.tables import stored, text_or_empty
from fareline.llm.words import mix, shingle_sets, text_slices

SIMILAR_PERCENT = 85
BANDS, BAND_ROWS = 20, 5
LOW_BITS = 2
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 2_000_000
#: Standard deviations that an estimate may fall below the true similarity.
ESTIMATE_MARGIN = 4.5

_MINIMA = BANDS * BAND_ROWS
_FACTORS = np.random.default_rng(20240502).integers(1, 2**63, _MINIMA, dtype=np.uint64) | np.uint64(1)
_EMPTY = (0, b"", b"", [])

SKETCHES = "doc_id long, text_key long, n_shingles long, set_key binary, signature binary, bands array<long>"
MEMBERS = "cluster long, set_key binary"
LINKS = "a binary, b binary"


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a set for each of the hash functions."""
    least = np.full(_MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 1024):
        hashes = (shingles[at : at + 1024, None] * _FACTORS) >> np.uint64(32)
        np.minimum(least, hashes.min(0).astype(np.uint32), out=least)
    return least


def _sketch(shingles: np.ndarray) -> tuple[int, bytes, bytes, np.ndarray]:
    """Size, 128-bit fingerprint, packed low bits and band keys of a set."""
    if not len(shingles):
        return _EMPTY
    key = np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes()
    minima = _minima(shingles)
    bits = (minima[:, None] >> np.arange(LOW_BITS, dtype=np.uint32)) & np.uint32(1)
    packed = np.packbits(bits.astype(bool).T.ravel()).tobytes()
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in range(BAND_ROWS):
        bands = mix(bands * np.uint64(31) + minima.reshape(BANDS, BAND_ROWS)[:, row])
    return len(shingles), key, packed, bands.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """One row per document: shingle count, set fingerprint, packed low bits of
    the minima and band keys. A text without words has an empty fingerprint."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                sizes, keys, packed, bands = zip(*map(_sketch, shingle_sets(texts)), strict=True)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        batch.column("text_key").slice(first, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(packed, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "signature", "bands"],
                )

    text = text_or_empty(docs)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text")).mapInArrow(sketched, SKETCHES)


def _planes(signatures: np.ndarray) -> np.ndarray:
    """Packed signatures, a row of bytes each, as a row of 64-bit words per low bit."""
    bits = np.unpackbits(signatures, axis=1)[:, : _MINIMA * LOW_BITS].reshape(len(signatures), LOW_BITS, _MINIMA)
    padded = np.zeros((len(signatures), LOW_BITS, -(-_MINIMA // 64) * 64), np.uint8)
    padded[:, :, :_MINIMA] = bits
    return np.packbits(padded, axis=2).view(np.uint64)


def _estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarities of every row of planes in ``a`` with every one in ``b``: the
    share of minima whose low bits all agree, corrected for chance agreement."""
    differing = np.bitwise_or.reduce(a[:, None] ^ b[None], axis=2)
    equal = 1 - np.bitwise_count(differing).sum(-1, dtype=np.int64) / _MINIMA
    chance = 2.0**-LOW_BITS
    return (equal - chance) / (1 - chance)


def _may_be_similar(signatures: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of signatures are estimated as at least so similar."""
    planes = _planes(signatures)
    return np.concatenate([_estimated(planes[at : at + 128], planes) >= least for at in range(0, len(planes), 128)])


def _parts(linked: np.ndarray) -> np.ndarray:
    """The connected part of each row of a symmetric yes/no matrix, named by its
    smallest member."""
    part = np.full(len(linked), -1)
    for start in range(len(linked)):
        if part[start] >= 0:
            continue
        reached = front = np.arange(len(linked)) == start
        while front.any():
            front = linked[front].any(0) & ~reached
            reached = reached | front
        part[reached] = start
    return part


def _blocks(texts: str, shingles: str) -> Column:
    """The number of blocks of bounded size for so many texts and shingles."""
    return F.greatest(F.ceil(F.col(texts) / BLOCK_TEXTS), F.ceil(F.col(shingles) / BLOCK_SHINGLES))


def shared_bands(texts: DataFrame) -> DataFrame:
    """The bands that several texts have, with the number of their ``blocks``."""
    rows = texts.select("n_shingles", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("shingles"))
    return sizes.filter("texts > 1").select("band", _blocks("texts", "shingles").alias("blocks"))


def dealt_once(texts: DataFrame, bands: DataFrame) -> DataFrame:
    """Every text in one block of each of its shared bands: ``bucket``,
    ``set_key``, ``signature`` and ``group``, here the text itself. Few bands are
    shared, so signatures are fetched only once the others are gone."""
    rows = texts.select("set_key", F.explode("bands").alias("band")).join(bands, "band")
    block = F.pmod(F.xxhash64("band", "set_key"), F.col("blocks"))
    dealt = rows.select(F.xxhash64("band", block).alias("bucket"), "set_key")
    return dealt.join(texts.select("set_key", "signature"), "set_key").select("bucket", "set_key", "signature", F.col("set_key").alias("group"))


def dealt_between_groups(texts: DataFrame, bands: DataFrame) -> DataFrame:
    """Blocks of the given bands, dealt so that any two texts of different
    groups meet. ``texts`` has the ``group`` that each is known to belong to.

    Of each band the largest group stands apart: its blocks meet those of the
    other texts, but not each other. A band with a single group has no rows."""
    rows = texts.select("set_key", "signature", "n_shingles", "group", F.explode("bands").alias("band")).join(bands.select("band"), "band")
    groups = rows.groupBy("band", "group").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("shingles"))
    sizes = groups.groupBy("band").agg(
        F.max(F.struct("texts", "shingles", "group")).alias("main"), F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles")
    )
    sizes = sizes.select(
        "band", F.col("main.group").alias("main"), F.col("main.texts").alias("main_texts"), F.col("main.shingles").alias("main_shingles"),
        (F.col("texts") - F.col("main.texts")).alias("texts"), (F.col("shingles") - F.col("main.shingles")).alias("shingles"),
    )
    sizes = sizes.filter("texts > 0").select("band", "main", _blocks("texts", "shingles").alias("others"), _blocks("main_texts", "main_shingles").alias("mains"))
    in_main, place = F.col("group") == F.col("main"), F.xxhash64("band", "set_key")
    own = F.when(in_main, F.col("others") + F.pmod(place, F.col("mains"))).otherwise(F.pmod(place, F.col("others")))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    met = rows.join(sizes, "band").select("band", "set_key", "signature", "group", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    bucket = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    return met.filter("own != other").select(bucket.alias("bucket"), "set_key", "signature", "group")


def candidate_clusters(dealt: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Clusters of texts that may be similar: rows of ``cluster`` and
    ``set_key``. A text may be in several clusters; any two texts of different
    groups that share a bucket and are estimated as similar enough are together
    in one."""
    share = similar_percent / 100
    agree = share + (1 - share) * 2.0**-LOW_BITS
    least = share - ESTIMATE_MARGIN * (agree * (1 - agree) / _MINIMA) ** 0.5 / (1 - 2.0**-LOW_BITS)

    def clustered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "bucket"):
            if rows.num_rows < 2:
                continue
            signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
            keys = np.array(rows.column("set_key").to_pylist(), "S16").view("<u8").reshape(-1, 2)
            group = np.unique(np.array(rows.column("group").to_pylist(), "S16"), return_inverse=True)[1]
            part = _parts(_may_be_similar(signatures, least) & (group[:, None] != group))
            shared = np.bincount(part, minlength=len(part))[part] > 1
            if not shared.any():
                continue
            names = np.zeros(len(part), np.uint64)
            np.add.at(names, part, mix(keys[:, 0] ^ mix(keys[:, 1])))
            yield pa.record_batch([pa.array(mix(names)[part][shared].view(np.int64)), rows.column("set_key").combine_chunks().filter(pa.array(shared))], names=["cluster", "set_key"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(clustered, MEMBERS).distinct()


def _exact_links(sets: list[np.ndarray], similar_percent: int) -> np.ndarray:
    """Which pairs of sets overlap by at least the given share of their union."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((len(sets),) * 2, np.float64)
    starts = np.searchsorted(column, np.arange(0, column[-1] + 2 if len(column) else 1, 2048))
    for a, b in zip(starts, [*starts[1:], len(column)], strict=True):
        if b > a:
            member = np.zeros((len(sets), 2048), np.float32)
            member[owner[a:b], column[a:b] % 2048] = 1
            common += member @ member.T
    common = common.astype(np.int64)
    return 100 * common >= similar_percent * (sizes[:, None] + sizes - common)


def confirmed_links(members: DataFrame, docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links between the texts of each cluster, confirmed on their full shingle
    sets. Each connected part of a cluster returns one link per member, to the
    part's first text. ``members`` has ``cluster``, ``set_key`` and the text's
    ``doc_id`` and ``text_key``."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "cluster"):
            keys = group.column("set_key").to_pylist()
            rows = list({key: k for k, key in enumerate(keys)}.values())  # a repeated row comes more than once
            sets = [s for _, texts in text_slices(group.column("text").take(rows)) for s in shingle_sets(texts)]
            part = _parts(_exact_links(sets, similar_percent))
            links = [(keys[rows[k]], keys[rows[p]]) for k, p in enumerate(part) if k != p]
            if links:
                a, b = zip(*links, strict=True)
                yield pa.record_batch([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    text = text_or_empty(docs)
    keyed = docs.select(docs["doc_id"].cast("long").alias("_doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    texts = keyed.join(members, (keyed["text_key"] == members["text_key"]) & keyed["_doc_id"].eqNullSafe(members["doc_id"]))
    return texts.select("cluster", "set_key", "text").repartition("cluster").sortWithinPartitions("cluster").mapInArrow(confirmed, LINKS)


def near_duplicates(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document with its near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest ``doc_id``
    of the group, ``kept``, true on that document's row alone, and ``text_key``,
    a 64-bit hash of the text that tells rows of one id apart. Documents are
    linked when their shingle sets overlap by at least ``similar_percent`` of
    their union, and groups hold what is linked over any distance. Null, empty
    and wordless texts are linked with nothing; a text of fewer than five words
    is one shingle. Of rows with the same ``doc_id`` one is kept; a null
    ``doc_id`` counts as larger than any other.
    """
    rows = stored(sketches(docs).withColumn("_row", F.monotonically_increasing_id()), "sketches")
    worded = rows.filter("n_shingles > 0")
    texts = stored(
        worded.groupBy("set_key").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row", "text_key")).alias("first"),
            F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        ),
        "distinct-sets",
    )

    def links(dealt: DataFrame) -> DataFrame:
        members = candidate_clusters(dealt, similar_percent).join(texts.select("set_key", "first.doc_id", "first.text_key"), "set_key")
        return confirmed_links(members, docs, similar_percent)

    def grouped(groups: DataFrame) -> DataFrame:
        return texts.join(groups, texts["set_key"] == groups["node"], "left").select(*texts.columns, F.coalesce("group", "set_key").alias("group"))

    bands = stored(shared_bands(texts), "shared-bands")
    groups = linked_groups(links(dealt_once(texts, bands)))
    crowded = bands.filter("blocks > 1")
    if not crowded.isEmpty():
        between = links(dealt_between_groups(stored(grouped(groups), "grouped-sets"), crowded))
        groups = linked_groups(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).union(between))
    labelled = grouped(groups)
    heads = labelled.groupBy("group").agg(F.min("first").alias("head"))
    of_set = labelled.join(heads, "group").select("set_key", "head")
    alone = F.col("n_shingles") == 0
    return rows.join(of_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        (alone | (F.col("_row") == F.col("head._row"))).alias("kept"),
        "text_key",
    )
