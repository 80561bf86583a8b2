"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked when their 64-bit fingerprints differ in at most three
bits. Links are found with anchor points: each half of a fingerprint (31 of
its 32 bits) is compared with the codewords of the [31, 26] Hamming code,
which lie within one bit of every possible value. Of at most three differing
bits, one half holds at most one, and then the codeword nearest to one
fingerprint's half (its home anchor) is within two bits of the other's. So
every fingerprint is sent to its home anchor and to the 15 other codewords
two bits away, in both halves, and only fingerprints that meet at somebody's
home anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.graph import connected_components
from lakeforge.session import checkpointed

#: Largest number of differing bits that the anchors guarantee to find.
MAX_BITS = 3
#: Fingerprints compared with each other in one piece of work at most, halved.
CHUNK_ROWS = 2_000
#: Characters of a text whose words are held in memory at once.
PIECE_CHARS = 1 << 20

_LOW_31 = (1 << 31) - 1


def word_pieces(text: str, overlap: int) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists of bounded size; each list starts with
    the last ``overlap`` words of the list before it."""
    carried: list[bytes] = []
    half_word = ""
    for start in range(0, len(text), PIECE_CHARS):
        piece = half_word + text[start : start + PIECE_CHARS]
        half_word = ""
        if start + PIECE_CHARS < len(text):
            cut = max(piece.rfind(c) for c in " \t\n\v\f\r") + 1
            piece, half_word = piece[:cut], piece[cut:]
        words = carried + piece.encode("utf-8", "surrogatepass").lower().split()
        yield words
        carried = words[max(0, len(words) - overlap) :]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    ``bytes.lower`` and ``bytes.split`` treat ASCII letters and ASCII white
    space alone, so other characters keep their case and never part words.
    """
    ones, total = np.zeros(64, np.int64), 0
    words: list[bytes] = []
    for words in word_pieces(text or "", shingle - 1):
        columns = [words[i:] for i in range(shingle)]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*columns)], "<u8")
        for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), 42) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add the SimHash of ``text`` as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def _anchors(fingerprints: DataFrame) -> DataFrame:
    """One row per fingerprint and anchor; ``home`` marks the nearest anchor of each half."""

    def syndrome(half: Column) -> Column:
        """Zero for a codeword, else the position (from 1) of the bit to flip to get one."""
        total = F.lit(0).cast("long")
        for b in range(5):
            mask = sum(1 << (p - 1) for p in range(1, 32) if p >> b & 1)
            total = total + F.shiftleft((F.bit_count(half.bitwiseAND(F.lit(mask))) % 2).cast("long"), b)
        return total

    def flip(half: Column, position: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (position - 1).cast("int"))
        return half.bitwiseXOR(bit)

    halves = fingerprints.select(
        "*",
        F.posexplode(
            F.array(
                F.col("fingerprint").bitwiseAND(F.lit(_LOW_31)),
                F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit(_LOW_31)),
            )
        ).alias("_side", "_half"),
    ).withColumn("_s", syndrome(F.col("_half")))
    nearest = F.when(F.col("_s") == 0, F.col("_half")).otherwise(flip(F.col("_half"), F.col("_s")))
    positions = F.array(*[F.lit(i).cast("long") for i in range(1, 32)])
    # Two flipped bits i and j lead from a value to a codeword exactly when i xor j is its syndrome.
    pairs = F.filter(positions, lambda i: (i.bitwiseXOR(F.col("_s")) > i))
    others = F.transform(pairs, lambda i: flip(flip(F.col("_half"), i), i.bitwiseXOR(F.col("_s"))))
    sent = F.concat(
        F.array(F.struct(nearest.alias("anchor"), F.lit(True).alias("home"))),
        F.transform(others, lambda a: F.struct(a.alias("anchor"), F.lit(False).alias("home"))),
    )
    side = F.shiftleft(F.col("_side").cast("long"), 31)
    return halves.select("fingerprint", "id", side.alias("_offset"), F.explode(sent).alias("_a")).select(
        (F.col("_a.anchor") + F.col("_offset")).alias("anchor"), "_a.home", "fingerprint", "id"
    )


def spanning_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect whatever fingerprints within ``max_bits``
    connect, one pair less than the members of each component."""
    links = []
    waiting = np.arange(len(fingerprints))
    frontier: list[int] = []
    while len(waiting):
        if not frontier:
            frontier, waiting = [int(waiting[0])], waiting[1:]
        node = frontier.pop()
        near = np.bitwise_count(fingerprints[waiting] ^ fingerprints[node]) <= max_bits
        reached = waiting[near].tolist()
        waiting = waiting[~near]
        links += [(node, other) for other in reached]
        frontier += reached
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (src, dst) of ids that connect all rows of ``fingerprints``
    (distinct ``fingerprint``, ``id``) lying within ``max_bits`` of each other.

    An anchor's members are compared in one task as long as they are few.
    Those of a busier anchor are dealt to chunks, and each pair of chunks is
    a task of its own, so no group is ever gathered whole. Within a task only
    a spanning set of links is kept: a dense group of n members gives about n
    links for each pair of chunks and not n squared.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"anchors find at most {MAX_BITS} differing bits, not {max_bits}")
    sent = _anchors(fingerprints)
    homes = sent.filter("home").select(F.col("anchor").alias("_home")).distinct()
    met = checkpointed(sent.join(homes, F.col("anchor") == F.col("_home"), "left_semi"))
    sizes = met.groupBy(F.col("anchor").alias("_anchor")).agg(F.count("*").alias("_n")).filter("_n > 1")
    chunks = F.ceil(F.col("_n") / CHUNK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    tiles = (
        met.join(sizes, F.col("anchor") == F.col("_anchor"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .groupBy("anchor", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
        .agg(F.collect_list("fingerprint").alias("fingerprints"), F.collect_list("id").alias("ids"))
        .select("fingerprints", "ids")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for values, ids in zip(batch["fingerprints"], batch["ids"]):
                members = ids.values.to_pylist()
                for a, b in spanning_links(values.values.to_numpy().view(np.uint64), max_bits):
                    src.append(members[a])
                    dst.append(members[b])
            kind = batch.schema.field("ids").type.value_type
            yield pa.RecordBatch.from_arrays([pa.array(src, kind), pa.array(dst, kind)], ["src", "dst"])

    kind = fingerprints.schema["id"].dataType.simpleString()
    return tiles.mapInArrow(compare, f"src {kind}, dst {kind}").distinct()


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row (id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Texts that are NULL, empty or blank share
    fingerprint zero and so form one group, like any other equal texts.
    Rows with a NULL id get the group of their fingerprint but never name
    one; repeated rows stay.
    """
    named = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    prints = checkpointed(with_fingerprint(named, "_text", "fingerprint", shingle).drop("_text"))
    distinct = prints.groupBy("fingerprint").agg(F.min("_id").alias("id")).filter("id IS NOT NULL")
    distinct = checkpointed(distinct)
    groups = connected_components(fingerprint_links(distinct, max_bits))
    named_groups = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("label", "id").alias("component_id")
    )
    return prints.join(named_groups, F.col("fingerprint") == F.col("_print"), "left").select(
        F.col("_id").alias(id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with its smallest id.

    Of rows that repeat an id one stays. Rows with a NULL id can't stand for a group and all stay.
    """
    groups = near_duplicate_groups(docs, id, text, shingle, max_bits)
    first = groups.filter(F.col(id) == F.col("component_id")).select(F.col(id).alias("_kept"))
    kept = docs.join(first, F.col(id) == F.col("_kept"), "left_semi").dropDuplicates([id])
    return kept.unionByName(docs.filter(F.col(id).isNull()))
