"""Exact Jaccard join of texts on word n-grams, by prefixes of token combinations.

Shingles are ordered by how many texts have them, rare ones first. Two texts that are
similar enough must agree within a short prefix of that order, so most texts, whose prefix
holds only shingles of their own, need no comparison at all. Frequent shingles would bring
together many texts that merely share a passage: prefixes are extended over them, and they
are indexed in pairs instead of singly. Texts that meet in the index are compared exactly.

Why nothing is missed: a text of ``n`` shingles can lack at most ``e`` of them in a partner.
Frequent shingles are dealt into classes, and a prefix ends once its rare shingles plus,
for each class, one less than its shingles reach ``e + 1``. Without a common rare shingle or
a common pair of one class, more than ``e`` of the prefix would be missing.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.llm.exchange import answers_of, ask_counts, store_blocks, with_answers
from barcast.llm.frames import texts
from barcast.llm.words import mix, word_hashes
from barcast.session import cut_lineage, new_work_dir

FREQUENT = 64  # texts that have a frequent shingle, at least
PAIRED = 5  # texts of at least 2**PAIRED shingles index frequent ones in pairs
SLICE_BYTES = 2 << 20  # texts whose words are in memory at once
CHUNK_BYTES = 8 << 20  # texts compared in one task, on either side


def shingle_sets(values: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in ascending order, and how many each text has.

    A text of fewer than ``size`` words has one shingle, of all its words; one without words
    has none.
    """
    rows = max(1, len(values) * SLICE_BYTES // max(1, values.nbytes))
    parts = [_shingles(values.slice(k, rows), size) for k in range(0, max(1, len(values)), rows)]
    return np.concatenate([s for s, _ in parts]), np.concatenate([n for _, n in parts])


def _shingles(values: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words, counts = word_hashes(values)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    left = ends[owner] - np.arange(len(words))  # words from here to the end of the text
    shingles = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = left > k
        later = np.zeros(len(words), np.uint64)
        later[:len(words) - k] = words[k:]
        shingles = np.where(inside, mix(shingles * np.uint64(0x9E3779B97F4A7C15) + later + np.uint64(1)), shingles)
    starts = (left >= size) | (left == counts[owner])
    shingles, owner = shingles[starts], owner[starts]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(counts))


def signatures(shingles: np.ndarray, often: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one text, from its shingles and the number of texts that have each.

    Keys of shingles that no other text has are left out.
    """
    n = len(shingles)
    order = np.lexsort((shingles, often))
    shingles, often = shingles[order], often[order]
    lacking = n - -(-percent * n // 100)
    if often[lacking] == 1:  # the whole prefix is the text's own
        return np.zeros(0, np.uint64)
    keys = []
    # Partners may have up to n * 100 / percent shingles, and compare in the larger one's band.
    for band in {n.bit_length(), (n * 100 // percent).bit_length()}:
        frequent = often >= FREQUENT if band > PAIRED else np.zeros(n, bool)
        classes = (shingles % np.uint64(max(1, (1 << band) // 32))).astype(np.int64)
        adds = np.ones(n, np.int64)
        places = np.flatnonzero(frequent)
        adds[places[np.unique(classes[places], return_index=True)[1]]] = 0
        end = int(np.searchsorted(np.cumsum(adds), lacking + 1)) + 1
        salt = np.uint64(band)
        keys.append(mix(shingles[:end][~frequent[:end] & (often[:end] > 1)] + salt))
        places = places[places < end]
        for kind in np.unique(classes[places]):
            same = np.sort(shingles[places[classes[places] == kind]])
            one, two = np.triu_indices(len(same), 1)
            keys.append(mix(mix(same[one] + salt) + same[two]))
    return np.concatenate(keys)


def linked_sets(ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all texts reachable through pairs of at least ``percent`` similarity.

    Each text that is reached is compared exactly with all that are not reached yet.
    """
    place = np.unique(shingles, return_inverse=True)[1]
    ends = np.cumsum(sizes)
    own = np.zeros(len(shingles) + 1, bool)
    left = np.arange(len(ids))
    links, reached = [], []
    flat, begin, size = place, ends - sizes, sizes
    while len(left):
        if reached:
            here = reached.pop()
        else:
            here, left = left[0], left[1:]
            flat, begin, size = flat[size[0]:], begin[1:] - size[0], size[1:]
            if not len(left):
                break
        mine = place[ends[here] - sizes[here]:ends[here]]
        own[mine] = True
        common = np.add.reduceat(own[flat], begin, dtype=np.int64)
        own[mine] = False
        near = 100 * common >= percent * (size + sizes[here] - common)
        if near.any():
            found = left[near]
            links += [(int(ids[here]), int(ids[f])) for f in found]
            reached += found.tolist()
            flat = flat[np.repeat(~near, size)]
            left, size = left[~near], size[~near]
            begin = np.cumsum(size) - size
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Two texts are linked when their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` in a hundred; ``component_id`` is the smallest id reachable by links, the
    row's own included. Null, empty and blank texts have no shingle and link with nothing.
    Rows with a null id are left out, as nothing could refer to them; other columns are ignored.

    Texts with equal sets are compared once, through the smallest id. Texts that meet under any
    key are gathered around the smallest id met there, and large gatherings are cut into
    chunks that are compared two at a time, so no task holds more than two chunks.
    """
    path = new_work_dir(docs.sparkSession, "shingles")
    rows = texts(docs, id_col, text_col).where("doc_id is not null")
    blocks = store_blocks(rows, f"{path}/blocks")
    coarse = np.uint64((1 << 16) - 1)  # counts need no more than 48 bits of a shingle

    def count(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, often = np.unique(shingle_sets(_column(table, "text"), size)[0] & ~coarse, return_counts=True)
        return keys, [often]

    def index(table: pa.Table, answer: pa.Table) -> pa.Table:
        shingles, sizes = shingle_sets(_column(table, "text"), size)
        often = answers_of(answer, 1)[0][np.searchsorted(np.unique(shingles & ~coarse), shingles & ~coarse)]
        ends = np.cumsum(sizes)
        keys = [signatures(shingles[e - n:e], often[e - n:e], percent).view(np.int64) if n else np.zeros(0, np.int64)
                for e, n in zip(ends, sizes)]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": sizes, "set_hash": (sums[ends] - sums[ends - sizes]).view(np.int64),
                         "keys": pa.ListArray.from_arrays(offsets, np.concatenate([*keys, np.zeros(0, np.int64)]))})

    answers = ask_counts(blocks, count, 1, f"{path}/counts")
    indexed = f"{path}/index"
    schema = "doc_id long, n_shingles long, set_hash long, keys array<long>"
    with_answers(blocks, answers, index, schema).write.parquet(indexed)
    found = docs.sparkSession.read.schema(schema).parquet(indexed)

    same = ["n_shingles", "set_hash"]
    sets = found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    keyed = found.where("size(keys) > 0").join(sets.withColumnRenamed("first", "doc_id"), [*same, "doc_id"], "left_semi")
    met = keyed.select("doc_id", F.explode("keys").alias("key"))
    centres = met.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last")
    gathered = cut_lineage(met.join(centres.drop("last"), "key").select("centre", "doc_id").distinct())

    links = _compare(rows.join(gathered.select("doc_id").distinct(), "doc_id", "left_semi"), gathered, size, percent)
    joined = connected_components(links).withColumnRenamed("node", "first")
    whole = sets.join(joined, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return found.drop("keys").join(whole, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def _compare(rows: DataFrame, gathered: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` among the texts gathered around each centre."""
    sized = gathered.join(rows.select("doc_id", F.octet_length("text").alias("bytes")), "doc_id")
    chunks = sized.groupBy("centre").agg(F.ceil(F.sum("bytes") / CHUNK_BYTES).cast("int").alias("chunks"))
    dealt = gathered.join(chunks, "centre").withColumn("mine", F.pmod(F.xxhash64("doc_id"), F.greatest("chunks", F.lit(1))))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("chunks", F.lit(1)) - 1)))
    dealt = dealt.select("centre", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        shingles, sizes = shingle_sets(_column(table, "text"), size)
        links = linked_sets(table.column("doc_id").to_numpy(), shingles, sizes, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    together = dealt.join(rows, "doc_id").groupBy("centre", "one", "two")
    return together.applyInArrow(compare, "a long, b long")
