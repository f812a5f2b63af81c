"""Exact Jaccard similarity self-join on word shingles, and the resulting connected components.

1. Profile each document's shingle set and find the join keys that many sets share. Identical sets
   are deduplicated, keeping the lowest id.
2. Each set emits its rarest keys (see ``shingles``). Documents that share a key are assigned to
   the neighbourhood of the lowest id among them (the leader), so similar sets share at least one
   neighbourhood and each set belongs to only a few.
3. Split neighbourhoods into bounded-size blocks and find each block's connected components with a
   signature tree.
4. If a multi-block neighbourhood is still disconnected, compare the sets outside its largest
   component with all others, one block pair at a time. Connected sets are not compared again.

Only links that merge components are emitted, so n near duplicates cost about O(n), not O(n^2).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm import tasks
from ledgerloom.llm.groups import collect_most_frequent, split_by_presence
from ledgerloom.llm.ragged import (
    as_binary,
    as_lists,
    concat_ranges,
    row_numbers,
    find_runs,
    sort_rows,
)
from ledgerloom.llm.shingles import KEY_BITS, ShingleSets
from ledgerloom.llm.signature_tree import find_connected_components, find_similar_sets
from ledgerloom.operators.components import with_connected_component
from ledgerloom.operators.salting import (
    NUM_SALT_BUCKETS,
    filter_groups,
    join_salted,
    salt,
)
from ledgerloom.sources.parquet import materialize

# A batch reports a key as common if at least this many of its sets contain it.
COMMON_KEY_MIN_COUNT = 3

# One in this many members of a large neighbourhood is also assigned to a second block.
BRIDGE_EVERY = 4

_PROFILE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, leads array<struct<key: long, count: long>>"
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class JaccardRules:
    """Settings for the Jaccard similarity join.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``. ``words`` is the number of words per shingle.

    The other settings only affect performance. A block holds about ``block_shingles`` shingles and
    at most about ``block_sets`` sets, a task holds two blocks, and at most ``common_keys`` keys are
    broadcast.
    """

    words: int = 5
    similarity: float = 0.8
    block_shingles: int = 1 << 19
    block_sets: int = 1024
    common_keys: int = 1 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and up to 1"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)


def find_similar_groups(
    documents: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the lowest id in the connected component, which may be the row's own. A text
    shorter than a shingle counts as one shingle. A text that is null or has no words is never
    linked. Rows with the same id are treated as one document with the links of all its texts. A row
    with a null id has no links and no component. Shingles are compared by 64-bit hashes.
    """
    profiles, members, sets = _prepare_join_inputs(documents, rules)
    links = _find_links(_assign_overlapping_blocks(members, rules), sets, rules).union(
        _link_exact_duplicates(profiles)
    )
    sizes = profiles.select("doc_id", "n_shingles")
    components = with_connected_component(sizes, "label", "doc_id", links)
    multi_block = members.filter(col("total_load") > rules.block_shingles)
    if not multi_block.isEmpty():
        labels = components.select("doc_id", "label")
        multi_block = materialize(multi_block.join(labels.distinct(), "doc_id"))
        links = materialize(
            _find_links(_assign_unresolved_cells(multi_block, rules), sets, rules)
        )
        if not links.isEmpty():
            # Relabel by doc_id: joining on the label would send a whole group to one partition.
            links = links.union(labels.filter("doc_id <> label"))
            components = with_connected_component(sizes, "label", "doc_id", links)
    return components.toDF("doc_id", "n_shingles", "component_id")


def find_similar_pairs(
    documents: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a lower ``other_id`` and their ``similarity``.

    Documents with identical sets are represented by the lowest id, and the rest are paired only
    with it. Nulls, short texts and duplicate ids are handled as in ``find_similar_groups``. Prefer
    that function for large groups of near duplicates, where the number of pairs is quadratic.
    """

    def find_cell_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        cell_sets, ids = _read_cell(batches)
        matches = np.fromiter(
            find_similar_sets(cell_sets, ids, rules.threshold), "i8, i8, f8"
        )
        lower_ids, higher_ids = np.sort(
            [ids[matches["f0"]], ids[matches["f1"]]], axis=0
        )
        yield {"doc_id": higher_ids, "other_id": lower_ids, "similarity": matches["f2"]}

    profiles, members, sets = _prepare_join_inputs(documents, rules)
    cells = _assign_unresolved_cells(members.withColumn("label", col("doc_id")), rules)
    pairs = _map_cells(
        cells, sets, find_cell_pairs, "doc_id long, other_id long, similarity double"
    )
    return pairs.union(
        _link_exact_duplicates(profiles).withColumn("similarity", lit(1.0))
    ).distinct()


def drop_near_duplicates(
    documents: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Keep the lowest-id row of each group from ``find_similar_groups``, with all its columns.

    Ties on id are broken by the lowest text. Rows with a null id are always kept.
    """
    by_id = (
        find_similar_groups(documents, rules)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicates = materialize(by_id.count().filter(~is_canonical | (col("count") > 1)))
    rows = documents.select("doc_id", struct("*").alias("row"))
    unique, candidates = split_by_presence(
        rows.dropna(subset="doc_id"), duplicates, ["doc_id"]
    )
    candidates = candidates.join(
        duplicates.filter(~is_canonical), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    candidates = (
        candidates.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    return unique.union(candidates).union(rows.filter(isnull("doc_id"))).select("row.*")


def _prepare_join_inputs(
    documents: DataFrame, rules: JaccardRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document profiles, the neighbourhood members and those members' shingle sets."""
    texts = documents.select("doc_id", tasks.text_or_empty())
    profiles = materialize(
        tasks.map_batches(texts, partial(_profile_documents, rules), _PROFILE_SCHEMA)
    )
    texts = texts.dropna(subset="doc_id")
    members = materialize(
        _build_neighbourhoods(texts, _filter_linkable(profiles), rules)
    )
    _, member_texts = split_by_presence(texts, members, ["doc_id"])
    member_texts = member_texts.join(
        members.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sets = tasks.map_batches(
        member_texts, partial(_build_shingle_sets, rules), "doc_id long, set binary"
    )
    return profiles, members, materialize(sets)


def _filter_linkable(profiles: DataFrame) -> DataFrame:
    return profiles.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))


def _link_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest-id document with the same shingle set."""
    duplicates = filter_groups(
        _filter_linkable(profiles).select("doc_id", "fingerprint"),
        ["fingerprint"],
        "doc_id",
        col("copies") > 1,
        copies=count("*"),
        original=F.min("doc_id"),
    )
    return duplicates.select("doc_id", "original").filter("doc_id <> original")


def _build_neighbourhoods(
    texts: DataFrame, profiles: DataFrame, rules: JaccardRules
) -> DataFrame:
    """Return each (``leader``, ``doc_id``) with its ``load`` and the leader's ``total_load``.

    The leaders of common keys are broadcast, so the window only sees low-frequency keys.
    """
    common = texts.sparkSession.sparkContext.broadcast(
        _CommonKeys(profiles, rules.common_keys)
    )
    emit_keys = partial(_emit_join_keys, rules, common)
    postings = tasks.map_batches(texts, emit_keys, "key long, doc_id long, leader long")
    key_window = Window.partitionBy("key")
    leader = coalesce("leader", F.min("doc_id").over(key_window)).alias("leader")
    non_leaders = postings.select(leader, "doc_id").filter(
        col("doc_id") != col("leader")
    )
    members = non_leaders.select(
        "leader", explode(array("doc_id", "leader")).alias("doc_id")
    )

    canonical = profiles.groupBy("fingerprint", "n_shingles").agg(
        F.min("doc_id").alias("doc_id")
    )
    load = greatest(F.sum("n_shingles"), lit(rules.block_shingles // rules.block_sets))
    loads = canonical.groupBy("doc_id").agg(load.alias("load"))
    return filter_groups(
        materialize(members.distinct().join(loads, "doc_id")),
        ["leader"],
        "doc_id",
        col("size") > 1,
        size=count("*"),
        total_load=F.sum("load"),
    )


def _num_blocks(load: Column, rules: JaccardRules) -> Column:
    return ceil(load / rules.block_shingles)


def _hash_to_block(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("leader", "doc_id", lit(seed)), n_blocks)


def _assign_overlapping_blocks(members: DataFrame, rules: JaccardRules) -> DataFrame:
    """Hash members into blocks, some into two, so that near duplicates connect across blocks."""
    n_blocks = _num_blocks(col("total_load"), rules)
    second_block = when(
        _hash_to_block(lit(BRIDGE_EVERY), 3) == 0, _hash_to_block(n_blocks, 1)
    )
    cells = array_distinct(
        array_compact(array(_hash_to_block(n_blocks, 0), second_block))
    )
    return members.select(
        "leader", "doc_id", col("doc_id").alias("label"), cells.alias("cells")
    )


def _assign_unresolved_cells(members: DataFrame, rules: JaccardRules) -> DataFrame:
    """Assign members to cells (block pairs) that cover a neighbourhood's unresolved pairs.

    Pairs within the largest component are already resolved. The first ``open`` of the ``n_blocks``
    blocks hold the sets outside that component, and each forms a cell with every other block.
    """
    components = members.groupBy("leader", "label").agg(F.sum("load").alias("load"))
    plans = components.groupBy("leader").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        _num_blocks(F.sum("load") - F.max("load"), rules).alias("open"),
        _num_blocks(F.max("load"), rules).alias("settled"),
    )
    plans = plans.filter("open > 0").withColumn(
        "salts", sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))
    )
    members = join_salted(members.select("*", salt("doc_id")), plans, ["leader"])

    is_resolved = col("label") == col("main")
    n_blocks = col("open") + col("settled")
    block = when(is_resolved, col("open") + _hash_to_block(col("settled"), 2))
    block = block.otherwise(_hash_to_block(col("open"), 2))
    other_blocks = sequence(
        lit(0), when(is_resolved, col("open")).otherwise(n_blocks) - 1
    )
    other_blocks = array_remove(other_blocks, block)
    cells = transform(
        other_blocks, lambda x: least(block, x) * n_blocks + greatest(block, x)
    )
    return members.select("leader", "doc_id", "label", cells.alias("cells"))


def _find_links(members: DataFrame, sets: DataFrame, rules: JaccardRules) -> DataFrame:
    """Return links between the ``label`` values connected by each cell's signature tree."""

    def find_cell_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        cell_sets, labels = _read_cell(batches)
        min_labels = find_connected_components(cell_sets, labels, rules.threshold)
        yield {
            "label": labels[min_labels < labels],
            "lowest": min_labels[min_labels < labels],
        }

    return _map_cells(members, sets, find_cell_links, "label long, lowest long")


def _map_cells(
    members: DataFrame, sets: DataFrame, func: tasks.BatchFunction, schema: str
) -> DataFrame:
    cell_rows = members.join(sets, "doc_id")
    cell_rows = cell_rows.select(
        "leader", explode("cells").alias("cell"), "label", "set"
    )
    return tasks.map_groups(cell_rows, ["leader", "cell"], func, schema)


def _read_cell(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[np.ndarray], np.ndarray]:
    cell = pa.Table.from_batches(batches)
    sets = [np.frombuffer(packed, np.uint64) for packed in cell["set"].to_pylist()]
    return sets, cell["label"].to_numpy()


class _CommonKeys:
    """Lookup table of the most frequent keys, with each key's leader and integer log2 count."""

    def __init__(self, profiles: DataFrame, limit: int):
        counts = profiles.select("doc_id", inline("leads")).groupBy("key")
        counts = counts.agg(
            F.sum("count").alias("count"), F.min("doc_id").alias("leader")
        )
        table = collect_most_frequent(materialize(counts), limit).sort_by("key")
        # Append a sentinel greater than every key to keep search results in bounds.
        self._keys = np.append(table["key"], 1 << KEY_BITS)
        self._ranks = np.append(np.log2(table["count"]).astype(np.int64), 0)
        self._leaders = np.append(table["leader"], 0)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's frequency rank: 0 if not common, and higher for more frequent keys."""
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], 0)

    def leaders(self, common: np.ndarray) -> np.ndarray:
        return self._leaders[np.searchsorted(self._keys, common)]


def _profile_documents(
    rules: JaccardRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in batches:
        batch = batch.sort_by("doc_id")
        sizes = []
        fingerprints = []
        keys = []
        key_rows = []
        for chunk in tasks.slice_text_batches([batch], _SLICE_BYTES):
            sets = ShingleSets.of_texts(chunk["text"], rules.words)
            key_lists = sets.keys(rules.threshold)
            keys.append(key_lists.values)
            key_rows.append(
                (len(sizes) + key_lists.owners).astype(np.int32)[
                    row_numbers(key_lists.offsets)
                ]
            )
            sizes += sets.sizes.tolist()
            fingerprints += map(
                xxhash.xxh3_128_digest, np.split(sets.hashes, sets.offsets[1:-1])
            )
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "fingerprint": fingerprints,
            "leads": _find_key_leaders(
                np.concatenate(keys), np.concatenate(key_rows), batch.num_rows
            ),
        }


def _find_key_leaders(
    keys: np.ndarray, key_rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Return, for each row of a batch, the common keys that first occur in it and their counts."""
    order = np.argsort(keys)
    starts, counts = find_runs(keys[order])
    is_common = counts >= COMMON_KEY_MIN_COUNT
    first_rows = np.minimum.reduceat(key_rows[order], starts)[is_common]
    fields = keys[order[starts[is_common]]], counts[is_common]
    key_counts = pa.StructArray.from_arrays(fields, ["key", "count"])
    by_row = np.argsort(first_rows)
    return as_lists(
        key_counts.take(by_row),
        np.searchsorted(first_rows[by_row], np.arange(n_rows + 1)),
    )


def _emit_join_keys(
    rules: JaccardRules, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Emit rare keys unchanged. For common keys, emit the leader under a per-document key."""
    for batch in tasks.slice_text_batches(batches, _SLICE_BYTES):
        key_lists = ShingleSets.of_texts(batch["text"], rules.words).keys(
            rules.threshold
        )
        ranked = common.value.ranks(key_lists.values) << KEY_BITS | key_lists.values
        sort_rows(ranked, key_lists.offsets)
        ranks, keys = np.divmod(
            ranked[concat_ranges(key_lists.offsets[:-1], key_lists.needed)],
            1 << KEY_BITS,
        )
        ids = np.repeat(
            batch["doc_id"].to_numpy()[key_lists.owners], key_lists.needed
        ).astype(np.int64)
        is_rare = ranks == 0
        yield {
            "key": keys[is_rare],
            "doc_id": ids[is_rare],
            "leader": pa.nulls(np.count_nonzero(is_rare)),
        }
        ids, leaders = np.unique(
            [ids[~is_rare], common.value.leaders(keys[~is_rare])], axis=1
        )
        yield {"key": ids | np.iinfo(np.int64).min, "doc_id": ids, "leader": leaders}


def _build_shingle_sets(
    rules: JaccardRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_text_batches(batches, _SLICE_BYTES):
        sets = ShingleSets.of_texts(batch["text"], rules.words)
        yield {"doc_id": batch["doc_id"], "set": as_binary(sets.hashes, sets.offsets)}
