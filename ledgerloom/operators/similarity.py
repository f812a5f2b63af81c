"""Exact similarity joins on text.

Each text gets signatures (blocking keys) such that similar texts are guaranteed to share one. Only
texts that share a signature are compared, which prunes most pairs without missing any matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from ledgerloom.functions.text import character_pairs
from ledgerloom.operators.keys import join_on, with_group_aggregates
from ledgerloom.sources.parquet import materialize

# Members that share a signature are paired in square tiles with about this many members per side.
TILE_SIZE = 512

# Below this threshold, very short texts can be similar without sharing three character bigrams.
MIN_THRESHOLD = 0.7

# Sets of this size or larger cover so much of the vocabulary that none of their tokens is rare.
LARGE_SET_SIZE = 128

# Similar large sets share at least this many signatures. Dissimilar sets rarely do.
_MIN_OVERLAP = 4
_SIZE_STEP = 1.25
_CODE_BITS = 3


def find_pairs_within_one_edit(rows: DataFrame, text: str) -> DataFrame:
    """Find all pairs of rows whose texts have a Levenshtein distance of at most one.

    Returns the rows as structs ``a`` and ``b``, the lower first, and their ``distance``. A
    signature hashes the prefix and suffix around a wildcard, which either replaces a character or
    is inserted between two. Texts share a signature exactly when they are within one edit.
    """
    members = _with_member_ids(rows)
    text_col = col(f"row.{text}")
    position = col("at")
    positions_df = members.withColumn("at", explode(sequence(lit(0), length(text_col))))
    hashes = [
        xxhash64(
            position, left(text_col, position), substr(text_col, position + 1 + skip)
        )
        for skip in (0, 1)
    ]
    signatures_df = positions_df.select(
        "member",
        explode(array_distinct(array(*hashes))).alias("signature"),
        lit(True).alias("is_anchor"),
    )
    distance = levenshtein(f"a.{text}", f"b.{text}", 1)
    pairs = _rows_of(find_candidate_pairs(signatures_df), members).withColumn(
        "distance", distance
    )
    return pairs.filter(col("distance") >= 0)


def find_similar_text_pairs(
    rows: DataFrame, text: str, threshold: float, within: str | None = None
) -> DataFrame:
    """Find all pairs of rows whose text similarity is at least ``threshold``.

    Returns the rows as structs ``a`` and ``b``, the lower first, and their ``similarity``: the
    Jaccard index of their character bigram sets. Texts shorter than two characters never match.
    If ``within`` is given, both rows must have the same value in that column.
    """
    if not MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(f"the threshold must be between {MIN_THRESHOLD} and 1")
    members = _with_member_ids(rows)
    token_sets_df = members.select(
        "member",
        (col(f"row.{within}") if within else lit("")).alias("realm"),
        character_pairs(col(f"row.{text}")).alias("tokens"),
    )
    token_sets_df = materialize(token_sets_df)
    small_set_pairs = find_candidate_pairs(
        _overlap_signatures(token_sets_df, threshold)
    )
    large_set_pairs = find_candidate_pairs(
        _covering_signatures(token_sets_df, threshold), at_least=_MIN_OVERLAP
    )
    pairs = _rows_of(small_set_pairs.union(large_set_pairs), members)
    if within:
        pairs = pairs.filter(col(f"a.{within}").eqNullSafe(col(f"b.{within}")))
    tokens_a, tokens_b = (character_pairs(col(f"{side}.{text}")) for side in "ab")
    similarity = F.size(array_intersect(tokens_a, tokens_b)) / F.size(
        array_union(tokens_a, tokens_b)
    )
    return pairs.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )


def _overlap_signatures(token_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build prefix-filter signatures from rare token triples, far more selective than single tokens.

    A similar set lacks at most ``slack`` of a set's tokens. So with tokens ordered rarest first, the
    first ``2c + 1`` that two similar sets share lie among the first ``slack + 2c + 1`` of either.
    When hashed into ``c`` classes, at least three of those fall in the same class. The smaller set
    of a pair determines ``c`` and has less slack, so its few signatures are the anchors. Pairs of
    two large sets are handled by :func:`_covering_signatures`.
    """
    size = col("size")
    num_classes = col("classes")
    rank = col("rank")
    slack = floor(size * (1 - threshold) + 1e-9)
    anchor_slack = floor(size * (1 - threshold) / (1 + threshold) + 1e-9)
    class_counts = array_distinct(
        array(_num_token_classes(size), _num_token_classes(size - slack))
    )

    def is_in_prefix(max_missing: Column) -> Column:
        return (col("unshared") <= max_missing) & (
            rank <= max_missing + 2 * num_classes + 1
        )

    tokens_df = token_sets_df.withColumn("size", F.size("tokens")).filter(
        size - slack < LARGE_SET_SIZE
    )
    tokens_df = tokens_df.select(
        "member", "realm", "size", explode("tokens").alias("token")
    )
    member_window = Window.partitionBy("member")
    ranked_df = with_group_aggregates(
        tokens_df, ["token"], frequency=count("*")
    ).withColumns(
        {
            "rank": row_number().over(member_window.orderBy("frequency", "token")),
            "unshared": count_if(col("frequency") == 1).over(member_window),
        }
    )
    is_anchor = (
        is_in_prefix(anchor_slack)
        & (num_classes == _num_token_classes(size))
        & (size < LARGE_SET_SIZE)
    )
    token_classes_df = (
        ranked_df.withColumn("classes", explode(class_counts))
        .filter(is_in_prefix(slack) & (col("frequency") > 1))
        .withColumn("is_anchor", is_anchor)
        .groupBy("member", "realm", "classes", pmod(xxhash64("token"), num_classes))
        .agg(
            sort_array(collect_list(struct("rank", "token", "is_anchor"))).alias("rest")
        )
    )
    triples_df = token_classes_df.withColumn("signature", xxhash64("realm", "classes"))
    for _ in range(3):
        triples_df = triples_df.select(
            "member", "signature", "rest", posexplode("rest")
        ).select(
            "member",
            xxhash64("signature", "col.token").alias("signature"),
            "col.is_anchor",
            F.slice("rest", col("pos") + 2, F.size("rest")).alias("rest"),
        )
    # Sets of one or two tokens have no triples and can only match an identical set.
    tiny_sets_df = token_sets_df.filter(F.size("tokens").between(1, 2))
    exact_signatures_df = tiny_sets_df.select(
        "member", xxhash64("realm", sort_array("tokens")), lit(True)
    )
    return triples_df.drop("rest").union(exact_signatures_df)


def _num_token_classes(size: Column) -> Column:
    """Choose the class count. One is most selective, but larger sets need more to limit triples."""
    return when(size < 32, 1).otherwise(F.pow(2, floor(log2(size / 6))).cast("int"))


def _covering_signatures(token_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build signatures for large sets, each hashing a set's tokens in one vocabulary sample.

    Tokens are hashed into enough parts that similar sets differ by at most two tokens in at least
    ``_MIN_OVERLAP`` of them. Every token has a three-bit code, and each of a part's seven masks
    samples the tokens whose code shares an odd number of set bits with it. Any two tokens are both
    excluded by some mask, under which the sets match (Pagh, "CoveringLSH", 2016). The size of the
    smaller set determines the number of parts, so its signatures are the anchors.
    """
    size = F.size("tokens")
    level = col("level")
    num_parts = col("parts")

    def get_size_level(num_tokens: Column) -> Column:
        return floor(log(_SIZE_STEP, greatest(num_tokens, lit(LARGE_SET_SIZE))))

    def build_entry(part: Column, token_hash: Column) -> Column:
        return struct(part.alias("part"), token_hash.cast("long").alias("hashed"))

    levels = sequence(get_size_level(floor(size * threshold)), get_size_level(size))
    max_distance = ceil(F.pow(_SIZE_STEP, level + 1) * (1 - threshold) / threshold)
    large_sets_df = token_sets_df.filter(size >= LARGE_SET_SIZE).withColumn(
        "level", explode(levels)
    )
    large_sets_df = large_sets_df.withColumns(
        {
            "parts": floor(max_distance / _CODE_BITS) + _MIN_OVERLAP,
            "is_anchor": level == get_size_level(size),
        }
    )
    hashes = transform("tokens", lambda token: xxhash64(token))
    token_entries = transform(
        hashes, lambda token_hash: build_entry(pmod(token_hash, num_parts), token_hash)
    )
    # Sets also match on parts that are empty in both, so every part needs a placeholder entry.
    placeholders = transform(
        sequence(lit(0), num_parts - 1), lambda part: build_entry(part, lit(0))
    )
    group_cols = ("member", "realm", "level", "is_anchor")
    entries_df = large_sets_df.select(
        *group_cols, inline(concat(token_entries, placeholders))
    )

    masks = range(1, 1 << _CODE_BITS)
    coded_df = entries_df.withColumn(
        "code", pmod(xxhash64("hashed"), lit(len(masks))) + 1
    )

    def build_signature(mask: int) -> Column:
        sampled_hash = bit_count(col("code").bitwiseAND(mask)) % 2 * col("hashed")
        return xxhash64("realm", "level", "part", lit(mask), bit_xor(sampled_hash))

    signatures_df = coded_df.groupBy(*group_cols, "part").agg(
        array(*map(build_signature, masks)).alias("signatures")
    )
    return signatures_df.select(
        "member", explode("signatures").alias("signature"), "is_anchor"
    )


def find_candidate_pairs(
    signatures_df: DataFrame, tile_side: int = TILE_SIZE, at_least: int = 1
) -> DataFrame:
    """Find all pairs of members that share ``at_least`` or more signatures.

    A ``signature`` only counts if ``is_anchor`` is true for at least one of the two members.

    Each pair is returned once, as ``one`` and ``other``. To handle skew, members that share a
    frequent signature are split into groups, and each pair of groups gets its own join key, so
    that no single task generates all the pairs.
    """
    signatures_df = materialize(signatures_df)
    signature_counts_df = signatures_df.groupBy("signature").agg(
        count("*").alias("holders"), count_if("is_anchor").alias("anchors")
    )
    eligible_df = signature_counts_df.filter(
        (col("holders") > 1) & (col("anchors") > 0)
    )
    shared_df = materialize(join_on(signatures_df, eligible_df, ["signature"]))

    def assign_tiles(
        rows: DataFrame, member_alias: str, this_side: str, other_side: str
    ) -> DataFrame:
        num_groups, num_other_groups = (
            ceil(col(count_col) / tile_side) for count_col in (this_side, other_side)
        )
        return rows.select(
            "signature",
            col("member").alias(member_alias),
            col("is_anchor").alias(f"{member_alias}_anchors"),
            pmod(xxhash64("member"), num_groups).alias(f"{this_side}_group"),
            explode(sequence(lit(0), num_other_groups - 1)).alias(
                f"{other_side}_group"
            ),
        )

    anchors_df = assign_tiles(
        shared_df.filter("is_anchor"),
        "anchor",
        this_side="anchors",
        other_side="holders",
    )
    holders_df = assign_tiles(
        shared_df, "holder", this_side="holders", other_side="anchors"
    )
    # Force a sort-merge join: a broadcast would leave a hot signature's work in the task holding it.
    joined_df = holders_df.join(
        anchors_df.hint("merge"), ["signature", "anchors_group", "holders_group"]
    )
    # Drop self-matches and the mirrored duplicate of each anchor-anchor pair.
    joined_df = joined_df.filter(
        ~col("holder_anchors") | (col("anchor") < col("holder"))
    )
    sides = ("anchor", "holder")
    pairs = joined_df.select(
        least(*sides).alias("one"), greatest(*sides).alias("other")
    )
    pair_counts_df = (
        pairs.filter(col("one") != col("other")).groupBy("one", "other").count()
    )
    return pair_counts_df.filter(col("count") >= at_least).drop("count")


def _with_member_ids(rows: DataFrame) -> DataFrame:
    """Assign each ``row`` a ``member`` id to avoid shuffling long texts with every signature."""
    member_id = monotonically_increasing_id().alias("member")
    return materialize(rows.select(member_id, struct(*rows.columns).alias("row")))


def _rows_of(pairs: DataFrame, members: DataFrame) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(members.toDF(side, f"{side}_row"), side)
    sides = ("one_row", "other_row")
    return pairs.select(least(*sides).alias("a"), greatest(*sides).alias("b"))
